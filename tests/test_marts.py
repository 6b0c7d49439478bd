"""Tests for mart reads and writes and the jobs that use them."""

import csv
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import assert_rows, clean, configured, create_df, make_line, raw
from tillroll.errors import IncompleteMartsError, NoDataError, ReconciliationError
from tillroll.plans.dashboard import chart_series, refresh_dashboard
from tillroll.plans.rebuild import MartRebuild
from tillroll.plans.reconciliation import reconcile
from tillroll.plans.sales import Sales
from tillroll.plans.segmentation import run_segmentation
from tillroll.sources.marts import (
    COUNTRY_REVENUE,
    CUSTOMER_SEGMENTS,
    MARTS,
    MONTHLY_REVENUE,
    TOP_PRODUCTS,
)
from tillroll.sources.schemas import LINE_COLUMNS

SALES = [
    make_line(" 1", "1", "2024-05-01", price="600", description="£5 CAFÉ"),
    make_line("2", "2", "2024-04-30", price="20", country="Tessaly, Republic of"),
    make_line("3", "3", "2023-01-01", price="900.5"),
    make_line("4", "4", None, price="5"),
]
EXPECTED_TOTALS = [
    ("customer_segments", 3, 1520.5),
    ("monthly_revenue", 4, 1526.0),
    ("country_revenue", 2, 1526.0),
    ("segment_summary", 3, 1521.0),
    ("top_products", 2, 1526.0),
]


def write_export(export_dir: Path, lines) -> str:
    export_dir.mkdir()
    with open(export_dir / "export.csv", "w", encoding="latin-1", newline="") as file:
        csv.writer(file).writerows([LINE_COLUMNS, *lines])
    return str(export_dir)


def list_csv_files(root: Path) -> dict[str, set[str]]:
    return {
        mart.name: {path.name for path in (root / mart.name).glob("*.csv")}
        for mart in MARTS
    }


TEXT_STRATEGY = st.none() | st.text(
    st.characters(codec="utf-8") | st.sampled_from('", \\\n\r\t#')
)


@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, st.floats(0, 1e15), st.floats(0, 1e9)),
        min_size=10,
    )
)
@example(
    [
        ("", None, 1.0, 1.0),
        (None, "", 1.0, 1.0),
        ("#", " \r\n ", 1e7, 0.5),
        ("\\", '"', 0.0, 0.0),
    ]
)
def test_mart_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, products):
    root = str(tmp_path_factory.mktemp("marts"))
    assert_rows(
        TOP_PRODUCTS.write(create_df(spark, products, TOP_PRODUCTS.schema), root),
        products,
    )


def test_multi_file_mart_is_sorted_with_header_in_each_file(spark, tmp_path):
    countries = [(f"C{i:03}", float(i // 2), 1) for i in range(200)] + [(None, 99.0, 1)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        COUNTRY_REVENUE.write(
            create_df(spark, countries, COUNTRY_REVENUE.schema), str(tmp_path)
        )
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("country_revenue/*.csv"))
    ]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {"Country,revenue_GBP,customers"}
    expected = sorted(countries, key=lambda row: (-row[1], row[0] is None, row[0]))
    assert [line.split(",")[0] or None for part in parts for line in part[1:]] == [
        row[0] for row in expected
    ]


def test_segmentation_writes_marts_report_and_views_idempotently(spark, tmp_path):
    export_dir = write_export(tmp_path / "in", [*SALES, *SALES, make_line(customer="")])
    output_dir = tmp_path / "out"
    run_segmentation(spark, export_dir, str(output_dir))
    run = run_segmentation(spark, export_dir, str(output_dir))
    assert [(mart.name, df.count()) for mart, df in run.marts.items()] == [
        row[:2] for row in EXPECTED_TOTALS
    ]
    expected_labels = [
        (" 1", "Champion"),
        ("2", "New / One-Time"),
        ("3", "At-Risk Customer"),
    ]
    assert_rows(
        run.marts[CUSTOMER_SEGMENTS].select("CustomerID", "segment"), expected_labels
    )
    assert_rows(
        spark.sql(
            "SELECT CustomerID, segment FROM customers JOIN transactions USING (CustomerID)"
        ),
        expected_labels,
    )
    assert (output_dir / "report.txt").read_text() == run.report
    assert run.report.splitlines()[3].split() == [
        "9",
        "4",
        "5",
        "4",
        "4",
        "3",
        "2024-05-02",
    ]
    assert all(
        snippet in run.report
        for snippet in ("Raw schema", "First rows: labelled", "£5 CAFÉ")
    )
    inspection_df = run.inspection()
    expected_counts = [
        ("raw", 9, 5),
        ("rfm", 4, 4),
        ("features", 4, 4),
        ("labelled", 3, 3),
    ]
    assert_rows(inspection_df.groupBy("stage", "stage_rows").count(), expected_counts)
    first_rows = {
        row.stage: row for row in inspection_df.filter("row_no = 1").collect()
    }
    assert (first_rows["raw"].raw_schema[0], first_rows["raw"].record) == (
        "InvoiceNo string",
        list(SALES[0]),
    )
    assert first_rows["rfm"][5:] == (" 1", 1.0, 1, 600.0, *[None] * 8)
    assert (
        first_rows["features"].avg_basket_value,
        first_rows["labelled"].segment,
    ) == (600.0, "Champion")


@pytest.mark.parametrize(
    "useless",
    [make_line(customer=""), make_line(at="unknown")],
    ids=["no line", "no date"],
)
def test_unusable_input_fails_both_jobs_before_writing_marts(spark, tmp_path, useless):
    with pytest.raises(NoDataError):
        run_segmentation(spark, write_export(tmp_path / "in", [useless]), str(tmp_path))
    with pytest.raises(NoDataError):
        MartRebuild(spark, str(tmp_path), "monday").attempt(raw(spark, useless))
    assert not any(list_csv_files(tmp_path).values())


def test_restarted_rebuild_rewrites_only_unfinished_marts(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    original_write_mart = Sales.write_mart
    MartRebuild(spark, root, "sunday").attempt(
        raw(spark, make_line("from an earlier run")), [TOP_PRODUCTS]
    )

    def fail_after_partial_write(sales, mart, root):
        if mart is not TOP_PRODUCTS:
            return original_write_mart(sales, mart, root)
        mart.write(create_df(spark, [("half", "written", 1.0, 1.0)], mart.schema), root)
        raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Sales, "write_mart", fail_after_partial_write)
        MartRebuild(spark, root, "monday").attempt(raw(spark, *SALES))
    restarted = MartRebuild(spark, root, "monday")
    files_before = list_csv_files(tmp_path)
    with pytest.raises(IncompleteMartsError, match="top_products"):
        restarted.marts()
    for reader in (refresh_dashboard, chart_series):
        with pytest.raises(IncompleteMartsError, match="has not finished"):
            reader(spark, root)

    assert restarted.attempt(raw(spark, *SALES, make_line("booked since"))) == [
        TOP_PRODUCTS
    ]
    assert [
        name
        for name, files in list_csv_files(tmp_path).items()
        if files != files_before[name]
    ] == ["top_products"]
    assert_rows(restarted.totals(), EXPECTED_TOTALS)
    assert refresh_dashboard(spark, root)["headline"].first().customers == 3
    assert (
        dict(chart_series(spark, root).groupBy("chart").sum("value").collect())["month"]
        == 1526
    )
    assert restarted.attempt(raw(spark)) == []
    assert MartRebuild(spark, root, "tuesday").unfinished() == list(MARTS)


def test_reconciliation_records_mismatch_and_raises(spark, tmp_path):
    sales = Sales(clean(spark, *SALES))
    sales.write_marts(str(tmp_path))
    MONTHLY_REVENUE.write(
        create_df(spark, [("2024-05", 1527.0, 1, 1)], MONTHLY_REVENUE.schema),
        str(tmp_path),
    )
    with pytest.raises(
        ReconciliationError, match="monthly_revenue is 1527.0 but should be 1525.5"
    ):
        reconcile(sales.lines, str(tmp_path))
    checks_df = spark.read.parquet(str(tmp_path / "reconciliation"))
    assert_rows(checks_df.groupBy("passed").count(), [(True, 3), (False, 1)])


def test_dashboard_requires_only_customer_mart_but_charts_require_their_marts(
    spark, tmp_path
):
    root = str(tmp_path)
    with pytest.raises(NoDataError, match="no customers"):
        refresh_dashboard(spark, root)
    customer = ("1", 0, "Champion", 3.0, 2, 600.0, 300.0, 5, "Home")
    CUSTOMER_SEGMENTS.write(
        create_df(spark, [customer], CUSTOMER_SEGMENTS.schema), root
    )
    panels = refresh_dashboard(spark, root, drill_down=True)
    assert_rows(panels.pop("headline"), [(1, 600.0, 3.0, 2.0, 1, 0, 0, 0, 0)])
    assert {name: df.count() for name, df in panels.items()} == {
        **dict.fromkeys(
            ["segment_summary", "monthly_trend", "top_countries", "top_products"], 0
        ),
        **dict.fromkeys(["segment_sizes", "scatter", "customer_table"], 2),
        "box_plots": 3,
    }
    with pytest.raises(NoDataError, match="country_revenue"):
        chart_series(spark, root)
