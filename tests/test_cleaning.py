import pytest

from tests.support import LINE_FIELDS, assert_rows, clean, make_line, raw, write_parquet
from tillroll.errors import NoDataError
from tillroll.operators.cleaning import (
    clean_history,
    clean_lines,
    clean_lines_from_tally,
    rejected_lines,
    tally_lines,
)
from tillroll.operators.losses import cleaning_report, revenue_bridge
from tillroll.operators.profiling import column_profile
from tillroll.plans.history import History
from tillroll.plans.ingest import quarantine_rejects, store_clean_lines
from tillroll.queries.customers import rfm_table
from tillroll.queries.shop import Shop
from tillroll.settings import CleaningRules

# The malformed lines are synthetic test data.
VALID_LINES = [
    make_line(customer="\t"),
    make_line(invoice="c1"),
    make_line(invoice=""),
    make_line(quantity="999"),
    make_line(quantity="0.5", price="0.001"),
    make_line(at="not recorded", code=None, description=None, country=None),
]
REJECTED_CASES = [
    (make_line(customer=None, invoice=None), "no_customer"),
    (make_line(customer=""), "no_customer"),
    (make_line(customer="  "), "no_customer"),
    (make_line(invoice=None, quantity="0"), "no_invoice"),
    (make_line(invoice="C1", quantity="-1"), "cancelled"),
    (make_line(quantity="0", price="0"), "bad_quantity"),
    (make_line(quantity="NaN"), "bad_quantity"),
    (make_line(quantity="NaN"), "bad_quantity"),
    (make_line(price="0", quantity="1000"), "bad_price"),
    (make_line(price="Infinity"), "bad_price"),
    (make_line(quantity="1000"), "over_cap"),
]
ALL_LINES = [*VALID_LINES, *(line for line, _ in REJECTED_CASES)]


def test_rejected_lines_report_first_failed_rule_and_keep_raw_values(spark):
    assert_rows(
        rejected_lines(raw(spark, *ALL_LINES)),
        [(*line, reason) for line, reason in REJECTED_CASES],
    )
    assert clean(spark, *ALL_LINES).count() == len(VALID_LINES)


def test_deduplication_compares_parsed_values_and_exact_strings(spark):
    duplicates = [
        make_line(quantity="5"),
        make_line(quantity="5.0", price=" 10.00"),
        make_line(quantity="5", at="5/1/2024 10:00"),
    ]
    assert clean(spark, *duplicates).count() == 1
    assert (
        clean(
            spark,
            make_line(),
            make_line(description="MUG "),
            make_line(description="mug"),
        ).count()
        == 3
    )


def test_cleaning_rules_are_configurable(spark):
    lines = raw(
        spark,
        make_line(invoice="C1"),
        make_line(invoice="X2"),
        make_line(invoice="3", quantity="4999"),
    )
    valid_df = clean_lines(
        lines, CleaningRules(cancellation_prefix="X", quantity_cap=5000)
    )
    assert_rows(valid_df.select("InvoiceNo"), [("C1",), ("3",)])


def test_report_accounts_for_every_row(spark):
    line_counts = tally_lines(raw(spark, *ALL_LINES, *VALID_LINES[:2]))
    assert_rows(cleaning_report(line_counts), [(19, 6, 13, 3, 1, 1, 3, 2, 1, 2, 1, 2)])


def test_cleaning_implementations_return_same_rows(spark):
    lines = raw(
        spark,
        *ALL_LINES,
        *VALID_LINES,
        make_line(quantity="999.0", at="5/1/2024 10:00"),
    )
    expected = clean_lines(lines).collect()
    assert_rows(clean_history(lines), expected)
    assert_rows(clean_lines_from_tally(tally_lines(lines)), expected)


def test_revenue_bridge_reconciles_booked_value_to_revenue(spark):
    sales = [make_line(price="1.005")] * 3
    rejected = [
        *[make_line(customer=None)] * 2,
        make_line(invoice="C1", quantity="-2"),
        make_line(quantity="5000000"),
    ]
    undated = [make_line(price="tbc", at=None), make_line(quantity="1e300", at=None)]
    assert_rows(
        revenue_bridge(tally_lines(raw(spark, *sales, *rejected, *undated))),
        [
            (
                "2024-05",
                50_000_003.02,
                20.0,
                0.0,
                -20.0,
                0.0,
                0.0,
                50_000_000.0,
                2.01,
                1.01,
                0,
            ),
            (None, 1e301, 0.0, 0.0, 0.0, 0.0, 0.0, 1e301, 0.0, 0.0, 1),
        ],
    )


def test_empty_input_reports_zero_counts(spark):
    assert_rows(cleaning_report(tally_lines(raw(spark))), [(0,) * 12])
    column_stats = column_profile(raw(spark)).drop(
        "column_name", "ordinal", "data_type"
    )
    assert_rows(column_stats, [(0, 0, 0, 0, None, 0)] * 8)


def test_clean_table_is_overwritten_unless_result_is_empty(spark, tmp_path):
    store_clean_lines(raw(spark, make_line("1"), make_line("2")), str(tmp_path))
    store_clean_lines(raw(spark, make_line("3")), str(tmp_path))
    with pytest.raises(NoDataError):
        store_clean_lines(raw(spark, make_line(customer=None)), str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path / "clean_transactions")).select("CustomerID"),
        [("3",)],
    )


def test_materialized_lines_are_invalidated_when_history_or_rules_change(
    spark, tmp_path
):
    path = tmp_path / "invoice_lines.parquet"
    shop = Shop(spark, str(tmp_path))

    def reads_materialized_table(df) -> bool:
        return all("clean_transactions" in file for file in df.inputFiles())

    write_parquet(
        path / "1.parquet",
        [make_line("1"), make_line("1"), make_line("2", quantity="2000")],
        LINE_FIELDS,
    )
    assert not reads_materialized_table(shop.lines())
    History(spark, str(path), str(tmp_path)).store_clean_lines()
    assert reads_materialized_table(shop.lines()) and reads_materialized_table(
        shop.stored_lines()
    )
    assert_rows(rfm_table(spark, str(tmp_path)), [("1", 1.0, 1, 10.0)])
    assert (
        History(spark, str(path), str(tmp_path), CleaningRules(quantity_cap=5000))
        .lines()
        .count()
        == 2
    )
    write_parquet(path / "1.parquet", [make_line("3")], LINE_FIELDS)
    assert_rows(rfm_table(spark, str(tmp_path)), [("3", 1.0, 1, 10.0)])


def test_quarantine_is_partitioned_by_reason_and_fully_overwritten(spark, tmp_path):
    quarantine_rejects(raw(spark, *ALL_LINES), str(tmp_path))
    assert (
        spark.read.parquet(
            str(tmp_path / "rejected_lines" / "reason=bad_price")
        ).count()
        == 2
    )
    quarantine_rejects(raw(spark, make_line(invoice="C1")), str(tmp_path))
    assert [path.name for path in (tmp_path / "rejected_lines").glob("reason=*")] == [
        "reason=cancelled"
    ]
    assert quarantine_rejects(raw(spark, make_line()), str(tmp_path)).count() == 0
