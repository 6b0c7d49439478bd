import csv
import shlex

import pytest

from tests.support import (
    FEED_FIELDS,
    LINE_FIELDS,
    make_line,
    make_message,
    write_parquet,
)
from tillroll.cli import main
from tillroll.plans.report import render_table
from tillroll.settings import ClusterSettings, SegmentRules, Settings
from tillroll.sources.schemas import LINE_COLUMNS


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns tokenized output. ``@`` expands to a directory with a small export and feed."""
    (tmp_path / "export").mkdir()
    with open(
        tmp_path / "export" / "may.csv", "w", encoding="latin-1", newline=""
    ) as file:
        csv.writer(file).writerows(
            [
                LINE_COLUMNS,
                make_line("1", price="600"),
                make_line("2", country="Côte"),
                make_line(""),
            ]
        )
    write_parquet(
        tmp_path / "feed" / "1.parquet",
        [make_message(1, "2024-05-02", customer="3")],
        FEED_FIELDS,
    )

    def run_command(command: str, status: int = 0) -> list[list[str]]:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
            == status
        )
        captured = capsys.readouterr()
        return [
            line.split()
            for line in (captured.err if status else captured.out).splitlines()
        ]

    run_command("load @export @")
    return run_command


def test_end_to_end_from_export_to_dashboard(run, tmp_path):
    (tmp_path / "strict.toml").write_text("[segments]\nchampion_monetary = 5000\n")
    assert run("preview @export --rows 2 --encoding ISO-8859-1")[2][-1] == "Côte"
    assert run("audit @export @out")[1][1:3] == ["True", "3"]
    assert ["New", "/", "One-Time", "2", "610.0", "305.0", "1.0"] in run(
        "run @export @out --settings @strict.toml"
    )
    assert run("dashboard @out")[1][:2] == ["2", "305.0"]
    assert ["country", "2", "Côte", "10.0"] in run("charts @out")
    assert [row[-1] for row in run("reconcile @raw_lines @out")[1:]] == ["True"] * 4


def test_batch_jobs_on_history(run):
    assert run("clean @raw_lines @out")[1][:3] == ["3", "2", "1"]
    assert ["customer_segments", "2", "610.0"] in run("rebuild @raw_lines @out first")
    statement = "SELECT segment, TotalPrice FROM transactions JOIN customers USING (CustomerID) ORDER BY 1"
    assert run(f'sql @raw_lines "{statement}"')[1] == ["Champion", "600.0"]
    assert run("rfm @raw_lines @out --clean @out --as-of 2024-05-11")[1][:3] == [
        "recency",
        "2",
        "10.0",
    ]
    assert run("winback @raw_lines @out") == [["Exported", "0", "customers"]]
    assert [row[0] for row in run("audiences @raw_lines @out")[1:]] == [
        "conversion",
        "loyalty",
    ]
    assert ["customer", "2"] in run("star @raw_lines @out --clean @out")
    assert run("backfill @raw_lines @out")[1] == [
        "2024-05",
        "Champion",
        "1",
        "600.0",
        "1",
    ]
    run("fit @raw_lines @model")
    assert ["1", "True", "1"] in run("score @raw_lines @model @out --feed @feed")


def test_incremental_jobs_can_share_one_store(run):
    assert run("merge @raw_lines @feed @store") == [["Added", "1", "batches"]]
    assert run("update-months @raw_lines @feed @store")[1] == [
        "2024-05",
        "620.0",
        "1",
        "3",
        "1",
    ]
    assert run("update-labels @raw_lines @feed @store")[1:] == [
        ["new", "1"],
        ["same", "2"],
    ]


def test_streaming_jobs(run):
    assert ["Côte", "10.0", "1"] in run("watch-export @export @countries")
    assert ["C\ufffdte", "10.0", "1"] in run(
        "watch-export @export @misread --encoding UTF-8"
    )
    assert run("stream monthly-revenue @feed @months")[1] == [
        "2024-05",
        "10.0",
        "1",
        "1",
    ]
    assert len(run("follow customer-segments @raw_lines @feed @segments")) == 1 + 3


def test_query_writes_output_table(run, spark, awkward_shop, tmp_path):
    assert len(run(f"query top_customers {awkward_shop} --output @out")) == 1 + 10
    assert spark.read.parquet(str(tmp_path / "out" / "top_customers")).count() == 10


def test_queries_use_settings_from_data_dir(run, tmp_path):
    write_parquet(
        tmp_path / "shop" / "invoice_lines.parquet",
        [make_line("1"), make_line("2", quantity="2000")],
        LINE_FIELDS,
    )
    assert [row[:2] for row in run("query segment_labels @shop")[1:]] == [["1", "New"]]
    overrides = "[cleaning]\nquantity_cap = 5000\n[segments]\nchampion_monetary = 5\n"
    (tmp_path / "shop" / "settings.toml").write_text(overrides)
    assert sorted(row[:2] for row in run("query segment_labels @shop")[1:]) == [
        ["1", "Champion"],
        ["2", "Champion"],
    ]


def test_failed_job_prints_error_message(run):
    assert run("dashboard @nowhere", status=1)[-1][:5] == [
        "tillroll:",
        "There",
        "are",
        "no",
        "customers",
    ]


def test_settings_override_only_specified_keys_and_reject_invalid_ones():
    settings = Settings.from_toml("[segments]\nrisk_recency = 90\n[clusters]\nk = 5")
    assert settings == Settings(
        segments=SegmentRules(risk_recency=90), clusters=ClusterSettings(k=5)
    )
    for invalid_toml in (
        "[segment]\nrisk_recency = 90",
        "[segments]\nrisk = 90",
        "segments = 1",
    ):
        with pytest.raises(ValueError, match="setting"):
            Settings.from_toml(invalid_toml)


def test_render_table_shows_truncation_notice(spark):
    assert render_table(spark.range(3), shown=2).splitlines() == [
        "id",
        "0",
        "1",
        "(only the first 2 rows are shown)",
    ]
