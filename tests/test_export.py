"""Tests for reading CSV exports. The malformed records are synthetic."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_rows, configured
from tillroll.plans.ingest import audit_export, load_export
from tillroll.sources.export import (
    preview_export,
    read_export,
    read_physical_lines,
    stream_export,
)
from tillroll.sources.schemas import EXPORT_HEADER, LINE_COLUMNS

RECORD_CASES = {
    '1,A,"MUG, 7"" £5 CAFÉ",2,5/1/2024 9:03,2.5, 7 ,Home': (
        *("1", "A", 'MUG, 7" £5 CAFÉ', "2", "5/1/2024 9:03", "2.5", " 7 ", "Home"),
    ),
    '"2","","S\\M\\",,,,"\t",': ("2", None, "S\\M\\", None, None, None, "\t", None),
    "#3,B,CUT": ("#3", "B", "CUT", None, None, None, None, None),
    "4,a,b,c,d,e,f,g,ninth": ("4", *"abcdefg"),
    EXPORT_HEADER: LINE_COLUMNS,
}
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.files.openCostInBytes": 0,
}


def write_file(path, lines, ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode("latin-1"))


def test_parses_records_regardless_of_header_and_line_ending(spark, tmp_path):
    write_file(tmp_path / "a.csv", [EXPORT_HEADER, "", *RECORD_CASES, "   "])
    write_file(
        tmp_path / "later" / "b.csv", ["Other,Names", *RECORD_CASES], ending="\r\n"
    )
    write_file(tmp_path / "c.csv", [EXPORT_HEADER])
    assert_rows(
        read_export(spark, str(tmp_path)).drop("source_file"),
        [*RECORD_CASES.values()] * 2,
    )


FIELD_STRATEGY = st.text(
    st.characters(max_codepoint=255, exclude_characters="\n")
    | st.sampled_from('", \\\r')
)


@given(
    st.lists(st.tuples(*[FIELD_STRATEGY] * 8), min_size=5),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, tmp_path_factory, records, quoting):
    export_dir = tmp_path_factory.mktemp("export")
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([LINE_COLUMNS, *records])
    (export_dir / "export.csv").write_bytes(buffer.getvalue().encode("latin-1"))
    expected = [[field or None for field in record] for record in records]
    assert_rows(read_export(spark, str(export_dir)).drop("source_file"), expected)


def test_reload_overwrites_previous_load(spark, tmp_path):
    write_file(tmp_path / "in" / "a.csv", [EXPORT_HEADER, *RECORD_CASES])
    for _ in range(2):
        loaded_df = load_export(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert loaded_df.count() == len(RECORD_CASES)
    assert loaded_df.first().source_file.endswith("in/a.csv")


def test_preview_preserves_file_and_line_order_and_tolerates_wrong_encoding(
    spark, tmp_path
):
    write_file(tmp_path / "export 1.csv", [EXPORT_HEADER])
    write_file(tmp_path / "export 2.csv", [EXPORT_HEADER, "b,,£5", "", "a"])
    write_file(
        tmp_path / "export 10.csv", [EXPORT_HEADER, *map(str, range(5000, 0, -1))]
    )
    with configured(spark, SMALL_SPLITS_CONF):
        preview_df = preview_export(spark, str(tmp_path)).select(
            "row_no", "InvoiceNo", "Description"
        )
        expected = [
            (1, "b", "\ufffd5"),
            (2, "a", None),
            (3, "5000", None),
            (4, "4999", None),
            (5, "4998", None),
        ]
        assert_rows(preview_df, expected)
    assert (
        preview_export(spark, str(tmp_path), 1, "ISO-8859-1").first().Description
        == "£5"
    )


def test_preview_is_empty_for_directory_without_records(spark, tmp_path):
    assert preview_export(spark, str(tmp_path)).count() == 0
    write_file(tmp_path / "a.csv", [EXPORT_HEADER])
    assert preview_export(spark, str(tmp_path)).count() == 0


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for filename in ("a.csv", "b.csv"):
        write_file(tmp_path / filename, [f"£{number}" for number in range(1, 2001)])
    with configured(spark, SMALL_SPLITS_CONF):
        lines_df = read_physical_lines(spark, str(tmp_path)).drop("file_id")
        assert_rows(
            lines_df,
            [(number, f"£{number}".encode("latin-1")) for number in range(1, 2001)] * 2,
        )


def test_audit_quarantines_records_with_wrong_field_count(spark, tmp_path):
    write_file(
        tmp_path / "in" / "a.csv",
        [EXPORT_HEADER, " ", *RECORD_CASES, '5,"open, quote,c,d,e,f,g'],
    )
    audit_df = audit_export(
        read_physical_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert_rows(audit_df.drop("file_id"), [(True, 6, 1, 2, 1, 1, 1)])
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "malformed_records"))
    assert_rows(quarantine_df.select("line_no", "fields"), [(5, 3), (6, 9), (8, 2)])


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_batch_stream_and_audit_read_same_records(spark, tmp_path, ending):
    write_file(
        tmp_path / "in" / "a.csv",
        [EXPORT_HEADER, "\t", "", '1,A,"TWO\rLINES",2', " "],
        ending,
    )
    write_file(tmp_path / "in" / "b.csv", ["", *map(str, range(3000))], ending)
    expected = [
        ("\t", None),
        ("1", "TWO\rLINES"),
        *((str(number), None) for number in range(3000)),
    ]
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    with configured(
        spark, SMALL_SPLITS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    ):
        assert_rows(
            read_export(spark, input_dir).select("InvoiceNo", "Description"), expected
        )
        assert_rows(
            audit_export(read_physical_lines(spark, input_dir), output_dir).select(
                "records"
            ),
            [(2,), (3000,)],
        )
        writer = stream_export(spark, input_dir).writeStream.trigger(availableNow=True)
        writer.start(
            f"{output_dir}/streamed", checkpointLocation=f"{output_dir}/checkpoint"
        ).awaitTermination()
    assert_rows(
        spark.read.parquet(f"{output_dir}/streamed").select("InvoiceNo", "Description"),
        expected,
    )


@pytest.mark.parametrize(
    ("named", "written"),
    [
        ("UTF-8", "utf-8"),
        ("windows-1252", "cp1252"),
        ("UTF-16", "utf-16-le"),
        ("UTF-16", "utf-16-be"),
    ],
)
def test_records_match_across_encodings(spark, tmp_path, named, written):
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join([f"\ufeff{EXPORT_HEADER}", *RECORD_CASES]).encode(written, "ignore")
    )
    assert_rows(
        read_export(spark, str(tmp_path), named).drop("source_file"),
        RECORD_CASES.values(),
    )


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "latin1", "UTF-8"])
def test_common_encodings_do_not_send_text_to_python_workers(spark, tmp_path, encoding):
    write_file(tmp_path / "a.csv", [EXPORT_HEADER, *RECORD_CASES])
    plan = (
        read_export(spark, str(tmp_path), encoding)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (arrow_node,) = [node for node in plan.splitlines() if "Arrow" in node]
    assert "opens_split(xxhash64(" in arrow_node


def test_audit_is_persisted_for_every_file(spark, tmp_path):
    for number in range(205):
        write_file(
            tmp_path / "in" / f"{number:03}.csv",
            [EXPORT_HEADER if number < 204 else "Other,Names"],
        )
    audit_export(
        read_physical_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    audit_df = spark.read.parquet(str(tmp_path / "out" / "file_audit"))
    assert_rows(audit_df.groupBy("header_ok").count(), [(True, 204), (False, 1)])
