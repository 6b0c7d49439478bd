"""Test data builders and assertion helpers."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.orders import order_totals
from tillroll.sources import files
from tillroll.sources.schemas import LINE_COLUMNS, RAW_SCHEMA

LINE_FIELDS = [(name.lower(), pa.string()) for name in LINE_COLUMNS]
FEED_FIELDS = [
    ("message_id", pa.int64()),
    ("received_at", pa.timestamp("us")),
    *LINE_FIELDS,
]


def make_line(
    customer="1",
    invoice="100",
    at="2024-05-01 10:00:00",
    quantity="1",
    price="10",
    code="A",
    description="MUG",
    country="Home",
) -> tuple:
    """Build a raw invoice line with valid defaults that tests can override."""
    return invoice, code, description, quantity, at, price, customer, country


def make_message(message_id: int, received_at: str, **overrides) -> tuple:
    return message_id, datetime.fromisoformat(received_at), *make_line(**overrides)


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def raw(spark: SparkSession, *lines: tuple) -> DataFrame:
    return create_df(spark, lines, RAW_SCHEMA)


def create_messages_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(
        spark, rows, f"message_id bigint, received_at timestamp_ntz, {RAW_SCHEMA}"
    )


def clean(spark: SparkSession, *lines: tuple) -> DataFrame:
    return clean_lines(raw(spark, *lines))


def orders(spark: SparkSession, *lines: tuple) -> DataFrame:
    return order_totals(clean(spark, *lines))


def write_parquet(path: Path, rows: Iterable[Sequence], fields: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, pa.schema(fields)), path)


def write_retail_dataset(
    data_dir: Path, *lines: tuple, feed: Iterable[tuple] = ()
) -> str:
    """Write the invoice history and feed tables to ``data_dir`` and return its path."""
    write_parquet(data_dir / "invoice_lines.parquet", lines, LINE_FIELDS)
    write_parquet(data_dir / "line_feed.parquet", feed, FEED_FIELDS)
    return str(data_dir)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before(marker: str) -> Iterator[None]:
    """Inject a failure between the data write and its completion marker, and assert that the block raises it."""
    write_text = files.write_text

    def write_or_fail(spark: SparkSession, path: str, text: str = "") -> None:
        if marker in path:
            raise ConnectionError("made-up stop")
        write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(files, "write_text", write_or_fail)
        yield


@contextmanager
def watching_writes(watch: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``watch`` with each DataFrame just before the block writes it to Parquet."""
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **options) -> None:
        watch(writer._df)
        original_parquet(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    """Sort by exact values first; floats only break ties, so rounding errors do not reorder otherwise distinct rows."""
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float | list)], floats


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def assert_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair
        for pair in zip(actual, expected_rows, strict=False)
        if not _values_match(*pair)
    ]
    assert (len(actual), mismatches[:3]) == (len(expected_rows), [])


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert rows, "an empty result would prove nothing"
    assert result.columns == columns
    assert_rows(result, rows)
