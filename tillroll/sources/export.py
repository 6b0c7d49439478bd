"""Readers for the shop's CSV export: a folder of files, each with a header and eight string fields per record.

Spark's CSV source drops tab-only lines and treats any carriage return as a line ending. To avoid this,
files are read as text, split on line feeds only, and parsed as CSV line by line. Large files remain
splittable across tasks.
"""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    count,
    decode,
    endswith,
    explode,
    from_csv,
    inline,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    row_number,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.parsing import is_blank
from tillroll.sources.schemas import CSV_QUOTING, LINE_COLUMNS, RAW_SCHEMA
from tillroll.sources.tables import create_file_stream_reader

EXPORT_ENCODING = "ISO-8859-1"


def _resolve_codec(spark: SparkSession, folder: str, encoding: str) -> str:
    """Return the Python codec name for ``encoding``, detecting UTF-16/32 byte order from one file's BOM."""
    codec = codecs.lookup(encoding).name
    if codec not in ("utf-16", "utf-32"):
        return codec.removesuffix("-sig")
    first_line = _read_raw_lines(spark.read, folder).filter("split_start = 0").first()
    is_little_endian = not first_line or bytes(first_line.raw_bytes).startswith(
        codecs.BOM_UTF16_LE
    )
    return f"{codec}-le" if is_little_endian else f"{codec}-be"


def _read_raw_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, codec: str = "ascii"
) -> DataFrame:
    """Read LF-delimited lines as ``raw_bytes``, with their ``source_file`` and ``split_start`` offset."""
    text_df = reader.options(
        recursiveFileLookup=True, lineSep="\n".encode(codec).decode("ascii")
    ).text(folder)
    return text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").cast("binary").alias("raw_bytes"),
    )


def _with_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` column that increases monotonically within each file split."""
    return lines_df.withColumn("position", monotonically_increasing_id())


def _is_header() -> Column:
    """Return a predicate matching the first line of each file. Rows must be unfiltered and in scan order.

    Spark cannot access the previous row without a shuffle, so this passes one hash per line to an Arrow UDF.
    """

    @arrow_udf("boolean")
    def is_first_in_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = pa.nulls(1, pa.int64())
        for split_ids in batches:
            yield pc.not_equal(
                split_ids, pa.concat_arrays([previous_id, split_ids[:-1]])
            ).fill_null(True)
            previous_id = split_ids[-1:]

    # Mark the UDF nondeterministic so that Spark does not push other filters below it.
    return is_first_in_split.asNondeterministic()(
        xxhash64("source_file", "split_start")
    ) & (col("split_start") == 0)


def _decode_line(codec: str) -> Column:
    """Decode ``raw_bytes``, replacing invalid bytes with U+FFFD. Only ISO-8859-1 and UTF-8 avoid a Python UDF."""
    if codec == "iso8859-1":
        return decode("raw_bytes", "ISO-8859-1")
    if codec == "utf-8":
        return make_valid_utf8(col("raw_bytes").cast("string"))

    @arrow_udf("string")
    def decode_lines(lines: pa.Array) -> pa.Array:
        return pa.array(
            [line.decode(codec, "replace") for line in lines.to_numpy(False)],
            pa.string(),
        )

    return decode_lines("raw_bytes")


def _parse_records(lines_df: DataFrame, codec: str) -> DataFrame:
    """Parse lines as CSV records, skipping each file's header and lines that contain only spaces.

    Fields are mapped by position regardless of the header. Short records are padded and long ones truncated.
    """
    metadata_cols = lines_df.drop("raw_bytes").columns
    decoded_df = lines_df.filter(~_is_header()).select(
        *metadata_cols, _decode_line(codec).alias("line")
    )
    without_cr = when(
        col("line").endswith("\r"), left("line", length("line") - 1)
    ).otherwise(col("line"))
    # Exploding a single-element array makes Spark evaluate the expression once instead of at every reference.
    text_df = decoded_df.select(
        *metadata_cols, explode(array(without_cr)).alias("text")
    )
    fields = from_csv("text", RAW_SCHEMA, {**CSV_QUOTING, "mode": "PERMISSIVE"})
    return text_df.filter(~is_blank("text")).select(
        *metadata_cols, inline(array(fields))
    )


def _sort_naturally(paths: list[str]) -> list[str]:
    """Sort paths in natural order, so that ``export-2.csv`` comes before ``export-10.csv``."""
    return sorted(
        paths, key=lambda path: re.sub(r"\d+", lambda match: match[0].zfill(40), path)
    )


def read_export(
    spark: SparkSession, folder: str, encoding: str = EXPORT_ENCODING
) -> DataFrame:
    """Read all files under ``folder`` as raw invoice lines with their ``source_file``."""
    codec = _resolve_codec(spark, folder, encoding)
    return _parse_records(_read_raw_lines(spark.read, folder, codec), codec).select(
        "source_file", *LINE_COLUMNS
    )


def stream_export(
    spark: SparkSession, folder: str, encoding: str = EXPORT_ENCODING
) -> DataFrame:
    """Stream raw invoice lines from the files that land under ``folder``."""
    codec = _resolve_codec(spark, folder, encoding)
    return _parse_records(
        _read_raw_lines(
            create_file_stream_reader(spark, "value string"), folder, codec
        ),
        codec,
    ).select(*LINE_COLUMNS)


def preview_export(
    spark: SparkSession, folder: str, num_rows: int = 5, encoding: str = "UTF-8"
) -> DataFrame:
    """Return the first ``num_rows`` raw records, numbered by ``row_no`` in file name and line order.

    Starts with the first file and doubles the number of files scanned until they contain enough records.
    """
    codec = _resolve_codec(spark, folder, encoding)
    lines_df = _read_raw_lines(spark.read, folder, codec)
    # Normalize URIs without a host: file metadata uses file:/... while inputFiles() uses file:///...
    paths = _sort_naturally(
        [path.replace(":///", ":/", 1) for path in lines_df.inputFiles()]
    )
    num_files = 1
    while True:
        selected_paths = lit(paths[:num_files]).cast("array<string>")
        sort_cols = [
            array_position(selected_paths, col("source_file")),
            "split_start",
            "position",
        ]
        records_df = _parse_records(
            _with_position(lines_df.filter(col("source_file").isin(paths[:num_files]))),
            codec,
        )
        preview_df = records_df.orderBy(*sort_cols).limit(num_rows)
        if num_files >= len(paths) or len(records_df.take(num_rows)) == num_rows:
            return preview_df.select(
                row_number().over(Window.orderBy(*sort_cols)).alias("row_no"),
                *LINE_COLUMNS,
            )
        num_files *= 2


def read_physical_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line under ``folder`` unparsed, as ``file_id`` (the path), ``line_no`` and ``raw_bytes``.

    Large files are read in multiple splits. Cumulative line counts give each split its line number offset,
    so no task has to process a whole file.
    """
    lines_df = _with_position(_read_raw_lines(spark.read, folder))
    split_key = ["source_file", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_key)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(*split_key, (cumulative_lines - col("last_position")).alias("shift"))
    )
    content_length = length("raw_bytes") - endswith("raw_bytes", lit(b"\r")).cast("int")
    return lines_df.join(offsets_df, split_key).select(
        col("source_file").alias("file_id"),
        (col("position") + col("shift")).alias("line_no"),
        substring("raw_bytes", 1, content_length).alias("raw_bytes"),
    )
