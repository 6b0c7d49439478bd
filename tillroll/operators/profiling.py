"""Data profiling and quality checks on the raw input, before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    decode,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from tillroll.functions.parsing import is_blank
from tillroll.operators.cleaning import PARSERS
from tillroll.sources.export import EXPORT_ENCODING
from tillroll.sources.schemas import EXPORT_HEADER, LINE_COLUMNS

# Matches double-quoted text, up to the end of the line if unterminated. Commas inside it are not delimiters.
QUOTED_FIELD_PATTERN = r'"[^"]*+"?'


def schema_report(df: DataFrame) -> DataFrame:
    """Return one row per column with its lowercase ``column_name``, 1-based ``ordinal`` and ``data_type``."""
    columns = [
        struct(
            lit(name.lower()).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.sparkSession.tvf.inline(array(*columns))


def column_profile(raw_lines: DataFrame) -> DataFrame:
    """Profile each raw column: null, blank, distinct and unparseable value counts, and maximum length.

    Values are grouped and counted first, so each distinct string is measured and parsed only once.
    """
    raw_lines = raw_lines.select(*LINE_COLUMNS)
    value = col("value")
    is_unparseable = coalesce(
        *(
            when(col("position") == LINE_COLUMNS.index(name), parse("value").isNull())
            for name, parse in PARSERS.items()
        )
    )
    conditions = {
        "total_rows": lit(True),
        "null_rows": value.isNull(),
        "blank_rows": is_blank("value"),
    }
    column_stats = (
        raw_lines.select(posexplode(array(*LINE_COLUMNS)).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .groupBy((col("position") + 1).alias("ordinal"))
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.sum(when(~is_blank("value") & is_unparseable, col("count"))).alias(
                "unreadable_rows"
            ),
        )
    )
    count_cols = [*conditions, "distinct_values", "unreadable_rows"]
    return (
        schema_report(raw_lines)
        .join(column_stats, "ordinal", "left")
        .fillna(0, count_cols)
        .select("column_name", "ordinal", "data_type", *column_stats.columns[1:])
    )


def _with_field_counts(physical_lines: DataFrame) -> DataFrame:
    """Add each line's decoded ``text`` and its field count, ``fields`` (null for the first line and blank lines)."""
    delimiter_count = regexp_count(
        regexp_replace("text", QUOTED_FIELD_PATTERN, ""), lit(",")
    )
    return physical_lines.withColumn(
        "text", decode("raw_bytes", EXPORT_ENCODING)
    ).withColumn(
        "fields", when((col("line_no") > 1) & ~is_blank("text"), delimiter_count + 1)
    )


def file_audit(physical_lines: DataFrame) -> DataFrame:
    """Validate the header and count anomalous records, returning one row per export file."""
    text, field_count = col("text"), col("fields")
    is_record = field_count.isNotNull()
    is_header = text == EXPORT_HEADER
    return (
        _with_field_counts(physical_lines)
        .groupBy("file_id")
        .agg(
            bool_or((col("line_no") == 1) & is_header).alias("header_ok"),
            count(field_count).alias("records"),
            count_if((col("line_no") > 1) & ~is_record).alias("blank_lines"),
            count_if(field_count < len(LINE_COLUMNS)).alias("short_records"),
            count_if(field_count > len(LINE_COLUMNS)).alias("long_records"),
            count_if(is_record & is_header).alias("repeated_headers"),
            count_if(is_record & (octet_length(text) > length("raw_bytes"))).alias(
                "non_ascii_records"
            ),
        )
    )


def malformed_records(physical_lines: DataFrame) -> DataFrame:
    """Return records with too few or too many fields, along with their file ID and line number."""
    malformed = _with_field_counts(physical_lines).filter(
        col("fields") != len(LINE_COLUMNS)
    )
    return malformed.select("file_id", "line_no", "fields", "text")
