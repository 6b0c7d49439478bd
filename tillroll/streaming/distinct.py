"""Exact deduplication and exact distinct counts on a stream.

A line can be redelivered months later and must still be counted once, so there is no watermark: the
state store retains every distinct line. State entries are small and evenly distributed, with one per
line rather than one growing set per month, country or customer.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, when

from tillroll.sources.schemas import LINE_COLUMNS

WHOLE_LINE = "line"


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit only the first occurrence of each distinct row.

    Unlike in batch queries, streaming ``dropDuplicates`` shuffles every row, so all copies of a frequent
    row would go to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            table = pa.Table.from_batches([record_batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()


def get_first_occurrences(
    valid_df: DataFrame, group_keys: Mapping[str, Column], distinct_cols: Sequence[str]
) -> DataFrame:
    """Return one row per distinct line, plus one per distinct value of each of ``distinct_cols`` per group.

    Streaming queries do not support distinct aggregations, so these rows are counted instead. ``sighted``
    identifies the row type. Single-value rows have nulls in the other line columns, so sums include each
    line only once.
    """
    row_type = col("sighted")
    exploded = valid_df.withColumns(dict(group_keys)).withColumn(
        "sighted", explode(lit([WHOLE_LINE, *distinct_cols]))
    )
    masked_cols = [
        when(row_type.isin(WHOLE_LINE, name), col(name)).alias(name)
        for name in LINE_COLUMNS
        if name not in group_keys
    ]
    return deduplicate_stream(exploded.select(*group_keys, "sighted", *masked_cols))


def count_first_occurrences(row_type: str) -> Column:
    """Count distinct lines, or distinct values of one column, in the output of ``get_first_occurrences``."""
    return count_if(col("sighted") == row_type)
