"""Helpers for intermediate tables and size-bounded samples and broadcasts."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from tillroll.sources.files import TempFolder
from tillroll.sources.scratch import get_shared_folder
from tillroll.sources.tables import write_table

# Maximum row count for broadcasting a table with a few numeric columns. Larger tables are shuffled.
BROADCAST_ROWS = 1_000_000

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame in the cluster's shared directory and reads it back.

    The tables survive executor loss and are all deleted when the context exits.
    """
    temp_dir = TempFolder(spark, get_shared_folder(spark))
    try:
        yield lambda rows: write_table(rows, f"{temp_dir.path}/{uuid.uuid4().hex}")
    finally:
        temp_dir.remove()


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a materialized table with a few numeric columns and add a broadcast hint if it is small enough."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic hash-based sample of at most ``limit`` rows, deduplicated by ``key``.

    Rows are prefiltered to roughly twice the limit, so the data sent to one task does not grow with the table.
    """
    key_hash = xxhash64(key)
    candidates = rows.filter(pmod(key_hash, lit(max(rows.count(), 1))) < 2 * limit)
    return candidates.dropDuplicates([key]).orderBy(key_hash).limit(limit)
