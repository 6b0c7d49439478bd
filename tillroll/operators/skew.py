"""Skew handling for shuffles in which one customer or invoice accounts for a large share of the rows."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_divide,
    try_element_at,
    xxhash64,
)

INVOICE_KEY = ("CustomerID", "InvoiceNo")
# Fraction of lines sampled to estimate invoice sizes. Sample counts below MIN_SAMPLE_COUNT are treated as noise.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 20
# Split a skewed customer into salt buckets smaller than an average partition, since several may hash to one task.
PARTS_PER_SHARE = 4
ROWS_PER_TASK = 500_000
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Return a deterministic salt in ``[0, num_buckets)``, so a retried task assigns rows to the same buckets."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``64m``, in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key, "64m")
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, which is based on its file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _fits_one_task(df: DataFrame) -> bool:
    """Check whether the table's estimated size is within the session's advisory shuffle partition size."""
    return estimate_size_bytes(df) <= get_conf_bytes(
        df.sparkSession, ADVISORY_PARTITION_SIZE_KEY
    )


def _groups_fit_in_tasks(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Check by sampling that no key has more rows than an average shuffle partition or ROWS_PER_TASK."""
    key_counts = df.sample(SAMPLE_FRACTION, seed=0).groupBy(*key_cols).count()
    max_count, total = key_counts.agg(F.max("count"), F.sum("count")).first()
    if not total:
        return True
    return max_count <= max(
        MIN_SAMPLE_COUNT,
        min(total / get_shuffle_partitions(df), ROWS_PER_TASK * SAMPLE_FRACTION),
    )


def invoices_fit_in_tasks(raw: DataFrame) -> bool:
    """Check whether lines can be partitioned by invoice without overloading a task, regardless of input size.

    The sample only selects between two equivalent plans. Sampling scans two columns, which is
    worthwhile for Parquet but not for CSV, and is skipped for small tables.
    """
    return _fits_one_task(raw) or _groups_fit_in_tasks(raw, INVOICE_KEY)


def should_repartition_by_key(df: DataFrame, key_cols: Sequence[str]) -> bool:
    """Check whether the data needs multiple tasks and each key fits in one task, even before deduplication."""
    return not _fits_one_task(df) and _groups_fit_in_tasks(df, key_cols)


def repartition_balanced(
    df: DataFrame, sample_df: DataFrame, partition_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition into evenly sized tasks with few ``partition_col`` values each, and add a ``task`` column.

    Partition values are calendar periods or a fixed number of buckets. Each gets a contiguous range sized by its
    count in ``sample_df`` (a SAMPLE_FRACTION sample), and the combined range is split evenly across tasks. A rare
    value goes to a single task. Rows with the same partition value and ``key_cols`` are co-located.
    """
    partition_hash = xxhash64(partition_col)
    sizes = dict(
        sorted(
            sample_df.groupBy(partition_hash)
            .count()
            .filter(col("count") >= MIN_SAMPLE_COUNT)
            .collect()
        )
    )
    *offsets, total = accumulate(sizes.values(), initial=0)
    num_tasks = math.ceil(
        total / SAMPLE_FRACTION / ROWS_PER_TASK
    ) or get_shuffle_partitions(df)
    hashes, *range_arrays = (
        lit(list(values)).cast("array<bigint>")
        for values in (sizes, offsets, sizes.values())
    )
    offset, size = (
        try_element_at(map_from_arrays(hashes, values), partition_hash)
        for values in range_arrays
    )
    range_task_id = floor(
        try_divide((offset + salt(key_cols, size)) * num_tasks, lit(total))
    )
    task_id = coalesce(range_task_id, salt([partition_col], num_tasks)).cast("int")
    return df.withColumn("task", task_id).repartitionById(num_tasks, "task")


def join_customers(
    df: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the distinct rows of ``df`` many-to-one to ``customers``, using an inner, left, semi or anti join.

    Customers with more rows than an average shuffle partition are salted in proportion to their row count, and
    only their ``customers`` rows are replicated. There are always fewer skewed keys than partitions, which bounds
    both the collected list and the replication. ``df`` is read more than once, so it should be materialized.
    """
    num_partitions = get_shuffle_partitions(df)
    skew_ratio = col("count") * num_partitions / df.agg(count("*")).scalar()
    skew_ratios = (
        df.groupBy("CustomerID")
        .count()
        .select("CustomerID", skew_ratio.alias("shares"))
    )
    skewed_keys = dict(skew_ratios.filter(col("shares") > 1).dropna().collect())
    if not skewed_keys:
        return df.join(customers, "CustomerID", how)
    buckets_by_key = map_from_arrays(
        lit(list(skewed_keys)),
        lit([math.ceil(PARTS_PER_SHARE * ratio) for ratio in skewed_keys.values()]),
    )
    num_buckets = coalesce(buckets_by_key[col("CustomerID")], lit(1))
    salted = df.withColumn("salt", salt(df.columns, num_buckets))
    replicated = customers.withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, ["CustomerID", "salt"], how).drop("salt")
