"""Distributed ranks and running sums that never sort a whole table or group in a single task.

``sort_order`` must break all ties within a group for the results to be deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from tillroll.functions.money import percent
from tillroll.operators.skew import salt, get_shuffle_partitions
from tillroll.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, sort_order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with ``rank_no`` as the first column. The limit is applied before the window."""
    rank_no = row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(n).select(rank_no.alias("rank_no"), "*")


def top_n_per_group(
    df: DataFrame, group_col: str, sort_order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank_no``.

    For small ``n``, Spark's window group limit optimization prunes rows in each task before the shuffle.
    It does not apply to larger ``n``, so the top rows are first selected within salted subgroups.
    """

    def filter_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank_no = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_order)
        )
        return candidates.withColumn("rank_no", rank_no).filter(col("rank_no") <= n)

    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(df, group_col, salt(df.columns, get_shuffle_partitions(df)))
    return filter_top_n(df, group_col)


def with_range_slices(df: DataFrame, sort_order: SortOrder) -> DataFrame:
    """Range-partition the rows evenly by ``sort_order`` and add the partition ID as ``slice``.

    Range bounds are sampled and can differ between evaluations, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*sort_order).withColumn("slice", spark_partition_id()),
        "slices",
    )


def with_running_sums(
    df: DataFrame,
    sort_order: SortOrder,
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """For each measure, add its inclusive running sum as ``<name>`` and its group total as ``<name>_total``.

    Each slice is summed independently, then offset by the total of the preceding slices. The window
    that spans a whole group processes only one row per slice. ``group_cols`` must not contain nulls.
    """
    sliced = with_range_slices(df, [*group_cols, *sort_order])
    slice_keys = [*group_cols, "slice"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *slice_keys,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_sums = {
        name: col(name) + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        sliced.join(slice_offsets, slice_keys).withColumns(running_sums).drop("slice")
    )


def with_rank(df: DataFrame, sort_order: SortOrder, **measures: Column) -> DataFrame:
    """Add a global 1-based ``rank_no`` and the running sums of any ``measures``."""
    return with_running_sums(df, sort_order, {"rank_no": lit(1), **measures})


def with_rank_and_shares(
    df: DataFrame, sort_order: SortOrder, amount: Column
) -> DataFrame:
    """Apply ``with_rank``, then add each row's ``pct`` and ``cumulative_pct`` of the total ``amount``."""
    ranked = with_rank(df, sort_order, whole=amount["whole"], rest=amount["rest"])
    grand_total = col("whole_total") + col("rest_total")
    row_amount = amount["whole"] + amount["rest"]
    running_total = col("whole") + col("rest")
    return ranked.withColumns(
        {
            "pct": percent(row_amount, grand_total),
            "cumulative_pct": percent(running_total, grand_total),
        }
    )
