"""Exact distributions of customer recency, frequency and spend.

Spark's exact percentile processes a whole group in one task. This module instead counts each value
and ranks it with a distributed running sum, so it scales to segments of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    call_function,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    rint,
    stddev_samp,
    struct,
    when,
)

from tillroll.functions.money import to_amount, rounded_sum
from tillroll.operators.customers import RFM, spend_sort_order
from tillroll.operators.ranking import with_rank_and_shares, with_running_sums
from tillroll.operators.sizing import small_tasks

SCORE_COLUMNS = {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"}
NUM_SCORES = 5
NUM_BANDS = 100


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Apply integer division, which stays exact for counts beyond double precision."""
    return call_function("div", dividend, lit(divisor))


def unpivot_metrics(customers: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the RFM columns to one row per customer and ``metric``, with its ``value`` and ``id_cols``."""
    return customers.unpivot(list(id_cols), list(RFM), "metric", "value")


def rfm_statistics(customers: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each metric, ignoring nulls."""
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            avg(metric).alias("mean_value"),
            stddev_samp(metric).alias("stddev_value"),
            F.min(metric).cast("double").alias("min_value"),
            F.max(metric).cast("double").alias("max_value"),
        )
        for metric in RFM
    ]
    return customers.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def _quartile(quartile_no: int) -> Column:
    """Return an aggregate that computes a quartile from cumulative value counts using linear interpolation."""
    scaled_position = (col("reached_total") - 1) * quartile_no

    def value_at(index: Column) -> Column:
        return F.min(when(col("reached") > index, col("value")))

    lower = value_at(_integer_divide(scaled_position, 4))
    upper = value_at(_integer_divide(scaled_position + 3, 4))
    return lower + (upper - lower) * F.max(scaled_position % 4) / 4


def box_statistics(segmented_customers: DataFrame) -> DataFrame:
    """Compute box plot statistics per segment and metric: quartiles, min, max, whiskers and outlier count.

    Values are scaled to whole hundredths to keep the IQR fences exact, so a value on a fence is not an outlier.
    """
    group_cols = ["segment", "metric"]
    value_counts = (
        unpivot_metrics(segmented_customers, "segment")
        .groupBy(*group_cols, rint(col("value") * 100).alias("value"))
        .count()
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = (
        with_running_sums(
            value_counts, ["value"], {"reached": col("count")}, group_cols
        )
        .groupBy(*group_cols)
        .agg(
            _quartile(1).alias("q1"),
            _quartile(2).alias("median"),
            _quartile(3).alias("q3"),
        )
    )
    fence_offset = (q3 - q1) * 3 / 2
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    stats = {
        "min_value": F.min(value),
        "low_whisker": F.min(when(is_inlier, value)),
        "q1": F.min(q1),
        "median": F.min("median"),
        "q3": F.min(q3),
        "high_whisker": F.max(when(is_inlier, value)),
        "max_value": F.max(value),
    }
    # Safe to broadcast: at most 15 rows (5 segments x 3 metrics).
    return (
        value_counts.join(broadcast(quartiles), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("customers"),
            *((stat / 100).alias(name) for name, stat in stats.items()),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outliers"),
        )
    )


def rank_bands(
    customers: DataFrame, metrics: Sequence[str], num_bands: int
) -> dict[str, Column]:
    """Return a 1-based quantile band expression per metric, based on the share of customers with a lower value.

    Only the lower bound of each band is collected and inlined in the expression. Joining customers to
    bands on the metric value would cause skew, sending all one-time buyers to a single task.
    """
    value_counts = (
        customers.unpivot([], list(metrics), "metric", "value")
        .groupBy("metric", "value")
        .count()
    )
    count_below = col("reached") - col("count")
    with small_tasks(customers):
        lower_bounds = (
            with_running_sums(
                value_counts, ["value"], {"reached": col("count")}, ["metric"]
            )
            .groupBy(
                "metric",
                (
                    _integer_divide(count_below * num_bands, col("reached_total")) + 1
                ).alias("band"),
            )
            .agg(F.min("value").alias("begins"))
            .collect()
        )

    def build_band_expr(metric: str) -> Column:
        threshold_exprs = [
            f"if({metric} >= {bound.begins!r}D, {bound.band}, 1)"
            for bound in lower_bounds
            if bound.metric == metric
        ]
        return array_max(array(lit(1), *map(expr, threshold_exprs)))

    return {metric: build_band_expr(metric) for metric in metrics}


def quintile_scores(segmented_customers: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on each metric, based on the share of customers with a strictly worse value."""
    higher_is_better = segmented_customers.withColumn("recency", -col("recency"))
    scores = rank_bands(higher_is_better, RFM, NUM_SCORES)
    scored = higher_is_better.withColumns(
        {name: scores[metric] for metric, name in SCORE_COLUMNS.items()}
    )
    score_cols = list(SCORE_COLUMNS.values())
    return scored.select(
        "CustomerID",
        *score_cols,
        concat_ws("", *score_cols).alias("rfm_code"),
        "segment",
    )


def revenue_concentration(customers: DataFrame) -> DataFrame:
    """Compute spend and its cumulative share per customer percentile, highest spenders first."""
    customer_count = col("rank_no_total")
    band = _integer_divide(
        col("rank_no") * NUM_BANDS + customer_count - 1, customer_count
    )
    return (
        with_rank_and_shares(
            customers.select("CustomerID", "monetary"),
            spend_sort_order(),
            to_amount("monetary"),
        )
        .groupBy(band.cast("int").alias("band"))
        .agg(
            count("*").alias("customers"),
            F.min("monetary").alias("lowest_spend_GBP"),
            rounded_sum("monetary", 2).alias("total_GBP"),
            F.max("cumulative_pct").alias("cumulative_pct"),
        )
    )
