"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tillroll.functions.periods import month_of
from tillroll.operators.distributions import unpivot_metrics

QUANTILE_PERCENTS = (25, 50, 75, 95)
# Rank error of 1 in 10,000.
QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers: a standard error of 0.8% in 8 KB.
REACH_SKETCH_PRECISION = 14
# Counters per frequent-items sketch: the count error is at most about 0.02% of all lines.
MAX_TRACKED_CODES = 10_000
# Per-task sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 256


def approximate_quantiles(labelled: DataFrame) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each metric per segment, without interpolation."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    estimates = percentile_approx("value", probabilities, QUANTILE_ACCURACY)
    estimates_by_percentile = map_from_arrays(lit(list(QUANTILE_PERCENTS)), "estimates")
    return (
        unpivot_metrics(labelled, "segment")
        .groupBy("segment", "metric")
        .agg(count("*").alias("customers"), estimates.alias("estimates"))
        .select("*", explode(estimates_by_percentile).alias("quantile_pct", "estimate"))
        .select("segment", "metric", "quantile_pct", "customers", "estimate")
    )


def build_reach_sketches(lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of customers and invoices per month and country.

    Duplicates do not affect a sketch, so the output of ``valid_lines`` is sufficient and no lines are shuffled.
    Values are hashed first because sketches ignore empty strings, and an invoice number can be empty.
    """
    return lines.groupBy(month_of().alias("month"), "Country").agg(
        hll_sketch_agg(xxhash64("CustomerID"), REACH_SKETCH_PRECISION).alias(
            "customers"
        ),
        hll_sketch_agg(xxhash64("InvoiceNo"), REACH_SKETCH_PRECISION).alias("invoices"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices from the sketches by month, by country, by both and overall."""
    grain = get(
        lit(["month_country", "month", "country", "all"]), grouping_id().cast("int")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("customers", "invoices")
    ]
    cube = sketches.cube("month", "Country").agg(grain.alias("grain"), *estimates)
    return cube.select("grain", "month", "Country", "customers", "invoices")


def frequent_products(lines: DataFrame, min_support: float = 0.0015) -> DataFrame:
    """Use a top-k sketch to find stock codes estimated to appear in at least a ``min_support`` fraction of lines."""
    sketch = call_function(
        "approx_top_k_accumulate", col("StockCode"), lit(MAX_TRACKED_CODES)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), lit(MAX_TRACKED_CODES)
    )
    estimates = call_function(
        "approx_top_k_estimate", col("summary"), lit(MAX_TRACKED_CODES)
    )
    return (
        lines.filter(col("StockCode").isNotNull())
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("summary"), count("*").alias("lines"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("summary"), F.sum("lines").alias("total_lines"))
        .select(inline(estimates).alias("StockCode", "line_estimate"), "total_lines")
        .filter(col("line_estimate") >= col("total_lines") * min_support)
    )
