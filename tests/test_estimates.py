"""Tests that approximate and sampled results stay within their error bounds."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from tests.support import assert_rows, run_sql
from tillroll.operators import panels, sketches
from tillroll.queries import (
    dashboard,
    dashboard_sql,
    sales,
    sales_sql,
    segments,
    segments_sql,
)


def test_quantile_rank_error_is_within_one_percent(spark, shop):
    values = defaultdict(list)
    for _, segment, *metrics in run_sql(shop, segments_sql.SEGMENT_LABELS)[1]:
        for metric, value in zip(
            ("recency", "frequency", "monetary"), metrics, strict=True
        ):
            values[segment, metric].append(value)
    rows = segments.approx_segment_quartiles(spark, shop).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in values for pct in (25, 50, 75, 95)
    )
    for segment, metric, pct, size, estimate in rows:
        exact = np.array(values[segment, metric])
        assert size == len(exact) and estimate in exact
        assert (exact < estimate).sum() <= (pct + 1) / 100 * size + 1
        assert (exact <= estimate).sum() >= (pct - 1) / 100 * size - 1


def test_reach_is_within_five_percent_at_every_grain(spark, shop):
    exact = {
        row[:3]: row[3:] for row in run_sql(shop, sales_sql.EXACT_CUSTOMER_REACH)[1]
    }
    estimated = {
        row[:3]: row[3:] for row in sales.approx_customer_reach(spark, shop).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        for estimate, count in zip(estimated[group], counts, strict=True):
            assert estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count)


def assert_frequent_items(rows, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    frequent_codes = {row.StockCode for row in rows}
    assert {
        code for code, count in exact_counts.items() if count >= 0.002 * total
    } <= frequent_codes
    assert len(frequent_codes) == len(rows) and {row.total_lines for row in rows} == {
        total
    }
    for code, estimate, _ in rows:
        assert (
            exact_counts[code] >= 0.001 * total
            and abs(estimate - exact_counts[code]) <= 0.001 * total
        )


def test_frequent_products(spark, shop):
    exact_counts = dict(run_sql(shop, sales_sql.LINES_PER_STOCK_CODE)[1])
    assert_frequent_items(
        sales.approx_frequent_products(spark, shop).collect(), exact_counts
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    long_tail = floor(F.pow(lit(2_000_000), pmod(xxhash64("id"), 10**9) / 10**9))
    lines_df = spark.range(400_000, numPartitions=4).select(
        long_tail.cast("string").alias("StockCode")
    )
    exact_counts = dict(lines_df.groupBy("StockCode").count().collect())
    assert len(exact_counts) > 10 * sketches.MAX_TRACKED_CODES
    assert_frequent_items(sketches.frequent_products(lines_df).collect(), exact_counts)
    assert (
        sketches.frequent_products(lines_df.filter("StockCode = 'none'")).count() == 0
    )


def test_scatter_sample_includes_all_customers_of_small_dataset(spark, awkward_shop):
    population = run_sql(awkward_shop, dashboard_sql.SCATTER_POPULATION)[1]
    assert_rows(dashboard.scatter_sample(spark, awkward_shop), population)


def test_scatter_sample_is_uniform_and_deterministic(spark):
    num_customers = 30_000
    labelled_df = spark.range(num_customers).select(
        col("id").cast("string").alias("CustomerID"),
        when(col("id") % 20 == 0, "Champion")
        .otherwise("Regular Customer")
        .alias("segment"),
        *(
            col("id").alias(name)
            for name in (
                "recency",
                "frequency",
                "monetary",
                "avg_basket_value",
                "country",
            )
        ),
    )
    sample_df = panels.scatter_sample(labelled_df)
    assert_rows(
        sample_df.groupBy("choice").count(),
        [("All", 2000), ("Regular Customer", 2000), ("Champion", 1500)],
    )
    sampled_ids = np.sort(
        [row.monetary for row in sample_df.filter("choice = 'All'").collect()]
    )
    assert (
        len(set(sampled_ids)) == 2000
        and np.abs(sampled_ids / num_customers - np.arange(2000) / 2000).max() < 0.04
    )
    assert_rows(panels.scatter_sample(labelled_df.repartition(5)), sample_df.collect())
    assert (
        panels.scatter_sample(labelled_df, seed=7).exceptAll(sample_df).count() > 3000
    )
