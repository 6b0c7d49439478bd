"""Tests for skew handling and cluster safety: query plans, range partitioning, salting and shared storage."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import (
    assert_matches_sql,
    assert_rows,
    configured,
    create_df,
    make_line,
    raw,
)
from tillroll.operators import customers, ranking
from tillroll.operators.cleaning import clean_history, clean_lines, tally_history
from tillroll.operators.losses import cleaning_report
from tillroll.operators.orders import order_totals
from tillroll.operators.skew import invoices_fit_in_tasks, join_customers
from tillroll.queries import customers as customer_queries
from tillroll.queries import customers_sql, sales, sales_sql, segments, segments_sql
from tillroll.queries.shop import Shop
from tillroll.sources.scratch import materialize, release_scratch, get_shared_folder

# Simulate a large input: no automatic broadcast joins, no single-task tables and no shuffle partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.shuffle.partitions": 13,
}


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df, partition_key) -> float:
    row_counts = [row["count"] for row in df.groupBy(partition_key).count().collect()]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (customer_queries.invoice_baskets, customers_sql.INVOICE_BASKETS),
        (customer_queries.revenue_concentration, customers_sql.REVENUE_CONCENTRATION),
        (customer_queries.rfm_quintile_scores, customers_sql.RFM_QUINTILE_SCORES),
        (sales.product_revenue_ranking, sales_sql.PRODUCT_REVENUE_RANKING),
        (segments.segment_box_stats, segments_sql.SEGMENT_BOX_STATS),
        (segments.segment_monthly_revenue, segments_sql.SEGMENT_MONTHLY_REVENUE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_when_groups_span_partitions(
    spark, as_if_large, awkward_shop, query, definition
):
    assert_matches_sql(query(spark, awkward_shop), awkward_shop, definition)


def test_running_sums_accumulate_across_range_slices(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        name: [rng.randrange(-5, 50) for _ in range(size)]
        for name, size in (("a", 1), ("b", 700), ("c", 40))
    }
    expected = [
        (name, position, amounts[position], running_sum, sum(amounts))
        for name, amounts in groups.items()
        for position, running_sum in enumerate(accumulate(amounts))
    ]
    df = create_df(
        spark,
        [row[:3] for row in rng.sample(expected, len(expected))],
        "g string, place int, x int",
    )
    assert_rows(
        ranking.with_running_sums(df, ["place"], {"sum": col("x")}, ["g"]), expected
    )
    assert (
        max_partition_fraction(ranking.with_range_slices(df, ["g", "place"]), "slice")
        < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_customers_spreads_hot_key_across_partitions(spark, as_if_large, how):
    customer_id = when(col("id") % 3 == 0, "7").otherwise(
        (col("id") % 1000).cast("string")
    )
    skewed_df = spark.range(30_000).withColumn("CustomerID", customer_id)
    customers_df = spark.range(900).select(
        col("id").cast("string").alias("CustomerID"), col("id").alias("label")
    )
    joined_df = join_customers(skewed_df, customers_df, how)
    assert_rows(joined_df, skewed_df.join(customers_df, "CustomerID", how).collect())
    assert max_partition_fraction(joined_df, spark_partition_id()) < 0.2


def test_deduplication_and_order_aggregation_share_one_shuffle(spark, sample_shop):
    assert get_final_plan(Shop(spark, sample_shop).orders()).count("Exchange") == 1


@pytest.mark.parametrize(
    ("heavy", "by_invoice"),
    [
        (lambda i: make_line("7", invoice=str(i // 5), code=str(i)), True),
        (lambda i: make_line("7", code=str(i)), False),
        (lambda i: make_line("7"), False),
    ],
    ids=["customer", "invoice", "copies"],
)
def test_cleaning_keeps_partitions_balanced_on_skewed_input(
    spark, as_if_large, heavy, by_invoice
):
    uniform_lines = [
        make_line(str(i // 20), invoice=str(i // 5), code=str(i % 4))
        for i in range(12_000)
    ]
    history_df = materialize(
        raw(spark, *uniform_lines, *map(heavy, range(6000))), "history"
    )
    assert invoices_fit_in_tasks(history_df) == by_invoice
    assert (
        max_partition_fraction(clean_history(history_df), spark_partition_id()) < 0.15
    )
    assert_rows(
        order_totals(clean_history(history_df)),
        order_totals(clean_lines(history_df)).collect(),
    )
    assert (
        max_partition_fraction(tally_history(history_df), spark_partition_id()) < 0.15
    )
    assert (
        cleaning_report(tally_history(history_df)).first().rows_after
        == clean_lines(history_df).count()
    )


def test_features_scan_and_parse_history_once(spark, sample_shop):
    lines_df = Shop(spark, sample_shop).lines()
    plan = get_final_plan(customers.features(lines_df, customers.as_of_day(lines_df)))
    assert plan.count("FileScan") == 1
    assert plan.count("concat(substring(") == 1
    assert plan.count("Exchange") == 3
    assert "IsNotNull(customerid)" in plan
    assert (
        "Expand" not in plan and "SinglePartition" not in plan and "Python" not in plan
    )


def test_customer_profiles_do_not_shuffle_by_stock_code(spark, sample_shop):
    orders_df = Shop(spark, sample_shop).orders()
    plan = get_final_plan(
        customers.build_customer_profiles(orders_df, customers.as_of_day(orders_df))
    )
    assert not [
        node
        for node in plan.lower().splitlines()
        if "exchange" in node and "stockcode" in node
    ]


def test_null_customer_lines_do_not_trigger_skew_fallback(spark, as_if_large):
    customer_lines = [make_line(str(i // 20), invoice=str(i // 5)) for i in range(6000)]
    history_df = materialize(
        raw(spark, *customer_lines, *[make_line(None, None)] * 6000), "history"
    )
    assert (
        get_final_plan(order_totals(clean_history(history_df))).count("Exchange") == 1
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("g", col("id") % 2)
    plan = get_final_plan(ranking.top_n_per_group(df, "g", ["id"], 10))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_scratch_tables_use_shared_folder_and_cleanup_preserves_other_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (shared_dir / "kept.txt").write_text("someone else's")
    (file_uri,) = materialize(spark.range(1, numPartitions=1), "example").inputFiles()
    scratch_path = Path(file_uri.removeprefix("file://"))
    assert scratch_path.is_relative_to(shared_dir)
    release_scratch(spark)
    assert not scratch_path.exists() and (shared_dir / "kept.txt").exists()
    assert materialize(spark.range(3), "example").count() == 3


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))
