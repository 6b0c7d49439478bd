"""Tests that jobs bootstrapped from the history partition it by month in a single balanced shuffle."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_rows,
    configured,
    make_line,
    get_executed_plan,
    raw,
    stopping_before,
    watching_writes,
)
from tillroll.functions.periods import month_of
from tillroll.operators import cleaning
from tillroll.queries import streams
from tillroll.sources.scratch import materialize

QUERIES = [
    streams.stream_online_clusters,
    streams.stream_centre_scoring,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_deduplication_and_month_partitioning_share_one_shuffle(
    spark, awkward_shop, query
):
    plans = []
    with watching_writes(
        lambda df: plans.append(get_executed_plan(df))
    ), stopping_before("transactions/batch=0"):
        query(spark, awkward_shop)
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_skewed_month_is_split_evenly_with_few_months_per_partition(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.skew.ROWS_PER_TASK", 3000)
    dates = ["2024-11-05"] * 4 + ["2024-02-01", None]
    lines = [
        make_line("7", str(i // 4), dates[i % 6], code=str(i % 4))
        for i in range(24_000)
    ]
    history_df = materialize(
        raw(
            spark,
            *lines,
            *lines[::7],
            make_line(at="1999-01-01"),
            make_line(at="1/1/1999 0:00"),
        ),
        "history",
    )
    cleaned_df = cleaning.clean_history_by_month(history_df)
    assert_rows(
        cleaned_df,
        cleaning.clean_lines(history_df).withColumn("month", month_of()).collect(),
    )
    partition_sizes = cleaned_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 4500
    assert (
        cleaned_df.select(spark_partition_id(), "month").distinct().count()
        < len(partition_sizes) + 4
    )


def test_deduplicates_invoice_exceeding_target_partition_size(spark):
    history_df = materialize(
        raw(spark, *(make_line(code=str(i // 2)) for i in range(6000))), "history"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        cleaned_df = cleaning.clean_history_by_month(history_df).select(
            "StockCode", "month"
        )
    assert_rows(cleaned_df, [(str(i), "2024-05") for i in range(3000)])
