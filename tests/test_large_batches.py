"""Tests that a large batch is appended with a single shuffle that includes few existing rows."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    configured,
    create_df,
    get_executed_plan,
    stopping_before,
    watching_writes,
)
from tillroll.queries import streams, streams_sql
from tillroll.sources.scratch import materialize
from tillroll.sources.state import AppendOnlyTable

LARGE_DATA_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
SCHEMA = "n int, arrival int, month string"
KEY = ["n", "month"]


def materialize_rows(spark, numbers, *arrivals):
    rows = [
        (n, arrival, month)
        for n in numbers
        for arrival in arrivals
        for month in ("may", None)
    ]
    return materialize(create_df(spark, rows, SCHEMA), "rows")


def test_scoring_shuffles_lines_and_counted_values_once_per_batch(spark, awkward_shop):
    shuffle_counts = []

    def count_shuffles(df):
        if df.columns[-1] in ("month", "bucket"):
            shuffle_counts.append(get_executed_plan(df).count("- Exchange"))

    with configured(spark, LARGE_DATA_CONF), watching_writes(count_shuffles):
        scores_df = streams.stream_centre_scoring(spark, awkward_shop)
    assert set(shuffle_counts) == {1}
    assert_matches_sql(scores_df, awkward_shop, streams_sql.FEED_CUSTOMER_CENTRES)


@pytest.mark.parametrize("broadcast_limit", [1, 10_000])
def test_large_batch_appends_earliest_record_per_new_key(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("tillroll.sources.state.MAX_BROADCAST_HASHES", broadcast_limit)
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, partition="month")
    first_df = materialize_rows(spark, [None, *range(2000)], 9)
    second_df = materialize_rows(spark, [None, *range(1000, 3000)], 2, 1)
    with configured(spark, LARGE_DATA_CONF):
        table.append_once_each(first_df, KEY, 0)
        with stopping_before("batch=1"):
            table.append_once_each(second_df, KEY, 1)
        for _ in range(2):
            table.append_once_each(second_df, KEY, 1)
    assert_rows(
        table.read(),
        first_df.collect() + materialize_rows(spark, range(2000, 3000), 1).collect(),
    )


def test_existing_rows_are_prefiltered_when_batch_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.state.MAX_BROADCAST_HASHES", 250)
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, partition="month")
    table.append(materialize_rows(spark, range(10_000), 0), 0)
    candidates = [
        row.n
        for row in table._sifted(materialize_rows(spark, range(1000), 1), KEY).collect()
    ]
    assert sum(n < 1000 for n in candidates) == 2000 and len(candidates) < 3000


def test_duplicate_messages_are_partially_aggregated_before_shuffle(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, partition="month")
    plans = []
    duplicates_df = materialize_rows(spark, [7], *range(1, 6000))
    with configured(spark, LARGE_DATA_CONF), watching_writes(
        lambda df: plans.append(get_executed_plan(df))
    ):
        assert_rows(
            table.append_once_each(duplicates_df, KEY, 0), [(7, 1, "may"), (7, 1, None)]
        )
    assert "partial_min" in plans[0].rpartition("Exchange")[2]
