"""Tests that incremental tables ingest each line exactly once across failures and reruns."""

from datetime import datetime

import pytest

from tests.support import (
    assert_rows,
    configured,
    create_df,
    make_line,
    make_message,
    create_messages_df,
    raw,
    stopping_before,
)
from tillroll.errors import NoDataError
from tillroll.incremental.customers import CustomerLabelStore
from tillroll.incremental.ledger import Ledger
from tillroll.incremental.months import MonthlyMartStore
from tillroll.sources import state
from tillroll.sources.state import SnapshotTable, AppendOnlyTable

HISTORY = [
    make_line("champion", "1", "2024-05-01", price="600"),
    make_line("steady", "2", "2024-04-01", code=None),
    make_line("undated", "3", None),
]
FEED = [
    make_message(
        1,
        "2024-05-30",
        customer="steady",
        invoice="2",
        at="4/1/2024 0:00",
        code=None,
        quantity="1.0",
    ),
    make_message(
        2, "2024-05-31", customer="steady", invoice="2", at="2024-04-01", price="0.5"
    ),
    make_message(
        3, "2024-06-10", customer="steady", invoice="2", at="2024-04-01", price="0.50"
    ),
    make_message(4, "2024-06-10", customer="undated", invoice="4", at="2024-06-10"),
    make_message(5, "2024-07-01", customer=None),
]
LABELS_BEFORE = [
    ("champion", "Champion", 1.0, 1, 600.0),
    ("steady", "New / One-Time", 31.0, 1, 10.0),
]
LABELS_AFTER = [
    ("champion", "New / One-Time", 41.0, 1, 600.0, "Champion", "relabelled"),
    ("steady", "New / One-Time", 71.0, 1, 10.5, "New / One-Time", "same"),
    ("undated", "New / One-Time", 1.0, 2, 20.0, None, "new"),
]
MONTHS_AFTER = [
    (None, 10.0, 1, 1, 0),
    ("2024-04", 11.0, 1, 1, 1),
    ("2024-05", 600.0, 1, 1, 0),
    ("2024-06", 10.0, 1, 1, 1),
]


def create_numbers_df(spark, *values):
    return create_df(spark, [(value,) for value in values], "n int")


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_append_unseen_handles_hash_collisions_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("tillroll.sources.state.MAX_BROADCAST_HASHES", broadcast_limit)
    schema = "a int, b int"
    colliding_rows = [(1, None), (None, 1)]
    table = AppendOnlyTable(spark, str(tmp_path), schema)
    table.append(create_df(spark, colliding_rows[:1], schema), 0)
    assert_rows(
        table.append_unseen(create_df(spark, colliding_rows, schema), ["a", "b"], 1),
        colliding_rows[1:],
    )


def test_large_batch_shuffles_only_partitions_with_most_batch_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillroll.sources.state.MAX_BROADCAST_HASHES", 3)
    schema = "n int, month string"
    key_cols = ["n", "month"]
    table = AppendOnlyTable(spark, str(tmp_path), schema, partition="month")
    table.append(
        create_df(
            spark,
            [(n, month) for month in ("jan", "feb", "now", None) for n in range(9)],
            schema,
        ),
        0,
    )
    batch_df = create_df(
        spark,
        [(1, "jan"), (9, "jan"), (2, None), *((n, "now") for n in (8, 9, 10))],
        schema,
    )
    assert_rows(
        table.possible_matches(batch_df, key_cols),
        [(1, "jan"), (2, None), *((n, "now") for n in range(9))],
    )
    assert_rows(
        table.append_unseen(batch_df, key_cols, 1),
        [(9, "jan"), (9, "now"), (10, "now")],
    )


def test_append_only_table_hides_uncommitted_batch_and_keeps_committed_batch(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), "n int")
    assert table.read().count() == 0
    table.append_unseen(create_numbers_df(spark, 1, None), ["n"], 0)
    with stopping_before("_COMPLETE"):
        table.append_unseen(create_numbers_df(spark, 9), ["n"], 1)
    assert_rows(table.read(), [(1,), (None,)])
    for _ in range(2):
        assert_rows(
            table.append_unseen(create_numbers_df(spark, 1, 2, None), ["n"], 1), [(2,)]
        )
    assert table.read().count() == 3


def test_snapshot_table_publishes_atomically_with_bounded_retention(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(NoDataError):
        table.read()
    table.publish(create_numbers_df(spark, 0), 0)
    for batch_id in range(1, 12):
        table.publish(table.read().selectExpr("n + 1 AS n"), batch_id)
    with stopping_before("_PUBLISHED"):
        table.publish(create_numbers_df(spark, -1), 12)
    assert (table.last_batch(), table.read().collect()) == (11, [(11,)])
    assert len(list(tmp_path.iterdir())) == SnapshotTable.SLOTS


def test_merge_resumes_after_failure_and_ingests_late_arrivals(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    feed_df = create_messages_df(spark, *FEED)
    ledger.start_from(raw(spark, *HISTORY))
    with stopping_before("batch=2/_COMPLETE"):
        ledger.merge(feed_df)
    assert ledger.read().count() == 4
    assert ledger.merge(feed_df) == [2, 3]
    assert ledger.merge(feed_df) == []
    assert ledger.merge(
        create_messages_df(
            spark, *FEED, make_message(6, "2024-06-30", customer="straggler")
        )
    ) == [4]
    assert_rows(
        ledger.read().select("CustomerID", "first_received_at"),
        [
            *((customer, None) for customer in ("champion", "steady", "undated")),
            ("steady", datetime(2024, 5, 31)),
            ("undated", datetime(2024, 6, 10)),
            ("straggler", datetime(2024, 6, 30)),
        ],
    )


def test_labels_are_unchanged_when_update_fails_at_any_step(spark, tmp_path):
    label_store = CustomerLabelStore(spark, str(tmp_path))
    feed_df = create_messages_df(spark, *FEED)
    label_store.start_from(raw(spark, *HISTORY))
    for failure_point in (
        "transactions/batch",
        "counted/batch",
        "totals/slot",
        "labels/slot",
    ):
        with stopping_before(failure_point):
            label_store.apply(feed_df)
        assert_rows(
            label_store.read().drop("previous_segment", "change_kind"), LABELS_BEFORE
        )
    assert_rows(label_store.apply(feed_df), LABELS_AFTER)
    label_store.start_from(raw(spark))
    assert_rows(
        label_store.apply(feed_df), [(*row[:5], row[1], "same") for row in LABELS_AFTER]
    )


def test_only_affected_month_partitions_are_rewritten(spark, tmp_path):
    mart_store = MonthlyMartStore(spark, str(tmp_path))
    feed_df = create_messages_df(spark, *FEED)
    mart_store.start_from(raw(spark, *HISTORY))
    initial_files = set(tmp_path.glob("months/*/*.parquet"))
    with stopping_before("batches_in_months"):
        mart_store.apply(feed_df)
    assert sorted(mart_store.apply(feed_df)) == ["2024-04", "2024-06"]
    new_files = set(tmp_path.glob("months/*/*.parquet")) - initial_files
    assert {path.parent.name for path in new_files} == {
        "month=2024-04",
        "month=2024-06",
    }
    assert mart_store.apply(feed_df) == []
    assert_rows(mart_store.read(), MONTHS_AFTER)
    assert mart_store.apply(
        create_messages_df(spark, make_message(7, "2024-08-01", at="unknown"))
    ) == [None]
    assert_rows(mart_store.read(), [(None, 20.0, 2, 2, 1), *MONTHS_AFTER[1:]])


def test_single_month_feed_is_merged_in_two_batches(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    feed_df = create_messages_df(spark, *FEED[:2])
    assert ledger.merge(feed_df) == [1, 2]
    assert ledger.merge(feed_df) == []


def test_small_month_is_written_as_one_file_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    history_df = raw(
        spark, *(make_line(str(i), at=f"2024-0{1 + i % 3}-01") for i in range(600))
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, many_partitions_conf):
        Ledger(spark, str(tmp_path)).start_from(history_df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


@pytest.mark.parametrize("partition", [None, "month"])
def test_batch_compaction_recovers_from_failure_without_data_loss(
    spark, tmp_path, partition
):
    schema = "n int, month string"
    rows = [(n, "may" if n % 2 else None) for n in range(6)]
    table = AppendOnlyTable(spark, str(tmp_path), schema, partition)
    table.MERGED_AT_ONCE = 2
    for batch_id, row in enumerate(rows):
        if batch_id in (2, 4):
            with stopping_before("merged=1_"):
                table.append(create_df(spark, [row], schema), batch_id)
            assert_rows(table.read(), rows[: batch_id + 1])
        assert_rows(
            table.append_unseen(
                create_df(spark, rows[: batch_id + 1], schema), ["n", "month"], batch_id
            ),
            [row],
        )
    input_dirs = {
        path.split(f"{tmp_path}/")[1].split("/")[0]
        for path in table.read().inputFiles()
    }
    assert input_dirs == {"batch=0", "merged=1_4_2", "batch=5"}
    assert (table.batches(), len(table.superseded())) == (list(range(6)), 6)
    assert_rows(table.read(), rows)


def collect_row_metrics(df) -> dict[str, int]:
    """Execute a DataFrame and return the scanned and shuffled row counts from its physical plan."""
    df.collect()
    counts = {"scanned": 0, "shuffled": 0}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            counts["shuffled"] += node.metrics().apply("shuffleRecordsWritten").value()
        elif name.startswith("Scan parquet"):
            counts["scanned"] += node.metrics().apply("numOutputRows").value()
    return counts


def test_scanned_and_shuffled_rows_scale_with_batch_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillroll.incremental.customers.LINES_PER_BUCKET", 100)
    label_store = CustomerLabelStore(spark, str(tmp_path))
    mart_store = MonthlyMartStore(spark, str(tmp_path))
    for store in (label_store, mart_store):
        store.start_from(raw(spark, *(make_line(str(i), str(i)) for i in range(2000))))
    metrics_by_path = {}
    original_write_table = state.write_table

    def measure_and_write(df, path, partition=None):
        metrics_by_path[path.removeprefix(f"{tmp_path}/")] = collect_row_metrics(df)
        return original_write_table(df, path, partition)

    monkeypatch.setattr(state, "write_table", measure_and_write)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            label_store.apply(
                create_messages_df(
                    spark, make_message(1, "2024-09-01", customer="7", invoice="late")
                )
            ).count()
            == 2000
        )
        mart_store.catch_up()
    assert max(metrics["shuffled"] for metrics in metrics_by_path.values()) < 10
    assert 0 < metrics_by_path["counted/batch=1"]["scanned"] < 200
    assert metrics_by_path["month_gains/batch=1"]["scanned"] == 2
    assert_rows(mart_store.read(), [("2024-05", 20_010.0, 2001, 2000, 1)])
