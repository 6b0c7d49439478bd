"""Tests that every mart build step over a large history uses multiple tasks, even with one shuffle partition set."""

import random

import pytest

from tests.support import configured, make_line, watching_writes, write_retail_dataset
from tillroll.operators.skew import get_shuffle_partitions
from tillroll.queries import marts

SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def bulky_shop(tmp_path_factory) -> str:
    # Use long, random synthetic stock codes to reach 16 MB with few rows.
    rng = random.Random(1)
    lines = [
        make_line(str(i % 50), str(i), code=rng.randbytes(4000).hex())
        for i in range(2000)
    ]
    return write_retail_dataset(tmp_path_factory.mktemp("bulky"), *lines)


def test_rebuild_uses_multiple_tasks_for_lines_orders_and_revenue_marts(
    spark, bulky_shop, monkeypatch
):
    task_counts = []

    def abort_on_mart_write(df, path):
        task_counts.append(get_shuffle_partitions(df))
        raise ConnectionError("made-up stop")

    monkeypatch.setattr("tillroll.sources.marts.write_csv", abort_on_mart_write)
    write_spy = watching_writes(
        lambda df: task_counts.append(df.rdd.getNumPartitions())
    )
    with configured(spark, SINGLE_PARTITION_CONF), write_spy, pytest.raises(
        ConnectionError
    ):
        marts.mart_rebuild_with_restart(spark, bulky_shop)
    assert len(task_counts) == 4 and min(task_counts) > 1


def test_reconciliation_uses_multiple_tasks_to_clean_lines(spark, bulky_shop):
    def abort_on_write(df):
        raise ConnectionError("made-up stop", df.rdd.getNumPartitions())

    with configured(spark, SINGLE_PARTITION_CONF), watching_writes(
        abort_on_write
    ), pytest.raises(ConnectionError) as exc_info:
        marts.mart_reconciliation(spark, bulky_shop)
    assert exc_info.value.args[1] > 1
