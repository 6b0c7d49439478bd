"""Task and broadcast sizing that keeps memory usage bounded as the input grows."""

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillroll.operators.skew import (
    ADVISORY_PARTITION_SIZE_KEY,
    get_conf_bytes,
    estimate_size_bytes,
    get_shuffle_partitions,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
# Input size per task for scans and shuffles: at most about a million lines.
TASK_BYTES = 8 * 2**20
# On-disk bytes per initial shuffle partition. AQE coalesces partitions that turn out to be small.
STORED_BYTES_PER_PARTITION = 4 * 2**20
# Keep the session's partition count if a table needs more than this, or if Spark cannot estimate its size.
MAX_PARTITIONS = 2**15
MAX_BROADCAST_ROWS = 1_000_000

_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def _task_settings(lines: DataFrame) -> dict[str, int]:
    spark = lines.sparkSession
    settings = {
        key: min(TASK_BYTES, get_conf_bytes(spark, key))
        for key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY)
    }
    required_partitions = math.ceil(
        estimate_size_bytes(lines) / STORED_BYTES_PER_PARTITION
    )
    coalesce_enabled = all(
        spark.conf.get(key).lower() == "true" for key in AQE_COALESCE_KEYS
    )
    partitions_key = (
        INITIAL_PARTITIONS_KEY if coalesce_enabled else "spark.sql.shuffle.partitions"
    )
    if (
        int(spark.conf.get(partitions_key, None) or get_shuffle_partitions(lines))
        < required_partitions
        <= MAX_PARTITIONS
    ):
        settings[partitions_key] = required_partitions
    return settings


@contextmanager
def small_tasks(lines: DataFrame) -> Iterator[None]:
    """Temporarily configure the session so that task count, rather than task size, scales with ``lines``.

    Spark sizes tasks by compressed bytes. A line takes about ten bytes compressed, but hundreds in a sort or hash
    table. Contexts may be nested or concurrent; the last one to exit restores the original session settings.
    """
    spark = lines.sparkSession
    with _lock:
        settings = _task_settings(lines)
        _active_contexts[spark] += 1
        for key, value in settings.items():
            _original_settings.setdefault(spark, {}).setdefault(
                key, spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for key, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it has few rows, to avoid shuffling the large side of a join."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
