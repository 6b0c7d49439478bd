"""Base class for streaming jobs: storage location, query startup and backlog processing."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.settings import Settings
from tillroll.sources.state import SnapshotTable

# RocksDB keeps state on executor disks instead of the heap, and each batch checkpoints only its changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. Each query copies the config when it starts."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for jobs that maintain a result table from a stream."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.table = SnapshotTable(spark, f"{folder}/current")

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def result(self) -> DataFrame:
        """Return the current stored result."""
        return self.table.read()

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a ``trigger_interval`` such as "5 minutes". If omitted, they stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _query_start_lock, _apply_state_store_defaults(stream.sparkSession):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers(stream).items()
            ]

    def run(self, stream: DataFrame, trigger_interval: str | None = None) -> Self:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = self.start(stream, trigger_interval)
        try:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
        return self
