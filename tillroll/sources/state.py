"""Append-only and snapshot Parquet tables that let an incremental job restart after a failure at any point.

Both commit by writing an empty marker file after the data, and read only committed data. Each folder
supports a single writer at a time.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillroll.errors import NoDataError
from tillroll.functions.keys import null_safe_isin, null_safe_join_condition
from tillroll.operators.skew import (
    SAMPLE_FRACTION,
    repartition_balanced,
    should_repartition_by_key,
)
from tillroll.sources import files
from tillroll.sources.tables import create_empty_df, write_gathered, write_table

# Broadcast limit for 64-bit hashes or IDs, equivalent to about 100 MB in memory.
MAX_BROADCAST_HASHES = 2_000_000
KEYS_PER_WORD = 8


def _filter_by_key_hash(
    stored_df: DataFrame, small_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """The stored rows whose key hashes like that of one of at most MAX_BROADCAST_HASHES others."""
    hashes_df = small_df.select(xxhash64(*key).alias("key_hash"))
    return stored_df.join(
        broadcast(hashes_df), xxhash64(*key) == col("key_hash"), "left_semi"
    )


def select_join_keys(changes_df: DataFrame, key: str) -> DataFrame:
    """Select ``key`` from a materialized table, broadcasting it if small to avoid shuffling the large join side."""
    keys_df = changes_df.select(key)
    return broadcast(keys_df) if changes_df.count() <= MAX_BROADCAST_HASHES else keys_df


class _Part(NamedTuple):
    """A folder containing batches ``first`` to ``last`` inclusive, compacted ``level`` times."""

    first: int
    last: int
    level: int

    @classmethod
    def at(cls, path: str) -> "_Part":
        numbers = [int(number) for number in path.rpartition("=")[2].split("_")]
        return cls(*numbers) if len(numbers) > 1 else cls(numbers[0], numbers[0], 0)

    @property
    def name(self) -> str:
        return (
            f"merged={self.first}_{self.last}_{self.level}"
            if self.level
            else f"batch={self.first}"
        )


class AppendOnlyTable:
    """An append-only table that writes each numbered batch to ``<folder>/batch=<number>``.

    Batch 0 is the large initial load. Later batches go through tiered compaction, ``MERGED_AT_ONCE``
    parts at a time, to limit the number of files per read. This class never deletes committed parts.
    """

    MERGED_AT_ONCE = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.partition = partition
        self.schema = StructType.fromDDL(schema)

    def _marker(self, part: _Part) -> str:
        return f"{self.folder}/{part.name}/_COMPLETE"

    def _all_parts(self) -> list[_Part]:
        return [
            _Part.at(path)
            for path in files.glob_paths(
                self.spark, f"{self.folder}/{{batch,merged}}=*"
            )
        ]

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts not superseded by a committed compaction, in batch order."""
        live_parts = []
        for part in sorted(
            self._all_parts(), key=lambda part: (part.first, -part.last)
        ):
            if (not live_parts or part.first > live_parts[-1].last) and files.exists(
                self.spark, self._marker(part)
            ):
                live_parts.append(part)
        return live_parts

    def superseded(self) -> list[str]:
        """Return the paths of parts superseded by compaction, which are safe to clean up."""
        live_parts = self._live_parts()
        return [
            f"{self.folder}/{part.name}"
            for part in self._all_parts()
            if any(
                live.level > part.level and live.first <= part.first <= live.last
                for live in live_parts
            )
        ]

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch_id
            for part in self._live_parts()
            for batch_id in range(part.first, part.last + 1)
        ]

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        """Read ``parts`` with a ``batch`` column, taken from the path or, for compacted parts, from the data."""
        schema = StructType(list(self.schema)).add("batch", "integer")
        uncompacted, compacted = (
            [part for part in parts if bool(part.level) == is_compacted]
            for is_compacted in (False, True)
        )
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*(f"{self.folder}/{part.name}" for part in part_group))
            .select(*schema.names)
            for part_group in (uncompacted, compacted)
            if part_group
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(self.spark, schema)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        parts = self._live_parts()
        if batch_ids is None:
            return self._scan(parts).drop("batch")
        matching_parts = [
            part
            for part in parts
            if any(part.first <= batch_id <= part.last for batch_id in batch_ids)
        ]
        return (
            self._scan(matching_parts)
            .filter(col("batch").isin(list(batch_ids)))
            .drop("batch")
        )

    def _write(self, rows: DataFrame, part: _Part, gathered: bool = False) -> None:
        write_fn = write_gathered if gathered else write_table
        write_fn(rows, f"{self.folder}/{part.name}", self.partition)
        files.write_text(self.spark, self._marker(part))

    def append(
        self, rows: DataFrame, batch_id: int, gathered: bool = False
    ) -> DataFrame:
        """Write ``rows`` as ``batch_id`` unless it is already committed, and return the stored batch.

        Set ``gathered`` to skip the shuffle when the rows are already clustered by the partition column.
        """
        if batch_id not in self.batches():
            self._write(rows, _Part(batch_id, batch_id, 0), gathered)
        self._compact()
        return self.read([batch_id])

    def _compact(self) -> None:
        """Compact the latest parts while enough share a level. If interrupted, the existing parts stay live."""
        while True:
            incremental_parts = [part for part in self._live_parts() if part.first > 0]
            tier_parts = [
                part
                for part in incremental_parts
                if part.level == incremental_parts[-1].level
            ]
            if len(tier_parts) < self.MERGED_AT_ONCE:
                return
            df = self._scan(tier_parts)
            compacted_part = _Part(
                tier_parts[0].first, tier_parts[-1].last, tier_parts[0].level + 1
            )
            self._write(df if self.partition else df.hint("rebalance"), compacted_part)

    def append_unseen(
        self, rows: DataFrame, key: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Like ``append``, but skip rows whose ``key`` already exists in an earlier batch.

        ``rows`` must be unique by key, and the key must determine the partition.
        """
        committed_ids = self.batches()
        if committed_ids and batch_id not in committed_ids:
            rows = write_table(rows, f"{self.folder}/incoming")
            stored_df = self.possible_matches(rows, key)
            rows = rows.alias("new").join(
                stored_df.alias("old"),
                null_safe_join_condition("new", "old", key),
                "left_anti",
            )
        return self.append(rows, batch_id)

    def append_once_each(
        self, rows: DataFrame, key: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Like ``append_unseen``, but deduplicate ``rows`` by key, taking the minimum of each non-key column.

        Requires a partitioned table. For a large batch, a single shuffle deduplicates the rows, matches them
        against stored rows and clusters them by partition. If a hot key is too large for one task, duplicates
        are aggregated first, which takes three shuffles in total.
        """
        committed_ids = self.batches()
        columns = rows.columns
        group_cols = list(dict.fromkeys([*key, self.partition]))
        min_aggs = [
            F.min(name).alias(name) for name in columns if name not in group_cols
        ]
        if batch_id in committed_ids or not should_repartition_by_key(rows, key):
            return self.append_unseen(
                (
                    rows.groupBy(*group_cols).agg(*min_aggs)
                    if min_aggs
                    else rows.distinct()
                ),
                key,
                batch_id,
            )
        flagged_df = rows.withColumn("seen", lit(False))
        if committed_ids:
            incoming_df = write_table(flagged_df, f"{self.folder}/incoming")
            flagged_df = incoming_df.unionByName(
                self._sifted(incoming_df, key).withColumn("seen", lit(True))
            )
        balanced_df = repartition_balanced(
            flagged_df, flagged_df.sample(SAMPLE_FRACTION, seed=0), self.partition, key
        )
        new_df = (
            balanced_df.groupBy("task", *group_cols)
            .agg(F.max("seen").alias("seen"), *min_aggs)
            .filter(~col("seen"))
        )
        return self.append(new_df.select(*columns), batch_id, gathered=True)

    def _sifted(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Prefilter stored rows in the affected partitions with a Bloom filter built from the keys of ``rows``.

        Each key sets three bits of a 64-bit word, for a false positive rate of about 3%. The word count is
        capped at the broadcast limit, so an oversized batch passes more false positives to the exact
        comparison. There are no false negatives.
        """
        row_counts = self.rows_by_partition(rows)
        num_words = max(
            1, min(MAX_BROADCAST_HASHES, sum(row_counts.values()) // KEYS_PER_WORD)
        )
        key_hash = xxhash64(*key)
        word_index = shiftrightunsigned(key_hash, 18) % num_words
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bit1, bit2, bit3 = (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        )
        bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
        bloom_df = rows.groupBy(word_index.alias("word")).agg(
            bit_or(bitmask).alias("bits")
        )
        bloom_df = write_table(bloom_df, f"{self.folder}/sieve")
        might_contain = (word_index == bloom_df["word"]) & (
            bitmask.bitwiseAND(bloom_df["bits"]) == bitmask
        )
        return (
            self.read()
            .filter(null_safe_isin(self.partition, row_counts))
            .join(broadcast(bloom_df), might_contain, "left_semi")
        )

    def rows_by_partition(self, rows: DataFrame) -> dict[str | int | None, int]:
        """Collect row counts per partition. Partitions are few: calendar periods or a fixed number of buckets."""
        return dict(rows.groupBy(self.partition).count().collect())

    def possible_matches(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the candidate stored rows to shuffle for an exact key comparison with ``rows``.

        Only partitions present in the batch are read. Those with the fewest incoming rows, such as old
        months with a few resent lines, are prefiltered with a broadcast semi-join, up to the broadcast limit.
        The remaining partitions are returned in full.
        """
        stored_df = self.read()
        if self.partition is None:
            return (
                _filter_by_key_hash(stored_df, rows, key)
                if rows.count() <= MAX_BROADCAST_HASHES
                else stored_df
            )
        row_counts = self.rows_by_partition(rows)
        partitions = sorted(row_counts, key=row_counts.get)
        num_small = sum(
            total <= MAX_BROADCAST_HASHES
            for total in accumulate(map(row_counts.get, partitions))
        )
        is_small, is_large = (
            null_safe_isin(self.partition, values)
            for values in (partitions[:num_small], partitions[num_small:])
        )
        return _filter_by_key_hash(
            stored_df.filter(is_small), rows.filter(is_small), key
        ).unionByName(stored_df.filter(is_large))


class SnapshotTable:
    """A table that is replaced atomically: readers see either the old snapshot or the new one.

    Writes rotate through three folders. This allows the next snapshot to be computed from the current one,
    gives readers of the previous one time to finish, and bounds the number of retained snapshots.
    """

    SLOTS = 3

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _latest(self) -> tuple[int, int]:
        """Return the current snapshot's zero-based version and its batch ID, or (-1, -1) if there is none."""
        markers = files.glob_paths(self.spark, f"{self.folder}/slot-*/_PUBLISHED_*")
        return max(
            (tuple(map(int, marker.split("_")[-2:])) for marker in markers),
            default=(-1, -1),
        )

    def last_batch(self) -> int:
        """Return the batch ID of the current snapshot, or -1 if nothing has been published."""
        return self._latest()[1]

    def exists(self) -> bool:
        return self.last_batch() >= 0

    def read(self) -> DataFrame:
        version, _ = self._latest()
        if version < 0:
            raise NoDataError(f"Nothing has been published in {self.folder} yet")
        return self.spark.read.parquet(f"{self.folder}/slot-{version % self.SLOTS}")

    def publish(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Publish ``rows`` as the current snapshot and return it."""
        version = self._latest()[0] + 1
        slot_path = f"{self.folder}/slot-{version % self.SLOTS}"
        snapshot_df = write_table(rows, slot_path)
        files.write_text(self.spark, f"{slot_path}/_PUBLISHED_{version}_{batch_id}")
        return snapshot_df

    def updated_with(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the current snapshot with ``rows`` upserted by ``key``, without publishing the result."""
        if not self.exists():
            return rows
        rows = write_table(rows, f"{self.folder}/incoming")
        stored_df = self.read().select(*rows.columns).alias("old")
        return rows.unionByName(
            stored_df.join(
                rows.alias("new"),
                null_safe_join_condition("old", "new", key),
                "left_anti",
            )
        )
