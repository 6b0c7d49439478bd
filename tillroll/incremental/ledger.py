"""The persisted table of cleaned, deduplicated transaction lines."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, trunc, xxhash64

from tillroll.functions.periods import day_of, month_of
from tillroll.operators.cleaning import clean_history_by_month, valid_lines
from tillroll.operators.sizing import small_tasks
from tillroll.settings import CleaningRules
from tillroll.sources import files
from tillroll.sources.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, LINE_COLUMNS
from tillroll.sources.state import AppendOnlyTable

log = logging.getLogger(__name__)

HISTORY_BATCH = 0


def _summarize_feed_intervals(feed_df: DataFrame, interval_key: Column) -> list[Row]:
    """Return each interval's ``earliest`` and ``latest`` timestamps and message ID ``checksum``, in arrival order."""
    summary_df = feed_df.groupBy(interval_key.alias("stretch")).agg(
        F.min("received_at").alias("earliest"),
        F.max("received_at").alias("latest"),
        concat_ws("_", count("*"), F.hex(bit_xor(xxhash64("message_id")))).alias(
            "checksum"
        ),
    )
    return sorted(summary_df.drop("stretch").collect())


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


class Ledger(AppendOnlyTable):
    """Append-only table of cleaned lines with ``first_received_at``, which is null for historical lines.

    The table is partitioned by ``month`` of sale. A duplicate has the same timestamp as the original
    line, so each batch is deduplicated against its own month partitions only.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = CleaningRules()
    ):
        schema = f"{CLEAN_SCHEMA}, first_received_at timestamp_ntz, month string"
        super().__init__(spark, f"{folder}/transactions", schema, partition="month")
        self.rules = rules

    def start_from(self, history_df: DataFrame) -> None:
        """Clean the raw history and store it as the first batch, unless it is already loaded."""
        if HISTORY_BATCH in (existing_batch_ids := self.batches()):
            return
        with small_tasks(history_df):
            null_received_at = (
                lit(None).cast("timestamp_ntz").alias("first_received_at")
            )
            lines_df = clean_history_by_month(history_df, self.rules).select(
                *CLEAN_COLUMNS, null_received_at, "month"
            )
            if existing_batch_ids:
                self.append_unseen(lines_df, LINE_COLUMNS, HISTORY_BATCH)
            else:
                self.append(lines_df, HISTORY_BATCH, gathered=True)

    def add(self, messages_df: DataFrame, batch_id: int | None = None) -> int:
        """Append new, valid feed lines under ``batch_id`` (default: the next ID) and return the batch ID."""
        if batch_id is None:
            batch_id = max(self.batches(), default=HISTORY_BATCH) + 1
        first_received_at = col("received_at").alias("first_received_at")
        lines_df = valid_lines(messages_df, self.rules).select(
            *CLEAN_COLUMNS, first_received_at, month_of().alias("month")
        )
        with small_tasks(messages_df):
            self.append_once_each(lines_df, LINE_COLUMNS, batch_id)
        return batch_id

    def merge(self, feed_df: DataFrame, period: str = "month") -> list[int]:
        """Ingest the feed as one batch per arrival ``period`` (week, month, ...) and return the new batch IDs.

        A feed that falls within a single period is split at its midpoint in time instead. Each batch
        writes a marker file named with a checksum of its message IDs. A rerun skips periods with a
        matching marker, so it resumes after an interruption but reprocesses periods with new messages.
        """
        intervals = _summarize_feed_intervals(
            feed_df, trunc(day_of("received_at"), period)
        )
        if len(intervals) == 1:
            earliest, latest, _ = intervals[0]
            intervals = _summarize_feed_intervals(
                feed_df,
                col("received_at")
                > _timestamp_ntz_literal(earliest + (latest - earliest) // 2),
            )
        new_batch_ids = []
        for earliest, latest, checksum in intervals:
            marker_path = f"{self.folder}/receipts/{earliest.date()}_{checksum}"
            if not files.exists(self.spark, marker_path):
                in_interval = col("received_at").between(
                    _timestamp_ntz_literal(earliest), _timestamp_ntz_literal(latest)
                )
                new_batch_ids.append(self.add(feed_df.filter(in_interval)))
                files.write_text(self.spark, marker_path)
                log.info(
                    "Merged the messages from %s to %s as batch %d",
                    earliest,
                    latest,
                    new_batch_ids[-1],
                )
        return new_batch_ids
