"""Per-customer totals and segment labels, updated incrementally without re-aggregating the history."""

import math
from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tillroll.incremental.ledger import HISTORY_BATCH, Ledger
from tillroll.operators.customers import (
    RFM,
    merge_partial_totals,
    day_after,
    last_sale_day,
    line_totals,
    recency,
    with_features,
    with_rfm,
)
from tillroll.operators.segments import assign_segments
from tillroll.operators.sizing import small_tasks
from tillroll.settings import CleaningRules, Settings
from tillroll.sources import files
from tillroll.sources.state import SnapshotTable, AppendOnlyTable, select_join_keys
from tillroll.sources.tables import write_table

# Supported exact distinct counts, mapping each metric name to the source column it counts.
INVOICE_DISTINCT_COUNTS = {"frequency": "InvoiceNo"}
INVOICE_AND_PRODUCT_DISTINCT_COUNTS = {
    **INVOICE_DISTINCT_COUNTS,
    "product_variety": "StockCode",
}
DISTINCT_VALUES_SCHEMA = "CustomerID string, field string, value string, bucket int"
# Tables with multiple rows per customer get one bucket per LINES_PER_BUCKET history lines, up to MAX_BUCKETS.
LINES_PER_BUCKET = 5_000_000
MAX_BUCKETS = 2**14


def _select_customer_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.select(
        "CustomerID", *(expr.alias(name) for name, expr in columns.items())
    )


class CustomerTotalsStore:
    """Stores the sums, min/max values and distinct counts used to compute customer features.

    A batch adds to the sums only lines that are new to the ledger, and to a distinct count only
    invoices or stock codes that are new for the customer. Distinct values are stored as table rows
    rather than as a set per customer, so high-volume customers such as resellers need no extra task
    memory. ``changed_in`` is the last batch that updated the customer.

    A batch reads only the distinct-value buckets of its own customers and shuffles only their
    totals. All other totals are copied unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CleaningRules = CleaningRules(),
        distinct_counts: Mapping[str, str] = INVOICE_AND_PRODUCT_DISTINCT_COUNTS,
    ):
        self.spark = spark
        self.folder = folder
        self.counts = distinct_counts
        self.ledger = Ledger(spark, folder, rules)
        self.counted = AppendOnlyTable(
            spark, f"{folder}/counted", DISTINCT_VALUES_SCHEMA, partition="bucket"
        )
        self.table = SnapshotTable(spark, f"{folder}/totals")

    @cached_property
    def bucket(self) -> Column:
        """The customer's hash bucket. The bucket count is derived from the ledger size on first use, then persisted."""
        if marker_paths := files.glob_paths(self.spark, f"{self.folder}/_BUCKETS_*"):
            n_buckets = int(marker_paths[0].rpartition("_")[2])
        else:
            n_buckets = min(
                MAX_BUCKETS,
                math.ceil(self.ledger.read().count() / LINES_PER_BUCKET) or 1,
            )
            files.write_text(self.spark, f"{self.folder}/_BUCKETS_{n_buckets}")
        return pmod(xxhash64("CustomerID"), lit(n_buckets)).cast("int").alias("bucket")

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the totals from the raw history, unless it is already loaded."""
        self.ledger.start_from(history_df)
        self.catch_up(HISTORY_BATCH)

    def add(self, messages_df: DataFrame, batch_id: int | None = None) -> int:
        """Ingest feed messages under ``batch_id`` (default: the next ID) and return the batch ID."""
        batch_id = self.ledger.add(messages_df, batch_id)
        self.catch_up(batch_id)
        return batch_id

    def last_sale_day(self) -> date:
        return last_sale_day(self.table.read(), "last_purchase_at")

    def rfm(self) -> DataFrame:
        """Return the totals with RFM values. Recency follows the as-of date, even for customers without new lines."""
        return with_rfm(self.table.read(), day_after(self.last_sale_day()))

    def features(self, cutoff_date: date | None = None) -> DataFrame:
        """Return the totals with all model features. Recency is as of the day after ``cutoff_date`` or the latest sale."""
        return with_features(
            self.table.read(), day_after(cutoff_date or self.last_sale_day())
        )

    def catch_up(self, max_batch_id: int) -> None:
        """Merge pending ledger batches through ``max_batch_id``, including any left by an interrupted run."""
        last_applied_id = self.table.last_batch()
        for batch_id in self.ledger.batches():
            if last_applied_id < batch_id <= max_batch_id:
                with small_tasks(self.ledger.read()):
                    self._fold(self.ledger.read([batch_id]), batch_id)

    def _fold(self, lines_df: DataFrame, batch_id: int) -> None:
        values_df = lines_df.unpivot(
            "CustomerID", list(self.counts.values()), "field", "value"
        ).dropna()
        new_values_df = self.counted.append_once_each(
            values_df.select("*", self.bucket), values_df.columns, batch_id
        )
        count_exprs = {
            name: (col("field") == field).cast("bigint")
            for name, field in self.counts.items()
        }
        total_exprs = line_totals()
        partial_totals_df = _select_customer_columns(
            lines_df, total_exprs | {"changed_in": lit(batch_id)}
        ).unionByName(
            _select_customer_columns(new_values_df, count_exprs),
            allowMissingColumns=True,
        )

        def aggregate_totals(df: DataFrame) -> DataFrame:
            return df.groupBy("CustomerID").agg(
                *merge_partial_totals(total_exprs | count_exprs),
                F.max("changed_in").alias("changed_in"),
            )

        totals_df = aggregate_totals(partial_totals_df)
        if self.table.exists():
            increments_df = write_table(totals_df, f"{self.table.folder}/incoming")
            existing_df = self.table.read()
            changed_keys_df = select_join_keys(increments_df, "CustomerID")
            updated_df = aggregate_totals(
                existing_df.join(
                    changed_keys_df, "CustomerID", "left_semi"
                ).unionByName(increments_df)
            )
            totals_df = updated_df.unionByName(
                existing_df.join(changed_keys_df, "CustomerID", "left_anti")
            )
        self.table.publish(totals_df, batch_id)


class CustomerLabelStore:
    """Stores one row per labelled customer, with the current segment and the segment before the last update."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ):
        self.settings = settings
        self.totals = CustomerTotalsStore(
            spark, folder, settings.cleaning, INVOICE_DISTINCT_COUNTS
        )
        self.table = SnapshotTable(spark, f"{folder}/labels")

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the labels from the raw history, unless the labels table already exists."""
        if not self.table.exists():
            self.totals.start_from(history_df)
            self._publish(HISTORY_BATCH)

    def apply(self, messages_df: DataFrame) -> DataFrame:
        """Ingest feed messages and return the updated labels."""
        return self._publish(self.totals.add(messages_df))

    def catch_up(self) -> DataFrame:
        """Apply pending ledger batches and return the current labels."""
        latest_batch_id = self.totals.ledger.batches()[-1]
        self.totals.catch_up(latest_batch_id)
        return (
            self._publish(latest_batch_id)
            if latest_batch_id > self.table.last_batch()
            else self.read()
        )

    def read(self) -> DataFrame:
        """Return the current labels. ``change_kind`` is ``new``, ``relabelled`` or ``same``."""
        return self.table.read().drop("last_purchase_at")

    def _publish(self, batch_id: int) -> DataFrame:
        """Publish a new snapshot of the labels and return it.

        Only changed customers are joined to their previous label. For the rest, recency is recomputed
        from the stored row.
        """
        as_of = day_after(self.totals.last_sale_day())
        columns = ["CustomerID", *RFM, "last_purchase_at"]
        changed_df = self.totals.table.read().filter(
            col("changed_in") > self.table.last_batch()
        )
        customers_df = with_rfm(changed_df, as_of).select(*columns)
        if self.table.exists():
            previous_df = self.table.read().select(
                *columns, col("segment").alias("previous_segment")
            )
            changed_keys_df = select_join_keys(changed_df, "CustomerID")
            previous_labels_df = previous_df.join(
                changed_keys_df, "CustomerID", "left_semi"
            ).select("CustomerID", "previous_segment")
            unchanged_df = previous_df.join(
                changed_keys_df, "CustomerID", "left_anti"
            ).withColumn("recency", recency(as_of))
            customers_df = customers_df.join(
                previous_labels_df, "CustomerID", "left"
            ).unionByName(unchanged_df)
        else:
            customers_df = customers_df.withColumn(
                "previous_segment", lit(None).cast("string")
            )
        change_kind = (
            when(col("previous_segment").isNull(), "new")
            .when(col("previous_segment") != col("segment"), "relabelled")
            .otherwise("same")
        )
        labels_df = assign_segments(customers_df, self.settings.segments).select(
            "CustomerID",
            "segment",
            *RFM,
            "previous_segment",
            change_kind.alias("change_kind"),
            "last_purchase_at",
        )
        self.table.publish(labels_df, batch_id)
        return self.read()
