"""Streaming jobs bootstrapped from historical sales: customer segments and win-back alerts."""

from abc import abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff
from pyspark.sql.streaming import DataStreamWriter

from tillroll.errors import NoDataError
from tillroll.functions.money import round_amount
from tillroll.functions.parsing import parse_time
from tillroll.functions.rules import is_lapsed
from tillroll.incremental.customers import INVOICE_DISTINCT_COUNTS, CustomerTotalsStore
from tillroll.incremental.ledger import HISTORY_BATCH
from tillroll.operators.cleaning import clean_history
from tillroll.operators.customers import RFM, rfm
from tillroll.operators.orders import order_totals
from tillroll.operators.segments import assign_segments
from tillroll.operators.skew import join_customers
from tillroll.settings import Settings
from tillroll.sources.state import AppendOnlyTable
from tillroll.sources.tables import create_empty_df, write_table
from tillroll.streaming.job import StreamJob


class BootstrappedStreamJob(StreamJob):
    """A job that is initialised from historical data as batch 0 and publishes its result after each micro-batch."""

    @abstractmethod
    def opening(self, history: DataFrame) -> DataFrame:
        """Initialise the job's state from the raw history and return the initial result."""

    @abstractmethod
    def following(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Process one batch and return the updated result. An interrupted batch may be replayed on restart."""

    def start_from(self, history: DataFrame) -> Self:
        """Bootstrap from the raw history, unless the job's folder is already initialised."""
        if not self.table.exists():
            self.table.publish(self.opening(history), HISTORY_BATCH)
        return self

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        if not self.table.exists():
            raise NoDataError(
                f"{type(self).__name__} needs the history before its first stream"
            )
        return {"feed": stream.writeStream.foreachBatch(self._take_in)}

    def _take_in(self, messages: DataFrame, micro_batch_id: int) -> None:
        batch_id = HISTORY_BATCH + 1 + micro_batch_id
        if self.table.last_batch() < batch_id:
            self.table.publish(self.following(messages, batch_id), batch_id)


class CustomerSegments(BootstrappedStreamJob):
    """Maintain each customer's RFM metrics and segment across historical and streaming data."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ):
        super().__init__(spark, folder, settings)
        self.totals = CustomerTotalsStore(
            spark, folder, settings.cleaning, INVOICE_DISTINCT_COUNTS
        )

    def opening(self, history: DataFrame) -> DataFrame:
        self.totals.start_from(history)
        return self._labelled()

    def following(self, messages: DataFrame, batch_id: int) -> DataFrame:
        self.totals.add(messages, batch_id)
        return self._labelled()

    def _labelled(self) -> DataFrame:
        segmented = assign_segments(self.totals.rfm(), self.settings.segments)
        return segmented.select("CustomerID", "last_purchase_at", *RFM, "segment")


class WinbackAlerts(BootstrappedStreamJob):
    """Monitor high-value lapsed customers from the history and track their spend once they return.

    One row per customer is appended to ``alerts``, in the first batch in which they purchase again. The
    result keeps their metrics up to date and backdates ``returned_at`` if an earlier line arrives out of
    order. Totals are updated incrementally, without re-aggregating earlier lines.
    """

    ALERT_SCHEMA = "CustomerID string, returned_at timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ):
        super().__init__(spark, folder, settings)
        self.since_return = CustomerTotalsStore(
            spark, folder, settings.cleaning, INVOICE_DISTINCT_COUNTS
        )
        self.alerts = AppendOnlyTable(spark, f"{folder}/alerts", self.ALERT_SCHEMA)

    def opening(self, history: DataFrame) -> DataFrame:
        customers = rfm(order_totals(clean_history(history, self.settings.cleaning)))
        watch_list = customers.filter(is_lapsed(self.settings.lapsed)).select(
            "CustomerID",
            col("last_purchase_at").alias("left_at"),
            date_add("last_purchase_at", col("recency").cast("int")).alias(
                "watched_from"
            ),
        )
        write_table(watch_list, f"{self.folder}/watch_list")
        return create_empty_df(
            self.spark,
            f"{self.ALERT_SCHEMA}, days_away int, invoices bigint, revenue_GBP double",
        )

    def following(self, messages: DataFrame, batch_id: int) -> DataFrame:
        watch_list = self.spark.read.parquet(f"{self.folder}/watch_list")
        is_winback = parse_time("InvoiceDate").cast("date") >= col("watched_from")
        self.since_return.add(
            join_customers(messages, watch_list).filter(is_winback), batch_id
        )
        reactivated = self.since_return.table.read().join(watch_list, "CustomerID")
        metrics = reactivated.select(
            "CustomerID",
            col("first_purchase_at").alias("returned_at"),
            datediff("first_purchase_at", "left_at").alias("days_away"),
            col("frequency").alias("invoices"),
            round_amount("revenue", 2).alias("revenue_GBP"),
        )
        newly_reactivated = metrics.join(self.table.read(), "CustomerID", "left_anti")
        self.alerts.append(
            newly_reactivated.select("CustomerID", "returned_at"), batch_id
        )
        return metrics
