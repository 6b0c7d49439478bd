"""An incrementally updated monthly mart that overwrites only the affected month partitions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillroll.functions.keys import null_safe_isin
from tillroll.functions.money import AMOUNT_TYPE, line_revenue, round_amount, total
from tillroll.incremental.ledger import Ledger
from tillroll.settings import CleaningRules
from tillroll.sources import files
from tillroll.sources.marts import MONTHLY_REVENUE
from tillroll.sources.state import AppendOnlyTable
from tillroll.sources.tables import replace_partitions

log = logging.getLogger(__name__)

# The mart's distinct counts, mapping each metric name to the source column it counts.
DISTINCT_COUNTS = {"invoices": "InvoiceNo", "customers": "CustomerID"}
INCREMENTS_SCHEMA = f"month string, revenue {AMOUNT_TYPE}, invoices bigint, customers bigint, new_lines bigint"


class MonthlyMartStore:
    """Stores the mart under ``months``, partitioned by month. ``new_lines`` counts lines added by the feed.

    Each stored line is aggregated only once. Every batch appends per-month increments to ``gains``: the
    exact revenue of its new lines, and the number of invoices and customers not yet in ``seen`` for
    that month.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: CleaningRules = CleaningRules()
    ):
        self.spark = spark
        self.ledger = Ledger(spark, folder, rules)
        self.seen = AppendOnlyTable(
            spark,
            f"{folder}/seen_in_month",
            "month string, field string, value string",
            "month",
        )
        self.gains = AppendOnlyTable(spark, f"{folder}/month_gains", INCREMENTS_SCHEMA)
        self.path = f"{folder}/months"
        self.receipts = f"{folder}/batches_in_months"

    def start_from(self, history_df: DataFrame) -> None:
        """Bootstrap the mart from the raw history, unless it is already loaded."""
        self.ledger.start_from(history_df)
        self.catch_up()

    def apply(self, messages_df: DataFrame) -> list[str | None]:
        """Ingest feed messages and return the months that were overwritten."""
        self.ledger.add(messages_df)
        return self.catch_up()

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(f"{MONTHLY_REVENUE.schema}, new_lines bigint")
        return reader.parquet(self.path).select(*MONTHLY_REVENUE.columns, "new_lines")

    def catch_up(self) -> list[str | None]:
        """Overwrite the partitions affected by pending ledger batches and return their months."""
        applied_ids = {
            int(path.split("/")[-1])
            for path in files.glob_paths(self.spark, f"{self.receipts}/*")
        }
        pending_ids = [
            batch_id
            for batch_id in self.ledger.batches()
            if batch_id not in applied_ids
        ]
        if not pending_ids:
            return []
        affected_months = list(
            {
                row.month
                for batch_id in pending_ids
                for row in self._gains_of(batch_id).select("month").collect()
            }
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in (*DISTINCT_COUNTS, "new_lines")
        )
        by_month = (
            self.gains.read()
            .filter(null_safe_isin("month", affected_months))
            .groupBy("month")
        )
        replace_partitions(
            by_month.agg(
                round_amount(total("revenue"), 0).alias("revenue_GBP"), *sum_exprs
            ),
            self.path,
            "month",
        )
        for batch_id in pending_ids:
            files.write_text(self.spark, f"{self.receipts}/{batch_id}")
        log.info("Replaced %d months", len(affected_months))
        return affected_months

    def _gains_of(self, batch_id: int) -> DataFrame:
        lines_df = self.ledger.read([batch_id])
        values_df = lines_df.unpivot(
            "month", list(DISTINCT_COUNTS.values()), "field", "value"
        ).distinct()
        new_values_df = self.seen.append_unseen(values_df, values_df.columns, batch_id)
        revenue_df = lines_df.select(
            "month", line_revenue().alias("revenue"), "first_received_at"
        )
        increments_df = (
            revenue_df.unionByName(
                new_values_df.drop("value"), allowMissingColumns=True
            )
            .groupBy("month")
            .agg(
                total("revenue").alias("revenue"),
                *(
                    count_if(col("field") == field).alias(name)
                    for name, field in DISTINCT_COUNTS.items()
                ),
                count("first_received_at").alias("new_lines"),
            )
        )
        return self.gains.append(increments_df, batch_id)
