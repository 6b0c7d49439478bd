"""Streaming jobs that need no historical data: cleaned lines, revenue aggregates and feed quality metrics."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.money import (
    to_amount,
    as_double,
    subtract_amounts,
    line_revenue,
    round_amount,
    total,
)
from tillroll.functions.periods import day_of, month_of, seconds_between, week_of
from tillroll.functions.rules import line_checks, reject_reason
from tillroll.operators.cleaning import rejected_lines, parse_lines, valid_lines
from tillroll.operators.orders import filter_dated
from tillroll.operators.products import PRODUCT_COLUMNS, sales_aggregates
from tillroll.operators.ranking import top_n_per_group
from tillroll.sources.marts import TOP_PRODUCTS
from tillroll.sources.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, LINE_COLUMNS
from tillroll.sources.state import SnapshotTable
from tillroll.streaming.distinct import (
    WHOLE_LINE,
    count_first_occurrences,
    deduplicate_stream,
    get_first_occurrences,
)
from tillroll.streaming.job import StreamJob


def _create_append_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet writer. Spark's file sink logs committed files, so readers see each row exactly once."""
    return stream.writeStream.format("parquet").option("path", path)


class CleanLines(StreamJob):
    """Append deduplicated valid lines to ``lines`` and rejected messages to ``rejected``."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        lines = deduplicate_stream(
            valid_lines(stream, self.settings.cleaning).select(*CLEAN_COLUMNS)
        )
        rejected = rejected_lines(stream, self.settings.cleaning)
        return {
            "lines": _create_append_writer(lines, f"{self.folder}/lines"),
            "rejected": _create_append_writer(
                rejected, f"{self.folder}/rejected"
            ).partitionBy("reason"),
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(CLEAN_SCHEMA).parquet(f"{self.folder}/lines")


class RunningAggregateJob(StreamJob):
    """A streaming aggregation that upserts its updated rows into the stored table by ``key``.

    The rows are totals, not increments, so replaying a batch after a restart is idempotent.
    """

    key: tuple[str, ...]

    @abstractmethod
    def figures(self, stream: DataFrame) -> DataFrame:
        """Return the streaming aggregation, grouped by ``key``."""

    def kept(self, df: DataFrame) -> DataFrame:
        """Select the rows to store after the upsert. Defaults to all rows."""
        return df

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "figures": self.figures(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        }

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self.table.publish(
            self.kept(self.table.updated_with(updates, self.key)), batch_id
        )


class MonthlyRevenue(RunningAggregateJob):
    """Maintain the monthly revenue mart. Late-arriving lines update their invoice month, however old it is."""

    key = ("month",)

    def figures(self, stream: DataFrame) -> DataFrame:
        valid_df = valid_lines(stream, self.settings.cleaning)
        return (
            get_first_occurrences(
                valid_df, {"month": month_of()}, ["InvoiceNo", "CustomerID"]
            )
            .groupBy("month")
            .agg(
                round_amount(total(line_revenue()), 0).alias("revenue_GBP"),
                count_first_occurrences("InvoiceNo").alias("invoices"),
                count_first_occurrences("CustomerID").alias("customers"),
            )
        )


class CountryRevenue(RunningAggregateJob):
    """Maintain the country revenue mart from any stream of raw lines, such as exports in a landing folder."""

    key = ("Country",)

    def figures(self, stream: DataFrame) -> DataFrame:
        valid_df = valid_lines(stream, self.settings.cleaning)
        return (
            get_first_occurrences(valid_df, {"Country": col("Country")}, ["CustomerID"])
            .groupBy("Country")
            .agg(
                round_amount(total(line_revenue()), 0).alias("revenue_GBP"),
                count_first_occurrences("CustomerID").alias("customers"),
            )
        )


class DailyRevenue(RunningAggregateJob):
    """Aggregate on-time revenue per trading day. Late messages are counted and written to ``late_messages``.

    Lateness is determined from each message's event time and arrival time. A watermark would make it
    depend on arrival order and would silently drop late messages.
    """

    key = ("sale_day",)
    allowed_delay_seconds = 24 * 60 * 60

    def _on_time_and_late(self, stream: DataFrame) -> tuple[DataFrame, DataFrame]:
        messages = filter_dated(valid_lines(stream, self.settings.cleaning))
        is_late = (
            seconds_between("InvoiceDate", "received_at") > self.allowed_delay_seconds
        )
        return messages.filter(~is_late), messages.filter(is_late)

    def figures(self, stream: DataFrame) -> DataFrame:
        on_time, late = self._on_time_and_late(stream)
        return (
            get_first_occurrences(on_time, {"sale_day": day_of()}, ["InvoiceNo"])
            .unionByName(
                late.select(day_of().alias("sale_day"), "message_id"),
                allowMissingColumns=True,
            )
            .groupBy("sale_day")
            .agg(
                count_first_occurrences(WHOLE_LINE).alias("line_count"),
                round_amount(total(line_revenue()), 2).alias("revenue_GBP"),
                count_first_occurrences("InvoiceNo").alias("invoices"),
                count("message_id").alias("late_messages"),
            )
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        _, late = self._on_time_and_late(stream)
        return {
            **super().writers(stream),
            "late_messages": _create_append_writer(
                late, f"{self.folder}/late_messages"
            ),
        }


class CorrectedDailyRevenue(DailyRevenue):
    """A daily revenue job that also stores on-time lines, so totals can be restated to include late messages."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        on_time, _ = self._on_time_and_late(stream)
        lines = on_time.select(*CLEAN_COLUMNS, day_of().alias("sale_day"))
        return {
            **super().writers(stream),
            "on_time": _create_append_writer(lines, f"{self.folder}/on_time_lines"),
        }

    def result(self) -> DataFrame:
        """Restate daily totals with the late messages so far, publish them to ``corrected`` and return them.

        Days with late messages are recomputed from deduplicated lines to avoid double counting.
        """
        reported = super().result()
        restated_days = [
            row.sale_day for row in reported.filter("late_messages > 0").collect()
        ]
        reader = self.spark.read.schema(f"{CLEAN_SCHEMA}, sale_day date")
        on_time = reader.parquet(f"{self.folder}/on_time_lines").filter(
            col("sale_day").isin(restated_days)
        )
        late = reader.parquet(f"{self.folder}/late_messages")
        recomputed = (
            on_time.withColumn("added", lit(False))
            .unionByName(late.withColumn("added", lit(True)))
            .groupBy(*LINE_COLUMNS)
            .agg(bool_and("added").alias("added"))
            .groupBy(day_of().alias("sale_day"))
            .agg(
                count_if("added").alias("added_lines"),
                count("*").alias("line_count"),
                round_amount(total(line_revenue()), 2).alias("revenue_GBP"),
                count_distinct("InvoiceNo").alias("invoices"),
            )
        )
        metric_cols = ("line_count", "revenue_GBP", "invoices")
        daily_totals = reported.join(recomputed, "sale_day", "left").select(
            "sale_day",
            reported["revenue_GBP"].alias("reported_GBP"),
            "late_messages",
            coalesce("added_lines", lit(0)).alias("added_lines"),
            *(
                coalesce(recomputed[name], reported[name]).alias(name)
                for name in metric_cols
            ),
        )
        restated = daily_totals.withColumn(
            "restated_GBP",
            as_double(
                subtract_amounts(to_amount("revenue_GBP"), to_amount("reported_GBP"))
            ),
        )
        return SnapshotTable(self.spark, f"{self.folder}/corrected").publish(
            restated, self.table.last_batch()
        )


class WeeklyTopProducts(RunningAggregateJob):
    """Maintain each week's top products by revenue.

    The state store holds totals for all products. Revenue only increases, so an unchanged product cannot
    enter the top N. It is therefore enough to rank the previous top N together with the updated products.
    """

    key = ("week_start", *PRODUCT_COLUMNS)
    list_length = 10

    def figures(self, stream: DataFrame) -> DataFrame:
        lines = deduplicate_stream(
            filter_dated(valid_lines(stream, self.settings.cleaning)).select(
                *CLEAN_COLUMNS
            )
        )
        return lines.groupBy(week_of().alias("week_start"), *PRODUCT_COLUMNS).agg(
            *sales_aggregates()
        )

    def kept(self, df: DataFrame) -> DataFrame:
        top_products = top_n_per_group(
            df, "week_start", TOP_PRODUCTS.order(), self.list_length
        )
        return top_products.select("week_start", "rank_no", *TOP_PRODUCTS.columns)


class FeedQuality(RunningAggregateJob):
    """Track message counts, rejections by rule, unparseable dates and maximum delay per arrival hour."""

    key = ("hour_start",)

    def figures(self, stream: DataFrame) -> DataFrame:
        rules = self.settings.cleaning
        is_accepted = col("reason").isNull()
        delay_seconds = floor(seconds_between("InvoiceDate", "received_at")).cast(
            "bigint"
        )
        return (
            parse_lines(stream)
            .withColumn("reason", reject_reason(rules))
            .withColumn("hour_start", window("received_at", "1 hour")["start"])
            .groupBy("hour_start")
            .agg(
                count("*").alias("messages"),
                *(
                    count_if(col("reason") == reason).alias(reason)
                    for reason in line_checks(rules)
                ),
                count_if(is_accepted).alias("accepted"),
                count_if(is_accepted & col("InvoiceDate").isNull()).alias("undated"),
                F.max(when(is_accepted, delay_seconds)).alias("max_delay_seconds"),
            )
        )
