"""Point-in-time customer segment snapshots and transitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    last_day,
    lead,
    lit,
    size,
    sort_array,
    when,
)

from tillroll.functions.money import percent, rounded_sum, total
from tillroll.functions.periods import day_of, month_of
from tillroll.functions.rules import UNLABELLED
from tillroll.operators.customers import RFM, as_of_day, day_after, with_rfm
from tillroll.operators.orders import filter_dated
from tillroll.operators.segments import assign_segments
from tillroll.settings import SegmentRules


def segments_as_of(
    orders: DataFrame,
    dates: Sequence[date | Column],
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Compute each customer's RFM values and segment as of each of ``dates``, using orders before that date.

    The result has the snapshot date in ``as_of`` and the previous snapshot's label in ``previous_segment``.
    Undated orders count only in the last snapshot. Orders are not reprocessed per date: each is assigned
    to the first snapshot that includes it and carried forward by running totals. Window partitions hold
    at most one row per date. ``orders`` should be materialized.
    """
    sorted_dates = sort_array(array(*map(lit, dates)).cast("array<date>"))
    first_snapshot_index = size(F.filter(sorted_dates, lambda as_of: as_of <= day_of()))
    snapshot_index = when(col("InvoiceDate").isNull(), len(dates) - 1).otherwise(
        first_snapshot_index
    )
    indexed_orders = orders.withColumn("step", snapshot_index)
    invoice_first_snapshots = indexed_orders.groupBy("CustomerID", "InvoiceNo").agg(
        F.min("step").alias("step")
    )
    deltas = (
        indexed_orders.drop("InvoiceNo")
        .unionByName(invoice_first_snapshots, allowMissingColumns=True)
        .filter(col("step") < len(dates))
        .groupBy("CustomerID", "step")
        .agg(
            total("revenue").alias("revenue"),
            F.max("InvoiceDate").alias("latest"),
            count("InvoiceNo").alias("invoices"),
        )
    )
    running_window = Window.partitionBy("CustomerID").orderBy("step")
    running_totals = deltas.select(
        "CustomerID",
        "step",
        total("revenue", running_window).alias("revenue"),
        F.max("latest").over(running_window).alias("last_purchase_at"),
        F.sum("invoices").over(running_window).alias("frequency"),
        (lead("step", 1, len(dates)).over(running_window) - col("step")).alias(
            "days_unchanged"
        ),
    ).withColumn(
        "as_of", explode(F.slice(sorted_dates, col("step") + 1, col("days_unchanged")))
    )
    previous_segment = lag("segment").over(
        Window.partitionBy("CustomerID").orderBy("as_of")
    )
    return assign_segments(with_rfm(running_totals, col("as_of")), rules).select(
        "CustomerID",
        "as_of",
        *RFM,
        "segment",
        previous_segment.alias("previous_segment")
    )


def segment_transitions(
    orders: DataFrame, lookback_days: int = 90, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Summarise segment transitions over the last ``lookback_days``. ``orders`` should be materialized."""
    as_of = as_of_day(orders)
    customer_count = count("*")
    return (
        segments_as_of(orders, [date_sub(as_of, lookback_days), as_of], rules)
        .filter(col("as_of") == as_of)
        .fillna(UNLABELLED, "previous_segment")
        .withColumnsRenamed(
            {"previous_segment": "from_segment", "segment": "to_segment"}
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            customer_count.alias("customers"),
            rounded_sum("monetary").alias("total_GBP"),
            percent(
                customer_count,
                F.sum(customer_count).over(Window.partitionBy("from_segment")),
            ).alias("pct_of_from"),
        )
    )


def month_end_snapshots(
    orders: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Compute each customer's segment as of the end of each ``month`` with sales.

    The last month is cut off at its latest sale date. ``orders`` should be materialized.
    """
    orders = filter_dated(orders)
    months = (
        orders.groupBy(last_day(day_of()).alias("end"))
        .agg(F.max(day_of()).alias("latest"))
        .collect()
    )
    last_sale_date = max((month.latest for month in months), default=None)
    dates = [day_after(min(month.end, last_sale_date)) for month in months]
    snapshots = segments_as_of(orders, dates, rules).withColumn(
        "closing_day", date_sub("as_of", 1)
    )
    return snapshots.withColumn("month", month_of("closing_day")).drop("closing_day")


def sizes_over_time(snapshots: DataFrame) -> DataFrame:
    """Aggregate ``month_end_snapshots`` into customer count, spend and incoming customers per month and segment."""
    return snapshots.groupBy("month", "segment").agg(
        count("*").alias("customers"),
        rounded_sum("monetary").alias("total_GBP"),
        count_if(~col("segment").eqNullSafe(col("previous_segment"))).alias("entered"),
    )
