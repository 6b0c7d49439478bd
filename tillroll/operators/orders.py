"""Invoice-level aggregations of clean lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    row_number,
)

from tillroll.functions.money import (
    as_double,
    line_revenue,
    line_units,
    round_amount,
    total,
)
from tillroll.operators.ranking import with_range_slices
from tillroll.sources.scratch import materialize


def order_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``revenue`` (an amount struct) and any ``extra_aggs`` by customer, invoice, timestamp and country.

    The result has about a tenth as many rows and supports all analysis that does not involve products. It also
    reduces skew by spreading large customers across their invoices before any grouping by customer. An invoice
    with multiple timestamps has multiple rows, so always count distinct invoice numbers.
    """
    revenue = total(line_revenue()).alias("revenue")
    return lines.groupBy("CustomerID", "InvoiceNo", "InvoiceDate", "Country").agg(
        revenue, *extra_aggs
    )


def filter_dated(df: DataFrame) -> DataFrame:
    """Keep lines or orders with a non-null ``InvoiceDate``."""
    return df.filter(col("InvoiceDate").isNotNull())


def build_baskets(lines: DataFrame) -> DataFrame:
    """Build one basket per customer and invoice, with its ``order_no`` and the days since the previous order.

    A reseller can have too many baskets for one task. Baskets are therefore numbered within balanced range
    slices, carrying forward the count and latest timestamp from the customer's preceding slices.
    """
    totals = lines.groupBy("CustomerID", "InvoiceNo").agg(
        F.min("InvoiceDate").alias("ordered_at"),
        count("*").alias("line_count"),
        count_distinct("StockCode").alias("products"),
        as_double(total(line_units())).alias("units"),
        round_amount(total(line_revenue()), 2).alias("basket_GBP"),
    )
    sort_order = [asc_nulls_last("ordered_at"), "InvoiceNo"]
    # Range partitioning samples its input, so materialize first to avoid parsing and aggregating every line twice.
    sliced = with_range_slices(
        materialize(totals, "baskets"), ["CustomerID", *sort_order]
    )
    slice_keys = ["CustomerID", "slice"]
    preceding_window = (
        Window.partitionBy("CustomerID")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(count("*").alias("baskets"), F.max("ordered_at").alias("latest"))
        .select(
            *slice_keys,
            F.sum("baskets").over(preceding_window).alias("earlier_baskets"),
            F.max("latest").over(preceding_window).alias("earlier_latest"),
        )
        .dropna(subset="earlier_baskets")
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*sort_order)
    previous_ordered_at = coalesce(
        lag("ordered_at").over(slice_window), "earlier_latest"
    )
    return sliced.join(slice_offsets, slice_keys, "left").select(
        *totals.columns,
        (coalesce("earlier_baskets", lit(0)) + row_number().over(slice_window)).alias(
            "order_no"
        ),
        datediff("ordered_at", previous_ordered_at).alias("days_since_previous"),
    )
