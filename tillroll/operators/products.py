"""Product sales metrics. Products are keyed by stock code and description, either of which may be null."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    struct,
    try_divide,
    when,
)

from tillroll.functions.money import (
    as_double,
    subtract_amounts,
    line_revenue,
    line_units,
    percent,
    round_amount,
    multiply_amount,
    total,
)
from tillroll.functions.periods import day_of
from tillroll.operators.ranking import with_rank_and_shares, top_n_per_group
from tillroll.operators.skew import join_customers
from tillroll.sources.marts import TOP_PRODUCTS

PRODUCT_COLUMNS = ("StockCode", "Description")


def sales_aggregates() -> list[Column]:
    """Return aggregates over clean lines for ``revenue_GBP`` (in whole pounds) and ``units_sold``."""
    return [
        round_amount(total(line_revenue()), 0).alias("revenue_GBP"),
        as_double(total(line_units())).alias("units_sold"),
    ]


def top_products(lines: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` products by revenue."""
    return (
        lines.groupBy(*PRODUCT_COLUMNS)
        .agg(*sales_aggregates())
        .orderBy(*TOP_PRODUCTS.order())
        .limit(n)
    )


def product_ranking(lines: DataFrame) -> DataFrame:
    """Rank all products in ``top_products`` order, with distinct buyer counts and cumulative revenue share."""
    products = lines.groupBy(*PRODUCT_COLUMNS).agg(
        *sales_aggregates(),
        count_distinct("CustomerID").alias("buyers"),
        total(line_revenue()).alias("revenue"),
    )
    ranked_products = with_rank_and_shares(
        products, TOP_PRODUCTS.order(), col("revenue")
    )
    return ranked_products.select(
        *PRODUCT_COLUMNS,
        "rank_no",
        "revenue_GBP",
        "units_sold",
        "buyers",
        "cumulative_pct",
    )


def top_products_per_segment(
    lines: DataFrame, segmented_customers: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by revenue for each segment. ``lines`` should be materialized."""
    products = (
        join_customers(lines, segmented_customers.select("CustomerID", "segment"))
        .groupBy("segment", *PRODUCT_COLUMNS)
        .agg(*sales_aggregates(), count_distinct("CustomerID").alias("buyers"))
    )
    top_per_segment = top_n_per_group(products, "segment", TOP_PRODUCTS.order(), n)
    return top_per_segment.select("segment", "rank_no", *TOP_PRODUCTS.columns, "buyers")


def description_conflicts(lines: DataFrame) -> DataFrame:
    """Find stock codes with multiple descriptions, and the revenue not booked under the most frequent one."""
    most_frequent = F.min(struct(-col("line_count"), "Description", "revenue"))
    return (
        lines.filter(col("StockCode").isNotNull() & col("Description").isNotNull())
        .groupBy(*PRODUCT_COLUMNS)
        .agg(count("*").alias("line_count"), total(line_revenue()).alias("revenue"))
        .groupBy("StockCode")
        .agg(
            count("*").alias("descriptions"),
            most_frequent["Description"].alias("main_description"),
            round_amount(total("revenue"), 2).alias("revenue_GBP"),
            round_amount(
                subtract_amounts(total("revenue"), most_frequent["revenue"]), 2
            ).alias("other_revenue_GBP"),
        )
        .filter(col("descriptions") > 1)
    )


def product_cancellations(transactions: DataFrame) -> DataFrame:
    """Compute cancellation volume and time to cancel for each stock code with a credit in ``sales_and_credits``.

    Credits do not reference the original sale, so each is matched to the customer's latest purchase of that code
    on or before the credit date. Credits with no date or no matching purchase count towards ``units_unmatched``.
    ``mean_days_to_cancel`` is weighted by units. Rows are pre-aggregated by day before the window is applied.
    """
    is_sale = col("Quantity") > 0
    units_sold = col("units_sold")
    units_cancelled = col("units_cancelled")
    history_window = Window.partitionBy("CustomerID", "StockCode").orderBy("day")
    units_matched = when(col("days").isNotNull(), as_double("cancelled"))
    return (
        transactions.filter(col("StockCode").isNotNull())
        .groupBy("CustomerID", "StockCode", day_of().alias("day"))
        .agg(
            bool_or(is_sale).alias("bought"),
            total(when(is_sale, line_units())).alias("sold"),
            total(when(~is_sale, multiply_amount(line_units(), -1))).alias("cancelled"),
            total(when(~is_sale, multiply_amount(line_revenue(), -1))).alias(
                "refunded"
            ),
        )
        .withColumn(
            "days",
            datediff(
                "day", F.max(when(col("bought"), col("day"))).over(history_window)
            ),
        )
        .groupBy("StockCode")
        .agg(
            as_double(total("sold")).alias("units_sold"),
            as_double(total("cancelled")).alias("units_cancelled"),
            round_amount(total("refunded"), 2).alias("cancelled_GBP"),
            as_double(total(when(col("days").isNull(), col("cancelled")))).alias(
                "units_unmatched"
            ),
            try_divide(F.sum(units_matched * col("days")), F.sum(units_matched)).alias(
                "mean_days_to_cancel"
            ),
        )
        .filter(units_cancelled > 0)
        .select(
            *(
                "StockCode",
                units_sold,
                units_cancelled,
                percent(units_cancelled, units_sold).alias("cancelled_pct"),
            ),
            *("cancelled_GBP", "units_unmatched", "mean_days_to_cancel"),
        )
    )
