"""Revenue by month and by country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, row_number

from tillroll.functions.money import percent, round_amount, total
from tillroll.functions.periods import month_number, month_of
from tillroll.operators.ranking import with_rank_and_shares
from tillroll.sources.marts import COUNTRY_REVENUE


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, distinct invoices and distinct customers per month. Undated orders get a null month."""
    return orders.groupBy(month_of().alias("month")).agg(
        round_amount(total("revenue"), 0).alias("revenue_GBP"),
        count_distinct("InvoiceNo").alias("invoices"),
        count_distinct("CustomerID").alias("customers"),
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Compare ``monthly_revenue`` month over month and year over year, and flag the peak month.

    The windows are unpartitioned, but hold only one row per calendar month.
    """

    def percent_of_prior(months_back: int) -> Column:
        prior_window = Window.orderBy(month_number("month")).rangeBetween(
            -months_back, -months_back
        )
        return percent(col("revenue_GBP"), F.max("revenue_GBP").over(prior_window))

    return monthly.filter(col("month").isNotNull()).select(
        "month",
        "revenue_GBP",
        percent_of_prior(1).alias("vs_prior_month_pct"),
        percent_of_prior(12).alias("vs_prior_year_pct"),
        (row_number().over(Window.orderBy(desc("revenue_GBP"), "month")) == 1).alias(
            "is_peak"
        ),
    )


def country_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct customers per country. A customer counts in every country they bought in."""
    return orders.groupBy("Country").agg(
        round_amount(total("revenue"), 0).alias("revenue_GBP"),
        count_distinct("CustomerID").alias("customers"),
    )


def country_shares(orders: DataFrame) -> DataFrame:
    """Compute each country's revenue rank, share and cumulative share.

    Country is free text and a misaligned CSV row can put any value in it, so the ranking does not
    assume low cardinality.
    """
    countries = (
        orders.groupBy("Country")
        .agg(total("revenue").alias("revenue"))
        .withColumn("revenue_GBP", round_amount("revenue", 0))
    )
    shares = with_rank_and_shares(countries, COUNTRY_REVENUE.order(), col("revenue"))
    return shares.select(
        "Country", col("rank_no").cast("int"), "revenue_GBP", "pct", "cumulative_pct"
    )
