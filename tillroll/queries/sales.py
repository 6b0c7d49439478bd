"""Sales queries by month, country and product."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import pricing, products, revenue, sketches
from tillroll.operators.cleaning import sales_and_credits, valid_lines
from tillroll.queries.shop import Shop
from tillroll.sources.scratch import materialize


def monthly_trend_and_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue month over month and year over year, and flag the peak month."""
    return revenue.monthly_trend(
        revenue.monthly_revenue(Shop(spark, data_dir).orders())
    )


def country_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's revenue share, showing dependence on the domestic market."""
    return revenue.country_shares(Shop(spark, data_dir).orders())


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with buyer counts and cumulative revenue share."""
    return products.product_ranking(Shop(spark, data_dir).lines())


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes with multiple descriptions, which split their revenue across rows in the product mart."""
    return products.description_conflicts(Shop(spark, data_dir).lines())


def product_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations and time to cancel per stock code; the product mart does not subtract cancellations."""
    shop = Shop(spark, data_dir)
    return products.product_cancellations(
        sales_and_credits(shop.history(), shop.settings.cleaning)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently ordered stock codes with approximate counts."""
    return sketches.frequent_products(Shop(spark, data_dir).lines())


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per month and country, then estimate distinct customers and invoices at every grain."""
    shop = Shop(spark, data_dir)
    reach_sketches = sketches.build_reach_sketches(
        valid_lines(shop.history(), shop.settings.cleaning)
    )
    return sketches.estimate_reach(materialize(reach_sketches, "reach_summaries"))


def mispriced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean lines priced more than a factor of ten from the product's median, with their revenue impact."""
    return pricing.mispriced_lines(Shop(spark, data_dir).stored_lines())
