"""Queries that build the marts from the sales history and validate them."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.products import top_products
from tillroll.operators.revenue import country_revenue, monthly_revenue
from tillroll.operators.segments import segment_summary
from tillroll.plans import star
from tillroll.plans.rebuild import MartRebuild
from tillroll.plans.reconciliation import CHECKED_MARTS, reconcile
from tillroll.queries.shop import Shop
from tillroll.sources.marts import (
    COUNTRY_REVENUE,
    CUSTOMER_SEGMENTS,
    MONTHLY_REVENUE,
    SEGMENT_SUMMARY,
    TOP_PRODUCTS,
)
from tillroll.sources.scratch import make_scratch_path


def customer_segments_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every labelled customer with cluster, segment and main features."""
    return CUSTOMER_SEGMENTS.write(
        Shop(spark, data_dir).clustered(), make_scratch_path(spark, "marts")
    )


def monthly_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export revenue, invoice count and active customer count per month."""
    revenue_by_month = monthly_revenue(Shop(spark, data_dir).orders())
    return MONTHLY_REVENUE.write(revenue_by_month, make_scratch_path(spark, "marts"))


def country_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export revenue and customer count per country."""
    revenue_by_country = country_revenue(Shop(spark, data_dir).orders())
    return COUNTRY_REVENUE.write(revenue_by_country, make_scratch_path(spark, "marts"))


def segment_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customer count, spend and recency per segment."""
    summary = segment_summary(Shop(spark, data_dir).labelled())
    return SEGMENT_SUMMARY.write(summary, make_scratch_path(spark, "marts"))


def top_products_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 100 products with the highest revenue."""
    return TOP_PRODUCTS.write(
        top_products(Shop(spark, data_dir).lines()), make_scratch_path(spark, "marts")
    )


def mart_rebuild_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts in two attempts to simulate a restart, and return their totals.

    The first attempt stops after the two revenue marts. The second resumes from the same folder and
    run ID, using the completion markers to find the remaining marts.
    """
    shop = Shop(spark, data_dir)
    root = make_scratch_path(spark, "marts")
    MartRebuild(spark, root, "rebuild", shop.settings).attempt(
        shop.history(), [MONTHLY_REVENUE, COUNTRY_REVENUE]
    )
    resumed_rebuild = MartRebuild(spark, root, "rebuild", shop.settings)
    resumed_rebuild.attempt(shop.history())
    return resumed_rebuild.totals()


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts and reconcile them against each other and against the clean lines."""
    sales = Shop(spark, data_dir).sales("Description")
    root = make_scratch_path(spark, "marts")
    sales.write_marts(root, CHECKED_MARTS)
    return reconcile(sales.lines, root)


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table and the customer, product, country and day dimensions; return totals per member."""
    shop = Shop(spark, data_dir)
    return star.publish_star_schema(
        shop.stored_lines(), make_scratch_path(spark, "star"), shop.settings.segments
    )
