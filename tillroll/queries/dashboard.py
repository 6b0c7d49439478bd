"""Queries that feed the dashboard and charts."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import panels
from tillroll.operators.customers import build_customer_profiles
from tillroll.operators.segments import assign_segments
from tillroll.plans import dashboard
from tillroll.queries.shop import Shop
from tillroll.sources.marts import CUSTOMER_SEGMENTS
from tillroll.sources.scratch import make_scratch_path


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, refresh the dashboard panels from them, and return the headline KPIs."""
    root = make_scratch_path(spark, "marts")
    Shop(spark, data_dir).sales().write_marts(root)
    return dashboard.refresh_dashboard(spark, root)["headline"]


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four marts and return their data series for the country, month, segment and product charts."""
    root = make_scratch_path(spark, "marts")
    Shop(spark, data_dir).sales().write_marts(root, dashboard.CHARTED_MARTS)
    return dashboard.chart_series(spark, root)


def segment_filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment filter options with their customer counts."""
    return panels.filter_choices(Shop(spark, data_dir).labelled())


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 customers by spend for each filter option."""
    return panels.customer_table(
        Shop(spark, data_dir).clustered().select(*CUSTOMER_SEGMENTS.columns)
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 2,000 customers for each filter option."""
    shop = Shop(spark, data_dir)
    return panels.scatter_sample(
        assign_segments(build_customer_profiles(shop.orders()), shop.settings.segments)
    )
