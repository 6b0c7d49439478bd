"""Queries on the five business segments: membership, revenue and changes over time."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import distributions, products, segments, sketches, timeline
from tillroll.operators.cleaning import credit_lines
from tillroll.operators.customers import RFM, rfm
from tillroll.operators.orders import order_totals
from tillroll.plans.campaigns import backfill_snapshots, export_audiences
from tillroll.queries.shop import Shop
from tillroll.sources.scratch import make_scratch_path


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a segment using ordered rules on recency, frequency and monetary value."""
    return Shop(spark, data_dir).labelled().select("CustomerID", "segment", *RFM)


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's share of revenue with its share of customers."""
    return segments.revenue_shares(Shop(spark, data_dir).labelled())


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics for spend, recency and order count per segment."""
    return distributions.box_statistics(Shop(spark, data_dir).labelled())


def approx_segment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper-tail quantiles of spend, recency and order count per segment."""
    return sketches.approximate_quantiles(Shop(spark, data_dir).labelled())


def segment_rule_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment sizes, spend and reassignment counts for each set of thresholds in ``segment_rules``."""
    shop = Shop(spark, data_dir)
    return segments.rule_scenarios(shop.labelled(), shop.table("segment_rules"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer transitions between segments over the last 90 days."""
    shop = Shop(spark, data_dir)
    return timeline.segment_transitions(
        shop.stored_orders(), rules=shop.settings.segments
    )


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end snapshots of each customer's segment, and return segment sizes over time."""
    shop = Shop(spark, data_dir)
    snapshots = backfill_snapshots(
        shop.stored_orders(),
        make_scratch_path(spark, "history"),
        shop.settings.segments,
    )
    return timeline.sizes_over_time(snapshots)


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by each customer's current segment."""
    shop = Shop(spark, data_dir)
    orders = shop.stored_orders()
    return segments.monthly_revenue_by_segment(orders, shop.labelled(orders))


def segment_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's customers by segment."""
    shop = Shop(spark, data_dir)
    orders = shop.stored_orders()
    return segments.country_mix(orders, shop.labelled(orders))


def top_products_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each segment."""
    shop = Shop(spark, data_dir)
    lines = shop.stored_lines()
    labelled_customers = segments.assign_segments(
        rfm(order_totals(lines)), shop.settings.segments
    )
    return products.top_products_per_segment(lines, labelled_customers)


def cancellation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose spend and segment are overstated because cancellations are dropped, not subtracted."""
    shop = Shop(spark, data_dir)
    credits = credit_lines(shop.history(), shop.settings.cleaning)
    return segments.cancellation_impact(
        shop.labelled(), credits, shop.settings.segments
    )


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose history is split across variants of one ID, and the segment they would have if merged."""
    shop = Shop(spark, data_dir)
    return segments.find_id_variants(shop.stored_orders(), shop.settings.segments)


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loyalty, win-back and conversion audiences with a 10% holdout stratified by spend."""
    shop = Shop(spark, data_dir)
    return export_audiences(
        shop.labelled(), make_scratch_path(spark, "campaigns"), shop.settings.lapsed
    )
