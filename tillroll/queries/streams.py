"""Queries that run a streaming job over all available feed data and return its stored result."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.shop import Shop
from tillroll.sources.scratch import make_scratch_path
from tillroll.streaming.centres import CentreScoring, OnlineClusters
from tillroll.streaming.customers import (
    CustomerSegments,
    BootstrappedStreamJob,
    WinbackAlerts,
)
from tillroll.streaming.feed import (
    CleanLines,
    CorrectedDailyRevenue,
    DailyRevenue,
    FeedQuality,
    MonthlyRevenue,
    WeeklyTopProducts,
)
from tillroll.streaming.job import StreamJob


def _run_feed_job(kind: type[StreamJob], shop: Shop) -> DataFrame:
    job = kind(shop.spark, make_scratch_path(shop.spark, "stream"), shop.settings)
    return job.run(shop.feed_stream()).result()


def _run_bootstrapped_job(
    kind: type[BootstrappedStreamJob], shop: Shop, **inputs: DataFrame
) -> DataFrame:
    job = kind(
        shop.spark,
        make_scratch_path(shop.spark, "stream"),
        settings=shop.settings,
        **inputs
    )
    return job.start_from(shop.history()).run(shop.feed_stream()).result()


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's valid lines and quarantine rejected messages."""
    return _run_feed_job(CleanLines, Shop(spark, data_dir))


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per trading day; messages more than a day late are counted but excluded from revenue."""
    return _run_feed_job(DailyRevenue, Shop(spark, data_dir))


def corrected_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue corrected for late messages, alongside the originally reported figures."""
    return _run_feed_job(CorrectedDailyRevenue, Shop(spark, data_dir))


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue mart from the feed, with exact invoice and customer counts."""
    return _run_feed_job(MonthlyRevenue, Shop(spark, data_dir))


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each week."""
    return _run_feed_job(WeeklyTopProducts, Shop(spark, data_dir))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed metrics: message counts, rejections by rule, unparseable dates and arrival delay."""
    return _run_feed_job(FeedQuality, Shop(spark, data_dir))


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's recency, frequency, spend and segment, with state bootstrapped from the history."""
    return _run_bootstrapped_job(CustomerSegments, Shop(spark, data_dir))


def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-value lapsed customers who have purchased again, with their spend since reactivation."""
    return _run_bootstrapped_job(WinbackAlerts, Shop(spark, data_dir))


def stream_centre_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed customer to the nearest centre in ``start_centres``, using scaling fitted on the history."""
    shop = Shop(spark, data_dir)
    return _run_bootstrapped_job(
        CentreScoring, shop, start_centres=shop.table("start_centres")
    )


def stream_online_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four cluster centres fitted on the history and their updated positions after each micro-batch."""
    return _run_bootstrapped_job(OnlineClusters, Shop(spark, data_dir))
