"""Queries for parsing, cleaning and input data quality."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, losses, profiling
from tillroll.plans import ingest
from tillroll.queries.shop import Shop
from tillroll.sources.scratch import make_scratch_path


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's numbers and timestamp and add its total; unparseable values become null."""
    return cleaning.parse_lines(Shop(spark, data_dir).history())


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, validated and deduplicated table shared by all analyses."""
    shop = Shop(spark, data_dir)
    return ingest.store_clean_lines(
        shop.history(), make_scratch_path(spark, "clean"), shop.settings.cleaning
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained, the rows removed by each cleaning rule, and the remaining customers."""
    return losses.cleaning_report(Shop(spark, data_dir).tally())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's booked value to its revenue, showing the GBP removed by each cleaning rule."""
    return losses.revenue_bridge(Shop(spark, data_dir).tally())


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw lines by rejection reason so that they can be repaired."""
    shop = Shop(spark, data_dir)
    return ingest.quarantine_rejects(
        shop.history(), make_scratch_path(spark, "quarantine"), shop.settings.cleaning
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: counts of missing, distinct and unparseable values, and maximum length."""
    return profiling.column_profile(Shop(spark, data_dir).history())


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered CSV file, and quarantine its malformed records."""
    return ingest.audit_export(
        Shop(spark, data_dir).table("export_lines"), make_scratch_path(spark, "audit")
    )
