"""Incremental batch updates that apply the feed to tables built from the sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.incremental.customers import CustomerLabelStore
from tillroll.incremental.ledger import Ledger
from tillroll.incremental.months import MonthlyMartStore
from tillroll.queries.shop import Shop
from tillroll.sources.scratch import make_scratch_path


def merge_feed_into_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored clean table one arrival month at a time, skipping duplicates."""
    shop = Shop(spark, data_dir)
    ledger = Ledger(spark, make_scratch_path(spark, "ledger"), shop.settings.cleaning)
    ledger.start_from(shop.history())
    ledger.merge(shop.feed())
    return ledger.read().drop("month")


def upsert_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert segment labels from the feed and flag customers who are new or have changed segment."""
    shop = Shop(spark, data_dir)
    label_store = CustomerLabelStore(
        spark, make_scratch_path(spark, "labels"), shop.settings
    )
    label_store.start_from(shop.history())
    return label_store.apply(shop.feed())


def refresh_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored monthly mart from the feed, rewriting only the months with new invoice lines."""
    shop = Shop(spark, data_dir)
    mart_store = MonthlyMartStore(
        spark, make_scratch_path(spark, "months"), shop.settings.cleaning
    )
    mart_store.start_from(shop.history())
    mart_store.apply(shop.feed())
    return mart_store.read()
