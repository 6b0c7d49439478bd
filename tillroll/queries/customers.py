"""Customer-level queries: value, purchase behaviour, retention and churn risk."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, distributions, retention
from tillroll.operators.orders import build_baskets
from tillroll.plans.campaigns import export_winback_list
from tillroll.queries.shop import Shop
from tillroll.sources.scratch import make_scratch_path

log = logging.getLogger(__name__)


def rfm_table(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each customer's RFM metrics at ``as_of``, which defaults to the day after the latest sale."""
    return customers.rfm(Shop(spark, data_dir).orders(), as_of).select(
        "CustomerID", *customers.RFM
    )


def rfm_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each RFM metric."""
    return distributions.rfm_statistics(Shop(spark, data_dir).rfm())


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM quintile scores, from 1 to 5."""
    return distributions.quintile_scores(Shop(spark, data_dir).labelled())


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM plus basket value, average quantity and price, product variety, purchase spread and country."""
    features = Shop(spark, data_dir).features()
    log.info("%d customers have features", features.count())
    return features


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return customers.top_customers(
        customers.build_customer_profiles(Shop(spark, data_dir).orders())
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share by customer spend percentile, highest spenders first."""
    return distributions.revenue_concentration(Shop(spark, data_dir).rfm())


def multi_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with purchases in multiple countries, and their primary country by revenue."""
    return customers.multi_country_customers(Shop(spark, data_dir).orders())


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one basket per customer and invoice, numbered chronologically."""
    return build_baskets(Shop(spark, data_dir).lines())


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-value lapsed customers."""
    shop = Shop(spark, data_dir)
    return retention.at_risk_customers(shop.rfm(), rule=shop.settings.lapsed)


def winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all high-value lapsed customers with their last order and favourite products."""
    shop = Shop(spark, data_dir)
    output_dir = make_scratch_path(spark, "campaign")
    return export_winback_list(
        shop.stored_lines("Description"), output_dir, shop.settings.lapsed
    )


def purchase_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase interval statistics per repeat customer, and whether recency exceeds their longest interval."""
    shop = Shop(spark, data_dir)
    orders = shop.stored_orders()
    return retention.purchase_rhythm(orders, shop.labelled(orders))


def repeat_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat purchase rate and median days to second purchase per monthly cohort."""
    return retention.repeat_conversion(Shop(spark, data_dir).orders())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by month for each monthly acquisition cohort."""
    return retention.cohort_retention(Shop(spark, data_dir).orders())


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Kaplan-Meier repeat purchase curves by first-purchase spend band, accounting for right censoring."""
    return retention.repeat_purchase_curve(Shop(spark, data_dir).stored_orders())


def return_after_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reactivation rates after one to nine months of inactivity, to help set the lapse threshold."""
    shop = Shop(spark, data_dir)
    return retention.return_after_silence(
        shop.stored_orders(), rule=shop.settings.lapsed
    )


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new, retained, reactivated and lost customers, with revenue by status."""
    return retention.customer_flow(Shop(spark, data_dir).orders())
