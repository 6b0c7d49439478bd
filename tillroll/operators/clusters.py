"""Summarise fitted clusters with business metrics. The input is labelled customers with a ``cluster`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.money import percent, rounded_mean, rounded_sum
from tillroll.operators.customers import spend_sort_order
from tillroll.operators.ranking import top_n_per_group
from tillroll.operators.sizing import small_tasks
from tillroll.sources.scratch import materialize


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and average recency, order count and spend."""
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("customers"),
        rounded_mean("recency", 1).alias("avg_recency"),
        rounded_mean("frequency", 1).alias("avg_orders"),
        rounded_mean("monetary", 0).alias("avg_spend_GBP"),
    )


def top_customers_per_cluster(clustered: DataFrame, count: int = 3) -> DataFrame:
    """Return each cluster's top spenders with their segments, ranked and materialized under ``small_tasks``."""
    top_customers = top_n_per_group(clustered, "cluster", spend_sort_order(), count)
    result = top_customers.select(
        "cluster",
        "rank_no",
        "CustomerID",
        col("monetary").alias("spend_GBP"),
        "segment",
    )
    with small_tasks(clustered):
        return materialize(result, "cluster_leaders")


def cluster_segment_crosstab(clustered: DataFrame) -> DataFrame:
    """Return the customer count and spend for each observed combination of cluster and segment."""
    customer_count = F.count("*")
    return clustered.groupBy("cluster", "segment").agg(
        customer_count.alias("customers"),
        rounded_sum("monetary", 2).alias("total_GBP"),
        percent(
            customer_count, F.sum(customer_count).over(Window.partitionBy("cluster"))
        ).alias("pct_of_cluster"),
        F.sum(customer_count)
        .over(Window.partitionBy("segment"))
        .alias("segment_customers"),
    )
