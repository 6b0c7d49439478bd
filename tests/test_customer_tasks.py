"""Test that customer ranking scales out to more tasks, rather than larger ones, as the customer count grows."""

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows, configured, watching_writes
from tillroll.operators import clusters, distributions, panels

SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
CUSTOMER_COUNT = 200_000


def many_customers(spark: SparkSession) -> DataFrame:
    return spark.range(CUSTOMER_COUNT).selectExpr(
        "string(id) AS CustomerID",
        "double(id) AS monetary",
        "int(id % 2) AS cluster",
        "'Champion' AS segment",
    )


def test_customer_table_uses_multiple_partitions(spark):
    partition_counts = []
    with configured(spark, SINGLE_PARTITION_CONF), watching_writes(
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
    ):
        table = panels.customer_table(many_customers(spark), 1)
    assert max(partition_counts, default=1) > 1
    assert_rows(
        table.select("choice", "monetary"),
        [("All", CUSTOMER_COUNT - 1.0), ("Champion", CUSTOMER_COUNT - 1.0)],
    )


def test_top_customers_per_cluster_uses_multiple_partitions(spark):
    partition_counts = []
    with configured(spark, SINGLE_PARTITION_CONF), watching_writes(
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
    ):
        top_customers = clusters.top_customers_per_cluster(many_customers(spark), 1)
    assert max(partition_counts, default=1) > 1
    assert_rows(
        top_customers.select("cluster", "spend_GBP"),
        [(0, CUSTOMER_COUNT - 2.0), (1, CUSTOMER_COUNT - 1.0)],
    )


def test_rank_bands_sorts_across_multiple_partitions(spark):
    partition_counts = []
    customers = many_customers(spark)
    with configured(spark, SINGLE_PARTITION_CONF), watching_writes(
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
    ):
        bands = distributions.rank_bands(customers, ["monetary"], 2)
    assert min(partition_counts) > 1
    assert_rows(
        customers.groupBy(bands["monetary"]).count(),
        [(1, CUSTOMER_COUNT // 2), (2, CUSTOMER_COUNT // 2)],
    )
