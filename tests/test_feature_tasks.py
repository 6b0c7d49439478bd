"""A long history is tallied into features by several tasks, however few the session asks for."""

import random

import pytest

from tests.support import configured, make_line, watching_writes, write_retail_dataset
from tillroll.queries import customers, dashboard, marts, models

SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
QUERIES = [
    dashboard.dashboard_refresh,
    marts.mart_rebuild_with_restart,
    marts.mart_reconciliation,
    models.choose_cluster_count,
    models.cluster_profile,
    models.cluster_segment_crosstab,
    models.cluster_stability,
    customers.customer_features,
    marts.customer_segments_mart,
    dashboard.customer_table,
    models.kmeans_clusters,
    models.kmeans_from_start_centres,
    models.nearest_centre,
    models.scaled_features,
    models.soft_segments,
    models.top_customers_per_cluster,
    models.feature_drift,
]


class Tallied(Exception):
    """Ends a query at its feature table, with the number of tasks that made it."""


@pytest.fixture(scope="module")
def bulky_shop(tmp_path_factory) -> str:
    # The long random stock codes are made up for the test, so that few lines fill sixteen megabytes.
    dice = random.Random(1)
    lines = [
        make_line(str(number % 50), str(number), code=dice.randbytes(4000).hex())
        for number in range(2000)
    ]
    return write_retail_dataset(tmp_path_factory.mktemp("bulky"), *lines)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_the_tasks_of_the_feature_table_follow_the_size_of_the_history(
    spark, bulky_shop, query
):
    def stop_at_features(rows):
        if "product_variety" in rows.columns:
            raise Tallied(rows.rdd.getNumPartitions())

    with configured(spark, SINGLE_PARTITION_CONF), watching_writes(
        stop_at_features
    ), pytest.raises(Tallied) as stop:
        query(spark, bulky_shop)
    assert stop.value.args[0] > 1
