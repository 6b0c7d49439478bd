"""An invoice with more lines than a task should hold is spread, even if it is within a task's share of all lines."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_rows,
    configured,
    make_line,
    get_executed_plan,
    watching_writes,
    write_retail_dataset,
)
from tillroll.operators.cleaning import clean_lines
from tillroll.queries import customers, dashboard, marts, models
from tillroll.queries.shop import Shop

TWO_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
QUERIES = [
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


@pytest.fixture(scope="module")
def wholesale_shop(tmp_path_factory) -> str:
    others = [
        make_line(str(number // 20), str(number // 5), code=str(number % 4))
        for number in range(8000)
    ]
    wholesale = [make_line("wholesaler", code=str(number)) for number in range(6000)]
    return write_retail_dataset(
        tmp_path_factory.mktemp("wholesale"), *others, *wholesale
    )


@pytest.fixture(autouse=True)
def tiny_tasks(spark, monkeypatch):
    monkeypatch.setattr("tillroll.operators.skew.ROWS_PER_TASK", 3000)
    monkeypatch.setattr("tillroll.operators.sizing.TASK_BYTES", 2**14)
    with configured(spark, TWO_PARTITIONS_CONF):
        yield


def test_a_long_invoice_is_cleaned_by_all_tasks(spark, wholesale_shop):
    shop = Shop(spark, wholesale_shop)
    lines = shop.lines()
    placed = lines.select("CustomerID", spark_partition_id()).collect()
    assert {task for customer, task in placed if customer == "wholesaler"} == {0, 1}
    assert_rows(lines, clean_lines(shop.history()).collect())


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_no_task_tallies_the_features_of_a_whole_long_invoice(
    spark, wholesale_shop, query
):
    def stop_at_features(rows):
        if "product_variety" in rows.columns:
            raise ConnectionError("made-up stop", get_executed_plan(rows))

    with watching_writes(stop_at_features), pytest.raises(ConnectionError) as stop:
        query(spark, wholesale_shop)
    assert "REPARTITION_BY_COL" not in stop.value.args[1]
