"""Datasets for the dashboard's headline metrics and segment-filtered panels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    first,
    lit,
    row_number,
    xxhash64,
)

from tillroll.functions.money import rounded_percent
from tillroll.operators.customers import RFM, spend_sort_order
from tillroll.operators.ranking import top_n_per_group
from tillroll.operators.sizing import small_tasks
from tillroll.sources.scratch import materialize

ALL_SEGMENTS = "All"


def filter_segment(
    segmented_customers: DataFrame, segment: str = ALL_SEGMENTS
) -> DataFrame:
    """Return the customers in ``segment``, or all customers for ``ALL_SEGMENTS``."""
    return (
        segmented_customers
        if segment == ALL_SEGMENTS
        else segmented_customers.filter(col("segment") == segment)
    )


def _explode_filter_choices(segmented_customers: DataFrame) -> DataFrame:
    """Explode each customer into two rows, with ``choice`` set to ``ALL_SEGMENTS`` and to their own segment."""
    return segmented_customers.select(
        explode(array(lit(ALL_SEGMENTS), "segment")).alias("choice"), "*"
    )


def headline_metrics(segmented_customers: DataFrame) -> DataFrame:
    """Return one row with the customer and segment counts and the average spend, recency and order count."""
    return segmented_customers.agg(
        count("*").alias("customers"),
        avg("monetary").alias("avg_spend_GBP"),
        avg("recency").alias("avg_recency_days"),
        avg("frequency").alias("avg_orders"),
        count_distinct("segment").alias("segments"),
    )


def filter_choices(segmented_customers: DataFrame) -> DataFrame:
    """List the segment filter choices in menu order, with the count and percentage of customers in each."""
    overall_count = segmented_customers.agg(
        lit(ALL_SEGMENTS).alias("choice"), count("*").alias("shown")
    )
    segment_counts = segmented_customers.groupBy(col("segment").alias("choice")).agg(
        count("*").alias("shown")
    )
    menu_window = Window.orderBy(
        col("choice") != ALL_SEGMENTS, "choice"
    )  # Unpartitioned, but at most six rows.
    total_customers = first("shown").over(menu_window)
    return overall_count.unionByName(segment_counts.dropna(subset="choice")).select(
        "choice",
        row_number().over(menu_window).alias("choice_no"),
        "shown",
        total_customers.alias("total"),
        rounded_percent(col("shown"), total_customers).alias("pct"),
    )


def customer_table(segmented_customers: DataFrame, n: int = 200) -> DataFrame:
    """Materialize the top ``n`` spenders per filter choice, using ``small_tasks`` as each task sorts all its input."""
    top_spenders = top_n_per_group(
        _explode_filter_choices(segmented_customers), "choice", spend_sort_order(), n
    )
    with small_tasks(segmented_customers):
        return materialize(
            top_spenders.select("choice", "rank_no", *segmented_customers.columns),
            "customer_table",
        )


def scatter_sample(
    segmented_customers: DataFrame, sample_size: int = 2000, seed: int = 42
) -> DataFrame:
    """Uniformly sample ``sample_size`` customers per filter choice, or return all of them if there are fewer.

    Selects the lowest seeded hashes of the customer ID, so the sample is independent of row order and partitioning.
    """
    profiles = segmented_customers.select(
        "CustomerID", "segment", *RFM, "avg_basket_value", "country"
    )
    hash_order = [xxhash64(lit(seed), "CustomerID"), "CustomerID"]
    return top_n_per_group(
        _explode_filter_choices(profiles), "choice", hash_order, sample_size
    ).drop("rank_no")
