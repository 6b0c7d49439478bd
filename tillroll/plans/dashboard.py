"""Jobs that build dashboard and chart datasets, reading only from the persisted marts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, row_number

from tillroll.errors import NoDataError
from tillroll.functions.money import rounded_percent
from tillroll.operators import panels
from tillroll.operators.distributions import box_statistics
from tillroll.operators.ranking import with_rank, top_n
from tillroll.parallel import run_concurrently
from tillroll.sources.marts import (
    COUNTRY_REVENUE,
    CUSTOMER_SEGMENTS,
    MONTHLY_REVENUE,
    SEGMENT_SUMMARY,
    TOP_PRODUCTS,
    Mart,
    read_marts,
)
from tillroll.sources.tables import write_table

CHARTED_MARTS = (COUNTRY_REVENUE, MONTHLY_REVENUE, SEGMENT_SUMMARY, TOP_PRODUCTS)
ROW_COUNTS = {
    "month_rows": MONTHLY_REVENUE,
    "country_rows": COUNTRY_REVENUE,
    "summary_rows": SEGMENT_SUMMARY,
    "product_rows": TOP_PRODUCTS,
}


def _with_mart_rank(df: DataFrame, mart: Mart) -> DataFrame:
    """Add ``rank_no`` in the mart's sort order. Only suitable for small marts with one row per month or segment."""
    return df.select(
        row_number().over(Window.orderBy(*mart.order())).alias("rank_no"), "*"
    )


def refresh_dashboard(
    spark: SparkSession, root: str, drill_down: bool = False
) -> dict[str, DataFrame]:
    """Write one small table per panel to ``<root>/dashboard``, and return them by name.

    A missing mart produces an empty panel and a row count of 0 in the headline, but NoDataError is raised
    if there are no customers. ``drill_down`` adds the scatter plot, box plots and customer table.
    """
    marts = read_marts(spark, root)
    customers = marts[CUSTOMER_SEGMENTS]
    if customers.isEmpty():
        raise NoDataError(
            f"There are no customers in {CUSTOMER_SEGMENTS.path(root)}; build the marts first"
        )
    row_counts = {
        name: marts[mart].agg(count("*")).scalar() for name, mart in ROW_COUNTS.items()
    }
    tables = {
        "headline": panels.headline_metrics(customers).withColumns(row_counts),
        "segment_sizes": panels.filter_choices(customers),
        "segment_summary": _with_mart_rank(marts[SEGMENT_SUMMARY], SEGMENT_SUMMARY),
        "monthly_trend": _with_mart_rank(marts[MONTHLY_REVENUE], MONTHLY_REVENUE),
        "top_countries": top_n(marts[COUNTRY_REVENUE], COUNTRY_REVENUE.order(), 10),
        "top_products": top_n(marts[TOP_PRODUCTS], TOP_PRODUCTS.order(), 20),
    }
    if drill_down:
        tables["scatter"] = panels.scatter_sample(customers)
        tables["box_plots"] = box_statistics(customers)
        tables["customer_table"] = panels.customer_table(customers)
    return run_concurrently(
        spark,
        lambda name: write_table(tables[name], f"{root}/dashboard/{name}"),
        tables,
    )


def _to_chart_series(
    chart_name: str, df: DataFrame, label_col: str, value: Column
) -> DataFrame:
    return df.select(
        lit(chart_name).alias("chart"),
        col("rank_no").cast("int").alias("point_no"),
        nullif(label_col, lit("")).alias("label"),
        value.alias("value"),
    )


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Return the data points for the country, month, segment and product charts. All four marts must exist.

    Points are numbered by an explicit sort, since file read order does not preserve the mart's sort order.
    """
    countries, months, segments, products = read_marts(
        spark, root, CHARTED_MARTS, required=True
    ).values()
    revenue = col("revenue_GBP")
    customer_pct = rounded_percent(
        col("customers"), F.sum("customers").over(Window.partitionBy())
    )
    charts = [
        _to_chart_series(
            "country", with_rank(countries, COUNTRY_REVENUE.order()), "Country", revenue
        ),
        _to_chart_series(
            "month", _with_mart_rank(months, MONTHLY_REVENUE), "month", revenue
        ),
        _to_chart_series(
            "segment",
            _with_mart_rank(segments, SEGMENT_SUMMARY),
            "segment",
            customer_pct,
        ),
        _to_chart_series(
            "product", top_n(products, TOP_PRODUCTS.order(), 10), "Description", revenue
        ),
    ]
    return reduce(DataFrame.unionByName, charts)
