"""Publish the clean sales as a star schema whose joins never drop or duplicate fact rows.

Product, country and day keys are derived from their natural keys, so the fact table needs no lookup joins
for them. Customers get generated surrogate keys, as their high cardinality would risk hash collisions.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    month,
    sequence,
    struct,
    xxhash64,
    year,
)

from tillroll.errors import ReconciliationError
from tillroll.functions.money import line_revenue, round_amount, total
from tillroll.functions.periods import day_of, month_of
from tillroll.functions.rules import UNLABELLED
from tillroll.operators.cleaning import total_price
from tillroll.operators.customers import day_after, rfm
from tillroll.operators.orders import order_totals
from tillroll.operators.products import PRODUCT_COLUMNS
from tillroll.operators.segments import assign_segments
from tillroll.operators.skew import join_customers
from tillroll.parallel import run_concurrently
from tillroll.settings import SegmentRules
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import write_table

FACT_TABLE = "fact_sales"
MEASURES = ("InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice")
UNDATED_KEY = 0


class Dimension(NamedTuple):
    """A ``dim_<name>`` table keyed by ``<name>_key``, with a member identifier and an optional descriptive column."""

    name: str
    member: str
    detail: str | None

    @property
    def key(self) -> str:
        return f"{self.name}_key"


CUSTOMERS, PRODUCTS, COUNTRIES, DAYS = DIMENSIONS = (
    Dimension("customer", "CustomerID", "segment"),
    Dimension("product", *PRODUCT_COLUMNS),
    Dimension("country", "Country", None),
    Dimension("day", "day", "month"),
)


def _hashed_key(*columns: str) -> Column:
    """Hash the columns into a surrogate key. Null flags are included because Spark's hash skips nulls."""
    return xxhash64(*map(isnull, columns), *columns)


def _day_key(day: Column) -> Column:
    return coalesce(
        year(day) * 10_000 + month(day) * 100 + F.day(day), lit(UNDATED_KEY)
    ).cast("bigint")


def _build_dimension_tables(
    lines: DataFrame, rules: SegmentRules
) -> dict[Dimension, DataFrame]:
    orders = materialize(order_totals(lines), "orders")
    min_date, max_date = orders.agg(F.min(day_of()), F.max(day_of())).first()
    labels = assign_segments(rfm(orders, day_after(max_date)), rules).select(
        "CustomerID", "segment"
    )
    customers = (
        orders.select("CustomerID")
        .distinct()
        .join(labels, "CustomerID", "left")
        .fillna(UNLABELLED, "segment")
    )
    calendar = lines.sparkSession.tvf.explode(
        sequence(*(lit(day).cast("date") for day in (min_date, max_date)))
    )
    days = calendar.union(
        orders.select(day_of()).filter(day_of().isNull()).distinct()
    ).toDF("day")
    return {
        CUSTOMERS: customers.withColumn(CUSTOMERS.key, monotonically_increasing_id()),
        PRODUCTS: lines.select(*PRODUCT_COLUMNS)
        .distinct()
        .withColumn(PRODUCTS.key, _hashed_key(*PRODUCT_COLUMNS)),
        COUNTRIES: orders.select("Country")
        .distinct()
        .withColumn(COUNTRIES.key, _hashed_key("Country")),
        DAYS: days.withColumns(
            {"month": month_of("day"), DAYS.key: _day_key(col("day"))}
        ),
    }


def reconcile_dimension_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return each dimension row under ``root`` with its fact row count and revenue.

    Raises ReconciliationError unless every fact row matches exactly one row in each dimension.
    """

    def read_members(dimension: Dimension) -> DataFrame:
        detail = col(dimension.detail) if dimension.detail else lit(None)
        return spark.read.parquet(f"{root}/dim_{dimension.name}").select(
            lit(dimension.name).alias("dimension"),
            col(dimension.member).cast("string").alias("member"),
            detail.cast("string").alias("detail"),
            col(dimension.key).alias("member_key"),
        )

    members = reduce(DataFrame.union, map(read_members, DIMENSIONS))
    keys = ["dimension", "member_key"]
    dim_keys = [
        struct(lit(dim.name).alias("dimension"), col(dim.key).alias("member_key"))
        for dim in DIMENSIONS
    ]
    facts = spark.read.parquet(f"{root}/{FACT_TABLE}").withColumn(
        "revenue", line_revenue()
    )
    aggs = count("*").alias("line_count"), round_amount(total("revenue"), 2).alias(
        "revenue_GBP"
    )
    sums = materialize(
        facts.select(inline(array(*dim_keys)), "revenue").groupBy(*keys).agg(*aggs),
        "fact_sums",
    )
    match_counts = sums.join(members.groupBy(*keys).count(), keys, "left").fillna(
        0, "count"
    )
    if invalid := match_counts.filter(col("count") != 1).first():
        raise ReconciliationError(
            f"The {invalid.dimension} key {invalid.member_key} matches {invalid['count']} rows"
        )
    totals = members.join(sums, keys, "left").fillna(0, ["line_count", "revenue_GBP"])
    return totals.select(*members.columns, "line_count", "revenue_GBP")


def publish_star_schema(
    lines: DataFrame, root: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Overwrite and validate the fact table and the four dimension tables under ``root``.

    Returns the result of ``reconcile_dimension_totals``. ``lines`` should be a materialized table.
    """
    spark = lines.sparkSession
    tables = _build_dimension_tables(lines, rules)
    written_dims = run_concurrently(
        spark,
        lambda dim: write_table(tables[dim], f"{root}/dim_{dim.name}"),
        DIMENSIONS,
    )
    facts = join_customers(lines, written_dims[CUSTOMERS].drop("segment")).select(
        *MEASURES,
        total_price(),
        CUSTOMERS.key,
        _hashed_key(*PRODUCT_COLUMNS).alias(PRODUCTS.key),
        _hashed_key("Country").alias(COUNTRIES.key),
        _day_key(day_of()).alias(DAYS.key),
    )
    write_table(facts, f"{root}/{FACT_TABLE}")
    return reconcile_dimension_totals(spark, root)
