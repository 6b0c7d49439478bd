"""Customer-level recency, frequency and monetary (RFM) metrics and the full feature table.

Both are projections of per-customer *totals*, which do not depend on the as-of date. Batch jobs
aggregate the totals here; incremental jobs persist them and use the same projections.
"""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from tillroll.errors import NoDataError
from tillroll.functions.money import (
    as_double,
    line_price,
    line_revenue,
    line_units,
    percent,
    round_amount,
    rounded_ratio,
    total,
)
from tillroll.functions.periods import day_of
from tillroll.operators.ranking import top_n
from tillroll.operators.sizing import small_tasks
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)

# The reference date for recency. None means the day after the latest sale. A date gives a point-in-time snapshot
# that excludes sales on or after it. A Column is a precomputed ``as_of_day`` result for the same rows.
AsOf = date | Column | None

RFM = ("recency", "frequency", "monetary")
FEATURE_COLUMNS = (
    "CustomerID",
    *RFM,
    "avg_basket_value",
    "avg_quantity",
    "avg_unit_price",
    "product_variety",
    "purchase_spread_days",
    "country",
)
# The column groups that the feature table aggregates separately: invoice, product and amounts.
LINE_COLUMN_GROUPS = (
    ("InvoiceNo",),
    ("StockCode",),
    ("Country", "InvoiceDate", "Quantity", "UnitPrice"),
)


def spend_sort_order() -> list[Column]:
    """Return the sort order for all customer lists: spend descending, then customer ID."""
    return [desc("monetary"), asc("CustomerID")]


def last_sale_day(df: DataFrame, timestamp_col: str = "InvoiceDate") -> date:
    """Return the date of the latest sale, or raise ``NoDataError`` if no row has a date."""
    latest_date = df.agg(F.max(day_of(timestamp_col))).first()[0]
    if latest_date is None:
        raise NoDataError("No clean line has a readable date before the as-of day")
    return latest_date


def day_after(day: date) -> Column:
    """Return the next day as a constant column, since Python cannot represent dates after 9999-12-31."""
    return date_add(lit(day), 1)


def as_of_day(df: DataFrame, timestamp_col: str = "InvoiceDate") -> Column:
    """Return the default reference date for recency: the day after the latest sale."""
    latest_date = last_sale_day(df, timestamp_col)
    log.info("Recency is counted as of the day after %s", latest_date)
    return day_after(latest_date)


def filter_as_of(df: DataFrame, as_of: date | Column) -> DataFrame:
    """Keep lines or orders that are dated before ``as_of`` or have a null date."""
    return df.filter(day_of().isNull() | (day_of() < as_of))


def line_totals() -> dict[str, Column]:
    """Return expressions for each line's contribution to the customer totals, excluding distinct counts."""
    return {
        "revenue": line_revenue(),
        "units": line_units(),
        "price_sum": line_price(),
        "line_count": expr("if(Quantity IS NULL, 0, 1)"),
        "first_purchase_at": col("InvoiceDate"),
        "last_purchase_at": col("InvoiceDate"),
    }


def merge_partial_totals(columns: Iterable[str]) -> list[Column]:
    """Return aggregates that merge partial totals: min of first purchase, max of last purchase, sum of the rest."""
    agg_funcs = {
        "first_purchase_at": F.min,
        "last_purchase_at": F.max,
        "revenue": total,
        "units": total,
        "price_sum": total,
    }
    return [agg_funcs.get(name, F.sum)(name).alias(name) for name in columns]


def recency(as_of: date | Column) -> Column:
    """Return the number of days from ``last_purchase_at`` to the as-of date."""
    return datediff(lit(as_of), "last_purchase_at").cast("double")


def with_rfm(totals: DataFrame, as_of: date | Column) -> DataFrame:
    """Add ``recency`` and ``monetary`` to the totals and drop customers who spent less than half a penny."""
    return totals.withColumns(
        {"recency": recency(as_of), "monetary": round_amount("revenue", 2)}
    ).filter("monetary > 0")


def _basket_value() -> Column:
    return rounded_ratio("revenue", col("frequency"), 2)


def with_features(totals: DataFrame, as_of: date | Column) -> DataFrame:
    """Apply ``with_rfm``, then add the averages and the days between first and last purchase."""
    return with_rfm(totals, as_of).withColumns(
        {
            "avg_basket_value": _basket_value(),
            "avg_quantity": rounded_ratio("units", col("line_count"), 2),
            "avg_unit_price": rounded_ratio("price_sum", col("line_count"), 2),
            "purchase_spread_days": coalesce(
                datediff("last_purchase_at", "first_purchase_at"), lit(0)
            ),
        }
    )


def _resolve_as_of(totals: DataFrame, as_of: AsOf) -> tuple[DataFrame, date | Column]:
    """Resolve the as-of date. Dates come from the materialized totals to avoid a second scan of the lines."""
    if isinstance(as_of, Column):
        return totals, as_of
    totals = materialize(totals, "customer_totals")
    if as_of is None:
        return totals, as_of_day(totals, "last_purchase_at")
    log.info(
        "Recency is counted as of %s, with sales up to %s",
        as_of,
        last_sale_day(totals, "last_purchase_at"),
    )
    return totals, as_of


def _apply_date_cutoff(df: DataFrame, as_of: AsOf) -> DataFrame:
    return filter_as_of(df, as_of) if isinstance(as_of, date) else df


def _rfm_from_orders(orders: DataFrame, as_of: AsOf, *extra_aggs: Column) -> DataFrame:
    totals = (
        _apply_date_cutoff(orders, as_of)
        .groupBy("CustomerID")
        .agg(
            F.max("InvoiceDate").alias("last_purchase_at"),
            count_distinct("InvoiceNo").alias("frequency"),
            total("revenue").alias("revenue"),
            *extra_aggs,
        )
    )
    return with_rfm(*_resolve_as_of(totals, as_of))


def rfm(orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Compute recency, frequency, monetary value and ``last_purchase_at`` for each customer.

    Undated orders count towards frequency and monetary. Recency is null if a customer has only undated orders.
    """
    return _rfm_from_orders(orders, as_of).select(
        "CustomerID", *RFM, "last_purchase_at"
    )


def _first_country(timestamp_col: str) -> Column:
    """Return an aggregate for the first non-null country in purchase order."""
    return F.min(
        struct(isnull("Country"), isnull(timestamp_col), timestamp_col, "Country")
    )["Country"].alias("country")


def build_customer_profiles(orders: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Build the features shown in customer lists from orders alone: RFM, average basket value and country."""
    customers = _rfm_from_orders(orders, as_of, _first_country("InvoiceDate"))
    return customers.select(
        "CustomerID", *RFM, _basket_value().alias("avg_basket_value"), "country"
    )


def features(lines: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Build the full feature table. ``country`` is the customer's first non-null country in purchase order.

    The lines are scanned once. Each is exploded into its LINE_COLUMN_GROUPS and pre-aggregated, giving each
    customer one row per invoice, per product and per country. Invoice and product rows are counted, while
    country rows hold the sums. This avoids skew: a reseller's rows stay spread across tasks until reduced to a few.

    The aggregation needs a hash table entry for nearly every line, so the totals are materialized under
    ``small_tasks``. If ``as_of`` is a Column, materialization is left to the caller.
    """
    measures = line_totals()
    masked_exprs = [
        f"if(part = {group_index}, {name}, NULL) AS {name}"
        for group_index, columns in enumerate(LINE_COLUMN_GROUPS)
        for name in columns
    ]
    count_aggs = [
        count("InvoiceNo").alias("frequency"),
        count("StockCode").alias("product_variety"),
    ]
    totals = (
        _apply_date_cutoff(lines, as_of)
        .withColumn("part", explode(lit(list(range(len(LINE_COLUMN_GROUPS))))))
        .selectExpr("CustomerID", *masked_exprs)
        .withColumns(measures)
        .groupBy("CustomerID", "InvoiceNo", "StockCode", "Country")
        .agg(*merge_partial_totals(measures))
        .groupBy("CustomerID")
        .agg(
            *merge_partial_totals(measures),
            *count_aggs,
            _first_country("first_purchase_at"),
        )
    )
    with small_tasks(lines):
        return with_features(*_resolve_as_of(totals, as_of)).select(*FEATURE_COLUMNS)


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by spend from the output of ``build_customer_profiles`` or ``features``."""
    profiles = customers.select(
        "CustomerID", "monetary", "frequency", "recency", "avg_basket_value", "country"
    )
    return top_n(profiles, spend_sort_order(), n)


def multi_country_customers(orders: DataFrame) -> DataFrame:
    """Find customers with orders in multiple countries, who are counted more than once in the country mart."""
    main_country = F.min(struct(-col("revenue"), "Country"))["Country"]
    return (
        orders.filter(col("Country").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(as_double(total("revenue")).alias("revenue"))
        .groupBy("CustomerID")
        .agg(
            sort_array(collect_list("Country")).alias("countries"),
            main_country.alias("main_country"),
            percent(F.max("revenue"), F.sum("revenue")).alias("main_pct"),
        )
        .filter(size("countries") > 1)
    )
