"""Customer retention, repeat purchase and churn analysis.

Orders are aggregated to one row per customer and day, or month, before any window function. Window
partition size is therefore bounded by the date range, regardless of a customer's order volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    median,
    min_by,
    product,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tillroll.functions.money import (
    to_amount,
    as_double,
    line_revenue,
    percent,
    round_amount,
    total,
)
from tillroll.functions.periods import day_of, month_from_number, month_number, month_of
from tillroll.functions.rules import is_lapsed
from tillroll.operators.customers import as_of_day, spend_sort_order
from tillroll.operators.orders import filter_dated
from tillroll.operators.ranking import top_n, top_n_per_group
from tillroll.operators.skew import join_customers
from tillroll.settings import LapsedRule


def _purchase_days(orders: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` per customer and ``day``, adding ``day_no`` and the ``gap`` since the previous purchase."""
    customer_window = Window.partitionBy("CustomerID").orderBy("day")
    daily = (
        filter_dated(orders)
        .groupBy("CustomerID", day_of().alias("day"))
        .agg(total("revenue").alias("revenue"))
    )
    return daily.withColumns(
        {
            "day_no": row_number().over(customer_window),
            "gap": datediff("day", lag("day").over(customer_window)),
        }
    )


def _purchase_months(orders: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` per customer and purchase ``month``."""
    return (
        filter_dated(orders)
        .groupBy("CustomerID", month_of().alias("month"))
        .agg(total("revenue").alias("revenue"))
    )


def purchase_rhythm(orders: DataFrame, labelled: DataFrame) -> DataFrame:
    """Summarise purchase intervals per repeat customer, flagging ``overdue`` if recency exceeds the longest one."""
    gap_stats = (
        _purchase_days(orders)
        .groupBy("CustomerID")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
        .filter(col("purchase_days") > 1)
    )
    return (
        labelled.select("CustomerID", "segment", "recency")
        .join(gap_stats, "CustomerID")
        .withColumn("overdue", col("recency") > col("longest_gap_days"))
    )


def _first_purchases(orders: DataFrame) -> DataFrame:
    """Return each customer's ``first_day``, ``first_spend`` and ``days_to_repeat`` (null without a repeat purchase)."""
    return (
        _purchase_days(orders)
        .filter(col("day_no") <= 2)
        .groupBy("CustomerID")
        .agg(
            F.min("day").alias("first_day"),
            min_by(as_double("revenue"), "day").alias("first_spend"),
            F.max("gap").alias("days_to_repeat"),
        )
    )


def repeat_conversion(orders: DataFrame) -> DataFrame:
    """Compute the repeat purchase rate and median days to a second purchase day for each monthly cohort."""
    customer_count = count("*")
    repeat_count = count("days_to_repeat")
    return (
        _first_purchases(orders)
        .groupBy(month_of("first_day").alias("cohort"))
        .agg(
            customer_count.alias("customers"),
            repeat_count.alias("repeaters"),
            percent(repeat_count, customer_count).alias("conversion_pct"),
            median("days_to_repeat").alias("median_days_to_repeat"),
        )
    )


def repeat_purchase_curve(
    orders: DataFrame, spend_bands: Sequence[int] = (100, 250, 500)
) -> DataFrame:
    """Estimate the probability of a second purchase within ``days`` of the first, by first-day spend band.

    Uses the Kaplan-Meier estimator: customers without a repeat purchase are right-censored, so they stay
    in the risk set (``waiting``) only for as long as they have been observed. Returns a row for each
    duration with at least one repeat purchase. ``orders`` should be materialized.
    """
    band = array_max(
        array(
            lit(0), *(when(col("first_spend") >= start, start) for start in spend_bands)
        )
    )
    days_observed = datediff(as_of_day(orders), "first_day") - 1
    outcomes = (
        _first_purchases(orders)
        .groupBy(
            band.alias("first_spend_from_GBP"),
            coalesce("days_to_repeat", days_observed).alias("days"),
        )
        .agg(count("*").alias("ended"), count("days_to_repeat").alias("returned"))
    )
    band_window = Window.partitionBy("first_spend_from_GBP")
    survival_prob = product(1 - col("returned") / col("waiting")).over(
        band_window.orderBy("days")
    )
    return (
        outcomes.withColumn(
            "waiting", F.sum("ended").over(band_window.orderBy(desc("days")))
        )
        .filter(col("returned") > 0)
        .select(
            "first_spend_from_GBP",
            "days",
            "waiting",
            "returned",
            ((1 - survival_prob) * 100).alias("repeat_pct"),
        )
    )


def return_after_silence(
    orders: DataFrame,
    inactivity_days: Sequence[int] = range(30, 271, 30),
    horizon: int = 90,
    rule: LapsedRule = LapsedRule(),
) -> DataFrame:
    """Compute the reactivation rate within ``horizon`` days for customers whose recency reached ``silent_days``.

    Every past period of inactivity counts, provided the data covers its full horizon. ``valuable`` flags
    whether cumulative spend at that point exceeded ``rule.monetary``. ``orders`` should be materialized.
    """
    customer_window = Window.partitionBy("CustomerID").orderBy("day")
    threshold = col("silent_days")
    next_gap = col("lasted")
    is_fully_observed = datediff(as_of_day(orders), "day") >= threshold + horizon
    gap_count = count("*")
    return_count = count_if(next_gap < threshold + horizon)
    return (
        _purchase_days(orders)
        .select(
            "day",
            lead("gap").over(customer_window).alias("lasted"),
            (round_amount(total("revenue", customer_window), 2) > rule.monetary).alias(
                "valuable"
            ),
        )
        .withColumn("silent_days", explode(lit(list(inactivity_days))))
        .filter(is_fully_observed & (next_gap.isNull() | (next_gap >= threshold)))
        .groupBy("silent_days", "valuable")
        .agg(
            gap_count.alias("silences"),
            return_count.alias("returned"),
            percent(return_count, gap_count).alias("return_pct"),
        )
    )


def customer_flow(orders: DataFrame) -> DataFrame:
    """Split each month's customers and revenue into new, retained from the previous month, and reactivated.

    ``lost_customers`` counts those who bought in the previous calendar month but not in this one. Returns
    a row for every month from the first sale to the last, including months without sales.
    """
    months_since_previous = month_number("month") - lag(month_number("month")).over(
        Window.partitionBy("CustomerID").orderBy("month")
    )
    month_gap = col("months_away")
    status_conditions = {
        "new": month_gap.isNull(),
        "retained": month_gap == 1,
        "reactivated": month_gap > 1,
    }
    monthly = (
        _purchase_months(orders)
        .withColumn("months_away", months_since_previous)
        .groupBy(month_number("month").alias("sales_month"))
        .agg(
            count("*").alias("customers"),
            *(
                count_if(condition).alias(f"{status}_customers")
                for status, condition in status_conditions.items()
            ),
            *(
                round_amount(total(when(condition, col("revenue"))), 0).alias(
                    f"{status}_GBP"
                )
                for status, condition in status_conditions.items()
            ),
        )
    )
    sales_month = col("sales_month")
    month_index = col("number")
    month_ranges = monthly.withColumn(
        "until",
        coalesce(lead(sales_month).over(Window.orderBy(sales_month)) - 1, sales_month),
    )
    all_months = month_ranges.withColumn(
        "number", explode(sequence(sales_month, "until"))
    ).select(
        month_from_number(month_index).alias("month"),
        *(
            when(month_index == sales_month, col(name)).otherwise(0).alias(name)
            for name in monthly.columns[1:]
        ),
    )
    previous_customer_count = lag("customers", 1, 0).over(Window.orderBy("month"))
    return all_months.withColumn(
        "lost_customers", previous_customer_count - col("retained_customers")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue per monthly cohort and months since first purchase."""
    active_count = count("*")
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max(active_count).over(Window.partitionBy("cohort"))
    return (
        _purchase_months(orders)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
        .withColumn("months_since", month_number("month") - month_number("cohort"))
        .groupBy("cohort", "months_since")
        .agg(
            cohort_size.alias("cohort_size"),
            active_count.alias("active_customers"),
            percent(active_count, cohort_size).alias("retention_pct"),
            round_amount(total("revenue"), 0).alias("revenue_GBP"),
        )
    )


def at_risk_customers(
    customers: DataFrame, limit: int = 10, rule: LapsedRule = LapsedRule()
) -> DataFrame:
    """Return the top lapsed customers by lifetime spend."""
    return top_n(customers.filter(is_lapsed(rule)), spend_sort_order(), limit).select(
        "rank_no",
        "CustomerID",
        round_amount(to_amount("monetary"), 0).alias("lifetime_GBP"),
        "frequency",
        col("recency").alias("days_inactive"),
    )


def winback_list(
    lines: DataFrame,
    customers: DataFrame,
    num_favourites: int = 3,
    rule: LapsedRule = LapsedRule(),
) -> DataFrame:
    """Return all high-value lapsed customers from ``rfm``, with their last invoice and top stock codes by revenue.

    ``lines`` should be materialized.
    """
    lapsed = customers.filter(is_lapsed(rule))
    lapsed_lines = join_customers(
        lines, lapsed.select("CustomerID", "last_purchase_at")
    )
    last_orders = (
        lapsed_lines.filter(col("InvoiceDate") == col("last_purchase_at"))
        .groupBy("CustomerID")
        .agg(F.max("InvoiceNo").alias("last_invoice"))
    )
    product_revenue = (
        lapsed_lines.filter(col("StockCode").isNotNull())
        .groupBy("CustomerID", "StockCode")
        .agg(as_double(total(line_revenue())).alias("revenue"))
    )
    top_products = (
        top_n_per_group(
            product_revenue,
            "CustomerID",
            [desc("revenue"), "StockCode"],
            num_favourites,
        )
        .groupBy("CustomerID")
        .agg(
            sort_array(collect_list(struct("rank_no", "StockCode")))["StockCode"].alias(
                "codes"
            )
        )
    )
    return (
        lapsed.join(last_orders, "CustomerID")
        .join(top_products, "CustomerID", "left")
        .select(
            "CustomerID",
            "monetary",
            col("recency").alias("days_inactive"),
            "last_purchase_at",
            "last_invoice",
            coalesce("codes", array()).alias("favourite_codes"),
        )
    )
