"""Reconciliation of the rows and revenue removed by cleaning, based on the output of ``cleaning.tally_lines``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit, when

from tillroll.functions.money import line_revenue, round_amount, multiply_amount, total
from tillroll.functions.periods import month_of
from tillroll.functions.rules import line_checks


def _sum_if(condition: Column, value: Column) -> Column:
    return coalesce(F.sum(when(condition, value)), lit(0))


def cleaning_report(line_counts: DataFrame) -> DataFrame:
    """Return a one-row summary that counts every raw row as kept, duplicate or rejected by a specific rule."""
    is_valid = col("reason").isNull()
    copies = col("copies")
    rows_before = coalesce(F.sum(copies), lit(0))
    rows_after = count_if(is_valid)
    return line_counts.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
        *(
            _sum_if(col("reason") == reason, copies).alias(reason)
            for reason in line_checks()
        ),
        _sum_if(is_valid, copies - 1).alias("duplicates"),
        count_if(is_valid & col("InvoiceDate").isNull()).alias("undated_kept"),
        count_distinct(when(is_valid, col("CustomerID"))).alias("customers"),
    )


def revenue_bridge(line_counts: DataFrame) -> DataFrame:
    """Reconcile the monthly value of all booked lines with the revenue reported in the marts.

    ``revenue_GBP`` is ``booked_GBP`` minus the amounts removed by each rule and by deduplication. Cancellations
    are negative, so dropping them increases revenue. ``unvalued_lines`` counts lines with an unparseable number.
    """
    value, copies = col("value"), col("copies")
    valued_lines = line_counts.withColumn("value", line_revenue())
    totals_by_reason = valued_lines.groupBy(month_of().alias("month"), "reason").agg(
        total(multiply_amount(value, copies)).alias("booked"),
        total(when(copies > 1, multiply_amount(value, copies - 1))).alias("surplus"),
        total(value).alias("once"),
        _sum_if(col("TotalPrice").isNull(), copies).alias("unvalued_lines"),
    )
    is_valid = col("reason").isNull()
    booked = col("booked")
    amounts = {
        "booked": booked,
        **{reason: when(col("reason") == reason, booked) for reason in line_checks()},
        "duplicates": when(is_valid, col("surplus")),
        "revenue": when(is_valid, col("once")),
    }
    return totals_by_reason.groupBy("month").agg(
        *(
            round_amount(total(amount), 2).alias(f"{name}_GBP")
            for name, amount in amounts.items()
        ),
        F.sum("unvalued_lines").alias("unvalued_lines"),
    )
