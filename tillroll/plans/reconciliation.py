"""Reconcile the written marts against each other and against the clean lines before release."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.errors import ReconciliationError
from tillroll.functions.money import (
    to_amount,
    as_double,
    subtract_amounts,
    line_revenue,
    total,
)
from tillroll.sources.marts import (
    COUNTRY_REVENUE,
    CUSTOMER_SEGMENTS,
    MONTHLY_REVENUE,
    SEGMENT_SUMMARY,
    read_marts,
)
from tillroll.sources.tables import write_table

CHECKED_MARTS = (CUSTOMER_SEGMENTS, MONTHLY_REVENUE, COUNTRY_REVENUE, SEGMENT_SUMMARY)
# Maximum error per mart row from rounding to whole pounds.
ROUNDING_TOLERANCE = 0.5


def _check_mart_total(
    name: str, mart_df: DataFrame, column: str, expected: Column, row_tolerance: float
) -> DataFrame:
    totals = mart_df.agg(
        total(to_amount(column)).alias("actual"),
        (count("*") * row_tolerance).alias("allowed"),
    )
    return totals.withColumn("expected", expected).select(
        lit(name).alias("check_name"),
        as_double("actual").alias("actual"),
        as_double("expected").alias("expected"),
        "allowed",
        (
            F.abs(as_double(subtract_amounts("actual", "expected"))) <= col("allowed")
        ).alias("passed"),
    )


def reconcile(lines: DataFrame, root: str) -> DataFrame:
    """Reconcile the marts under ``root`` against ``lines`` and write the results to ``reconciliation``.

    A missing mart is treated as empty. If any check fails, ReconciliationError is raised after the
    results are written.
    """
    marts = read_marts(lines.sparkSession, root)
    customers = marts[CUSTOMER_SEGMENTS]
    summary = marts[SEGMENT_SUMMARY]
    revenue = lines.agg(total(line_revenue())).scalar()
    spend = customers.agg(total(to_amount("monetary"))).scalar()
    customer_count = (
        customers.agg(count("*").alias("heads")).select(to_amount("heads")).scalar()
    )
    checks = [
        _check_mart_total(
            "monthly_revenue",
            marts[MONTHLY_REVENUE],
            "revenue_GBP",
            revenue,
            ROUNDING_TOLERANCE,
        ),
        _check_mart_total(
            "country_revenue",
            marts[COUNTRY_REVENUE],
            "revenue_GBP",
            revenue,
            ROUNDING_TOLERANCE,
        ),
        _check_mart_total(
            "segment_revenue", summary, "total_GBP", spend, ROUNDING_TOLERANCE
        ),
        _check_mart_total(
            "segment_customers", summary, "customers", customer_count, 0.0
        ),
    ]
    results = write_table(
        reduce(DataFrame.unionByName, checks), f"{root}/reconciliation"
    )
    if failed_checks := results.filter(~col("passed")).collect():
        raise ReconciliationError(
            "; ".join(
                f"{row.check_name} is {row.actual} but should be {row.expected}"
                for row in failed_checks
            )
        )
    return results
