"""Business rules for invoice line validation and customer segmentation."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, startswith, when

from tillroll.functions.parsing import is_blank
from tillroll.settings import CleaningRules, LapsedRule, SegmentRules

# The five segment labels, in rule evaluation order.
CHAMPION = "Champion"
LOYAL = "Loyal Customer"
AT_RISK = "At-Risk Customer"
NEW = "New / One-Time"
REGULAR = "Regular Customer"
SEGMENTS = (CHAMPION, LOYAL, AT_RISK, NEW, REGULAR)

# Placeholder label for customers who have no dated lines or whose spend rounds to zero.
UNLABELLED = "Unlabelled"


def line_checks(rules: CleaningRules = CleaningRules()) -> dict[str, Column]:
    """Return the ordered validation checks for a parsed line, keyed by reject reason. Null counts as a failure."""
    return {
        "no_customer": isnotnull("CustomerID") & ~is_blank("CustomerID"),
        "no_invoice": isnotnull("InvoiceNo"),
        "cancelled": ~startswith("InvoiceNo", lit(rules.cancellation_prefix)),
        "bad_quantity": col("Quantity") > 0,
        "bad_price": col("UnitPrice") > 0,
        "over_cap": col("Quantity") < rules.quantity_cap,
    }


def is_valid_line(rules: CleaningRules = CleaningRules()) -> Column:
    """Combine all checks with AND, which allows predicate pushdown for the checks on string columns."""
    return reduce(and_, line_checks(rules).values())


def reject_reason(rules: CleaningRules = CleaningRules()) -> Column:
    """Return the name of the first check that a parsed line fails, or null if the line is valid."""
    checks = line_checks(rules)
    return coalesce(
        *(when(~check.eqNullSafe(True), reason) for reason, check in checks.items())
    )


def is_credit(rules: CleaningRules = CleaningRules()) -> Column:
    """Check whether a parsed line cancels a sale whose quantity and price would pass validation."""
    return (
        col("InvoiceNo").startswith(rules.cancellation_prefix)
        & (col("Quantity") < 0)
        & (col("Quantity") > -rules.quantity_cap)
        & (col("UnitPrice") > 0)
    )


def segment_label_from_thresholds(
    thresholds: Mapping[str, float] | Column, spend: str = "monetary"
) -> Column:
    """Return the first matching segment label. ``thresholds`` is a mapping or struct with the SegmentRules fields."""
    recency = col("recency")
    frequency = col("frequency")
    monetary = col(spend)
    return (
        when(
            (recency < thresholds["champion_recency"])
            & (monetary > thresholds["champion_monetary"]),
            CHAMPION,
        )
        .when(
            (recency < thresholds["loyal_recency"])
            & (frequency > thresholds["loyal_frequency"]),
            LOYAL,
        )
        .when(
            (recency > thresholds["risk_recency"])
            & (monetary > thresholds["risk_monetary"]),
            AT_RISK,
        )
        .when(frequency <= thresholds["new_frequency"], NEW)
        .otherwise(REGULAR)
    )


def segment_label(
    rules: SegmentRules = SegmentRules(), spend: str = "monetary"
) -> Column:
    """Derive a customer's segment label from recency, frequency and the column named by ``spend``."""
    return segment_label_from_thresholds(asdict(rules), spend)


def is_lapsed(rule: LapsedRule = LapsedRule()) -> Column:
    """Check whether a customer is high-value and inactive, based on the monetary and recency thresholds."""
    return (col("recency") > rule.recency) & (col("monetary") > rule.monetary)
