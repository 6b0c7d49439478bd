"""Assignment and revenue metrics for the five rule-based segments. Labels never depend on clustering."""

import math
from dataclasses import fields

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_replace,
    struct,
    trim,
)

from tillroll.functions.money import (
    to_amount,
    as_double,
    subtract_amounts,
    line_revenue,
    percent,
    round_amount,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    rounded_sum,
    multiply_amount,
    total,
)
from tillroll.functions.periods import month_of
from tillroll.functions.rules import (
    SEGMENTS,
    UNLABELLED,
    segment_label_from_thresholds,
    segment_label,
)
from tillroll.operators.customers import as_of_day, rfm
from tillroll.operators.skew import join_customers, salt
from tillroll.settings import SegmentRules

# Column names for the labels in SEGMENTS, in the same order.
SEGMENT_COLUMNS = ("champion", "loyal", "at_risk", "new_one_time", "regular")
RULE_SETS_PER_PASS = 10_000


def assign_segments(
    customers: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Add a ``segment`` column. Customers without a dated purchase cannot be labelled and are dropped."""
    return customers.filter(col("recency").isNotNull()).withColumn(
        "segment", segment_label(rules)
    )


def segment_summary(labelled: DataFrame) -> DataFrame:
    """Aggregate customer count, total spend, average spend and average recency per segment."""
    return labelled.groupBy("segment").agg(
        count("*").alias("customers"),
        rounded_sum("monetary").alias("total_GBP"),
        rounded_mean("monetary", 0).alias("avg_spend_GBP"),
        rounded_mean("recency", 1).alias("avg_recency_days"),
    )


def revenue_shares(labelled: DataFrame) -> DataFrame:
    """Compute each segment's share of revenue and of customers."""
    global_window = Window.partitionBy()
    customer_count = col("customers")
    spend = total(to_amount("monetary")).alias("spend")
    segment_totals = labelled.groupBy("segment").agg(
        count("*").alias("customers"), spend
    )
    return segment_totals.select(
        "segment",
        customer_count,
        rounded_percent(
            customer_count, F.sum(customer_count).over(global_window)
        ).alias("customer_pct"),
        round_amount("spend", 0).alias("total_GBP"),
        rounded_ratio("spend", customer_count, 0).alias("avg_spend_GBP"),
        rounded_percent(
            as_double("spend"), as_double(total("spend", global_window))
        ).alias("pct"),
    )


def _relabel_by_rule_sets(labelled: DataFrame, rule_set_batch: DataFrame) -> DataFrame:
    """Label each customer under every rule set in a small batch, which is sent to all tasks as a single array."""
    thresholds = explode(rule_set_batch.agg(collect_list(struct("*"))).scalar())
    return labelled.withColumn("limits", thresholds).select(
        "limits.rule_set_id",
        segment_label_from_thresholds(col("limits")).alias("segment"),
        col("segment").alias("in_force"),
        "monetary",
    )


def rule_scenarios(
    labelled: DataFrame, rule_sets: DataFrame, per_pass: int = RULE_SETS_PER_PASS
) -> DataFrame:
    """Compute each segment's size, spend and number of incoming customers under each set of thresholds.

    ``rule_sets`` has ``rule_set_id`` and the fields of SegmentRules. Rule sets are evaluated in batches
    of about ``per_pass``, with one scan of the customers per batch.
    """
    rule_sets = rule_sets.select(
        "rule_set_id", *(field.name for field in fields(SegmentRules))
    )
    num_batches = math.ceil(rule_sets.count() / per_pass)
    labels = rule_sets.select(
        "rule_set_id", explode(lit(list(SEGMENTS))).alias("segment")
    )
    labels = labels.withColumns({"in_force": lit(None), "monetary": lit(0.0)})
    for batch_id in range(num_batches):
        labels = labels.unionByName(
            _relabel_by_rule_sets(
                labelled,
                rule_sets.filter(salt(["rule_set_id"], num_batches) == batch_id),
            )
        )
    return labels.groupBy("rule_set_id", "segment").agg(
        count("in_force").alias("customers"),
        rounded_sum("monetary").alias("total_GBP"),
        count_if(col("in_force") != col("segment")).alias("moved_in"),
    )


def monthly_revenue_by_segment(orders: DataFrame, labelled: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by each customer's current segment. ``orders`` should be materialized."""
    month_total = total("revenue", Window.partitionBy("month"))
    return (
        join_customers(orders, labelled.select("CustomerID", "segment"), "left")
        .fillna(UNLABELLED, "segment")
        .withColumn("month", month_of())
        .groupBy("month", "segment")
        .agg(
            round_amount(total("revenue"), 0).alias("revenue_GBP"),
            count_distinct("InvoiceNo").alias("invoices"),
            count_distinct("CustomerID").alias("customers"),
            total("revenue").alias("revenue"),
        )
        .withColumn(
            "pct_of_month", percent(as_double("revenue"), as_double(month_total))
        )
        .drop("revenue")
    )


def country_mix(orders: DataFrame, labelled: DataFrame) -> DataFrame:
    """Break down each country's customers by segment.

    Orders are pre-aggregated to one row per customer and country to avoid skew in the join.
    """
    customer_revenue = orders.groupBy("CustomerID", "Country").agg(
        total("revenue").alias("revenue")
    )
    return (
        customer_revenue.join(labelled.select("CustomerID", "segment"), "CustomerID")
        .groupBy("Country")
        .agg(
            *(
                count_if(col("segment") == segment).alias(name)
                for segment, name in zip(SEGMENTS, SEGMENT_COLUMNS, strict=True)
            ),
            count("*").alias("customers"),
            round_amount(total("revenue"), 0).alias("revenue_GBP"),
        )
    )


def cancellation_impact(
    labelled: DataFrame, credits: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Compute the net spend and segment customers would have if ``credits`` were subtracted instead of dropped."""
    cancellations = credits.groupBy("CustomerID").agg(
        count("*").alias("credit_lines"),
        round_amount(total(multiply_amount(line_revenue(), -1)), 2).alias(
            "cancelled_GBP"
        ),
    )
    return (
        labelled.join(cancellations, "CustomerID")
        .withColumn(
            "net_GBP",
            as_double(
                subtract_amounts(to_amount("monetary"), to_amount("cancelled_GBP"))
            ),
        )
        .select(
            "CustomerID",
            "monetary",
            "credit_lines",
            "cancelled_GBP",
            "net_GBP",
            "segment",
            segment_label(rules, spend="net_GBP").alias("net_segment"),
        )
    )


def find_id_variants(
    orders: DataFrame, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Find customer IDs that normalize to the same ``account``, and the segment they would have if merged.

    IDs are matched exactly everywhere else, so a spreadsheet's "7.0" or a padded " 7" splits a
    customer's history and can change their segment. Every ID with a clean line is considered, even if
    it has no segment on its own. ``orders`` should be materialized.
    """
    as_of = as_of_day(orders)

    def summarise_customers(df: DataFrame) -> DataFrame:
        spend = df.groupBy("CustomerID").agg(
            round_amount(total("revenue"), 2).alias("monetary")
        )
        labels = assign_segments(rfm(df, as_of), rules).select("CustomerID", "segment")
        return spend.join(labels, "CustomerID", "left").fillna(UNLABELLED, "segment")

    normalized_id = regexp_replace(trim("CustomerID"), r"^(\d+)\.0+\z", "$1")
    unmerged = summarise_customers(orders).select(normalized_id.alias("account"), "*")
    merged = summarise_customers(orders.withColumn("CustomerID", normalized_id)).toDF(
        "account", "merged_monetary", "merged_segment"
    )
    variant_counts = orders.groupBy(normalized_id.alias("account")).agg(
        count_distinct("CustomerID").alias("variants")
    )
    return unmerged.join(variant_counts.filter(col("variants") > 1), "account").join(
        merged, "account"
    )
