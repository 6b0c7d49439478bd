"""Market basket analysis: association rules for products that are bought together."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from tillroll.operators.ranking import with_rank
from tillroll.operators.sizing import broadcast_if_small, small_tasks
from tillroll.operators.skew import INVOICE_KEY
from tillroll.sources.scratch import materialize


def _explode_next_codes(projections: DataFrame) -> DataFrame:
    """Explode each basket suffix (``rest``) into one row per ``code_no``, with the suffix that follows that code."""
    exploded = projections.select("*", posexplode("rest").alias("place", "code_no"))
    return exploded.withColumn(
        "rest", F.slice("rest", col("place") + 2, size("rest"))
    ).drop("place")


def _extend_itemsets(
    projections: DataFrame,
    itemsets: DataFrame,
    frequent_items: DataFrame,
    min_count: int,
) -> DataFrame:
    """Extend ``itemsets`` by one ``code_no`` and return the frequent extensions, identified by ``larger_no``."""
    candidates = (
        _explode_next_codes(projections)
        .groupBy("set_no", "code_no")
        .agg(F.sum("alike").alias("baskets"))
    )
    frequent = (
        candidates.filter(col("baskets") >= min_count)
        .join(itemsets.drop("baskets"), "set_no")
        .join(frequent_items, "code_no")
    )
    new_cols = {
        "larger_no": monotonically_increasing_id(),
        "codes": array_append("codes", col("StockCode")),
    }
    return materialize(
        frequent.withColumns(new_cols).drop("StockCode"), "frequent_sets"
    )


def _project_baskets(extensions: DataFrame, projections: DataFrame) -> DataFrame:
    """Project the baskets onto the extended itemsets, merging identical suffixes into one weighted row."""
    extension_lookup = broadcast_if_small(
        extensions.select("set_no", "code_no", "larger_no")
    )
    extended = _explode_next_codes(
        projections.join(extension_lookup, "set_no", "semi")
    ).join(extension_lookup, ["set_no", "code_no"])
    merged = extended.groupBy(col("larger_no").alias("set_no"), "rest").agg(
        F.sum("alike").alias("alike")
    )
    return materialize(merged, "holders")


def _find_frequent_itemsets(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted ``codes`` and support count (``baskets``) of each itemset in at least ``min_count`` baskets.

    Itemsets are extended one code at a time until no extension is frequent. Each projection row counts (``alike``)
    baskets that contain an itemset and share a suffix (``rest``) of codes that can extend it. Codes are numbered by
    ascending frequency, so each itemset is generated once and those with many projections have short suffixes.
    Tasks hold only counters, never an FP-tree of the baskets.
    """
    item_counts = materialize(
        basket_items.groupBy("StockCode").count().filter(col("count") >= min_count),
        "common_codes",
    )
    ranked_items = with_rank(item_counts, ["count", "StockCode"]).withColumn(
        "code_no", col("rank_no").cast("int")
    )
    ranked_items = materialize(
        ranked_items.select("StockCode", "code_no", "count"), "code_numbers"
    )
    frequent_items = broadcast_if_small(ranked_items.drop("count"))
    baskets = (
        basket_items.join(frequent_items, "StockCode")
        .groupBy(*INVOICE_KEY)
        .agg(collect_list("code_no").alias("rest"))
    )
    baskets = materialize(baskets.select(sort_array("rest").alias("rest")), "baskets")
    projections = _explode_next_codes(baskets).select(
        col("code_no").alias("set_no"), "rest", lit(1).alias("alike")
    )
    itemsets_by_size = [
        ranked_items.select("code_no", array("StockCode"), "count").toDF(
            "set_no", "codes", "baskets"
        )
    ]
    while not (
        extensions := _extend_itemsets(
            projections, itemsets_by_size[-1], frequent_items, min_count
        )
    ).isEmpty():
        itemsets_by_size.append(
            extensions.select(col("larger_no").alias("set_no"), "codes", "baskets")
        )
        projections = _project_baskets(extensions, projections)
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        sort_array("codes").alias("codes"), "baskets"
    )


def mine_association_rules(
    lines: DataFrame,
    min_support: float = 0.002,
    min_baskets: int = 5,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Mine association rules from a set of stock codes (``antecedent``) to one other code (``consequent``).

    A basket is the set of codes on one customer invoice. Rules come from itemsets that occur in at least
    ``min_baskets`` baskets and a ``min_support`` fraction of all baskets, and must reach ``min_confidence``.
    """
    with small_tasks(lines):
        basket_items = materialize(
            lines.select(*INVOICE_KEY, "StockCode").dropna().distinct(),
            "basket_contents",
        )
        n_baskets = basket_items.select(*INVOICE_KEY).distinct().count()
        itemsets = _find_frequent_itemsets(
            basket_items,
            max(min_baskets, math.ceil(Fraction(str(min_support)) * n_baskets)),
        )
    single_items = itemsets.filter(size("codes") == 1).select(
        col("codes")[0], "baskets"
    )
    return (
        itemsets.filter(size("codes") > 1)
        .withColumn("consequent", explode("codes"))
        .withColumn("antecedent", array_remove("codes", col("consequent")))
        .join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
        .join(single_items.toDF("consequent", "with_consequent"), "consequent")
        .withColumn("confidence", col("baskets") / col("with_antecedent"))
        .filter(col("confidence") >= min_confidence)
        .select(
            *(
                "antecedent",
                "consequent",
                "baskets",
                (col("baskets") / n_baskets).alias("support"),
                "confidence",
            ),
            (col("confidence") * n_baskets / col("with_consequent")).alias("lift"),
        )
    )
