"""Clustering diagnostics: choice of k, stability across seeds, and input feature drift."""

from collections.abc import Iterable
from dataclasses import replace
from itertools import combinations

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    ln,
    row_number,
    struct,
    try_divide,
    when,
)

from tillroll.functions.money import percent
from tillroll.models.centres import assign, centre_array
from tillroll.models.kmeans import fit_centres, with_vectors
from tillroll.models.scaling import (
    MODEL_FEATURES,
    Point,
    filter_complete_features,
    training_points,
)
from tillroll.operators.distributions import rank_bands
from tillroll.parallel import CONCURRENT_JOBS, run_concurrently
from tillroll.settings import ClusterSettings

# By the usual rule of thumb, a population stability index above this is a major shift.
MAJOR_DRIFT_THRESHOLD = 0.25
TRIAL_SCHEMA = (
    "struct<k int, customers bigint, centres array<array<double>>, sizes array<bigint>, "
    "cost double, silhouette double>"
)
MAX_CUSTOMERS_FOR_PARALLEL_FITS = 4_000_000


def _max_concurrent_fits(points: DataFrame) -> int:
    """Return how many fits to run at once. Large fits run serially, since Spark ML caches the points for each."""
    return CONCURRENT_JOBS if points.count() <= MAX_CUSTOMERS_FOR_PARALLEL_FITS else 1


def compare_cluster_counts(
    customers: DataFrame,
    k_values: Iterable[int] = range(2, 9),
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Fit k-means for each k, report its centres, sizes, cost and silhouette, and flag the best k.

    The silhouette uses squared distances, so it is computed from per-cluster sums instead of pairwise.
    Any k above the number of distinct points is omitted.
    """
    spark = customers.sparkSession
    with training_points(customers) as (_, points):

        def evaluate_k(k: int) -> Column | None:
            centres = fit_centres(points, replace(settings, k=k))
            if len(centres) < k:
                return None
            assigned = assign(points, centres)
            size_exprs = [
                count_if(col("cluster") == cluster_id) for cluster_id in range(k)
            ]
            cost, *sizes = assigned.agg(F.sum("sq_distance"), *size_exprs).first()
            silhouette = ClusteringEvaluator(predictionCol="cluster").evaluate(
                with_vectors(assigned)
            )
            values = (k, sum(sizes), centre_array(centres), sizes, cost, silhouette)
            return struct(*map(lit, values)).cast(TRIAL_SCHEMA)

        results = run_concurrently(
            spark, evaluate_k, k_values, _max_concurrent_fits(points)
        )
    trials = [row for row in results.values() if row is not None]
    table = spark.tvf.inline(array(*trials).cast(f"array<{TRIAL_SCHEMA}>"))
    return table.withColumn(
        "is_best", row_number().over(Window.orderBy(desc("silhouette"), "k")) == 1
    )


def compute_cluster_agreement(contingency: DataFrame, *keys: str) -> DataFrame:
    """Compare two clusterings, given their contingency table of ``cluster_a``, ``cluster_b`` and ``count``.

    ``adjusted_rand_index`` is 1 for clusterings that are identical up to relabelling and about 0 for
    independent ones. ``kept_together_pct`` is the purity: the percentage of customers in the most common
    ``cluster_b`` of their ``cluster_a``.
    """
    size = col("count").cast("double")
    cells = contingency.withColumns(
        {
            "size_a": F.sum(size).over(Window.partitionBy(*keys, "cluster_a")),
            "size_b": F.sum(size).over(Window.partitionBy(*keys, "cluster_b")),
            "part_no": row_number().over(
                Window.partitionBy(*keys, "cluster_a").orderBy(size.desc())
            ),
        }
    )

    def count_pairs(group_size: Column) -> Column:
        return F.sum(size * (group_size - 1)) / 2

    pairs_both = count_pairs(size)
    pairs_a = count_pairs(col("size_a"))
    pairs_b = count_pairs(col("size_b"))
    expected_pairs = try_divide(pairs_a * pairs_b, F.sum(size) * (F.sum(size) - 1) / 2)
    # The index is 0/0 only if both clusterings are trivial and identical.
    ari = coalesce(
        try_divide(
            pairs_both - expected_pairs, (pairs_a + pairs_b) / 2 - expected_pairs
        ),
        lit(1.0),
    )
    return cells.groupBy(*keys).agg(
        F.sum("count").alias("customers"),
        ari.alias("adjusted_rand_index"),
        percent(F.sum(when(col("part_no") == 1, size)), F.sum(size)).alias(
            "kept_together_pct"
        ),
    )


def evaluate_seed_stability(
    customers: DataFrame,
    seeds: Iterable[int] = range(1, 6),
    settings: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Fit with each seed and report the ``compute_cluster_agreement`` metrics and both costs for every seed pair.

    A single pass assigns the customers under all fits and counts each combination of clusters; the
    pairwise comparisons are derived from those counts.
    """
    with training_points(customers) as (scaling, points):

        def fit_with_seed(seed: int) -> list[Point]:
            return fit_centres(points, replace(settings, seed=seed))

        centres_by_seed = run_concurrently(
            customers.sparkSession, fit_with_seed, seeds, _max_concurrent_fits(points)
        )
    assigned = scaling.apply(customers)
    for i, centres in enumerate(centres_by_seed.values()):
        renames = {"cluster": f"cluster_{i}", "sq_distance": f"cost_{i}"}
        assigned = assign(assigned, centres).withColumnsRenamed(renames)
    fit_indices = range(len(centres_by_seed))
    assignment_counts = assigned.groupBy(*(f"cluster_{i}" for i in fit_indices)).agg(
        count("*").alias("count"),
        *(F.sum(f"cost_{i}").alias(f"cost_{i}") for i in fit_indices),
    )

    def alias_fit_columns(suffix: str, fit_index: int, seed: int) -> list[Column]:
        values = {
            "seed": lit(seed),
            "cluster": col(f"cluster_{fit_index}"),
            "cost": col(f"cost_{fit_index}"),
        }
        return [value.alias(f"{name}_{suffix}") for name, value in values.items()]

    comparisons = [
        struct(*alias_fit_columns("a", *a), *alias_fit_columns("b", *b))
        for a, b in combinations(enumerate(centres_by_seed), 2)
    ]
    pairwise = assignment_counts.select("count", inline(array(*comparisons)))
    keys = ["seed_a", "seed_b"]
    contingency = pairwise.groupBy(*keys, "cluster_a", "cluster_b").agg(
        F.sum("count").alias("count")
    )
    costs = pairwise.groupBy(*keys).agg(
        F.sum("cost_a").alias("cost_a"), F.sum("cost_b").alias("cost_b")
    )
    return compute_cluster_agreement(contingency, *keys).join(costs, keys)


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Measure the drift of each model feature from the ``baseline`` customers that a model was fitted on.

    ``stability_index`` is the population stability index (PSI) over exact baseline quantiles, deciles by
    default, and is 0 for identical distributions. Bin counts are smoothed by adding 0.5 so that the
    logarithm is defined for empty bins. ``refit`` flags a major shift.
    """
    bin_exprs = rank_bands(filter_complete_features(baseline), MODEL_FEATURES, n_bins)
    binned_features = [
        struct(
            lit(name).alias("feature"),
            bin_expr.alias("band"),
            col(name).cast("double").alias("value"),
        )
        for name, bin_expr in bin_exprs.items()
    ]
    baseline_binned, current_binned = (
        filter_complete_features(customers).select(
            lit(period).alias("period"), inline(array(*binned_features))
        )
        for period, customers in (("before", baseline), ("now", current))
    )
    counts = (
        baseline_binned.unionByName(current_binned)
        .groupBy("feature", "band")
        .pivot("period", ["before", "now"])
        .agg(count("value").alias("customers"), F.sum("value").alias("total"))
        .fillna(0)
    )

    def bin_share(period: str) -> Column:
        smoothed = col(f"{period}_customers") + 0.5
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    return (
        counts.withColumn(
            "shift",
            (bin_share("now") - bin_share("before"))
            * ln(bin_share("now") / bin_share("before")),
        )
        .groupBy("feature")
        .agg(
            try_divide(F.sum("before_total"), F.sum("before_customers")).alias(
                "mean_before"
            ),
            try_divide(F.sum("now_total"), F.sum("now_customers")).alias("mean_now"),
            F.sum("shift").alias("stability_index"),
            (F.sum("shift") > MAJOR_DRIFT_THRESHOLD).alias("refit"),
        )
    )
