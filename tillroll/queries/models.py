"""Model queries: customer clustering, churn risk, spend forecasts and product recommendations."""

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.models import (
    baskets,
    centres,
    diagnostics,
    mixture,
    recommendations,
    repurchase,
    spend,
)
from tillroll.models.scaling import Z_COLUMNS, Scaling
from tillroll.operators import clusters
from tillroll.operators.cleaning import valid_lines
from tillroll.parallel import run_concurrently
from tillroll.plans import campaigns
from tillroll.queries.shop import Shop
from tillroll.sources.scratch import make_scratch_path


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven standardised model features for customers with no missing features."""
    customers = Shop(spark, data_dir).features()
    return Scaling.fit(customers).apply(customers).select("CustomerID", *Z_COLUMNS)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four k-means clusters, with its centre and the squared distance to it."""
    return (
        Shop(spark, data_dir)
        .clustered()
        .select("CustomerID", "cluster", "centre", "sq_distance")
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size and average recency, order count and spend."""
    return clusters.cluster_profile(Shop(spark, data_dir).clustered())


def top_customers_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by spend in each cluster."""
    return clusters.top_customers_per_cluster(Shop(spark, data_dir).clustered())


def cluster_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the k-means clusters against the rule-based segments."""
    return clusters.cluster_segment_crosstab(Shop(spark, data_dir).clustered())


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest manually defined centre in ``start_centres``."""
    shop = Shop(spark, data_dir)
    customers = shop.features()
    return centres.assign_nearest_centre(
        customers, shop.table("start_centres"), Scaling.fit(customers)
    )


def kmeans_from_start_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialised from ``start_centres`` so that cluster IDs are stable across runs."""
    shop = Shop(spark, data_dir)
    return centres.run_kmeans_from_centres(
        shop.features(),
        shop.table("start_centres"),
        shop.settings.clusters.max_iterations,
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cost and silhouette score for two to eight clusters."""
    shop = Shop(spark, data_dir)
    return diagnostics.compare_cluster_counts(
        shop.features(), settings=shop.settings.clusters
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between four-cluster models fitted with five different seeds."""
    shop = Shop(spark, data_dir)
    return diagnostics.evaluate_seed_stability(
        shop.features(), settings=shop.settings.clusters
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the history, then reload it to score customers from the history and feed."""
    shop = Shop(spark, data_dir)
    model_dir = make_scratch_path(spark, "model")
    campaigns.fit_and_save(shop.features(), model_dir, shop.settings.clusters)
    return campaigns.score_with_saved_model(
        shop.features_with_feed(), model_dir, make_scratch_path(spark, "scores")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift after adding the feed, and flag whether a saved model needs refitting."""
    shop = Shop(spark, data_dir)
    baseline, current = run_concurrently(
        spark, call, [shop.features, shop.features_with_feed]
    ).values()
    return diagnostics.compute_feature_drift(baseline, current)


def soft_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's membership probabilities for the four mixture components."""
    shop = Shop(spark, data_dir)
    return mixture.fit_soft_segments(shop.features(), shop.settings.clusters)


def repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted 90-day repurchase probability and the actual outcome."""
    return repurchase.run_backtest(
        Shop(spark, data_dir).stored_lines("Description")
    ).predictions


def repurchase_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual repurchases by decile, and report how many churners a campaign would reach."""
    backtest = repurchase.run_backtest(
        Shop(spark, data_dir).stored_lines("Description")
    )
    return repurchase.compute_lift(backtest.predictions).withColumn(
        "method", lit(backtest.method)
    )


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's purchase probability and expected spend over the next 90 days."""
    shop = Shop(spark, data_dir)
    return spend.forecast_spend(
        shop.stored_lines("Description"), rules=shop.settings.segments
    )


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for stock codes that are bought together."""
    return baskets.mine_association_rules(Shop(spark, data_dir).lines())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each customer has not yet bought, and backtest them against purchases in the feed."""
    shop = Shop(spark, data_dir)
    return recommendations.backtest_offers(
        shop.lines(), valid_lines(shop.feed(), shop.settings.cleaning)
    )
