"""Validate fitted models against brute-force NumPy reference implementations."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_rows,
    clean,
    configured,
    create_df,
    make_line,
    run_sql,
)
from tillroll.errors import NoDataError
from tillroll.models import diagnostics, repurchase, spend
from tillroll.models.centres import MAX_CENTRES_IN_PLAN, assign_nearest_centre
from tillroll.models.kmeans import ClusterModel, cluster
from tillroll.models.mixture import fit_soft_segments
from tillroll.models.scaling import MODEL_FEATURES, Z_COLUMNS, Scaling
from tillroll.operators.segments import assign_segments
from tillroll.queries import (
    customers_sql,
    models,
    models_sql,
    quality_sql,
    segments_sql,
    shop_sql,
)
from tillroll.queries.shop import Shop
from tillroll.settings import ClusterSettings

FEATURE_SCHEMA = ", ".join(
    ["CustomerID string", *(f"{name} double" for name in MODEL_FEATURES)]
)


def create_features_df(spark, points):
    return create_df(
        spark,
        [(str(i), *map(float, row)) for i, row in enumerate(points)],
        FEATURE_SCHEMA,
    )


def table(data_dir: str, sql: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns).set_index("CustomerID").sort_index()


def collect_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("CustomerID").sort_index()


def squared_distances(points, centres) -> np.ndarray:
    return np.square(np.asarray(points)[:, None] - np.asarray(centres)).sum(axis=2)


def assert_converged(points: np.ndarray, centres: np.ndarray) -> None:
    """Assert that no cluster is empty and recomputing the centres would reduce the cost by less than 5%."""
    labels = squared_distances(points, centres).argmin(axis=1)
    assert set(labels) == set(range(len(centres)))
    means = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(centres))]
    )
    assert (
        np.square(points - means[labels]).sum()
        > 0.95 * np.square(points - centres[labels]).sum()
    )


def assert_assigned_to_nearest_centre(
    points: np.ndarray, assignments: pd.DataFrame
) -> np.ndarray:
    centres = np.stack(assignments.groupby("cluster").centre.first())
    assert (
        squared_distances(points, centres).argmin(axis=1) == assignments.cluster
    ).all()
    np.testing.assert_allclose(
        squared_distances(points, centres).min(axis=1),
        assignments.sq_distance,
        atol=1e-9,
    )
    return centres


def test_scaling_matches_spark_ml_pipeline(spark):
    points = np.random.default_rng(1).lognormal(size=(30, 7))
    points[:, 3], points[0, 0] = 2.0, np.nan
    features_df = create_features_df(spark, points)
    assembler = VectorAssembler(
        inputCols=list(MODEL_FEATURES), outputCol="plain", handleInvalid="skip"
    )
    pipeline = Pipeline(
        stages=[
            assembler,
            StandardScaler(inputCol="plain", outputCol="z", withMean=True),
        ]
    )
    expected = [
        (row.CustomerID, *row.z)
        for row in pipeline.fit(features_df).transform(features_df).collect()
    ]
    assert_rows(
        Scaling.fit(features_df).apply(features_df).select("CustomerID", *Z_COLUMNS),
        expected,
    )


def test_kmeans_assigns_each_customer_to_nearest_of_four_converged_centres(spark, shop):
    points = table(shop, models_sql.SCALED_FEATURES)
    assignments = collect_by_customer(models.kmeans_clusters(spark, shop))
    assert list(assignments.index) == list(points.index)
    centres = assert_assigned_to_nearest_centre(points.to_numpy(), assignments)
    assert len(centres) == 4 and list(centres[:, 2]) == sorted(
        centres[:, 2], reverse=True
    )
    assert_converged(points.to_numpy(), centres)


def test_kmeans_is_independent_of_row_order_and_partitioning(spark):
    features_df = create_features_df(
        spark, np.random.default_rng(1).uniform(size=(600, 7))
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        shuffled_model = ClusterModel.fit(
            features_df.repartition(5).sortWithinPartitions("monetary")
        )
    np.testing.assert_allclose(
        shuffled_model.centres, ClusterModel.fit(features_df).centres, atol=1e-12
    )


@pytest.mark.parametrize(
    ("spends", "clusters"),
    [([5], 1), ([5, 5, 9], 2), ([0] * 300 + [0.01, 10_000, 10_000_000], 4)],
)
def test_kmeans_finds_as_many_clusters_as_distinct_points_allow(
    spark, spends, clusters
):
    clustered_df = cluster(
        create_features_df(spark, [(1, 1, amount, 1, 1, 1, 0) for amount in spends])
    )
    assert clustered_df.select("cluster").distinct().count() == clusters
    assert clustered_df.select("cluster", "monetary").distinct().count() == clusters


def test_scaling_zeroes_constant_features_and_drops_incomplete_rows(spark):
    points = [(i, *[0.1] * 6) for i in range(99)] + [(float("nan"), *[7] * 6)]
    features_df = create_features_df(spark, points).repartition(7)
    scaled = Scaling.fit(features_df).apply(features_df).select(*Z_COLUMNS).toPandas()
    assert len(scaled) == 99
    np.testing.assert_allclose(
        [scaled.mean(), scaled.std()], [[0] * 7, [1] + [0] * 6], atol=1e-12
    )


def test_cluster_reports_use_consistent_assignments(spark, awkward_shop):
    customers = table(awkward_shop, segments_sql.SEGMENT_LABELS)
    customers["cluster"] = collect_by_customer(
        models.kmeans_clusters(spark, awkward_shop)
    ).cluster
    clusters = customers.groupby("cluster")

    profile = (
        models.cluster_profile(spark, awkward_shop)
        .toPandas()
        .set_index("cluster")
        .sort_index()
    )
    assert list(profile.pop("customers")) == list(clusters.size())
    errors = np.abs(
        profile.to_numpy()
        - clusters[["recency", "frequency", "monetary"]].mean().to_numpy()
    )
    assert (errors <= np.array([0.05, 0.05, 0.5]) + 1e-9).all()

    top_customers = (
        customers.sort_values(["monetary", "CustomerID"], ascending=[False, True])
        .groupby("cluster")
        .head(3)
    )
    top_customers = top_customers.assign(
        rank_no=top_customers.groupby("cluster").cumcount() + 1
    ).reset_index()
    expected = top_customers[
        ["cluster", "rank_no", "CustomerID", "monetary", "segment"]
    ].itertuples(index=False)
    assert_rows(models.top_customers_per_cluster(spark, awkward_shop), expected)

    crosstab = (
        customers.groupby(["cluster", "segment"])
        .monetary.agg(["size", "sum"])
        .reset_index()
    )
    crosstab["pct"] = (
        100 * crosstab["size"] / crosstab.groupby("cluster")["size"].transform("sum")
    )
    crosstab["in_segment"] = crosstab.groupby("segment")["size"].transform("sum")
    assert_rows(
        models.cluster_segment_crosstab(spark, awkward_shop),
        crosstab.itertuples(index=False),
    )


def test_kmeans_from_start_centres_matches_twenty_lloyd_iterations(spark, shop):
    features = table(shop, customers_sql.CUSTOMER_FEATURES)[
        list(MODEL_FEATURES)
    ].dropna()
    start_centres = (
        pd.read_parquet(f"{shop}/start_centres.parquet")
        .set_index("centre_id")
        .sort_index()[features.columns]
    )
    start_centres = start_centres[np.isfinite(start_centres).all(axis=1)]
    points, centres = (
        ((pdf - features.mean()) / features.std()).to_numpy()
        for pdf in (features, start_centres)
    )
    for _ in range(20):
        labels = squared_distances(points, centres).argmin(axis=1)
        for label in set(labels):
            centres[label] = points[labels == label].mean(axis=0)
    labels, costs = squared_distances(points, centres).argmin(
        axis=1
    ), squared_distances(points, centres).min(axis=1)
    unscaled_centres = (
        centres * features.std().to_numpy() + features.mean().to_numpy()
    ).tolist()
    expected = [
        (
            centre_id,
            int((labels == label).sum()),
            float(costs[labels == label].sum()),
            *unscaled_centres[label],
        )
        for label, centre_id in enumerate(start_centres.index)
    ]
    assert_rows(models.kmeans_from_start_centres(spark, shop), expected)


def test_assign_nearest_centre_handles_many_centres_and_raises_if_none_are_valid(spark):
    def assign_to_centres(num_centres: int, value: Column):
        centres_df = (
            spark.range(num_centres)
            .toDF("centre_id")
            .withColumns(dict.fromkeys(["centre_name", *MODEL_FEATURES], value))
        )
        return assign_nearest_centre(
            create_features_df(spark, [[41.6] * 7]),
            centres_df,
            Scaling((0.0,) * 7, (1.0,) * 7),
        )

    for num_centres in (MAX_CENTRES_IN_PLAN, 1001, 20_000):
        assert assign_to_centres(num_centres, col("centre_id")).first()[1:] == (
            42,
            "42",
            pytest.approx(7 * 0.4**2),
        )
    with pytest.raises(NoDataError):
        assign_to_centres(2, lit(float("nan")))


def test_assigning_to_single_centre_does_not_skew_partitions(spark):
    feature_exprs = [f"double(id) AS {name}" for name in MODEL_FEATURES]
    features_df = spark.range(400, numPartitions=4).selectExpr(
        "string(id) AS CustomerID", *feature_exprs
    )
    centres_df = spark.range(1).selectExpr(
        "id AS centre_id", "'only' AS centre_name", *feature_exprs
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assigned_df = assign_nearest_centre(
            features_df, centres_df, Scaling((0.0,) * 7, (1.0,) * 7)
        )
        partition_counts_df = assigned_df.groupBy(
            spark_partition_id(), "centre_name"
        ).count()
        assert_rows(
            partition_counts_df,
            [(partition_id, "only", 100) for partition_id in range(4)],
        )


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for sq_distances, label in zip(
        squared_distances(points, points), labels, strict=True
    ):
        num_peers = (labels == label).sum() - 1
        intra_distance = sq_distances[labels == label].sum() / max(num_peers, 1)
        inter_distance = min(
            sq_distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if num_peers
            else 0
        )
    return float(np.mean(scores))


def test_cluster_count_is_chosen_by_exact_silhouette_score(spark, awkward_shop):
    points = table(awkward_shop, models_sql.SCALED_FEATURES).to_numpy()
    trials = sorted(models.choose_cluster_count(spark, awkward_shop).collect())
    assert [(trial.k, len(trial.centres)) for trial in trials] == [
        (k, k) for k in range(2, 9)
    ]
    for trial in trials:
        sq_distances = squared_distances(points, trial.centres)
        assert_converged(points, np.array(trial.centres))
        assert (trial.customers, trial.sizes) == (
            len(points),
            np.bincount(sq_distances.argmin(axis=1)).tolist(),
        )
        assert trial.cost == pytest.approx(sq_distances.min(axis=1).sum())
        assert trial.silhouette == pytest.approx(
            silhouette(points, sq_distances.argmin(axis=1))
        )
    assert [trial for trial in trials if trial.is_best] == [
        max(trials, key=lambda trial: trial.silhouette)
    ]


@pytest.mark.parametrize(("spends", "tried"), [([1, 1], []), ([1, 1, 2, 2, 7], [2, 3])])
def test_compare_cluster_counts_skips_k_above_distinct_point_count(
    spark, spends, tried
):
    features_df = create_features_df(
        spark, [(1, 1, amount, 1, 1, 1, 0) for amount in spends]
    )
    trials = diagnostics.compare_cluster_counts(features_df, [2, 3, 4]).collect()
    assert sorted(trial.k for trial in trials) == tried


def test_cluster_stability_matches_brute_force_pair_counting(spark, awkward_shop):
    rows_by_seeds = {
        (row.seed_a, row.seed_b): row
        for row in models.cluster_stability(spark, awkward_shop).collect()
    }
    assert sorted(rows_by_seeds) == list(combinations(range(1, 6), 2))
    min_ari_row = min(rows_by_seeds.values(), key=lambda row: row.adjusted_rand_index)
    customers_df = assign_segments(Shop(spark, awkward_shop).features())
    fits = [
        collect_by_customer(cluster(customers_df, ClusterSettings(seed=seed)))
        for seed in min_ari_row[:2]
    ]
    same_cluster_a, same_cluster_b = (
        np.array([a == b for a, b in combinations(fit.cluster, 2)]) for fit in fits
    )
    chance_rate = same_cluster_a.mean() * same_cluster_b.mean()
    ari = ((same_cluster_a & same_cluster_b).mean() - chance_rate) / (
        (same_cluster_a.mean() + same_cluster_b.mean()) / 2 - chance_rate
    )
    purity_pct = (
        100
        * pd.crosstab(fits[0].cluster, fits[1].cluster).max(axis=1).sum()
        / len(fits[0])
    )
    assert ari < 1
    assert min_ari_row[2:] == pytest.approx(
        (len(fits[0]), ari, purity_pct, *(fit.sq_distance.sum() for fit in fits))
    )


def test_saved_model_scores_new_customers_without_refitting(
    spark, awkward_shop, tmp_path
):
    scored_df = models.score_with_saved_model(spark, awkward_shop)
    features_df = scored_df.select("CustomerID", "is_new", "features")
    assert_matches_sql(
        features_df, awkward_shop, models_sql.FEATURES_UNDER_SAVED_SCALING
    )
    assignments = collect_by_customer(scored_df)
    model = ClusterModel.fit(Shop(spark, awkward_shop).features())
    np.testing.assert_allclose(
        assert_assigned_to_nearest_centre(np.stack(assignments.features), assignments),
        model.centres,
        atol=1e-12,
    )
    model.save(spark, str(tmp_path))
    assert ClusterModel.load(spark, str(tmp_path)) == model


def log_joint(points: np.ndarray, responsibilities: np.ndarray) -> np.ndarray:
    """Return log(weight * density) per point and component of the Gaussian mixture implied by the responsibilities."""
    log_probs = []
    for weights in responsibilities.T:
        centred = points - np.average(points, axis=0, weights=weights)
        covariance = (centred.T * weights) @ centred / weights.sum() + 1e-6 * np.eye(
            points.shape[1]
        )
        sq_mahalanobis = (centred * np.linalg.solve(covariance, centred.T).T).sum(
            axis=1
        )
        log_probs.append(
            np.log(weights.mean())
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + sq_mahalanobis) / 2
        )
    return np.column_stack(log_probs)


def test_soft_segments_match_mixture_posterior_and_outperform_single_gaussian(
    spark, sample_shop
):
    points = table(sample_shop, models_sql.SCALED_FEATURES).to_numpy()
    result = collect_by_customer(models.soft_segments(spark, sample_shop))
    responsibilities = np.stack(result.probabilities)
    np.testing.assert_allclose(responsibilities.sum(axis=1), 1)
    assert (result.component == responsibilities.argmax(axis=1)).all()
    assert (result.confidence == responsibilities.max(axis=1)).all()
    joint_log_probs = log_joint(points, responsibilities)
    log_likelihoods = np.logaddexp.reduce(joint_log_probs, axis=1)
    assert (
        log_likelihoods.mean() > log_joint(points, np.ones((len(points), 1))).mean() + 1
    )
    assert (
        np.abs(
            np.exp(joint_log_probs - log_likelihoods[:, None]) - responsibilities
        ).mean()
        < 0.01
    )


def test_soft_segments_handle_fewer_customers_than_components(spark):
    result = collect_by_customer(
        fit_soft_segments(create_features_df(spark, [[1] * 7, [1] * 7, [2] * 7]))
    )
    np.testing.assert_allclose(
        np.stack(result.probabilities), np.eye(4)[[1, 1, 0]], atol=1e-9
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return float(
        (
            np.sign(scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()) + 1
        ).mean()
        / 2
    )


def test_repurchase_model_outperforms_recency_baseline_on_holdout(spark, sample_shop):
    purchase_dates = (
        table(sample_shop, quality_sql.CLEAN_TRANSACTIONS)
        .InvoiceDate.dropna()
        .dt.normalize()
    )
    cutoff = purchase_dates.max() - timedelta(days=89)
    last_purchase_dates = (
        purchase_dates[purchase_dates < cutoff].groupby("CustomerID").max()
    )
    result = collect_by_customer(models.repurchase_model(spark, sample_shop))
    assert result.recency.to_dict() == (cutoff - last_purchase_dates).dt.days.to_dict()
    assert list(result.bought_again) == list(
        result.index.isin(purchase_dates[purchase_dates >= cutoff].index)
    )
    assert result.probability.between(0, 1).all()
    labels = result.bought_again
    assert area_under_roc(result.probability, labels) > area_under_roc(
        -result.recency, labels
    )


def test_backtest_has_no_holdout_leakage_and_reports_exact_auc(spark, awkward_shop):
    lines_df = Shop(spark, awkward_shop).stored_lines()
    backtest = repurchase.run_backtest(lines_df)
    max_date = lines_df.agg(F.max("InvoiceDate")).first()[0].date()
    filtered_df = lines_df.where(
        ~col("InvoiceDate")
        .cast("date")
        .between(max_date - timedelta(89), max_date - timedelta(9))
    )
    result = collect_by_customer(backtest.predictions)
    filtered_result = collect_by_customer(
        repurchase.run_backtest(filtered_df).predictions
    )
    assert filtered_result.bought_again.sum() < result.bought_again.sum()
    np.testing.assert_allclose(
        filtered_result.probability, result.probability, atol=1e-6
    )
    assert backtest.model_auc == pytest.approx(
        area_under_roc(result.probability, result.bought_again)
    )
    assert backtest.recency_auc == pytest.approx(
        area_under_roc(-result.recency, result.bought_again)
    )


def test_backtest_falls_back_to_recency_rule_with_insufficient_history(spark):
    purchase_dates = {
        "1": date(2024, 1, 1),
        "2": date(2024, 1, 21),
        "3": date(2024, 4, 29),
    }
    backtest = repurchase.run_backtest(
        clean(
            spark,
            *(
                make_line(customer_id, at=str(day))
                for customer_id, day in purchase_dates.items()
            ),
        )
    )
    assert_rows(
        backtest.predictions, [("1", 30.0, False, 0.75), ("2", 10.0, False, 0.9)]
    )
    assert (backtest.method, backtest.model_auc) == ("recency rule", None)


def test_lift_counts_outcomes_by_band_without_splitting_ties(spark):
    predictions = [
        (0.1, False),
        (0.1, False),
        (0.1, True),
        (0.3, False),
        (0.5, True),
        (0.7, False),
        *[(0.9, True)] * 2,
    ]
    assert_rows(
        repurchase.compute_lift(
            create_df(spark, predictions, "probability double, bought_again boolean"),
            bands=4,
        ),
        [
            (1, 3, 10.0, 100 / 3, 50.0),
            (2, 1, 30.0, 0.0, 75.0),
            (3, 2, 60.0, 50.0, 100.0),
            (4, 2, 90.0, 100.0, 100.0),
        ],
    )


def test_cumulative_churn_gain_exceeds_random_baseline(spark, sample_shop):
    bands = models.repurchase_lift(spark, sample_shop).toPandas().sort_values("band")
    assert list(bands.band) == list(range(1, 11))
    customers_reached_pct = 100 * bands.customers.cumsum() / bands.customers.sum()
    assert (bands.churners_reached_pct > customers_reached_pct)[:-1].all()


def test_spend_forecast_ranks_holdout_better_than_previous_period_baseline(
    spark, sample_shop
):
    lines = table(sample_shop, quality_sql.CLEAN_TRANSACTIONS).dropna(
        subset="InvoiceDate"
    )
    cutoff = lines.InvoiceDate.max().normalize() - timedelta(days=89)
    forecast = collect_by_customer(
        spend.forecast_spend(Shop(spark, sample_shop).stored_lines(), cutoff.date())
    )

    def sum_period_spend(start: pd.Timestamp) -> pd.Series:
        period_lines = lines[
            lines.InvoiceDate.between(
                start, start + timedelta(days=90), inclusive="left"
            )
        ]
        return (
            period_lines.TotalPrice.groupby("CustomerID")
            .sum()
            .reindex(forecast.index, fill_value=0)
        )

    actual_ranks = sum_period_spend(cutoff).rank()
    baseline_ranks = sum_period_spend(cutoff - timedelta(days=90)).rank()
    assert (
        forecast.expected_GBP.rank().corr(actual_ranks)
        > baseline_ranks.corr(actual_ranks)
        > 0
    )


@pytest.mark.parametrize(
    ("start", "days", "tolerance"),
    [(date(2024, 11, 30), 63, 0.15), (date(2024, 9, 1), 90, 0.2)],
    ids=["feed", "autumn"],
)
def test_spend_forecast_matches_actual_spend_within_tolerance(
    spark, large_shop, start, days, tolerance
):
    """The total must be within the relative tolerance, and the top spender's forecast within twice that."""
    forecast = collect_by_customer(
        spend.forecast_spend(
            Shop(spark, large_shop).stored_lines(), start, timedelta(days)
        )
    )
    actual_spend_sql = f"""{shop_sql.HISTORY_AND_FEED_CTES} SELECT CustomerID, sum(TotalPrice) AS spent FROM all_clean
        WHERE sale_day - DATE '{start}' BETWEEN 0 AND {days - 1} GROUP BY CustomerID"""
    actual_spend = table(large_shop, actual_spend_sql).spent.reindex(
        forecast.index, fill_value=0
    )
    assert forecast.expected_GBP.sum() == pytest.approx(
        actual_spend.sum(), rel=tolerance
    )
    assert forecast.expected_GBP[actual_spend.idxmax()] == pytest.approx(
        actual_spend.max(), rel=2 * tolerance
    )
    assert set(forecast.method) == {"logistic regression, spend regression, seasonal"}


def test_spend_forecast_covers_every_labelled_customer(spark, awkward_shop):
    forecast_df = models.spend_forecast(spark, awkward_shop)
    labels_sql = f"SELECT CustomerID, segment FROM ({segments_sql.SEGMENT_LABELS})"
    assert_matches_sql(
        forecast_df.select("CustomerID", "segment"), awkward_shop, labels_sql
    )
    forecast = collect_by_customer(forecast_df)
    assert (
        forecast.probability.between(0, 1).all()
        and np.isfinite(forecast.if_buying_GBP).all()
    )
    np.testing.assert_allclose(
        forecast.expected_GBP, forecast.probability * forecast.if_buying_GBP, atol=0.011
    )


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (["2024-04-21"], (0.9, 30.0, 27.0, "recency rule, average basket, no season")),
        (
            ["2024-01-01", "2024-04-21"],
            (0.9, 66.67, 60.0, "recency rule, spend regression, no season"),
        ),
    ],
    ids=["no buyer", "one buyer"],
)
def test_spend_forecast_with_minimal_history_ignores_future_lines(
    spark, days, expected
):
    history = [
        make_line(invoice=day, at=day, quantity=str(3 * i))
        for i, day in enumerate(days, start=1)
    ]
    lines_df = clean(
        spark,
        *history,
        make_line(at="2024-05-01", price="9000"),
        make_line("2", at="2024-05-01"),
    )
    assert_rows(
        spend.forecast_spend(lines_df, date(2024, 5, 1)),
        [("1", "New / One-Time", *expected)],
    )


def test_feature_drift_matches_population_stability_index(spark):
    """Bin counts shift from (2, 2) to (1, 3), giving 30% and 70% after smoothing each count by 0.5."""
    low, high = [1.0] * 7, [5.0] * 7
    baseline_df = create_features_df(spark, [low, low, high, high])
    current_df = create_features_df(spark, [low, high, high, high])
    psi = 0.2 * np.log(0.7 / 0.3)
    assert_rows(
        diagnostics.compute_feature_drift(baseline_df, current_df),
        [(name, 3.0, 4.0, psi, False) for name in MODEL_FEATURES],
    )
