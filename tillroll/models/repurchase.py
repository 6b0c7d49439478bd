"""Churn risk: a repurchase probability model, trained on one period and tested on the next."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    log1p,
)

from tillroll.functions.money import as_double, line_revenue, percent, total
from tillroll.functions.periods import day_of
from tillroll.models.scaling import MODEL_FEATURES
from tillroll.operators.customers import as_of_day, features
from tillroll.operators.distributions import rank_bands
from tillroll.parallel import run_concurrently
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)

HORIZON = timedelta(days=90)
REGULARISATION = 0.05


@dataclass(frozen=True)
class Predictor:
    """A transform that adds a prediction to a feature table, and the ``method`` chosen for the training data."""

    method: str
    apply: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Backtest:
    """Test-period predictions, with the ROC AUC of the model and of a recency-only baseline.

    The AUC values are None unless the test period contains both classes.
    """

    predictions: DataFrame
    method: str
    model_auc: float | None
    recency_auc: float | None


def build_examples(lines: DataFrame, cutoff: Column, horizon: timedelta) -> DataFrame:
    """Build features from lines before ``cutoff``, with targets ``bought_again`` and ``spent`` over the next horizon."""
    horizon_lines = lines.filter(
        (day_of() >= cutoff) & (day_of() < date_add(cutoff, horizon.days))
    )
    buyers = horizon_lines.groupBy("CustomerID").agg(
        as_double(total(line_revenue())).alias("spent")
    )
    customer_features = features(lines.filter(day_of() < cutoff), as_of=cutoff).select(
        "CustomerID", *MODEL_FEATURES
    )
    return customer_features.join(buyers, "CustomerID", "left").withColumn(
        "bought_again", col("spent").isNotNull()
    )


def build_train_test_periods(
    lines: DataFrame, cutoff: Column, horizon: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Materialize examples for the horizon just before ``cutoff`` (train) and the one starting on it (test)."""

    def materialize_examples(offset_days: int) -> DataFrame:
        return materialize(
            build_examples(lines, date_sub(cutoff, offset_days), horizon), "examples"
        )

    train_df, test_df = run_concurrently(
        lines.sparkSession, materialize_examples, [horizon.days, 0]
    ).values()
    return train_df, test_df


def _has_both_outcomes(df: DataFrame) -> bool:
    return df.select("bought_again").distinct().count() == 2


def _label() -> Column:
    return col("bought_again").cast("double").alias("label")


def _feature_vector() -> Column:
    """Assemble raw recency and log-transformed features. The log keeps one reseller from dominating the fit."""
    return array_to_vector(array("recency", *map(log1p, MODEL_FEATURES))).alias(
        "features"
    )


def fit_repurchase_model(train_df: DataFrame, horizon: timedelta) -> Predictor:
    """Fit a logistic regression on ``build_examples`` output and return a predictor that adds ``probability``.

    If the training period does not contain both classes, fall back to a heuristic in which the
    probability decays with days since the last purchase.
    """
    if not _has_both_outcomes(train_df):
        log.warning(
            "The training period lacks buyers or non-buyers; ranking by recency instead"
        )
        recency_decay = horizon.days / (horizon.days + col("recency"))
        return Predictor(
            "recency rule", lambda df: df.withColumn("probability", recency_decay)
        )
    estimator = LogisticRegression(regParam=REGULARISATION, probabilityCol="chances")
    model = estimator.fit(train_df.select(_feature_vector(), _label()))
    probability = vector_to_array(col("chances"))[1].alias("probability")

    def with_probability(df: DataFrame) -> DataFrame:
        return model.transform(df.select("*", _feature_vector())).select(
            *df.columns, probability
        )

    return Predictor("logistic regression", with_probability)


def area_under_roc(df: DataFrame, score: Column) -> float:
    """Compute the exact ROC AUC of ``score`` against ``bought_again``. Ties count as half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(df.select(score.alias("score"), _label()))


def run_backtest(lines: DataFrame, horizon: timedelta = HORIZON) -> Backtest:
    """Train with a cutoff two horizons before the as-of day and test with a cutoff one horizon before it.

    The training label window ends where the test period begins, which prevents data leakage.
    ``lines`` should be a materialized table.
    """
    train_df, test_df = build_train_test_periods(
        lines, date_sub(as_of_day(lines), horizon.days), horizon
    )
    predictor = fit_repurchase_model(train_df, horizon)
    predictions = predictor.apply(test_df).select(
        "CustomerID", "recency", "bought_again", "probability"
    )
    if not _has_both_outcomes(test_df):
        log.warning("The test period lacks buyers or non-buyers; there is no ROC curve")
        return Backtest(predictions, predictor.method, None, None)
    aucs = [
        area_under_roc(predictions, score)
        for score in (col("probability"), -col("recency"))
    ]
    log.info(
        "Area under the ROC curve: %.4f for the model, %.4f for recency alone", *aucs
    )
    return Backtest(predictions, predictor.method, *aucs)


def compute_lift(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Compare a backtest's predicted and actual repurchase rates by probability ``band`` (1 is the lowest).

    ``churners_reached_pct`` is the cumulative gain: the percentage of all churners that a campaign
    targeting this and all lower bands would have reached. Tied probabilities share a band.
    """
    band = rank_bands(predictions, ["probability"], bands)["probability"]
    customer_count = count("*")
    buyer_count = count_if("bought_again")
    churner_count = F.sum(customer_count - buyer_count)
    cumulative_gain = percent(
        churner_count.over(Window.orderBy("band")),
        churner_count.over(Window.partitionBy()),
    )
    return (
        predictions.withColumn("band", band)
        .groupBy("band")
        .agg(
            customer_count.alias("customers"),
            (avg("probability") * 100).alias("predicted_pct"),
            percent(buyer_count, customer_count).alias("bought_again_pct"),
            cumulative_gain.alias("churners_reached_pct"),
        )
    )
