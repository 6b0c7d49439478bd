"""Forecast each customer's spend over the next horizon.

The distribution of spend across customers is learned from the previous horizon, as repurchase
probability times spend conditional on buying. Total spend is seasonal, so it is estimated from
the same period a year earlier.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    date_sub,
    datediff,
    exp,
    lit,
    ln,
    log1p,
    when,
)

from tillroll.functions.money import as_double, total
from tillroll.functions.periods import day_of
from tillroll.models import repurchase
from tillroll.models.repurchase import Predictor
from tillroll.models.scaling import MODEL_FEATURES
from tillroll.operators.customers import as_of_day, filter_as_of, rfm
from tillroll.operators.orders import order_totals
from tillroll.operators.segments import assign_segments
from tillroll.settings import SegmentRules
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)

# Exactly 52 weeks, so that weekdays align year over year.
YEAR_DAYS = 364
MIN_GROWTH_DAYS = 28
# Order count in the previous horizon at which actual spend and the model estimate get equal weight.
CREDIBLE_ORDERS = 10


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*map(log1p, MODEL_FEATURES)))
    )


def fit_spend_model(train_df: DataFrame) -> Predictor:
    """Fit a spend model on the buyers from ``build_examples`` and return a predictor that adds ``if_buying_GBP``.

    The regression is fitted on a log scale so that resellers do not dominate. Back-transforming to
    pounds gives a typical spend, which Duan's smearing factor corrects to the mean. If the training
    data has no buyers, fall back to each customer's average basket value.
    """
    buyers = _with_feature_vector(train_df.filter(col("spent") > 0)).withColumn(
        "label", ln("spent")
    )
    if buyers.isEmpty():
        log.warning(
            "Nobody bought again in the training period; expecting each customer's average basket instead"
        )
        return Predictor(
            "average basket",
            lambda df: df.withColumn("if_buying_GBP", col("avg_basket_value")),
        )
    model = LinearRegression(regParam=repurchase.REGULARISATION).fit(buyers)
    smearing = (
        model.transform(buyers)
        .agg(avg(exp(col("label") - col("prediction"))))
        .first()[0]
    )
    conditional_spend = (exp("prediction") * smearing).alias("if_buying_GBP")
    return Predictor(
        "spend regression",
        lambda df: model.transform(_with_feature_vector(df)).select(
            *df.columns, conditional_spend
        ),
    )


def estimate_seasonal_factor(
    orders: DataFrame, as_of: Column, horizon: timedelta
) -> float | None:
    """Estimate the ratio of revenue in the horizon starting at ``as_of`` to revenue in the previous horizon.

    Expected revenue is that of the same period a year earlier, times year-over-year growth. Growth compares
    the latest weeks with the same weeks a year earlier or, given barely a year of history, with the earliest
    weeks, which are seasonally adjacent. Returns None if there is less than a year of history.
    """
    days_ago = datediff(as_of, day_of())
    history_days = orders.agg(F.max(days_ago)).first()[0] or 0
    if not horizon.days <= YEAR_DAYS <= history_days:
        return None

    def sum_revenue(min_days_ago: int, days: int) -> Column:
        return as_double(
            total(
                when(
                    days_ago.between(min_days_ago, min_days_ago + days - 1),
                    col("revenue"),
                )
            )
        )

    growth_days = max(MIN_GROWTH_DAYS, min(horizon.days, history_days - YEAR_DAYS))
    prior_year, prior_horizon, recent, baseline = orders.agg(
        sum_revenue(YEAR_DAYS - horizon.days + 1, horizon.days),
        sum_revenue(1, horizon.days),
        sum_revenue(1, growth_days),
        sum_revenue(min(YEAR_DAYS, history_days - growth_days) + 1, growth_days),
    ).first()
    return (
        prior_year / prior_horizon * recent / baseline
        if prior_year and prior_horizon and recent and baseline
        else None
    )


def forecast_spend(
    lines: DataFrame,
    as_of: date | None = None,
    horizon: timedelta = repurchase.HORIZON,
    rules: SegmentRules = SegmentRules(),
) -> DataFrame:
    """Forecast each labelled customer's repurchase ``probability`` and ``expected_GBP`` for the horizon from ``as_of``.

    The model underestimates large accounts, so its estimate is blended with the customer's actual spend in
    the previous horizon, whose weight grows with their order count. Forecasts are calibrated to sum to
    existing customers' spend in that horizon, times the seasonal factor. ``method`` lists the components
    used, given the available history. Lines dated on or after ``as_of`` are ignored. ``lines`` should be a
    materialized table.
    """
    cutoff = lit(as_of) if as_of else as_of_day(lines)
    orders = materialize(order_totals(filter_as_of(lines, cutoff)), "orders")
    train_df, scoring_df = repurchase.build_train_test_periods(lines, cutoff, horizon)
    repurchase_model = repurchase.fit_repurchase_model(train_df, horizon)
    spend_model = fit_spend_model(train_df)
    seasonal_factor = estimate_seasonal_factor(orders, cutoff, horizon)
    # The models use only dated lines, whereas segment assignment also includes undated ones.
    segments = assign_segments(rfm(orders, cutoff), rules).select(
        "CustomerID", "segment"
    )
    recent_activity = (
        orders.filter(day_of() >= date_sub(cutoff, horizon.days))
        .groupBy("CustomerID")
        .agg(
            as_double(total("revenue")).alias("own_spend"),
            count_distinct("InvoiceNo").alias("own_orders"),
        )
    )
    customers = (
        scoring_df.join(segments, "CustomerID")
        .join(recent_activity, "CustomerID", "left")
        .fillna(0, recent_activity.columns[1:])
    )
    credibility = col("own_orders") / (col("own_orders") + CREDIBLE_ORDERS)
    blended_spend = (
        credibility * col("own_spend") + (1 - credibility) * col("if_buying_GBP")
    ).alias("unscaled")
    predictions = spend_model.apply(repurchase_model.apply(customers)).select(
        "CustomerID", "segment", "probability", blended_spend
    )
    estimates = materialize(predictions, "estimates")

    predicted_total = estimates.agg(
        F.sum(col("probability") * col("unscaled"))
    ).first()[0]
    actual_total = train_df.agg(F.sum("spent")).first()[0]
    conditional_spend = (
        col("unscaled")
        * (actual_total / predicted_total if actual_total and predicted_total else 1)
        * (seasonal_factor or 1)
    )
    return estimates.select(
        "CustomerID",
        "segment",
        "probability",
        F.round(conditional_spend, 2).alias("if_buying_GBP"),
        F.round(col("probability") * conditional_spend, 2).alias("expected_GBP"),
        lit(
            f"{repurchase_model.method}, {spend_model.method}, {'seasonal' if seasonal_factor else 'no season'}"
        ).alias("method"),
    )
