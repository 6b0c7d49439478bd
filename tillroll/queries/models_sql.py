"""Reference SQL for the modelling steps that require no model training."""

from tillroll.queries.shop_sql import HISTORY_CTES, HISTORY_AND_FEED_CTES

FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_basket_value",
    "avg_unit_price",
    "product_variety",
    "purchase_spread_days",
)

# Z-scores of the seven features of any table, using the means and standard deviations of the history.
Z_VALUES = ", ".join(
    f"""coalesce(({name} - (SELECT avg({name}) FROM labelled))
        / (SELECT stddev_samp({name}) FROM labelled HAVING count(DISTINCT {name}) > 1), 0) AS z_{name}"""
    for name in FEATURES
)


def nearest_centre_sql(customer_table: str) -> str:
    """Build SQL that finds the nearest centre in ``start_centres`` for each row of ``customer_table``."""
    finite_condition = " AND ".join(f"isfinite({name})" for name in FEATURES)
    squared_distance = " + ".join(
        f"(z_{name} - centre.z_{name}) ** 2" for name in FEATURES
    )
    return f"""
    SELECT CustomerID, centre.centre_id, centre.centre_name, {squared_distance} AS sq_distance
    FROM (
        SELECT CustomerID, {Z_VALUES}, unnest((
            SELECT list(c) FROM (SELECT centre_id, centre_name, {Z_VALUES} FROM start_centres WHERE {finite_condition}) AS c
        )) AS centre
        FROM {customer_table})
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY sq_distance, centre.centre_id) = 1"""


SCALED_FEATURES = f"{HISTORY_CTES} SELECT CustomerID, {Z_VALUES} FROM labelled"

NEAREST_CENTRE = f"{HISTORY_CTES} {nearest_centre_sql('labelled')}"

FEATURES_UNDER_SAVED_SCALING = f"""{HISTORY_AND_FEED_CTES}
SELECT CustomerID, CustomerID NOT IN (SELECT CustomerID FROM labelled) AS is_new,
    [{", ".join(f"z_{name}" for name in FEATURES)}] AS features
FROM (SELECT CustomerID, {Z_VALUES} FROM all_labelled)"""

_UNPIVOT_FEATURES = (
    f"SELECT unnest({list(FEATURES)}) AS feature, unnest([{', '.join(FEATURES)}]) AS x"
)

FEATURE_DRIFT = f"""{HISTORY_AND_FEED_CTES},
deciles AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1) // count(*) OVER (PARTITION BY feature)
        AS band
    FROM ({_UNPIVOT_FEATURES} FROM labelled)),
placed AS (
    SELECT feature, band, x AS earlier, NULL AS later FROM deciles
    UNION ALL
    SELECT feature, coalesce(band, 1), NULL, x
    FROM ({_UNPIVOT_FEATURES} FROM all_labelled) ASOF LEFT JOIN deciles USING (feature, x)),
shares AS (
    SELECT feature, (count(earlier) + 0.5) / sum(count(earlier) + 0.5) OVER (PARTITION BY feature) AS was,
        (count(later) + 0.5) / sum(count(later) + 0.5) OVER (PARTITION BY feature) AS became
    FROM placed GROUP BY feature, band),
means AS (SELECT feature, avg(earlier) AS mean_before, avg(later) AS mean_now FROM placed GROUP BY feature)
SELECT feature, mean_before, mean_now, sum((became - was) * ln(became / was)) AS stability_index,
    stability_index > 0.25 AS refit
FROM shares JOIN means USING (feature) GROUP BY feature, mean_before, mean_now"""
