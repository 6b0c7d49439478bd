"""Reference SQL for the customer-level queries."""

from tillroll.queries.shop_sql import HISTORY_CTES

RFM_TABLE = (
    f"{HISTORY_CTES} SELECT CustomerID, recency, frequency, monetary FROM features"
)

RFM_STATISTICS = HISTORY_CTES + " UNION ALL ".join(f"""
    SELECT '{metric}' AS metric, count({metric}) AS value_count, avg({metric}) AS mean_value,
        stddev_samp({metric}) AS stddev_value,
        min({metric})::DOUBLE AS min_value, max({metric})::DOUBLE AS max_value
    FROM features""" for metric in ("recency", "frequency", "monetary"))

RFM_QUINTILE_SCORES = f"""{HISTORY_CTES},
scored AS (
    SELECT CustomerID, segment,
        (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM labelled)
SELECT CustomerID, r_score, f_score, m_score, concat(r_score, f_score, m_score) AS rfm_code, segment
FROM scored"""

CUSTOMER_FEATURES = (
    f"{HISTORY_CTES} SELECT * EXCLUDE (spend, last_purchase_at) FROM features"
)

TOP_CUSTOMERS = f"""{HISTORY_CTES}
SELECT (row_number() OVER (ORDER BY monetary DESC, CustomerID))::INT AS rank_no,
    CustomerID, monetary, frequency, recency, avg_basket_value, country
FROM features QUALIFY rank_no <= 10"""

REVENUE_CONCENTRATION = f"""{HISTORY_CTES},
banded AS (
    SELECT spend, ceil(100 * row_number() OVER (ORDER BY spend DESC) / count(*) OVER ())::INT AS band
    FROM features)
SELECT band, count(*) AS customers, min(spend)::DOUBLE AS lowest_spend_GBP, sum(spend)::DOUBLE AS total_GBP,
    100 * (sum(sum(spend)) OVER (ORDER BY band))::DOUBLE / sum(sum(spend)) OVER () AS cumulative_pct
FROM banded GROUP BY band"""

MULTI_COUNTRY_CUSTOMERS = f"""{HISTORY_CTES},
spent AS (SELECT CustomerID, Country, sum(revenue) AS revenue FROM clean WHERE Country IS NOT NULL GROUP BY ALL)
SELECT CustomerID, list(Country ORDER BY Country) AS countries,
    first(Country ORDER BY revenue DESC, Country) AS main_country,
    100 * max(revenue)::DOUBLE / sum(revenue) AS main_pct
FROM spent GROUP BY CustomerID HAVING count(*) > 1"""

INVOICE_BASKETS = f"""{HISTORY_CTES},
baskets AS (
    SELECT CustomerID, InvoiceNo, min(InvoiceDate) AS ordered_at, count(*) AS line_count,
        count(DISTINCT StockCode) AS products, sum(Quantity) AS units,
        round(sum(revenue), 2)::DOUBLE AS basket_GBP
    FROM clean GROUP BY ALL)
SELECT *, row_number() OVER purchases AS order_no,
    (ordered_at::DATE - lag(ordered_at::DATE) OVER purchases)::INT AS days_since_previous
FROM baskets WINDOW purchases AS (PARTITION BY CustomerID ORDER BY ordered_at NULLS LAST, InvoiceNo)"""

AT_RISK_CUSTOMERS = f"""{HISTORY_CTES}
SELECT (row_number() OVER (ORDER BY monetary DESC, CustomerID))::INT AS rank_no,
    CustomerID, round(spend)::DOUBLE AS lifetime_GBP, frequency, recency AS days_inactive
FROM features WHERE recency > 120 AND monetary > 500 QUALIFY rank_no <= 10"""

WINBACK_LIST = f"""{HISTORY_CTES},
codes AS (
    SELECT CustomerID, StockCode, sum(revenue) AS revenue FROM clean WHERE StockCode IS NOT NULL GROUP BY ALL),
favourites AS (
    SELECT CustomerID, list(StockCode ORDER BY revenue DESC, StockCode)[:3] AS best FROM codes GROUP BY ALL),
last_orders AS (
    SELECT CustomerID, first(InvoiceNo ORDER BY InvoiceDate DESC NULLS LAST, InvoiceNo DESC) AS last_invoice
    FROM clean GROUP BY ALL)
SELECT CustomerID, monetary, recency AS days_inactive, last_purchase_at, last_invoice,
    coalesce(best, []) AS favourite_codes
FROM features JOIN last_orders USING (CustomerID) LEFT JOIN favourites USING (CustomerID)
WHERE recency > 120 AND monetary > 500"""

_PURCHASE_DAYS_CTE = "purchases AS (SELECT DISTINCT CustomerID, sale_day FROM clean WHERE sale_day IS NOT NULL)"

PURCHASE_RHYTHM = f"""{HISTORY_CTES}, {_PURCHASE_DAYS_CTE},
gaps AS (
    SELECT CustomerID, sale_day - lag(sale_day) OVER (PARTITION BY CustomerID ORDER BY sale_day) AS gap
    FROM purchases)
SELECT CustomerID, segment, recency, count(*) AS purchase_days, avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days, max(gap)::INT AS longest_gap_days, recency > max(gap) AS overdue
FROM labelled JOIN gaps USING (CustomerID) GROUP BY CustomerID, segment, recency HAVING count(*) > 1"""

REPEAT_CONVERSION = f"""{HISTORY_CTES}, {_PURCHASE_DAYS_CTE},
visits AS (SELECT list(sale_day ORDER BY sale_day) AS visit FROM purchases GROUP BY CustomerID)
SELECT strftime(visit[1], '%Y-%m') AS cohort, count(*) AS customers, count(visit[2]) AS repeaters,
    100 * count(visit[2]) / count(*) AS conversion_pct, median(visit[2] - visit[1]) AS median_days_to_repeat
FROM visits GROUP BY cohort"""

COHORT_RETENTION = f"""{HISTORY_CTES},
starts AS (
    SELECT CustomerID, date_trunc('month', min(sale_day)) AS started,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM clean WHERE sale_day IS NOT NULL GROUP BY CustomerID)
SELECT strftime(started, '%Y-%m') AS cohort, date_diff('month', started, sale_day)::INT AS months_since,
    cohort_size, count(DISTINCT CustomerID) AS active_customers,
    100 * count(DISTINCT CustomerID) / cohort_size AS retention_pct,
    round(sum(revenue))::DOUBLE AS revenue_GBP
FROM clean JOIN starts USING (CustomerID) WHERE sale_day IS NOT NULL
GROUP BY cohort, months_since, cohort_size"""

REPEAT_PURCHASE_CURVE = f"""{HISTORY_CTES},
visits AS (
    SELECT list(sale_day ORDER BY sale_day) AS visit, first(revenue ORDER BY sale_day) AS first_spend
    FROM (SELECT CustomerID, sale_day, sum(revenue) AS revenue FROM clean WHERE sale_day IS NOT NULL GROUP BY ALL)
    GROUP BY CustomerID),
spans AS (
    SELECT list_max([start FOR start IN [0, 100, 250, 500] IF first_spend >= start]) AS first_spend_from_GBP,
        visit[2] - visit[1] AS gap, coalesce(visit[2], (SELECT as_of - 1 FROM today)) - visit[1] AS watched
    FROM visits),
steps AS (
    SELECT first_spend_from_GBP, gap::INT AS days,
        (SELECT count(*) FROM spans AS other
            WHERE other.first_spend_from_GBP = spans.first_spend_from_GBP AND other.watched >= spans.gap) AS waiting,
        count(*) AS returned
    FROM spans WHERE gap IS NOT NULL GROUP BY first_spend_from_GBP, gap)
SELECT *,
    100 - 100 * product(1 - returned / waiting) OVER (PARTITION BY first_spend_from_GBP ORDER BY days) AS repeat_pct
FROM steps"""

MONTHLY_CUSTOMER_FLOW = f"""{HISTORY_CTES},
active AS (
    SELECT CustomerID, date_trunc('month', sale_day) AS started, sum(revenue) AS revenue
    FROM clean WHERE sale_day IS NOT NULL GROUP BY ALL),
expected AS (SELECT CustomerID, started + INTERVAL 1 MONTH AS started, true AS bought_before FROM active),
flow AS (
    SELECT started, revenue, CASE
        WHEN revenue IS NULL THEN 'lost'
        WHEN bought_before THEN 'retained'
        WHEN started = min(started) OVER (PARTITION BY CustomerID) THEN 'new'
        ELSE 'reactivated' END AS kind
    FROM active FULL JOIN expected USING (CustomerID, started))
SELECT strftime(started, '%Y-%m') AS month, count(revenue) AS customers,
    count(*) FILTER (kind = 'new') AS new_customers,
    count(*) FILTER (kind = 'retained') AS retained_customers,
    count(*) FILTER (kind = 'reactivated') AS reactivated_customers,
    coalesce(round(sum(revenue) FILTER (kind = 'new')), 0)::DOUBLE AS new_GBP,
    coalesce(round(sum(revenue) FILTER (kind = 'retained')), 0)::DOUBLE AS retained_GBP,
    coalesce(round(sum(revenue) FILTER (kind = 'reactivated')), 0)::DOUBLE AS reactivated_GBP,
    count(*) FILTER (kind = 'lost') AS lost_customers
FROM (SELECT unnest(generate_series(min(started), max(started), INTERVAL 1 MONTH)) AS started FROM active)
LEFT JOIN flow USING (started) GROUP BY started"""

RETURN_AFTER_SILENCE = f"""{HISTORY_CTES},
days AS (SELECT CustomerID, sale_day, sum(revenue) AS revenue FROM clean WHERE sale_day IS NOT NULL GROUP BY ALL),
cases AS (
    SELECT silent_days,
        round(sum(other.revenue) FILTER (other.sale_day <= days.sale_day), 2) > 500 AS valuable,
        bool_or(other.sale_day - days.sale_day BETWEEN 1 AND silent_days - 1) AS broken,
        bool_or(other.sale_day - days.sale_day BETWEEN silent_days AND silent_days + 89) AS came_back
    FROM (SELECT *, unnest(range(30, 271, 30))::INT AS silent_days FROM days) AS days
    JOIN days AS other USING (CustomerID)
    WHERE days.sale_day + silent_days + 90 <= (SELECT as_of FROM today)
    GROUP BY CustomerID, days.sale_day, silent_days)
SELECT silent_days, valuable, count(*) AS silences, count(*) FILTER (came_back) AS returned,
    100 * count(*) FILTER (came_back) / count(*) AS return_pct
FROM cases WHERE NOT broken GROUP BY silent_days, valuable"""
