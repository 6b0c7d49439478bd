"""Reference SQL for the segment queries."""

from tillroll.queries.shop_sql import (
    HISTORY_CTES,
    LINE_COLUMNS_SQL,
    PRODUCT_ORDER,
    REVENUE,
    divide_half_up_sql,
    segment,
)

SEGMENT_LABELS = f"{HISTORY_CTES} SELECT CustomerID, segment, recency, frequency, monetary FROM labelled"

SEGMENT_REVENUE_SHARE = f"""{HISTORY_CTES}
SELECT segment, count(*) AS customers,
    {divide_half_up_sql("100 * count(*)", "sum(count(*)) OVER ()", 1)} AS customer_pct,
    round(sum(spend))::DOUBLE AS total_GBP,
    {divide_half_up_sql("sum(spend)", "count(*)", 0)} AS avg_spend_GBP,
    {divide_half_up_sql("100 * sum(spend)", "sum(sum(spend)) OVER ()", 1)} AS pct
FROM labelled GROUP BY segment"""

SEGMENT_BOX_STATS = f"""{HISTORY_CTES},
measured AS (
    SELECT segment, unnest(['recency', 'frequency', 'monetary']) AS metric,
        unnest([recency, frequency, monetary])::DECIMAL(18, 2) AS x
    FROM labelled),
sorted AS (SELECT segment, metric, count(*) - 1 AS steps, list(x ORDER BY x) AS xs FROM measured GROUP BY ALL),
boxes AS (
    SELECT segment, metric, [
        xs[1 + k * steps // 4] * (4 - k * steps % 4)::INT * 0.25
            + xs[1 + (k * steps + 3) // 4] * (k * steps % 4)::INT * 0.25
        FOR k IN [1, 2, 3]] AS q
    FROM sorted),
fenced AS (
    SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM measured JOIN boxes USING (segment, metric))
SELECT segment, metric, count(*) AS customers, min(x)::DOUBLE AS min_value,
    (min(x) FILTER (inside))::DOUBLE AS low_whisker,
    q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
    (max(x) FILTER (inside))::DOUBLE AS high_whisker, max(x)::DOUBLE AS max_value,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY segment, metric, q"""

SEGMENT_RULE_SCENARIOS = f"""{HISTORY_CTES},
relabelled AS (
    SELECT rule_set_id, spend, segment AS in_force, CASE
        WHEN recency < champion_recency AND monetary > champion_monetary THEN 'Champion'
        WHEN recency < loyal_recency AND frequency > loyal_frequency THEN 'Loyal Customer'
        WHEN recency > risk_recency AND monetary > risk_monetary THEN 'At-Risk Customer'
        WHEN frequency <= new_frequency THEN 'New / One-Time'
        ELSE 'Regular Customer' END AS segment
    FROM (SELECT *, unnest((SELECT list(r) FROM segment_rules AS r), recursive := true) FROM labelled)),
every_label AS (
    SELECT rule_set_id,
        unnest(['Champion', 'Loyal Customer', 'At-Risk Customer', 'New / One-Time', 'Regular Customer'])
            AS segment
    FROM segment_rules)
SELECT rule_set_id, segment, count(spend) AS customers, coalesce(round(sum(spend)), 0)::DOUBLE AS total_GBP,
    count(*) FILTER (in_force <> segment) AS moved_in
FROM every_label LEFT JOIN relabelled USING (rule_set_id, segment) GROUP BY rule_set_id, segment"""

# Point-in-time segments for each ``as_of`` date in a ``calendar`` table, using only lines dated before it.
_PAST_LABELS = f"""past_labels AS (
    SELECT *, {segment()} AS segment FROM (
        SELECT as_of, CustomerID, as_of - max(sale_day) AS recency, count(DISTINCT InvoiceNo) AS frequency,
            round(sum(revenue), 2) AS monetary
        FROM calendar JOIN clean ON sale_day < as_of GROUP BY as_of, CustomerID)
    WHERE monetary > 0)"""

SEGMENT_MIGRATION = f"""{HISTORY_CTES}, calendar AS (SELECT as_of - 90 AS as_of FROM today), {_PAST_LABELS},
moves AS (
    SELECT coalesce(past_labels.segment, 'Unlabelled') AS from_segment, labelled.segment AS to_segment, spend
    FROM labelled LEFT JOIN past_labels USING (CustomerID))
SELECT from_segment, to_segment, count(*) AS customers, round(sum(spend))::DOUBLE AS total_GBP,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS pct_of_from
FROM moves GROUP BY from_segment, to_segment"""

SEGMENT_HISTORY = f"""{HISTORY_CTES},
calendar AS (
    SELECT month AS closing_month, row_number() OVER (ORDER BY month) AS place,
        least(last_day(max(sale_day)) + 1, (SELECT as_of FROM today)) AS as_of
    FROM clean WHERE month IS NOT NULL GROUP BY month),
{_PAST_LABELS},
snapshots AS (SELECT * FROM past_labels JOIN calendar USING (as_of))
SELECT later.closing_month AS month, later.segment, count(*) AS customers,
    round(sum(later.monetary))::DOUBLE AS total_GBP,
    count(*) FILTER (earlier.segment IS DISTINCT FROM later.segment) AS entered
FROM snapshots AS later
LEFT JOIN snapshots AS earlier ON earlier.CustomerID = later.CustomerID AND earlier.place = later.place - 1
GROUP BY later.closing_month, later.segment"""

SEGMENT_MONTHLY_REVENUE = f"""{HISTORY_CTES},
sold AS (
    SELECT clean.*, coalesce(segment, 'Unlabelled') AS segment FROM clean LEFT JOIN labelled USING (CustomerID))
SELECT month, segment, round(sum(revenue))::DOUBLE AS revenue_GBP, count(DISTINCT InvoiceNo) AS invoices,
    count(DISTINCT CustomerID) AS customers,
    100 * sum(revenue)::DOUBLE / sum(sum(revenue)) OVER (PARTITION BY month) AS pct_of_month
FROM sold GROUP BY month, segment"""

SEGMENT_COUNTRY_MIX = f"""{HISTORY_CTES}
SELECT clean.Country,
    count(DISTINCT CustomerID) FILTER (segment = 'Champion') AS champion,
    count(DISTINCT CustomerID) FILTER (segment = 'Loyal Customer') AS loyal,
    count(DISTINCT CustomerID) FILTER (segment = 'At-Risk Customer') AS at_risk,
    count(DISTINCT CustomerID) FILTER (segment = 'New / One-Time') AS new_one_time,
    count(DISTINCT CustomerID) FILTER (segment = 'Regular Customer') AS regular,
    count(DISTINCT CustomerID) AS customers, round(sum(revenue))::DOUBLE AS revenue_GBP
FROM clean JOIN labelled USING (CustomerID) GROUP BY clean.Country"""

TOP_PRODUCTS_PER_SEGMENT = f"""{HISTORY_CTES},
sold AS (
    SELECT segment, StockCode, Description, round(sum(revenue))::DOUBLE AS revenue_GBP,
        sum(Quantity) AS units_sold, count(DISTINCT CustomerID) AS buyers
    FROM clean JOIN labelled USING (CustomerID) GROUP BY ALL)
SELECT segment, (row_number() OVER (PARTITION BY segment ORDER BY {PRODUCT_ORDER}))::INT AS rank_no,
    * EXCLUDE (segment)
FROM sold QUALIFY rank_no <= 10"""

CANCELLATION_IMPACT = f"""{HISTORY_CTES},
credits AS (
    SELECT DISTINCT {LINE_COLUMNS_SQL} FROM typed
    WHERE InvoiceNo LIKE 'C%' AND Quantity < 0 AND Quantity > -1000 AND UnitPrice > 0),
credited AS (
    SELECT CustomerID, count(*) AS credit_lines, round(-sum({REVENUE}), 2) AS cancelled
    FROM credits GROUP BY CustomerID)
SELECT CustomerID, monetary, credit_lines, cancelled::DOUBLE AS cancelled_GBP,
    (spend - cancelled)::DOUBLE AS net_GBP, segment, {segment("spend - cancelled")} AS net_segment
FROM labelled JOIN credited USING (CustomerID)"""

CUSTOMER_ID_VARIANTS = rf"""{HISTORY_CTES},
accounts AS (
    SELECT DISTINCT CustomerID, regexp_replace(trim(CustomerID, ' '), '^(\d+)\.0+$', '\1') AS account FROM clean),
merged AS (
    SELECT account, monetary AS merged_monetary,
        if(recency IS NULL OR monetary = 0, 'Unlabelled', {segment()}) AS merged_segment
    FROM (
        SELECT account, (SELECT as_of FROM today) - max(sale_day) AS recency, count(DISTINCT InvoiceNo) AS frequency,
            round(sum(revenue), 2)::DOUBLE AS monetary
        FROM clean JOIN accounts USING (CustomerID) GROUP BY account))
SELECT account, CustomerID, spent AS monetary, coalesce(segment, 'Unlabelled') AS segment,
    count(*) OVER (PARTITION BY account) AS variants, merged_monetary, merged_segment
FROM (SELECT CustomerID, round(sum(revenue), 2)::DOUBLE AS spent FROM clean GROUP BY CustomerID)
LEFT JOIN labelled USING (CustomerID) JOIN accounts USING (CustomerID) JOIN merged USING (account)
QUALIFY variants > 1"""

AUDIENCES_BEFORE_HOLDOUT = f"""{HISTORY_CTES},
members AS (
    SELECT CustomerID, monetary, CASE
        WHEN segment = 'Champion' THEN 'loyalty'
        WHEN segment = 'At-Risk Customer' AND monetary > 500 THEN 'winback'
        WHEN segment = 'New / One-Time' THEN 'conversion' END AS campaign
    FROM labelled)
SELECT CustomerID, campaign, monetary,
    (row_number() OVER (PARTITION BY campaign ORDER BY monetary DESC, CustomerID) + 9) // 10 AS block_no
FROM members WHERE campaign IS NOT NULL"""
