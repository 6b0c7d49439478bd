"""Reference SQL for the dashboard and chart queries."""

from tillroll.queries.marts_sql import MARTS
from tillroll.queries.shop_sql import PRODUCT_ORDER, divide_half_up_sql

DASHBOARD_HEADLINE = f"""{MARTS}
SELECT count(*) AS customers, avg(monetary) AS avg_spend_GBP, avg(recency) AS avg_recency_days,
    avg(frequency) AS avg_orders, count(DISTINCT segment) AS segments,
    (SELECT count(*) FROM monthly_revenue) AS month_rows,
    (SELECT count(*) FROM country_revenue) AS country_rows,
    (SELECT count(*) FROM segment_summary) AS summary_rows,
    (SELECT count(*) FROM top_products) AS product_rows
FROM customer_segments"""

CHART_SERIES = f"""{MARTS},
points (chart, point_no, caption, height) AS (
    SELECT 'country', row_number() OVER (ORDER BY revenue_GBP DESC, Country NULLS LAST), Country, revenue_GBP
    FROM country_revenue
    UNION ALL
    SELECT 'month', row_number() OVER (ORDER BY month NULLS FIRST), month, revenue_GBP FROM monthly_revenue
    UNION ALL
    SELECT 'segment', row_number() OVER (ORDER BY total_GBP DESC, segment), segment,
        {divide_half_up_sql("100 * customers", "sum(customers) OVER ()", 1)}
    FROM segment_summary
    UNION ALL
    SELECT 'product', row_number() OVER (ORDER BY {PRODUCT_ORDER}) AS place, Description, revenue_GBP
    FROM top_products QUALIFY place <= 10)
SELECT chart, point_no::INT AS point_no, nullif(caption, '') AS label, height AS value FROM points"""

_CHOICES_CTE = """choices AS (
    SELECT 'All' AS choice, * FROM customer_segments UNION ALL SELECT segment, * FROM customer_segments)"""

SEGMENT_FILTER_CHOICES = f"""{MARTS}, {_CHOICES_CTE}
SELECT choice, (row_number() OVER (ORDER BY choice <> 'All', choice))::INT AS choice_no, count(*) AS shown,
    (SELECT count(*) FROM labelled) AS total,
    {divide_half_up_sql("100 * count(*)", "SELECT count(*) FROM labelled", 1)} AS pct
FROM choices GROUP BY choice"""

CUSTOMER_TABLE_WITHOUT_CLUSTER = f"""{MARTS}, {_CHOICES_CTE}
SELECT choice, (row_number() OVER (PARTITION BY choice ORDER BY monetary DESC, CustomerID))::INT AS rank_no,
    * EXCLUDE (choice)
FROM choices QUALIFY rank_no <= 200"""

# The full population from which the scatter sample is drawn.
SCATTER_POPULATION = (
    f"{MARTS}, {_CHOICES_CTE} SELECT * EXCLUDE (product_variety) FROM choices"
)
