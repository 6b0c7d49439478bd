"""Reference SQL for the data marts and their validation checks."""

from tillroll.queries.shop_sql import HISTORY_CTES, PRODUCT_ORDER, divide_half_up_sql

# The customer mart omits the cluster column because the model cannot be fitted in SQL.
MART_TABLES = f"""
customer_segments AS (
    SELECT CustomerID, segment, recency, frequency, monetary, avg_basket_value, product_variety, country
    FROM labelled),
monthly_revenue AS (
    SELECT month, round(sum(revenue))::DOUBLE AS revenue_GBP, count(DISTINCT InvoiceNo) AS invoices,
        count(DISTINCT CustomerID) AS customers
    FROM clean GROUP BY month),
country_revenue AS (
    SELECT Country, round(sum(revenue))::DOUBLE AS revenue_GBP, count(DISTINCT CustomerID) AS customers
    FROM clean GROUP BY Country),
segment_summary AS (
    SELECT segment, count(*) AS customers, round(sum(spend))::DOUBLE AS total_GBP,
        {divide_half_up_sql("sum(spend)", "count(*)", 0)} AS avg_spend_GBP,
        {divide_half_up_sql("sum(recency)", "count(*)", 1)} AS avg_recency_days
    FROM labelled GROUP BY segment),
top_products AS (
    SELECT StockCode, Description, round(sum(revenue))::DOUBLE AS revenue_GBP, sum(Quantity) AS units_sold
    FROM clean GROUP BY StockCode, Description ORDER BY {PRODUCT_ORDER} LIMIT 100)"""
MARTS = f"{HISTORY_CTES}, {MART_TABLES}"

CUSTOMER_SEGMENTS_WITHOUT_CLUSTER = f"{MARTS} SELECT * FROM customer_segments"
MONTHLY_REVENUE_MART = f"{MARTS} SELECT * FROM monthly_revenue"
COUNTRY_REVENUE_MART = f"{MARTS} SELECT * FROM country_revenue"
SEGMENT_SUMMARY_MART = f"{MARTS} SELECT * FROM segment_summary"
TOP_PRODUCTS_MART = f"{MARTS} SELECT * FROM top_products"

MART_TOTALS = MARTS + " UNION ALL ".join(
    f"""
    SELECT '{mart}' AS mart, count(*) AS row_count,
        coalesce(sum({amount_column}::DECIMAL(18, 2)), 0)::DOUBLE AS total_GBP
    FROM {mart}"""
    for mart, amount_column in (
        ("customer_segments", "monetary"),
        ("monthly_revenue", "revenue_GBP"),
        ("country_revenue", "revenue_GBP"),
        ("segment_summary", "total_GBP"),
        ("top_products", "revenue_GBP"),
    )
)

MART_RECONCILIATION = f"""{MARTS},
checks (check_name, actual, expected, allowed) AS (
    SELECT 'monthly_revenue', sum(revenue_GBP), (SELECT sum(revenue)::DOUBLE FROM clean), count(*) / 2
    FROM monthly_revenue
    UNION ALL
    SELECT 'country_revenue', sum(revenue_GBP), (SELECT sum(revenue)::DOUBLE FROM clean), count(*) / 2
    FROM country_revenue
    UNION ALL
    SELECT 'segment_revenue', sum(total_GBP), (SELECT sum(spend)::DOUBLE FROM labelled), count(*) / 2
    FROM segment_summary
    UNION ALL
    SELECT 'segment_customers', sum(customers)::DOUBLE, (SELECT count(*)::DOUBLE FROM labelled), 0
    FROM segment_summary)
SELECT *, abs(actual - expected) <= allowed AS passed FROM checks"""

STAR_MEMBERS_WITHOUT_KEY = f"""{HISTORY_CTES},
calendar AS (SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS day FROM clean),
carried(dimension, member, detail, revenue) AS (
    SELECT 'customer', CustomerID, coalesce(segment, 'Unlabelled'), revenue
    FROM clean LEFT JOIN labelled USING (CustomerID)
    UNION ALL SELECT 'product', StockCode, Description, revenue FROM clean
    UNION ALL SELECT 'country', Country, NULL, revenue FROM clean
    UNION ALL SELECT 'day', sale_day::VARCHAR, month, revenue FROM clean
    UNION ALL SELECT 'day', strftime(day, '%Y-%m-%d'), strftime(day, '%Y-%m'), NULL FROM calendar)
SELECT dimension, member, detail, count(revenue) AS line_count,
    coalesce(round(sum(revenue), 2), 0)::DOUBLE AS revenue_GBP
FROM carried GROUP BY ALL"""
