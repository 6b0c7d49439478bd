"""Reference SQL for the expected final output of the streaming jobs, computed in batch over the full feed."""

from tillroll.queries.marts_sql import MART_TABLES
from tillroll.queries.models_sql import nearest_centre_sql
from tillroll.queries.shop_sql import (
    COUNTS_BY_REASON,
    FEED_CTES,
    HISTORY_AND_FEED_CTES,
    LINE_COLUMNS_SQL,
    PRODUCT_ORDER,
    REVENUE,
)

CLEAN_FEED_LINES = f"{FEED_CTES} SELECT {LINE_COLUMNS_SQL}, TotalPrice FROM clean"

DAILY_REVENUE = f"""{FEED_CTES},
judged AS (
    SELECT {LINE_COLUMNS_SQL}, received_at > InvoiceDate + INTERVAL 24 HOURS AS late
    FROM messages WHERE reason IS NULL AND InvoiceDate IS NOT NULL),
counted AS (SELECT DISTINCT * FROM judged WHERE NOT late UNION ALL SELECT * FROM judged WHERE late)
SELECT InvoiceDate::DATE AS sale_day, count(*) FILTER (NOT late) AS line_count,
    coalesce(round(sum({REVENUE}) FILTER (NOT late), 2), 0)::DOUBLE AS revenue_GBP,
    count(DISTINCT InvoiceNo) FILTER (NOT late) AS invoices, count(*) FILTER (late) AS late_messages
FROM counted GROUP BY sale_day"""

MONTHLY_FEED_REVENUE = f"{FEED_CTES}, {MART_TABLES} SELECT * FROM monthly_revenue"

WEEKLY_TOP_PRODUCTS = f"""{FEED_CTES},
sold AS (
    SELECT date_trunc('week', sale_day)::DATE AS week_start, StockCode, Description,
        round(sum(revenue))::DOUBLE AS revenue_GBP, sum(Quantity) AS units_sold
    FROM clean WHERE sale_day IS NOT NULL GROUP BY ALL)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY {PRODUCT_ORDER}))::INT AS rank_no,
    * EXCLUDE (week_start)
FROM sold QUALIFY rank_no <= 10"""

HOURLY_FEED_QUALITY = f"""{FEED_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages, {COUNTS_BY_REASON},
    count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason IS NULL AND InvoiceDate IS NULL) AS undated,
    floor(max(epoch_us(received_at) - epoch_us(InvoiceDate)) FILTER (reason IS NULL) / 1000000)::BIGINT
        AS max_delay_seconds
FROM messages GROUP BY hour_start"""

CURRENT_CUSTOMER_SEGMENTS = f"""{HISTORY_AND_FEED_CTES}
SELECT CustomerID, last_purchase_at, recency, frequency, monetary, segment FROM all_labelled"""

RETURNED_CUSTOMERS = f"""{HISTORY_AND_FEED_CTES}
SELECT CustomerID, min(InvoiceDate) AS returned_at, (min(sale_day) - last_purchase_at::DATE)::INT AS days_away,
    count(DISTINCT InvoiceNo) AS invoices, round(sum(revenue), 2)::DOUBLE AS revenue_GBP
FROM features JOIN feed_clean USING (CustomerID)
WHERE recency > 120 AND monetary > 500 AND sale_day >= (SELECT as_of FROM today)
GROUP BY CustomerID, last_purchase_at"""

FEED_CUSTOMER_CENTRES = f"""{HISTORY_AND_FEED_CTES}
SELECT CustomerID, centre_id, sq_distance FROM ({nearest_centre_sql("all_labelled")})
WHERE CustomerID IN (SELECT CustomerID FROM feed_clean)"""

CORRECTED_DAILY_REVENUE = f"""{FEED_CTES},
whole_days AS (
    SELECT sale_day, count(*) AS line_count, round(sum(revenue), 2) AS revenue, count(DISTINCT InvoiceNo) AS invoices
    FROM clean GROUP BY sale_day)
SELECT sale_day, reported.revenue_GBP AS reported_GBP, late_messages,
    whole_days.line_count - reported.line_count AS added_lines, whole_days.line_count, revenue::DOUBLE AS revenue_GBP,
    whole_days.invoices, (revenue - reported.revenue_GBP::DECIMAL(20, 2))::DOUBLE AS restated_GBP
FROM ({DAILY_REVENUE}) AS reported JOIN whole_days USING (sale_day)"""
