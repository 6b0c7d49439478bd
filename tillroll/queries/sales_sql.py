"""Reference SQL for the sales queries by month, country and product."""

from tillroll.queries.shop_sql import (
    HISTORY_CTES,
    LINE_COLUMNS_SQL,
    PRODUCT_ORDER,
    REVENUE,
)

MONTHLY_TREND_AND_PEAK = f"""{HISTORY_CTES},
totals AS (
    SELECT month, date_trunc('month', min(sale_day)) AS started, round(sum(revenue))::DOUBLE AS revenue_GBP
    FROM clean WHERE month IS NOT NULL GROUP BY month)
SELECT this.month, this.revenue_GBP,
    100 * this.revenue_GBP / nullif(month_before.revenue_GBP, 0) AS vs_prior_month_pct,
    100 * this.revenue_GBP / nullif(year_before.revenue_GBP, 0) AS vs_prior_year_pct,
    this.month = (SELECT first(month ORDER BY revenue_GBP DESC, month) FROM totals) AS is_peak
FROM totals AS this
LEFT JOIN totals AS month_before ON month_before.started = this.started - INTERVAL 1 MONTH
LEFT JOIN totals AS year_before ON year_before.started = this.started - INTERVAL 1 YEAR"""

COUNTRY_REVENUE_SHARE = f"""{HISTORY_CTES},
totals AS (
    SELECT Country, sum(revenue) AS revenue, round(sum(revenue))::DOUBLE AS revenue_GBP FROM clean GROUP BY ALL)
SELECT Country, (row_number() OVER best_first)::INT AS rank_no, revenue_GBP,
    100 * revenue::DOUBLE / sum(revenue) OVER () AS pct,
    100 * (sum(revenue) OVER best_first)::DOUBLE / sum(revenue) OVER () AS cumulative_pct
FROM totals WINDOW best_first AS (ORDER BY revenue_GBP DESC, Country NULLS LAST)"""

PRODUCT_REVENUE_RANKING = f"""{HISTORY_CTES},
totals AS (
    SELECT StockCode, Description, sum(revenue) AS revenue, round(sum(revenue))::DOUBLE AS revenue_GBP,
        sum(Quantity) AS units_sold, count(DISTINCT CustomerID) AS buyers
    FROM clean GROUP BY ALL)
SELECT StockCode, Description, row_number() OVER best_first AS rank_no, revenue_GBP, units_sold, buyers,
    100 * (sum(revenue) OVER best_first)::DOUBLE / sum(revenue) OVER () AS cumulative_pct
FROM totals WINDOW best_first AS (ORDER BY {PRODUCT_ORDER})"""

DESCRIPTION_CONFLICTS = f"""{HISTORY_CTES},
named AS (SELECT * FROM clean WHERE StockCode IS NOT NULL AND Description IS NOT NULL),
usual AS (
    SELECT StockCode, Description AS main_description FROM named GROUP BY StockCode, Description
    QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, Description) = 1)
SELECT StockCode, count(DISTINCT Description) AS descriptions, main_description,
    round(sum(revenue), 2)::DOUBLE AS revenue_GBP,
    round(sum(revenue) FILTER (Description <> main_description), 2)::DOUBLE AS other_revenue_GBP
FROM named JOIN usual USING (StockCode) GROUP BY StockCode, main_description HAVING descriptions > 1"""

PRODUCT_CANCELLATIONS = f"""{HISTORY_CTES},
credits AS (
    SELECT DISTINCT {LINE_COLUMNS_SQL} FROM typed
    WHERE reason = 'cancelled' AND Quantity < 0 AND Quantity > -1000 AND UnitPrice > 0 AND StockCode IS NOT NULL),
traced AS (
    SELECT StockCode, -Quantity AS units, -({REVENUE}) AS refund, InvoiceDate::DATE - (
        SELECT max(sale_day) FROM clean
        WHERE clean.CustomerID = credits.CustomerID AND clean.StockCode = credits.StockCode
            AND sale_day <= credits.InvoiceDate::DATE) AS delay
    FROM credits),
sold AS (SELECT StockCode, sum(Quantity) AS total FROM clean GROUP BY StockCode)
SELECT StockCode, coalesce(total, 0) AS units_sold, sum(units) AS units_cancelled,
    100 * sum(units) / total AS cancelled_pct, round(sum(refund), 2)::DOUBLE AS cancelled_GBP,
    coalesce(sum(units) FILTER (delay IS NULL), 0) AS units_unmatched,
    sum(units * delay) / sum(units) FILTER (delay IS NOT NULL) AS mean_days_to_cancel
FROM traced LEFT JOIN sold USING (StockCode) GROUP BY StockCode, total"""

# Exact counterparts of the two approximate queries.
LINES_PER_STOCK_CODE = f"""{HISTORY_CTES}
SELECT StockCode, count(*) AS line_count FROM clean WHERE StockCode IS NOT NULL GROUP BY StockCode"""

EXACT_CUSTOMER_REACH = f"""{HISTORY_CTES}
SELECT ['month_country', 'month', 'country', 'all'][grouping(month, Country) + 1] AS grain, month, Country,
    count(DISTINCT CustomerID) AS customers, count(DISTINCT InvoiceNo) AS invoices
FROM clean GROUP BY CUBE (month, Country)"""

MISPRICED_LINES = f"""{HISTORY_CTES},
priced AS (
    SELECT *, UnitPrice::DECIMAL(23, 8) AS price, median(price) OVER (PARTITION BY StockCode) AS usual
    FROM clean WHERE StockCode IS NOT NULL)
SELECT {LINE_COLUMNS_SQL}, usual::DOUBLE AS usual_price, if(price > usual, 'high', 'low') AS direction,
    Quantity * (price - usual)::DOUBLE AS excess_GBP
FROM priced WHERE price > 10 * usual OR 10 * price < usual"""
