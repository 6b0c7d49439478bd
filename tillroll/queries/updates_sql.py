"""Reference SQL for the expected output of the incremental updates, using a full recomputation."""

from tillroll.queries.shop_sql import (
    HISTORY_CTES,
    HISTORY_AND_FEED_CTES,
    LINE_COLUMNS_SQL,
    typed_lines_sql,
)

MERGED_TRANSACTIONS = f"""{HISTORY_CTES},
sightings AS (
    SELECT {LINE_COLUMNS_SQL}, TotalPrice, NULL::TIMESTAMP AS received_at FROM clean
    UNION ALL
    SELECT {LINE_COLUMNS_SQL}, TotalPrice, received_at FROM ({typed_lines_sql("line_feed", "received_at")}) WHERE reason IS NULL)
SELECT {LINE_COLUMNS_SQL}, TotalPrice, first(received_at ORDER BY received_at NULLS FIRST) AS first_received_at
FROM sightings GROUP BY ALL"""

UPDATED_CUSTOMER_SEGMENTS = f"""{HISTORY_AND_FEED_CTES}
SELECT CustomerID, updated.segment, updated.recency, updated.frequency, updated.monetary,
    labelled.segment AS previous_segment,
    CASE WHEN labelled.segment IS NULL THEN 'new'
        WHEN labelled.segment = updated.segment THEN 'same'
        ELSE 'relabelled' END AS change_kind
FROM all_labelled AS updated LEFT JOIN labelled USING (CustomerID)"""

REFRESHED_MONTHS = f"""{HISTORY_AND_FEED_CTES}
SELECT month, round(sum(revenue))::DOUBLE AS revenue_GBP, count(DISTINCT InvoiceNo) AS invoices,
    count(DISTINCT CustomerID) AS customers,
    count(*) - (SELECT count(*) FROM clean WHERE clean.month IS NOT DISTINCT FROM all_clean.month) AS new_lines
FROM all_clean GROUP BY month"""
