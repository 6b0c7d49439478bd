"""Common table expressions for the reference SQL queries, in DuckDB's dialect.

They favour ease of verification over performance and share no code with the Spark implementation.
"""

LINE_COLUMNS_SQL = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"
REVENUE = "Quantity::DECIMAL(14, 8) * UnitPrice::DECIMAL(23, 8)"
PRODUCT_ORDER = "revenue_GBP DESC, StockCode NULLS LAST, Description NULLS LAST"

REJECTION_REASON_SQL = """CASE
    WHEN CustomerID IS NULL OR trim(CustomerID, ' ') = '' THEN 'no_customer'
    WHEN InvoiceNo IS NULL THEN 'no_invoice'
    WHEN InvoiceNo LIKE 'C%' THEN 'cancelled'
    WHEN Quantity IS NULL OR Quantity <= 0 THEN 'bad_quantity'
    WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'bad_price'
    WHEN Quantity >= 1000 THEN 'over_cap'
END"""
REJECTION_REASONS = (
    "no_customer",
    "no_invoice",
    "cancelled",
    "bad_quantity",
    "bad_price",
    "over_cap",
)
COUNTS_BY_REASON = ", ".join(
    f"count(*) FILTER (reason = '{reason}') AS {reason}" for reason in REJECTION_REASONS
)


def number(text: str) -> str:
    value = rf"TRY_CAST(regexp_extract({text}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def time(text: str) -> str:
    iso_pattern = r"^\s*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?)\s*$"
    month_first_pattern = r"\d\d?/\d\d?/\d{4} \d\d?:\d\d"
    return f"""CASE WHEN regexp_full_match({text}, '{month_first_pattern}') THEN try_strptime({text}, '%m/%d/%Y %H:%M')
        ELSE TRY_CAST(regexp_extract({text}, '{iso_pattern}', 1) AS TIMESTAMP) END"""


def divide_half_up_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a positive quotient rounded half up. Uses integers because DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"(({expr})::DECIMAL(28, 8) * 100000000)::HUGEINT"
        for expr in (numerator, denominator)
    )
    return f"(({dividend} * {2 * 10**scale} + {divisor}) // (2 * {divisor}))::DOUBLE / {10**scale}"


def segment(monetary_expr: str = "monetary") -> str:
    return f"""CASE
        WHEN recency < 30 AND {monetary_expr} > 500 THEN 'Champion'
        WHEN recency < 60 AND frequency > 8 THEN 'Loyal Customer'
        WHEN recency > 120 AND {monetary_expr} > 200 THEN 'At-Risk Customer'
        WHEN frequency <= 2 THEN 'New / One-Time'
        ELSE 'Regular Customer'
    END"""


def typed_lines_sql(source: str, extra_columns: str = "") -> str:
    """Build SQL that parses the lines of ``source``, adding a rejection ``reason`` and any ``extra_columns``."""
    return f"""SELECT *, Quantity * UnitPrice AS TotalPrice, {REJECTION_REASON_SQL} AS reason FROM (
        SELECT invoiceno AS InvoiceNo, stockcode AS StockCode, description AS Description,
            {number("quantity")} AS Quantity, {time("invoicedate")} AS InvoiceDate,
            {number("unitprice")} AS UnitPrice, customerid AS CustomerID, country AS Country, {extra_columns}
        FROM {source} AS original)"""


def tables(source: str, prefix: str = "") -> str:
    """Build the prefixed ``typed``, ``clean``, ``today``, ``features`` and ``labelled`` CTEs from raw lines."""
    return f"""
    {prefix}typed AS ({typed_lines_sql(source)}),
    {prefix}clean AS (
        SELECT DISTINCT {LINE_COLUMNS_SQL}, TotalPrice, {REVENUE} AS revenue, InvoiceDate::DATE AS sale_day,
            strftime(InvoiceDate, '%Y-%m') AS month
        FROM {prefix}typed WHERE reason IS NULL),
    {prefix}today AS (SELECT max(sale_day) + 1 AS as_of FROM {prefix}clean),
    {prefix}features AS (
        SELECT CustomerID,
            ((SELECT as_of FROM {prefix}today) - max(sale_day))::DOUBLE AS recency,
            count(DISTINCT InvoiceNo) AS frequency,
            round(sum(revenue), 2)::DOUBLE AS monetary,
            {divide_half_up_sql("sum(revenue)", "count(DISTINCT InvoiceNo)", 2)} AS avg_basket_value,
            {divide_half_up_sql("sum(Quantity::DECIMAL(14, 8))", "count(*)", 2)} AS avg_quantity,
            {divide_half_up_sql("sum(UnitPrice::DECIMAL(23, 8))", "count(*)", 2)} AS avg_unit_price,
            count(DISTINCT StockCode) AS product_variety,
            coalesce(max(sale_day) - min(sale_day), 0)::INT AS purchase_spread_days,
            first(Country ORDER BY Country IS NULL, InvoiceDate NULLS LAST, Country) AS country,
            round(sum(revenue), 2) AS spend,
            max(InvoiceDate) AS last_purchase_at
        FROM {prefix}clean GROUP BY CustomerID HAVING round(sum(revenue), 2) > 0),
    {prefix}labelled AS (SELECT *, {segment()} AS segment FROM {prefix}features WHERE recency IS NOT NULL)"""


HISTORY_CTES = f"WITH {tables('invoice_lines')}"
FEED_CTES = f"WITH {tables('line_feed')}, messages AS ({typed_lines_sql('line_feed', 'received_at')})"
HISTORY_AND_FEED_CTES = f"""{HISTORY_CTES},
    {tables("line_feed", "feed_")},
    {tables(f"(SELECT {LINE_COLUMNS_SQL} FROM invoice_lines UNION ALL SELECT {LINE_COLUMNS_SQL} FROM line_feed)", "all_")}"""
