"""Reference SQL for the parsing, cleaning and input data quality queries."""

from tillroll.queries.shop_sql import (
    COUNTS_BY_REASON,
    HISTORY_CTES,
    LINE_COLUMNS_SQL,
    REJECTION_REASONS,
    number,
    time,
    typed_lines_sql,
)

TYPED_LINES = f"{HISTORY_CTES} SELECT {LINE_COLUMNS_SQL}, TotalPrice FROM typed"

CLEAN_TRANSACTIONS = f"{HISTORY_CTES} SELECT {LINE_COLUMNS_SQL}, TotalPrice FROM clean"

CLEANING_REPORT = f"""{HISTORY_CTES}
SELECT count(*) AS rows_before,
    (SELECT count(*) FROM clean) AS rows_after,
    count(*) - (SELECT count(*) FROM clean) AS rows_removed,
    {COUNTS_BY_REASON},
    count(*) FILTER (reason IS NULL) - (SELECT count(*) FROM clean) AS duplicates,
    (SELECT count(*) FROM clean WHERE InvoiceDate IS NULL) AS undated_kept,
    (SELECT count(DISTINCT CustomerID) FROM clean) AS customers
FROM typed"""

_VALUE_BY_OUTCOME = ", ".join(
    f"round(coalesce(sum(value) FILTER (outcome = '{outcome}'), 0), 2)::DOUBLE AS {outcome}_GBP"
    for outcome in (*REJECTION_REASONS, "duplicates", "revenue")
)

REVENUE_BRIDGE = f"""{HISTORY_CTES},
booked AS (
    SELECT strftime(InvoiceDate, '%Y-%m') AS month, TRY_CAST(TotalPrice AS DECIMAL(23, 8)) AS value,
        coalesce(reason, if(row_number() OVER (PARTITION BY {LINE_COLUMNS_SQL}) = 1, 'revenue', 'duplicates')) AS outcome
    FROM typed)
SELECT month, round(coalesce(sum(value), 0), 2)::DOUBLE AS booked_GBP, {_VALUE_BY_OUTCOME},
    count(*) FILTER (value IS NULL) AS unvalued_lines
FROM booked GROUP BY month"""

REJECTED_LINES = f"""
SELECT {", ".join(f"sent.{name} AS {name}" for name in LINE_COLUMNS_SQL.split(", "))}, reason
FROM ({typed_lines_sql("invoice_lines", "original AS sent")}) WHERE reason IS NOT NULL"""

_COLUMN_PARSERS = {"quantity": number, "invoicedate": time, "unitprice": number}

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, 'string' AS data_type, count(*) AS total_rows,
        count(*) FILTER ({name} IS NULL) AS null_rows,
        count(*) FILTER (trim({name}, ' ') = '') AS blank_rows,
        count(DISTINCT {name}) AS distinct_values,
        max(length({name}))::INT AS max_length,
        count(*) FILTER (trim({name}, ' ') <> '' AND ({_COLUMN_PARSERS.get(name, str)(name)}) IS NULL)
            AS unreadable_rows
    FROM invoice_lines"""
    for ordinal, name in enumerate(LINE_COLUMNS_SQL.lower().split(", "), start=1)
)

# Decode the export lines as ISO-8859-1, which maps each byte to the code point of the same value.
EXPORT_TEXT = """export_text AS (
    SELECT file_id, line_no, coalesce(array_to_string(
        [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(raw_bytes), '..')], ''), '') AS text
    FROM export_lines)"""

EXPORT_FILE_AUDIT = rf"""WITH {EXPORT_TEXT},
judged AS (
    SELECT *, line_no > 1 AND trim(text, ' ') <> '' AS is_record, text = '{LINE_COLUMNS_SQL.replace(" ", "")}' AS is_header,
        1 + list_sum(list_transform(string_split(text, '"'),
            lambda piece, place: (place % 2) * (length(piece) - length(replace(piece, ',', ''))))) AS fields
    FROM export_text)
SELECT file_id, bool_or(line_no = 1 AND is_header) AS header_ok,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (line_no > 1 AND NOT is_record) AS blank_lines,
    count(*) FILTER (is_record AND fields < 8) AS short_records,
    count(*) FILTER (is_record AND fields > 8) AS long_records,
    count(*) FILTER (is_record AND is_header) AS repeated_headers,
    count(*) FILTER (is_record AND regexp_matches(text, '[^\x00-\x7f]')) AS non_ascii_records
FROM judged GROUP BY file_id"""
