"""Explicit schemas for invoice lines. CSV schema inference is never used."""

# Invoice line columns, in the order of the export header.
LINE_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
CLEAN_COLUMNS = (*LINE_COLUMNS, "TotalPrice")
EXPORT_HEADER = ",".join(LINE_COLUMNS)

# All CSV reads and writes escape embedded quotes by doubling them; there is no other escape character.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

RAW_SCHEMA = ", ".join(f"{name} string" for name in LINE_COLUMNS)
FEED_SCHEMA = f"message_id bigint, received_at timestamp_ntz, {RAW_SCHEMA.lower()}"
CLEAN_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity double, InvoiceDate timestamp_ntz, "
    "UnitPrice double, CustomerID string, Country string, TotalPrice double"
)
