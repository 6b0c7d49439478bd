"""Calendar period expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    floor,
    format_string,
    substring,
    weekday,
)


def day_of(timestamp_col: str = "InvoiceDate") -> Column:
    """Return the timestamp's calendar date."""
    return col(timestamp_col).cast("date")


def week_of(timestamp_col: str = "InvoiceDate") -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return date_sub(day_of(timestamp_col), weekday(day_of(timestamp_col)))


def month_of(timestamp_col: str = "InvoiceDate") -> Column:
    """Return the timestamp's month as ``yyyy-MM``."""
    return substring(day_of(timestamp_col).cast("string"), 1, 7)


def month_number(month_col: str) -> Column:
    """Convert a ``yyyy-MM`` column to a sequential month index, so that months can be subtracted."""
    return substring(month_col, 1, 4).cast("int") * 12 + substring(
        month_col, 6, 2
    ).cast("int")


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` index back to ``yyyy-MM``."""
    return format_string(
        "%04d-%02d", floor((month_index - 1) / 12), (month_index - 1) % 12 + 1
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the wall-clock seconds from ``start_col`` to ``end_col``, including fractional seconds."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)")
