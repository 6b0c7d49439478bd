"""Parse, validate and deduplicate raw invoice lines for downstream analyses, and report rejected rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    row_number,
    struct,
    xxhash64,
)

from tillroll.errors import NoDataError
from tillroll.functions.parsing import is_blank, parse_number, parse_time
from tillroll.functions.periods import month_of
from tillroll.functions.rules import is_credit, is_valid_line, reject_reason
from tillroll.operators.sizing import small_tasks
from tillroll.operators.skew import (
    INVOICE_KEY,
    SAMPLE_FRACTION,
    repartition_balanced,
    invoices_fit_in_tasks,
)
from tillroll.settings import CleaningRules
from tillroll.sources.schemas import CLEAN_COLUMNS, LINE_COLUMNS

PARSERS = {
    "Quantity": parse_number,
    "InvoiceDate": parse_time,
    "UnitPrice": parse_number,
}


def total_price() -> Column:
    return expr("Quantity * UnitPrice AS TotalPrice")


def _parse_columns(raw: DataFrame, *column_names: str) -> DataFrame:
    """Replace the given string columns with their parsed values.

    A single-row generator blocks predicate pushdown. With a plain projection, Spark would inline the
    parsing into every downstream filter on these columns and parse each value several times.
    """
    parsed_struct = struct(*(PARSERS[name](name).alias(name) for name in column_names))
    passthrough_columns = [name for name in raw.columns if name not in column_names]
    return raw.select(*passthrough_columns, inline(array(parsed_struct))).select(
        *raw.columns
    )


def parse_lines(raw: DataFrame) -> DataFrame:
    """Parse quantity, timestamp and price, and append ``TotalPrice``. Other columns pass through."""
    return _parse_columns(raw, *PARSERS).select("*", total_price())


def valid_lines(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Return parsed lines that pass every rule, including duplicates. Supports streaming DataFrames."""
    return parse_lines(raw).filter(is_valid_line(rules))


def clean_lines(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Return deduplicated valid lines. Parsed values are compared, so ``5`` and ``5.0`` are equal."""
    return (
        valid_lines(raw, rules)
        .select(*LINE_COLUMNS)
        .distinct()
        .select("*", total_price())
    )


def _filter_known_customers(raw: DataFrame) -> DataFrame:
    return raw.filter(isnotnull("InvoiceNo") & ~is_blank("CustomerID"))


def _deduplicate_lines(lines: DataFrame, *partition_columns: str) -> DataFrame:
    """Drop duplicate lines. ``partition_columns`` lists any derived columns the input is already partitioned by."""
    dedup_window = Window.partitionBy(
        xxhash64(*INVOICE_KEY), *LINE_COLUMNS, *partition_columns
    ).orderBy("InvoiceNo")
    return lines.withColumn("copy_no", row_number().over(dedup_window)).filter(
        "copy_no = 1"
    )


def _deduplicate_history(history: DataFrame, predicate: Column) -> DataFrame:
    """Return the distinct lines of known customers that match ``predicate`` in a materialized table.

    The result is partitioned by invoice where possible, so deduplication and order aggregation share one
    shuffle. Each task finds duplicates with a single sort, whereas ``distinct`` would build two hash tables
    holding nearly every line. The leading hash key makes the sort cheap and keeps each invoice's lines
    together. If an invoice is too large for one task, fall back to map-side deduplication and a shuffle
    on all columns.
    """
    history = _filter_known_customers(history)
    with small_tasks(history):
        can_partition_by_invoice = invoices_fit_in_tasks(history)
    if not can_partition_by_invoice:
        return parse_lines(history).filter(predicate).select(*LINE_COLUMNS).distinct()
    return _deduplicate_lines(
        parse_lines(history.repartition(*INVOICE_KEY)).filter(predicate)
    ).select(*LINE_COLUMNS)


def clean_history(
    history: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the ``clean_lines`` of a materialized table, partitioned by invoice where possible to avoid later shuffles."""
    return _deduplicate_history(history, is_valid_line(rules)).select(
        "*", total_price()
    )


def clean_history_by_month(
    history: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the ``clean_lines`` of a materialized table with a ``month`` column, partitioned for writing by month.

    Duplicates always fall in the same month, so one shuffle both partitions by month and co-locates
    duplicates. A second shuffle is needed only if an invoice is too large for one task.
    """
    lines, sampled = (
        valid_lines(raw, rules).select(*LINE_COLUMNS, month_of().alias("month"))
        for raw in (history, history.sample(SAMPLE_FRACTION, seed=0))
    )
    if invoices_fit_in_tasks(_filter_known_customers(history)):
        deduplicated = _deduplicate_lines(
            repartition_balanced(lines, sampled, "month", INVOICE_KEY), "task"
        )
    else:
        deduplicated = lines.distinct().hint("rebalance", "month")
    return deduplicated.select(*LINE_COLUMNS, total_price(), "month")


def credit_lines(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Return deduplicated credit lines (cancellations of a sale)."""
    return parse_lines(raw).filter(is_credit(rules)).select(*CLEAN_COLUMNS).distinct()


def sales_and_credits(
    raw: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the clean lines and credits of known customers in one scan. Credits have a negative quantity."""
    return _deduplicate_history(raw, is_valid_line(rules) | is_credit(rules))


def rejected_lines(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Return invalid rows with their raw values and first rejection ``reason``. Supports streaming DataFrames."""
    parsed = _parse_columns(
        raw.withColumn("original", struct(*raw.columns)), "Quantity", "UnitPrice"
    )
    return parsed.select("original.*", reject_reason(rules).alias("reason")).dropna(
        subset="reason"
    )


def tally_lines(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Return each distinct parsed line, valid or not, with its count (``copies``) and any rejection ``reason``.

    One pass over the input then provides both ``clean_lines_from_tally`` and an audit of the dropped rows.
    """
    line_counts = (
        parse_lines(raw).groupBy(*LINE_COLUMNS).agg(count("*").alias("copies"))
    )
    return line_counts.select("*", total_price(), reject_reason(rules).alias("reason"))


def tally_history(
    history: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Apply ``tally_lines`` to a materialized table, partitioning by invoice where possible."""
    return tally_lines(
        (
            history.repartition(*INVOICE_KEY)
            if invoices_fit_in_tasks(history)
            else history
        ),
        rules,
    )


def clean_lines_from_tally(tally: DataFrame) -> DataFrame:
    """Return the lines in ``tally`` that have no rejection reason."""
    return tally.filter(col("reason").isNull()).select(*CLEAN_COLUMNS)


def require_lines(lines: DataFrame) -> DataFrame:
    """Return ``lines``, or raise ``NoDataError`` if none remain after cleaning."""
    if lines.isEmpty():
        raise NoDataError("No line is left after cleaning")
    return lines
