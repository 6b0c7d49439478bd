"""Detection of price outliers in lines that pass cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when

from tillroll.functions.money import (
    to_amount,
    as_double,
    subtract_amounts,
    multiply_amount,
)
from tillroll.operators.ranking import with_running_sums
from tillroll.sources.schemas import LINE_COLUMNS
from tillroll.sources.scratch import materialize

# Doubles within this relative tolerance are compared again as decimals.
_PRICE_TOLERANCE = 1e-12


def _median_prices(price_counts: DataFrame) -> DataFrame:
    """Compute each stock code's median (``usual_price``) from price counts. Scales to any number of prices per code."""

    def price_at(doubled_rank: Column) -> Column:
        return F.min(when(2 * col("reached") >= doubled_rank, col("UnitPrice")))

    line_count = col("reached_total")
    cumulative_counts = with_running_sums(
        price_counts, ["UnitPrice"], {"reached": col("count")}, ["StockCode"]
    )
    middle_prices = cumulative_counts.groupBy("StockCode").agg(
        price_at(line_count).alias("lower"), price_at(line_count + 1).alias("upper")
    )
    # Round to 15 significant digits to remove the floating-point error from adding two doubles.
    midpoint = format_string("%.14e", col("lower") / 2 + col("upper") / 2).cast(
        "double"
    )
    median = when(col("lower") == col("upper"), col("lower")).otherwise(midpoint)
    return middle_prices.select("StockCode", median.alias("usual_price"))


def _exceeds(price_col: str, factor: int, reference_col: str) -> Column:
    """Check whether ``price_col`` exceeds ``factor`` times ``reference_col``, comparing near-ties as decimals."""
    ratio = col(price_col) / col(reference_col) / factor
    exceeds_as_decimal = (
        as_double(
            subtract_amounts(
                to_amount(price_col), multiply_amount(to_amount(reference_col), factor)
            )
        )
        > 0
    )
    return when(F.abs(ratio - 1) < _PRICE_TOLERANCE, exceeds_as_decimal).otherwise(
        ratio > 1
    )


def mispriced_lines(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Find clean lines priced more than ``factor`` times above or below the median for their stock code.

    ``excess_GBP`` is the line's signed revenue difference relative to that median (``usual_price``).
    Each distinct price per stock code is checked once, and only the outliers are joined back to the
    lines. ``lines`` should be materialized.
    """
    join_keys = ["StockCode", "UnitPrice"]
    price_counts = materialize(
        lines.dropna(subset="StockCode").groupBy(*join_keys).count(), "prices"
    )
    is_high = _exceeds("UnitPrice", factor, "usual_price")
    is_low = _exceeds("usual_price", factor, "UnitPrice")
    prices_with_median = price_counts.join(
        materialize(_median_prices(price_counts), "medians"), "StockCode"
    )
    outlier_prices = prices_with_median.select(
        *join_keys,
        "usual_price",
        when(is_high, "high").when(is_low, "low").alias("direction")
    ).dropna()
    excess = subtract_amounts(
        to_amount("Quantity", "UnitPrice"), to_amount("Quantity", "usual_price")
    )
    outlier_lines = lines.join(materialize(outlier_prices, "suspect_prices"), join_keys)
    return outlier_lines.select(
        *LINE_COLUMNS, "usual_price", "direction", as_double(excess).alias("excess_GBP")
    )
