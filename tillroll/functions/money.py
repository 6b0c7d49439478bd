"""Exact monetary arithmetic for values of any magnitude.

Floating-point sums depend on row order, which can change how half a penny is rounded, and no decimal
type covers every possible source price. An *amount* is therefore a struct of two fields that are summed
separately: ``whole``, the whole pounds as a double (exact up to 9 * 10^15), and ``rest``, the remainder
as a decimal with scale 22. The fields are combined for the final half-up rounding. This falls back to
floating-point addition only when a total is too large for a double to have penny precision.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

_REMAINDER_TYPE = "decimal(38,22)"
AMOUNT_TYPE = f"struct<whole: double, rest: {_REMAINDER_TYPE}>"
# Values below the limit fit this type, and Spark can add two of them without precision loss.
_EXACT_TYPE, _EXACT_BELOW = "decimal(37,22)", 1e14


def _make_amount(whole: Column, remainder: Column) -> Column:
    return struct(whole.alias("whole"), remainder.cast(_REMAINDER_TYPE).alias("rest"))


def _decimal_product_sql(left_col: str, right_col: str) -> str:
    """Build SQL that multiplies two doubles in decimal, using their 17-digit mantissas and their exponents."""
    scientific_exprs = [
        f"format_string('%.16e', {col_name})" for col_name in (left_col, right_col)
    ]
    mantissa = " * ".join(
        f"CAST(substring_index({expr}, 'e', 1) AS decimal(17,16))"
        for expr in scientific_exprs
    )
    exponent = " + ".join(
        f"CAST(substring_index({expr}, 'e', -1) AS int)" for expr in scientific_exprs
    )
    return f"concat(CAST({mantissa} AS string), 'e', CAST({exponent} AS string))"


def to_amount(*factors: str) -> Column:
    """Convert a double column, or the product of two, to an amount struct.

    Spark casts a double to decimal via a string. Nearly all values have at most four decimal places,
    so a fixed-point fast path (scaled by 10^4) gives the same result several times faster.
    """
    value = " * ".join(factors)
    scale_factor = 10 ** (4 * len(factors))
    whole = f"CAST(rint({value}) AS bigint)"
    fits_fixed_point = " AND ".join(
        f"abs({factor}) < 1e5 AND rint({factor} * 1e4) / 1e4 = {factor}"
        for factor in factors
    )
    scaled_value = " * ".join(
        f"CAST(rint({factor} * 1e4) AS bigint)" for factor in factors
    )
    fallback_value = _decimal_product_sql(*factors) if len(factors) > 1 else value
    remainder = f"""CASE
        WHEN {fits_fixed_point} THEN CAST({scaled_value} - {whole} * {scale_factor} AS int) * {1 / scale_factor:.8f}
        WHEN abs({value}) < {_EXACT_BELOW}D AND {value} <> 0
            THEN CAST({fallback_value} AS {_EXACT_TYPE}) - CAST({whole} AS decimal(15,0))
        ELSE 0 END"""
    return _make_amount(F.expr(f"rint({value})"), F.expr(remainder))


def line_units() -> Column:
    """Return a parsed line's quantity as an amount."""
    return to_amount("Quantity")


def line_price() -> Column:
    """Return a parsed line's unit price as an amount."""
    return to_amount("UnitPrice")


def line_revenue() -> Column:
    """Return a parsed line's revenue (quantity times unit price) as an amount."""
    return to_amount("Quantity", "UnitPrice")


def _split_amount(amount: Column | str) -> tuple[Column, Column]:
    column = col(amount) if isinstance(amount, str) else amount
    return column["whole"], column["rest"]


def total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts as an aggregate or over a window, returning 0 if there are none."""
    sums = (
        F.sum(part).over(over) if over else F.sum(part)
        for part in _split_amount(amount)
    )
    return _make_amount(*(coalesce(part, lit(0)) for part in sums))


def multiply_amount(line_amount: Column, multiplier: Column | int) -> Column:
    """Multiply a single line's amount by an integer."""
    whole, remainder = _split_amount(line_amount)
    return _make_amount(
        whole * multiplier,
        remainder.cast("decimal(23,22)") * lit(multiplier).cast("decimal(14,0)"),
    )


def subtract_amounts(amount: Column | str, deduction: Column | str) -> Column:
    """Subtract ``deduction`` from ``amount``."""
    (whole, remainder), (other_whole, other_remainder) = _split_amount(
        amount
    ), _split_amount(deduction)
    return _make_amount(
        whole - other_whole,
        remainder.cast(_EXACT_TYPE) - other_remainder.cast(_EXACT_TYPE),
    )


def _as_decimal(amount: Column | str) -> Column:
    """Convert an amount to a decimal, or null if it is too large."""
    whole, remainder = _split_amount(amount)
    return when(
        F.abs(whole) < _EXACT_BELOW,
        whole.cast("bigint").cast("decimal(15,0)") + remainder.cast(_EXACT_TYPE),
    )


def _as_approx_double(amount: Column | str) -> Column:
    whole, remainder = _split_amount(amount)
    return whole + remainder


def as_double(amount: Column | str) -> Column:
    """Convert an amount to the nearest double. Equal amounts give equal doubles, so this works as a sort key."""
    return coalesce(_as_decimal(amount).cast("double"), _as_approx_double(amount))


def round_amount(amount: Column | str, scale: int) -> Column:
    """Round an amount half up to ``scale`` decimal places and return it as a double."""
    return coalesce(
        F.round(_as_decimal(amount), scale).cast("double"),
        F.round(_as_approx_double(amount), scale),
    )


def rounded_ratio(amount: Column | str, count: Column, scale: int) -> Column:
    """Divide an amount by a count and round half up. Return a double, or null if the count is 0."""
    exact, approx = (
        F.round(try_divide(convert(amount), count), scale)
        for convert in (_as_decimal, _as_approx_double)
    )
    return coalesce(exact.cast("double"), approx)


def rounded_sum(col_name: str, scale: int = 0) -> Column:
    """Aggregate a numeric column to its exact sum, rounded half up."""
    return round_amount(total(to_amount(col_name)), scale)


def rounded_mean(col_name: str, scale: int) -> Column:
    """Aggregate a numeric column to its exact mean, rounded half up."""
    return rounded_ratio(total(to_amount(col_name)), F.count(col_name), scale)


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute an unrounded percentage from numeric columns (not amount structs); null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double")) * 100


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage from counts or two-decimal currency values, rounded half up to one decimal place."""
    exact = try_divide(
        numerator.try_cast("decimal(19,2)") * 100, denominator.try_cast("decimal(19,2)")
    )
    return coalesce(
        F.round(exact, 1).cast("double"), F.round(percent(numerator, denominator), 1)
    )
