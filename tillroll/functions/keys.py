"""Null-safe comparisons that preserve rows with null keys, such as a missing date or product name."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``join_keys`` between two aliased DataFrames."""
    return expr(
        " AND ".join(f"{left_alias}.{key} <=> {right_alias}.{key}" for key in join_keys)
    )


def null_safe_isin(col_name: str, values: Collection) -> Column:
    """Test membership like ``isin``, except that None in ``values`` matches null."""
    in_values = col(col_name).isin([value for value in values if value is not None])
    return in_values | col(col_name).isNull() if None in values else in_values
