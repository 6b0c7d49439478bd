"""Parse numbers and timestamps from strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Validate values against these patterns before casting. Spark's casts are more permissive than the source
# format ("6d" parses as 6 and "2024" as 2024-01-01) and are slow to reject invalid input.
NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
MONTH_FIRST_TIMESTAMP_PATTERN = r"^\d\d?+/\d\d?+/(?!0000)\d{4} \d\d?+:\d\d\z"
ISO_TIMESTAMP_PATTERN = r"^\s*+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?)?\s*+\z"


def is_blank(name: str) -> Column:
    """Check whether a string column is empty or contains only spaces. Tabs do not count as blank."""
    return expr(f"trim({name}) = ''")


def parse_number(name: str) -> Column:
    """Parse a string column in decimal or scientific notation as a finite double, ignoring surrounding whitespace."""
    value = f"try_cast({name} AS double)"
    return expr(
        f"if({name} RLIKE r'{NUMBER_PATTERN}' AND abs({value}) < double('inf'), {value}, NULL)"
    )


def parse_time(name: str) -> Column:
    """The wall-clock time that a text column holds as ``5/12/2024 9:03`` (month first) or in ISO 8601.

    The result has no zone, and a written offset is ignored, so neither the session's zone nor a
    change of the clocks can move a sale to another hour or day.
    """
    month_and_day = f"replace(substring_index({name}, '/', 2), '/', '-')"
    year_and_time = f"substring_index({name}, '/', -1)"
    reordered = f"concat(left({year_and_time}, 4), '-', {month_and_day}, substring({year_and_time}, 5))"
    iso_string = f"if({name} RLIKE r'{MONTH_FIRST_TIMESTAMP_PATTERN}', {reordered}, if({name} RLIKE r'{ISO_TIMESTAMP_PATTERN}', {name}, NULL))"
    return expr(f"try_cast({iso_string} AS timestamp_ntz)")
