"""Render small DataFrames as plain-text tables for logs and report files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.parallel import run_concurrently

MAX_DISPLAY_ROWS = 200


def render_table(df: DataFrame, shown: int | None = MAX_DISPLAY_ROWS) -> str:
    """Render up to ``shown`` rows (all if None) in aligned columns, appending a notice if truncated."""
    rows = df.collect() if shown is None else df.take(shown + 1)
    cells = [
        df.columns,
        *(
            ["" if value is None else str(value) for value in row]
            for row in rows[:shown]
        ),
    ]
    widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
    lines = ["  ".join(map(str.ljust, row, widths)).rstrip() for row in cells]
    if shown is not None and len(rows) > shown:
        lines.append(f"(only the first {shown} rows are shown)")
    return "\n".join(lines)


def render_sections(spark: SparkSession, sections: Mapping[str, DataFrame]) -> str:
    """Render each DataFrame under its title. All rows are collected, so each must be bounded (e.g. top N, monthly)."""
    tables = run_concurrently(
        spark, lambda title: render_table(sections[title], None), sections
    )
    return "".join(
        f"{title}\n{'-' * len(title)}\n{table}\n\n" for title, table in tables.items()
    )
