"""Ingestion jobs: audit the source files, load them, clean the line items and quarantine rejected rows.

Each job overwrites its own output tables under the output folder, so reruns are idempotent.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import (
    clean_history,
    rejected_lines,
    require_lines,
    valid_lines,
)
from tillroll.operators.profiling import file_audit, malformed_records
from tillroll.settings import CleaningRules
from tillroll.sources.export import EXPORT_ENCODING, read_export
from tillroll.sources.tables import write_table

log = logging.getLogger(__name__)

CLEAN_TABLE = "clean_transactions"


def audit_export(text_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write records with the wrong field count to ``malformed_records`` and one row per file to ``file_audit``."""
    write_table(
        malformed_records(text_lines).hint("rebalance"),
        f"{output_dir}/malformed_records",
    )
    return write_table(file_audit(text_lines), f"{output_dir}/file_audit")


def load_export(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    encoding: str = EXPORT_ENCODING,
) -> DataFrame:
    """Load the CSV files under ``export_dir`` into the ``raw_lines`` table."""
    raw_df = write_table(
        read_export(spark, export_dir, encoding), f"{output_dir}/raw_lines"
    )
    log.info("Loaded %d rows as %s", raw_df.count(), raw_df.schema.simpleString())
    return raw_df


def store_clean_lines(
    raw_df: DataFrame, output_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Write the ``clean_transactions`` table. Fails without modifying it if the input has no valid lines."""
    require_lines(valid_lines(raw_df, rules))
    return write_table(clean_history(raw_df, rules), f"{output_dir}/{CLEAN_TABLE}")


def quarantine_rejects(
    raw_df: DataFrame, output_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Write the ``rejected_lines`` table, partitioned by rejection reason."""
    return write_table(
        rejected_lines(raw_df, rules),
        f"{output_dir}/rejected_lines",
        partition="reason",
    )
