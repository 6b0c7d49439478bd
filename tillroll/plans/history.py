"""Clean the history once and persist the result for downstream jobs to reuse.

Parsing and deduplication account for the largest shuffle and most of the cost of any job.
"""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_history
from tillroll.operators.sizing import small_tasks
from tillroll.plans.ingest import CLEAN_TABLE, store_clean_lines
from tillroll.settings import CleaningRules
from tillroll.sources import files
from tillroll.sources.schemas import CLEAN_SCHEMA
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import compute_fingerprint, read_history

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class History:
    """The raw history at ``path``, with an optional cache of clean lines under ``clean_folder``.

    The cached table is tagged with a fingerprint of its source files and cleaning rules, and is used only while
    both are unchanged. Otherwise the clean lines are recomputed, so the cache never affects the result.
    """

    spark: SparkSession
    path: str
    clean_folder: str | None = None
    rules: CleaningRules = CleaningRules()

    def raw(self) -> DataFrame:
        return read_history(self.spark, self.path)

    def store_clean_lines(self) -> DataFrame:
        """Overwrite the cached table of clean lines and return it."""
        if self.clean_folder is None:
            raise ValueError("A history needs a clean folder to store its lines in")
        # Compute the fingerprint first, so that a file arriving during the write invalidates the cache.
        marker_path = self._marker(self._origin())
        clean_lines = store_clean_lines(self.raw(), self.clean_folder, self.rules)
        files.write_text(self.spark, marker_path)
        return clean_lines

    def lines(self) -> DataFrame:
        """Return the clean lines, for jobs that read them only once."""
        return (
            self._read()
            if self._is_current()
            else clean_history(self.raw(), self.rules)
        )

    def stored_lines(self, *drop_cols: str) -> DataFrame:
        """Return materialized clean lines without ``drop_cols``, for jobs that read them more than once."""
        if self._is_current():
            return self._read().drop(*drop_cols)
        raw = self.raw()
        with small_tasks(raw):
            return materialize(
                clean_history(raw, self.rules).drop(*drop_cols), "clean_lines"
            )

    def _origin(self) -> str:
        return hashlib.sha256(
            f"{compute_fingerprint(self.spark, self.path)} {self.rules}".encode()
        ).hexdigest()

    def _marker(self, fingerprint: str) -> str:
        return f"{self.clean_folder}/{CLEAN_TABLE}/_MADE_FROM_{fingerprint}"

    def _is_current(self) -> bool:
        if self.clean_folder is None or not files.exists(self.spark, self._marker("*")):
            return False
        is_current = files.exists(self.spark, self._marker(self._origin()))
        if not is_current:
            log.warning(
                "The clean lines under %s are out of date; cleaning the history anew",
                self.clean_folder,
            )
        return is_current

    def _read(self) -> DataFrame:
        return self.spark.read.schema(CLEAN_SCHEMA).parquet(
            f"{self.clean_folder}/{CLEAN_TABLE}"
        )
