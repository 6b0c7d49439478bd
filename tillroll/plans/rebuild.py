"""Resumable mart rebuild: an interrupted run can be restarted where it left off."""

import logging
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillroll.errors import IncompleteMartsError
from tillroll.functions.money import rounded_sum
from tillroll.operators.cleaning import clean_history
from tillroll.operators.sizing import small_tasks
from tillroll.parallel import run_concurrently
from tillroll.plans.sales import Sales
from tillroll.settings import Settings
from tillroll.sources import files
from tillroll.sources.marts import MARTS, Mart, close_run, open_run
from tillroll.sources.schemas import CLEAN_SCHEMA
from tillroll.sources.tables import write_table

log = logging.getLogger(__name__)


class MartRebuild:
    """A resumable rebuild of the marts under ``root``. Retrying with the same ``run_id`` resumes the run.

    Each folder gets a completion marker with the run ID once written. Overwriting the folder removes it,
    so partially written marts and marts from other runs never count as complete. The first attempt
    snapshots the clean lines and retries reuse the snapshot, keeping all five marts consistent even if
    new history has arrived. The dashboard and charts reject the marts until all five are complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_id: str,
        settings: Settings = Settings(),
    ):
        if not re.fullmatch(r"[\w.-]+", run_id):
            raise ValueError(
                f"A run id becomes part of a file name, which {run_id!r} cannot"
            )
        self.spark = spark
        self.root = root
        self.run_id = run_id
        self.settings = settings

    def _marker(self, table_dir: str) -> str:
        return f"{table_dir}/_COMPLETE_{self.run_id}"

    def unfinished(self) -> list[Mart]:
        return [
            mart
            for mart in MARTS
            if not files.exists(self.spark, self._marker(mart.path(self.root)))
        ]

    def _sales(self, raw_df: DataFrame) -> Sales:
        snapshot_dir = f"{self.root}/rebuild_lines"
        if files.exists(self.spark, self._marker(snapshot_dir)):
            return Sales(
                self.spark.read.schema(CLEAN_SCHEMA).parquet(snapshot_dir),
                self.settings,
            )
        with small_tasks(raw_df):
            lines = write_table(
                clean_history(raw_df, self.settings.cleaning), snapshot_dir
            )
        sales = Sales(lines, self.settings)
        files.write_text(self.spark, self._marker(snapshot_dir))
        return sales

    def _complete(self, mart: Mart, sales: Sales) -> None:
        sales.write_mart(mart, self.root)
        files.write_text(self.spark, self._marker(mart.path(self.root)))
        log.info("Run %s has completed %s", self.run_id, mart.name)

    def attempt(
        self, raw_df: DataFrame, requested_marts: Iterable[Mart] = MARTS
    ) -> list[Mart]:
        """Write the requested marts that are still incomplete, and return them."""
        incomplete_marts = self.unfinished()
        if pending_marts := [
            mart for mart in requested_marts if mart in incomplete_marts
        ]:
            sales = self._sales(raw_df)
            open_run(self.spark, self.root, self.run_id)
            run_concurrently(
                self.spark, lambda mart: self._complete(mart, sales), pending_marts
            )
        if not self.unfinished():
            close_run(self.spark, self.root)
        return pending_marts

    def marts(self) -> dict[Mart, DataFrame]:
        """Read all five marts. Raises IncompleteMartsError if any is incomplete."""
        if incomplete_marts := self.unfinished():
            names = ", ".join(mart.name for mart in incomplete_marts)
            raise IncompleteMartsError(f"Run {self.run_id} has not completed: {names}")
        return {mart: mart.read(self.spark, self.root) for mart in MARTS}

    def totals(self) -> DataFrame:
        """Return the row count and monetary total of each mart as currently stored."""
        mart_totals = (
            mart_df.agg(
                lit(mart.name).alias("mart"),
                count("*").alias("row_count"),
                rounded_sum(mart.money, 2).alias("total_GBP"),
            )
            for mart, mart_df in self.marts().items()
        )
        return reduce(DataFrame.unionByName, mart_totals)
