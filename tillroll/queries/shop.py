"""Access to the shop's Parquet tables and the base DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.kmeans import cluster
from tillroll.operators.cleaning import clean_history, tally_history
from tillroll.operators.customers import as_of_day, features, rfm
from tillroll.operators.orders import order_totals
from tillroll.operators.segments import assign_segments
from tillroll.plans.history import History
from tillroll.plans.sales import Sales
from tillroll.settings import Settings
from tillroll.sources import files
from tillroll.sources.schemas import LINE_COLUMNS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_feed, stream_feed


class Shop:
    """Reader for the tables at ``<data_dir>/<name>.parquet``, each a file or a directory of files.

    * ``invoice_lines``: the sales history, as eight string columns
    * ``line_feed``: streaming messages, each an invoice line with ``message_id`` and ``received_at``
    * ``export_lines``: delivered CSV files, one row of bytes per physical line
    * ``segment_rules`` and ``start_centres``: small configuration tables

    The directory may also contain ``settings.toml``, with threshold overrides, and the output of the
    ``clean`` job, which queries reuse as long as it is up to date.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        toml_path = f"{data_dir}/settings.toml"
        self.settings = Settings.from_toml(
            files.read_text(spark, toml_path) if files.exists(spark, toml_path) else ""
        )
        self._history = History(
            spark, self.path("invoice_lines"), data_dir, self.settings.cleaning
        )

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def history(self) -> DataFrame:
        return self._history.raw()

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("line_feed"))

    def feed_stream(self) -> DataFrame:
        return stream_feed(self.spark, self.path("line_feed"))

    def tally(self) -> DataFrame:
        return tally_history(self.history(), self.settings.cleaning)

    def lines(self) -> DataFrame:
        return self._history.lines()

    def stored_lines(self, *drop_columns: str) -> DataFrame:
        """Return the clean lines without ``TotalPrice`` and ``drop_columns``, materialized for repeated reads."""
        return self._history.stored_lines("TotalPrice", *drop_columns)

    def sales(self, *drop_columns: str) -> Sales:
        return Sales(self.stored_lines(*drop_columns), self.settings)

    def orders(self) -> DataFrame:
        return order_totals(self.lines())

    def stored_orders(self) -> DataFrame:
        """Return the revenue per order, materialized for repeated reads."""
        return materialize(self.orders(), "orders")

    def rfm(self) -> DataFrame:
        return rfm(self.orders())

    def labelled(self, stored_orders: DataFrame | None = None) -> DataFrame:
        """Return customers with segment labels, reusing ``stored_orders`` if provided."""
        customers = (
            self.rfm()
            if stored_orders is None
            else rfm(stored_orders, as_of_day(stored_orders))
        )
        return assign_segments(customers, self.settings.segments)

    def features(self) -> DataFrame:
        return features(self.lines())

    def features_with_feed(self) -> DataFrame:
        combined_lines = self.history().unionByName(self.feed().select(*LINE_COLUMNS))
        return features(clean_history(combined_lines, self.settings.cleaning))

    def labelled_features(self) -> DataFrame:
        return assign_segments(self.features(), self.settings.segments)

    def clustered(self) -> DataFrame:
        return cluster(self.labelled_features(), self.settings.clusters)
