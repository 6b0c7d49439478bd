"""Intermediate tables shared by all marts and reports, each computed once, on demand."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame

from tillroll.models.kmeans import cluster
from tillroll.operators import customers
from tillroll.operators.cleaning import require_lines
from tillroll.operators.orders import order_totals
from tillroll.operators.products import top_products
from tillroll.operators.revenue import country_revenue, monthly_revenue
from tillroll.operators.segments import assign_segments, segment_summary
from tillroll.operators.sizing import small_tasks
from tillroll.parallel import run_concurrently
from tillroll.settings import Settings
from tillroll.sources import marts
from tillroll.sources.marts import MARTS, Mart
from tillroll.sources.scratch import materialize


class Sales:
    """Materialized clean lines and the DataFrames derived from them.

    The constructor fails fast if there are no lines or no dates, before any mart is modified.
    """

    def __init__(self, lines: DataFrame, settings: Settings = Settings()):
        self.settings = settings
        self.lines = require_lines(lines)
        with small_tasks(lines):
            self.orders = materialize(order_totals(lines), "orders")
        self.as_of = customers.as_of_day(self.orders)

    @cached_property
    def labelled(self) -> DataFrame:
        """RFM metrics and segment per customer. Requires no product data or model."""
        return assign_segments(
            customers.rfm(self.orders, self.as_of), self.settings.segments
        )

    @cached_property
    def features(self) -> DataFrame:
        with small_tasks(self.lines):
            return materialize(customers.features(self.lines, self.as_of), "features")

    @cached_property
    def clustered(self) -> DataFrame:
        """All customer features with cluster and segment assignments."""
        clustered_df = cluster(
            assign_segments(self.features, self.settings.segments),
            self.settings.clusters,
        )
        return clustered_df.select(*self.features.columns, "cluster", "segment")

    def write_mart(self, mart: Mart, root: str) -> DataFrame:
        """Overwrite one mart under ``root`` and return the written data."""
        builders = {
            marts.CUSTOMER_SEGMENTS: lambda: self.clustered,
            marts.MONTHLY_REVENUE: lambda: monthly_revenue(self.orders),
            marts.COUNTRY_REVENUE: lambda: country_revenue(self.orders),
            marts.SEGMENT_SUMMARY: lambda: segment_summary(self.labelled),
            marts.TOP_PRODUCTS: lambda: top_products(self.lines),
        }
        with small_tasks(self.lines):
            return mart.write(builders[mart](), root)

    def write_marts(
        self, root: str, requested_marts: Iterable[Mart] = MARTS
    ) -> dict[Mart, DataFrame]:
        """Overwrite the requested marts concurrently."""
        return run_concurrently(
            self.lines.sparkSession,
            lambda mart: self.write_mart(mart, root),
            requested_marts,
        )
