"""Standardise the model features and partition customers deterministically for reproducible training."""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, count, expr, lit

from tillroll.errors import NoDataError
from tillroll.sources.tables import write_table

log = logging.getLogger(__name__)

# Model input features, in the order used by every point and centre.
MODEL_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_basket_value",
    "avg_unit_price",
    "product_variety",
    "purchase_spread_days",
)
Z_COLUMNS = tuple(f"z_{name}" for name in MODEL_FEATURES)

CUSTOMERS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8

Point = tuple[float, ...]


def filter_complete_features(customers: DataFrame) -> DataFrame:
    """Drop customers with any missing model feature."""
    return customers.dropna(subset=list(MODEL_FEATURES))


@dataclass(frozen=True)
class Scaling:
    """The mean and sample standard deviation of each model feature. A constant feature scales to 0."""

    means: Point
    deviations: Point

    @classmethod
    def fit(cls, customers: DataFrame) -> Self:
        """Compute the scaling statistics in one aggregation over customers with complete features."""
        means = [f"coalesce(avg({name}), 0)" for name in MODEL_FEATURES]
        # Detect constant features by min and max, since floating-point error can give them a tiny stddev.
        stddevs = [
            f"if(min({name}) < max({name}), stddev_samp({name}), 0)"
            for name in MODEL_FEATURES
        ]
        stat_arrays = (array(*map(expr, exprs)) for exprs in (means, stddevs))
        customer_count, *stats = (
            filter_complete_features(customers).agg(count("*"), *stat_arrays).first()
        )
        log.info("%d customers are ready for modelling", customer_count)
        return cls(*map(tuple, stats))

    def apply(self, customers: DataFrame) -> DataFrame:
        """Add a ``z_`` column for each feature, dropping customers with missing features."""
        z_scores = [
            expr(f"({name} - {mean!r}D) / {stddev!r}D") if stddev else lit(0.0)
            for name, mean, stddev in zip(
                MODEL_FEATURES, self.means, self.deviations, strict=True
            )
        ]
        return filter_complete_features(customers).withColumns(
            dict(zip(Z_COLUMNS, z_scores, strict=True))
        )

    def standardise(self, raw_point: Sequence[float]) -> Point:
        """Standardise one point given in original units, such as a manually specified centre."""
        feature_stats = zip(raw_point, self.means, self.deviations, strict=True)
        return tuple(
            (value - mean) / stddev if stddev else 0.0
            for value, mean, stddev in feature_stats
        )

    def in_plain_units(self, point: Column) -> list[Column]:
        """Convert an array of z-scores to one column per feature in original units (days, invoices, pounds)."""
        feature_stats = enumerate(
            zip(MODEL_FEATURES, self.means, self.deviations, strict=True)
        )
        return [
            (point[index] * stddev + mean).alias(name)
            for index, (name, mean, stddev) in feature_stats
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the ``scaling`` table to ``folder``, with one row per feature."""
        columns = (
            lit(list(values))
            for values in (MODEL_FEATURES, self.means, self.deviations)
        )
        scaling_df = spark.tvf.inline(arrays_zip(*columns)).toDF(
            "feature", "mean", "deviation"
        )
        write_table(scaling_df, f"{folder}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load scaling statistics written by ``save``."""
        rows_by_feature = {
            row.feature: row
            for row in spark.read.parquet(f"{folder}/scaling").collect()
        }
        rows = [rows_by_feature[name] for name in MODEL_FEATURES]
        return cls(
            tuple(row.mean for row in rows), tuple(row.deviation for row in rows)
        )


@contextmanager
def training_points(customers: DataFrame) -> Iterator[tuple[Scaling, DataFrame]]:
    """Yield the fitted scaling and the customers' ``z_`` columns, cached for iterative training.

    Seeded random initialisation depends on partitioning and row order. Rows are therefore partitioned
    and sorted by customer, with a partition count that depends only on the row count. The same customers
    produce the same model regardless of input order, cluster configuration or executor loss.
    """
    complete_df = filter_complete_features(customers).select(
        "CustomerID", *MODEL_FEATURES
    )
    customer_count = complete_df.count()
    if customer_count == 0:
        raise NoDataError("No customer has all model features")
    n_partitions = max(
        MIN_PARTITIONS, math.ceil(customer_count / CUSTOMERS_PER_PARTITION)
    )
    partitioned_df = (
        complete_df.repartition(n_partitions, "CustomerID")
        .sortWithinPartitions("CustomerID")
        .persist()
    )
    try:
        scaling = Scaling.fit(partitioned_df)
        yield scaling, scaling.apply(partitioned_df).select(*Z_COLUMNS)
    finally:
        partitioned_df.unpersist()
