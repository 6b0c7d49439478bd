"""Assign standardised customers to given centres, and refine those centres with Lloyd's algorithm.

Spark ML cannot initialise k-means from custom centres, which is needed to keep cluster ids stable
across runs. Each iteration here is a single aggregation that returns one row per centre.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
)

from tillroll.errors import NoDataError
from tillroll.models.scaling import (
    MODEL_FEATURES,
    Z_COLUMNS,
    Point,
    Scaling,
    training_points,
)

# Up to this many centres are inlined in the query plan. Larger sets are sent to the tasks as a matrix.
MAX_CENTRES_IN_PLAN = 64
_DISTANCE_BATCH_SIZE = 2**20


def centre_array(centres: Sequence[Point]) -> Column:
    """Return the centres as a literal array of arrays."""
    return array(*(lit(list(centre)) for centre in centres))


def centre_table(spark: SparkSession, centres: Sequence[Point]) -> DataFrame:
    """Return the centres as a DataFrame with ``cluster`` and ``centre`` columns."""
    cluster_ids = pa.array(range(len(centres)), pa.int32())
    return spark.createDataFrame(
        pa.table(
            {
                "cluster": cluster_ids,
                "centre": pa.array(centres, pa.list_(pa.float64())),
            }
        )
    )


def _squared_distance(centre: Point) -> Column:
    terms = (
        f"pow({name} - {value!r}D, 2)"
        for name, value in zip(Z_COLUMNS, centre, strict=True)
    )
    return expr(" + ".join(terms))


def _nearest_centre_vectorised(centres: Sequence[Point]) -> Column:
    matrix = np.array(centres)
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(centres))

    @arrow_udf("struct<cluster: int, sq_distance: double>")
    def find_nearest_centre(points: pa.Array) -> pa.Array:
        coordinates = points.flatten().to_numpy().reshape(len(points), -1)
        clusters = np.empty(len(points), np.int32)
        min_distances = np.empty(len(points))
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            distances = sum(
                (coordinates[batch, [axis]] - centre_coords) ** 2
                for axis, centre_coords in enumerate(matrix.T)
            )
            clusters[batch], min_distances[batch] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
        return pa.StructArray.from_arrays(
            [clusters, min_distances], ["cluster", "sq_distance"]
        )

    return find_nearest_centre(array(*Z_COLUMNS))


def assign(points: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add ``cluster``, the index of the nearest centre (the lowest in a tie), and ``sq_distance`` to that centre."""
    if len(centres) > MAX_CENTRES_IN_PLAN:
        return points.select("*", inline(array(_nearest_centre_vectorised(centres))))
    min_distance = array_min("distances")
    nearest = (array_position("distances", min_distance) - 1).cast("int")
    with_distances = points.withColumn(
        "distances", array(*map(_squared_distance, centres))
    )
    return with_distances.withColumns(
        {"cluster": nearest, "sq_distance": min_distance}
    ).drop("distances")


def compute_cluster_means(
    points: DataFrame, centres: Sequence[Point]
) -> dict[int, Point]:
    """Return the mean of the points assigned to each centre, keyed by cluster index. Empty clusters are omitted."""
    means = assign(points, centres).groupBy("cluster").avg(*Z_COLUMNS).collect()
    return {cluster: tuple(mean) for cluster, *mean in sorted(means)}


def refine_centres(
    points: DataFrame, centres: Sequence[Point], max_iterations: int
) -> list[Point]:
    """Run Lloyd's algorithm until convergence or ``max_iterations``. Empty clusters keep their centre."""
    centres = list(centres)
    for _ in range(max_iterations):
        means = compute_cluster_means(points, centres)
        new_centres = [
            means.get(cluster, centre) for cluster, centre in enumerate(centres)
        ]
        if new_centres == centres:
            break
        centres = new_centres
    return centres


def _collect_valid_centres(initial_centres: DataFrame) -> list[Row]:
    """Collect centres with only finite values, sorted by ``centre_id``, with unscaled coordinates in ``plain``."""
    table = initial_centres.select(
        "centre_id", "centre_name", array(*MODEL_FEATURES).alias("plain")
    )
    if valid_rows := [
        row for row in table.collect() if all(map(math.isfinite, row.plain))
    ]:
        return sorted(valid_rows)
    raise NoDataError("No start centre has finite values for all model features")


def _build_centre_lookup(spark: SparkSession, centre_rows: Sequence[Row]) -> DataFrame:
    """Build a lookup table from ``cluster`` to ``centre_id`` and ``centre_name``."""
    columns = {
        name: [row[name] for row in centre_rows]
        for name in ("centre_id", "centre_name")
    }
    table = pa.table({"cluster": range(len(centre_rows)), **columns})
    return spark.createDataFrame(
        table, "cluster int, centre_id bigint, centre_name string"
    )


def assign_nearest_centre(
    customers: DataFrame, initial_centres: DataFrame, scaling: Scaling
) -> DataFrame:
    """Assign each customer to the nearest of ``initial_centres``, which are in original units and stay fixed."""
    centre_rows = _collect_valid_centres(initial_centres)
    assigned = assign(
        scaling.apply(customers),
        [scaling.standardise(row.plain) for row in centre_rows],
    )
    # Broadcast the lookup: a shuffle by cluster would sort all of a centre's customers in one task.
    with_names = assigned.join(
        broadcast(_build_centre_lookup(customers.sparkSession, centre_rows)), "cluster"
    )
    return with_names.select("CustomerID", "centre_id", "centre_name", "sq_distance")


def run_kmeans_from_centres(
    customers: DataFrame, initial_centres: DataFrame, max_iterations: int = 20
) -> DataFrame:
    """Run k-means from ``initial_centres`` and return each cluster's size, cost and final centre in original units."""
    centre_rows = _collect_valid_centres(initial_centres)
    with training_points(customers) as (scaling, points):
        centres = refine_centres(
            points,
            [scaling.standardise(row.plain) for row in centre_rows],
            max_iterations,
        )
    cluster_stats = (
        assign(scaling.apply(customers), centres)
        .groupBy("cluster")
        .agg(count("*").alias("customers"), F.sum("sq_distance").alias("cost"))
    )
    return (
        centre_table(customers.sparkSession, centres)
        .join(_build_centre_lookup(customers.sparkSession, centre_rows), "cluster")
        .join(cluster_stats, "cluster", "left")
        .fillna(0, ["customers", "cost"])
        .select(
            "centre_id", "customers", "cost", *scaling.in_plain_units(col("centre"))
        )
    )
