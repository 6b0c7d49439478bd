"""Cluster customers with k-means, and save the fitted model for later runs."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, struct

from tillroll.models.centres import (
    assign,
    centre_array,
    centre_table,
    compute_cluster_means,
    refine_centres,
)
from tillroll.models.scaling import (
    MODEL_FEATURES,
    Z_COLUMNS,
    Point,
    Scaling,
    training_points,
)
from tillroll.settings import ClusterSettings
from tillroll.sources.tables import write_table

SPEND_INDEX = MODEL_FEATURES.index("monetary")
# Below this squared distance a customer differs from a centre by floating-point noise only.
SAME_POINT_TOLERANCE = 1e-20


def with_vectors(points: DataFrame) -> DataFrame:
    """Assemble the ``z_`` columns into the ``features`` vector that Spark ML expects."""
    return VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(
        points
    )


def fit_centres(
    points: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> list[Point]:
    """Fit k-means to points from ``training_points`` and return the centres in descending order of spend.

    Spark's random initialisation can leave a cluster empty when most customers are similar. Each missing
    centre is then seeded at the point farthest from its nearest centre, so fewer than ``k`` centres are
    returned only if there are too few distinct points.
    """
    # The default block solver fails when initialisation yields fewer than k centres.
    estimator = KMeans(
        k=settings.k, seed=settings.seed, maxIter=settings.max_iterations, solver="row"
    )
    model = estimator.fit(with_vectors(points))
    centres_with_sizes = zip(
        model.clusterCenters(), model.summary.clusterSizes, strict=False
    )
    centres = [
        tuple(centre.tolist()) for centre, size in centres_with_sizes if size > 0
    ]
    while len(centres) < settings.k:
        farthest_expr = F.max(struct("sq_distance", *Z_COLUMNS))
        distance, *farthest_point = (
            assign(points, centres).agg(farthest_expr).first()[0]
        )
        if distance < SAME_POINT_TOLERANCE:
            break
        refined = refine_centres(
            points, [*centres, tuple(farthest_point)], settings.max_iterations
        )
        centres = [
            refined[cluster_id] for cluster_id in compute_cluster_means(points, refined)
        ]
    return sorted(centres, key=lambda centre: (-centre[SPEND_INDEX], centre))


@dataclass(frozen=True)
class ClusterModel:
    """A fitted k-means model: the feature scaling and the cluster centres in standardised units."""

    scaling: Scaling
    centres: tuple[Point, ...]

    @classmethod
    def fit(
        cls, customers: DataFrame, settings: ClusterSettings = ClusterSettings()
    ) -> Self:
        """Fit the model to a feature table. Cluster 0 has the highest spend."""
        with training_points(customers) as (scaling, points):
            return cls(scaling, tuple(fit_centres(points, settings)))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the ``z_`` columns, ``cluster``, ``sq_distance`` and ``centre``, dropping rows with incomplete features."""
        assigned = assign(self.scaling.apply(customers), self.centres)
        return assigned.withColumn("centre", get(centre_array(self.centres), "cluster"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the small Parquet tables ``scaling`` and ``centres`` to ``model_dir``."""
        self.scaling.save(spark, model_dir)
        write_table(centre_table(spark, self.centres), f"{model_dir}/centres")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by ``save``."""
        rows = sorted(spark.read.parquet(f"{model_dir}/centres").collect())
        return cls(
            Scaling.load(spark, model_dir), tuple(tuple(row.centre) for row in rows)
        )


def cluster(
    customers: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Fit a model to the customers and return their cluster assignments."""
    return ClusterModel.fit(customers, settings).assign(customers)
