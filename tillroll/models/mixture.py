"""Soft segments: a Gaussian mixture over the standardised features, fitted by expectation-maximisation (EM).

Spark ML's GaussianMixture multiplies raw densities and has no variance floor. Both cause problems here:
resellers are such extreme outliers that all densities underflow, giving equal membership probabilities,
and one-time buyers have zero variance in frequency. This implementation uses log-densities and a small
ridge term. In each iteration, tasks compute a few hundred sufficient statistics, which Spark then sums.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position

from tillroll.models.kmeans import fit_centres
from tillroll.models.scaling import Z_COLUMNS, Point, training_points
from tillroll.settings import ClusterSettings

log = logging.getLogger(__name__)

VARIANCE_FLOOR = 1e-6
# The fit has converged once an iteration improves the mean log-likelihood by less than this.
TOLERANCE = 1e-3
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters: mixing weights (``shares``), means and covariance matrices."""

    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def around(cls, centres: Sequence[Point]) -> Self:
        """Initialise a mixture at ``centres`` with equal weights and identity covariances."""
        n_components, n_features = np.shape(centres)
        return cls(
            np.full(n_components, 1 / n_components),
            np.array(centres),
            np.tile(np.eye(n_features), (n_components, 1, 1)),
        )

    @classmethod
    def fit(
        cls, points: DataFrame, settings: ClusterSettings = ClusterSettings()
    ) -> Self:
        """Fit a mixture to ``training_points``, initialised from their k-means centres."""
        mixture = cls.around(fit_centres(points, settings))
        prev_log_likelihood = -np.inf
        for iteration in range(1, MAX_ITERATIONS + 1):
            mixture, log_likelihood = mixture.improved(points)
            log.debug(
                "Iteration %d: mean log-likelihood %.4f", iteration, log_likelihood
            )
            if log_likelihood - prev_log_likelihood < TOLERANCE:
                break
            prev_log_likelihood = log_likelihood
        else:
            log.warning(
                "The mixture was still improving after %d iterations", MAX_ITERATIONS
            )
        return mixture

    def posterior(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that maps points to their membership probabilities and log-likelihoods.

        The closure captures only arrays, so executors need NumPy but not this package.
        """
        means = self.means
        cholesky_factors = np.linalg.cholesky(self.covariances)
        whitening_matrices = np.linalg.inv(cholesky_factors)
        log_normalisers = np.log(
            np.diagonal(cholesky_factors, axis1=1, axis2=2) * np.sqrt(2 * np.pi)
        ).sum(axis=1)
        log_coefficients = np.log(self.shares) - log_normalisers

        def evaluate(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # Unlike a blocked matrix product, einsum gives bitwise-identical results for identical points.
            whitened = np.einsum(
                "kij,knj->kni", whitening_matrices, points - means[:, None]
            )
            log_joint = log_coefficients - np.square(whitened).sum(axis=2).T / 2
            max_log_joint = log_joint.max(axis=1, keepdims=True)
            scaled_joint = np.exp(log_joint - max_log_joint)
            total = scaled_joint.sum(axis=1, keepdims=True)
            return scaled_joint / total, (max_log_joint + np.log(total)).ravel()

        return evaluate

    def improved(self, points: DataFrame) -> tuple[Self, float]:
        """Run one EM iteration and return the updated mixture and the mean log-likelihood before the update."""
        posterior, means = self.posterior(), self.means
        n_components, n_features = means.shape

        def compute_sufficient_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Prepending 1 to each offset gives the zeroth, first and second moments in one matrix product.
            moments = np.zeros((n_components, n_features + 1, n_features + 1))
            log_likelihood = 0.0
            for batch in batches:
                batch_points = np.column_stack(batch.columns)
                memberships, log_likelihoods = posterior(batch_points)
                offsets = np.insert(batch_points - means[:, None], 0, 1.0, axis=2)
                moments += (offsets * memberships.T[:, :, None]).transpose(
                    0, 2, 1
                ) @ offsets
                log_likelihood += log_likelihoods.sum()
            stats = np.append(moments, log_likelihood)
            yield pa.record_batch({"place": np.arange(stats.size), "value": stats})

        stats_df = (
            points.mapInArrow(compute_sufficient_stats, "place bigint, value double")
            .groupBy("place")
            .sum("value")
        )
        *flat_moments, log_likelihood = (
            value for _, value in sorted(stats_df.collect())
        )
        moments = np.reshape(
            flat_moments, (n_components, n_features + 1, n_features + 1)
        )
        weights = moments[:, 0, 0] + np.finfo(float).eps
        moments /= weights[:, None, None]
        mean_shifts = moments[:, 0, 1:]
        raw_covariances = (
            moments[:, 1:, 1:] - mean_shifts[:, :, None] * mean_shifts[:, None, :]
        )
        covariances = raw_covariances + VARIANCE_FLOOR * np.eye(n_features)
        return (
            type(self)(weights / weights.sum(), means + mean_shifts, covariances),
            log_likelihood / weights.sum(),
        )


def fit_soft_segments(
    customers: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Return each customer's membership ``probabilities``, most likely ``component`` and its ``confidence``."""
    with training_points(customers) as (scaling, points):
        posterior = Mixture.fit(points, settings).posterior()
    n_components = settings.k

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            memberships, _ = posterior(np.column_stack(batch.columns[1:]))
            # With fewer distinct points than components, the trailing components are empty, so pad with zeros.
            padded = np.pad(
                memberships, ((0, 0), (0, n_components - memberships.shape[1]))
            )
            probabilities = pa.FixedSizeListArray.from_arrays(
                padded.ravel(), n_components
            ).cast(pa.list_(pa.float64()))
            yield pa.record_batch(
                {"CustomerID": batch.columns[0], "probabilities": probabilities}
            )

    standardised = scaling.apply(customers).select("CustomerID", *Z_COLUMNS)
    scored = standardised.mapInArrow(
        score_batches, "CustomerID string, probabilities array<double>"
    )
    confidence = array_max("probabilities")
    component = (array_position("probabilities", confidence) - 1).cast("int")
    return scored.withColumns({"component": component, "confidence": confidence})
