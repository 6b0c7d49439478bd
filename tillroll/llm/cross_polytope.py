"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

A vector is randomly rotated and hashed to the nearest signed axis. Each table's bucket key combines
several such hashes. Near neighbours outside a vector's own bucket usually fall in the buckets of its
next-nearest axes, so probing those as well reduces the number of tables needed.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from tillroll.llm.ragged import mix64

# Three rounds of random sign flips and a Hadamard transform are enough to approximate a random rotation.
_ROTATION_ROUNDS = 3
# Number of nearest axes considered per hash when generating probes.
_NEAREST_AXES = 3
_MIN_WIDTH = 64
# Target number of buckets per vector, high enough to make random collisions rare.
_BUCKETS_PER_VECTOR = 32
_TRIAL_PAIRS = 2000


def padded_width(dimension: int) -> int:
    """Return the power-of-two length to which vectors are zero-padded."""
    return max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())


def apply_hadamard_transform(array: np.ndarray) -> None:
    """Apply the fast Walsh-Hadamard transform along the first axis of a contiguous array, in place and unscaled."""
    stride = len(array) // 2
    while stride:
        upper, lower = array.reshape(len(array) // (2 * stride), 2, -1).swapaxes(0, 1)
        difference = upper - lower
        upper += lower
        lower[:] = difference
        stride //= 2


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class CrossPolytopeLsh:
    tables: int
    hashes: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        dimension: int,
        cosine_threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ):
        """Choose enough hashes to keep buckets sparse for ``n_vectors``, and enough tables to reach ``recall``.

        The probability that one table finds a pair is estimated from random pairs whose cosine
        similarity is exactly ``cosine_threshold``.
        """
        n_signed_axes = 2 * padded_width(dimension)
        n_hashes = max(
            2,
            math.ceil(math.log(_BUCKETS_PER_VECTOR * max(n_vectors, 1), n_signed_axes)),
        )
        single_table_lsh = cls(1, n_hashes, min(probes, _NEAREST_AXES**n_hashes), seed)
        plane_bases = np.linalg.qr(
            np.random.default_rng(seed).normal(
                size=(_TRIAL_PAIRS, n_signed_axes // 2, 2)
            )
        ).Q
        queries = plane_bases[:, :, 0]
        targets = plane_bases @ [cosine_threshold, math.sqrt(1 - cosine_threshold**2)]
        is_hit = (
            single_table_lsh.buckets(queries)[:, 0]
            == single_table_lsh.buckets(targets)[:, 0, :1]
        ).any(axis=1)
        miss_prob = (np.count_nonzero(~is_hit) + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            single_table_lsh, tables=math.ceil(math.log(1 - recall, miss_prob))
        )

    def rotations(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate each vector once per table and hash. Results are correct up to a common scale factor."""
        n_vectors, dimension = vectors.shape
        width = padded_width(dimension)
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, width, self.tables, self.hashes)
        )
        rotated = np.zeros((width, self.tables, self.hashes, n_vectors), np.float32)
        rotated[:dimension] = rescale_vectors(vectors).T[:, None, None]
        for sign_flips in signs:
            rotated *= sign_flips[..., None]
            apply_hadamard_transform(rotated)
        return np.ascontiguousarray(rotated.swapaxes(0, 3))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per vector and table, most likely first, starting with the vector's own."""
        rotated = self.rotations(vectors)
        magnitudes = np.abs(rotated)
        nearest_axes = []
        for _ in range(_NEAREST_AXES):
            nearest_axes.append(magnitudes.argmax(axis=3, keepdims=True))
            np.put_along_axis(magnitudes, nearest_axes[-1], -1, axis=3)
        axes = np.concatenate(nearest_axes, axis=3)
        coordinates = np.take_along_axis(rotated, axes, axis=3)
        gaps = np.abs(coordinates[..., :1]) - np.abs(coordinates)

        candidate_probes = np.array(
            list(product(range(_NEAREST_AXES), repeat=self.hashes))
        )
        probe_costs = gaps[:, :, np.arange(self.hashes), candidate_probes].sum(axis=3)
        best_probes = candidate_probes[
            probe_costs.argsort(axis=2, kind="stable")[..., : self.probes]
        ]
        signed_axes = (2 * axes + (coordinates < 0)).astype(np.uint64)
        bucket_keys = mix64(
            np.arange(self.tables, dtype=np.uint64)[:, None]
            + np.uint64(vectors.shape[1] << 32)
        )
        for hash_idx in range(self.hashes):
            bucket_keys = mix64(
                bucket_keys
                + np.take_along_axis(
                    signed_axes[:, :, hash_idx], best_probes[..., hash_idx], axis=2
                )
            )
        return bucket_keys.view(np.int64)
