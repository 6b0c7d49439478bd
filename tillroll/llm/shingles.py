"""Word shingling, MinHash sketches, a sketch-based candidate filter and exact Jaccard verification.

Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct n-grams
of ``width`` words. A shorter text yields one shingle of all its words, and a text with no words yields none.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, substring

from tillroll.llm.ragged import (
    WHITE_SPACE,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

NUM_MINHASHES = 128
MINHASH_BYTES = 2
_PARITY_BITS = 4096
# A profile holds a shingle set's size, its MinHash signature and the parity of the shingle count in each hash bin.
PROFILE_DTYPE = np.dtype(
    [
        ("size", "<i8"),
        ("minhash", "<u2", NUM_MINHASHES),
        ("parity", "<u8", _PARITY_BITS // 64),
    ]
)
# Prune pairs whose MinHash match count is more than this many standard deviations below that expected at the threshold.
_MAX_STD_DEVIATIONS = 4.5
_SHINGLE_BATCH_SIZE = 2048


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def hash_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle set as sorted, deduplicated 64-bit hashes."""
    for chunk in Ragged.from_arrow(texts).chunks(2**18):
        lowercased = Ragged(
            np.frombuffer(chunk.values.tobytes().lower(), np.uint8), chunk.offsets
        )
        words, offsets = split_words(lowercased, WHITE_SPACE)
        word_counts = np.diff(offsets)
        word_hashes = words.hashes()
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(offsets[:-1], shingle_counts)
        ends = np.repeat(offsets[1:], shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(width):
            hashes = mix64(
                hashes
                + word_hashes.take(starts + position, mode="clip")
                * (starts + position < ends)
            )
        for shingles in Ragged(hashes, lengths_to_offsets(shingle_counts)):
            shingles.sort()
            yield np.concatenate(
                (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )


def count_shared_shingles(
    shingle_sets: Sequence[np.ndarray],
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the matrix of intersection sizes between the selected hashed sets. Counts for self-pairs are not valid."""
    all_shingles = Ragged(
        np.concatenate(shingle_sets),
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
    )
    _, shingle_ids, doc_freqs = np.unique(
        all_shingles.values, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    rows = all_shingles.row_numbers[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    block_ids, block_columns = np.divmod(columns, _SHINGLE_BATCH_SIZE)
    intersection_sizes = np.zeros((len(left_indices), len(right_indices)))
    for entries in Ragged(
        np.argsort(block_ids, kind="stable"), lengths_to_offsets(np.bincount(block_ids))
    ):
        incidence = np.zeros((len(shingle_sets), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[rows[entries], block_columns[entries]] = 1
        intersection_sizes += incidence[left_indices] @ incidence[right_indices].T
    return intersection_sizes.astype(np.int64)


def _compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature, keeping the low 16 bits of the minimum under each random permutation."""
    min_hashes = np.full(NUM_MINHASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        min_hashes = np.minimum(min_hashes, (multipliers * batch).min(axis=1))
    return min_hashes.astype("<u2")


def _hash_multipliers(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        2**32, size=(NUM_MINHASHES, 1), dtype=np.uint32
    ) | np.uint32(1)


def build_sketch(text: Column | str, width: int, seed: int) -> Column:
    """Return a struct of the shingle set's size (``n_shingles``), 128-bit ``digest`` and ``minhash`` signature."""
    sketch_type = pa.struct(
        {"n_shingles": pa.int64(), "digest": pa.binary(), "minhash": pa.binary()}
    )

    @arrow_udf("struct<n_shingles: bigint, digest: binary, minhash: binary>")
    def shingle_sketch(texts: pa.Array) -> pa.Array:
        multipliers = _hash_multipliers(seed)
        shingle_sets = hash_shingle_sets(texts, width)
        return pa.array(
            [
                (
                    len(s),
                    xxhash.xxh3_128_digest(s),
                    _compute_minhash(s, multipliers).tobytes(),
                )
                for s in shingle_sets
            ],
            sketch_type,
        )

    return shingle_sketch(text)


def profile(text: Column | str, width: int, seed: int) -> Column:
    """Return the shingle set's profile as a binary column with the ``PROFILE_DTYPE`` layout."""

    @arrow_udf("binary")
    def shingle_profile(texts: pa.Array) -> pa.Array:
        multipliers = _hash_multipliers(seed)
        profiles = np.empty(len(texts), PROFILE_DTYPE)
        for i, shingles in enumerate(hash_shingle_sets(texts, width)):
            bins = (shingles >> np.uint64(32)).view(np.int64) % _PARITY_BITS
            parity = np.packbits(
                np.bincount(bins, minlength=_PARITY_BITS).astype(np.uint8) & 1
            )
            profiles[i] = (
                len(shingles),
                _compute_minhash(shingles, multipliers),
                parity.view("<u8"),
            )
        return Ragged(
            profiles.view(np.uint8), np.arange(len(texts) + 1) * PROFILE_DTYPE.itemsize
        ).to_binary()

    return shingle_profile(text)


def extract_minhash(profile_column: str) -> Column:
    """Extract the ``minhash`` signature from a binary profile column."""
    dtype, offset = PROFILE_DTYPE.fields["minhash"]
    return substring(profile_column, offset + 1, dtype.itemsize)


def may_reach_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the profile pairs whose Jaccard similarity could reach the threshold.

    Each bin with differing parity contains a shingle unique to one set. This gives a guaranteed upper bound on
    the similarity, which is tight except for long texts. For those, the MinHash signatures provide an estimate.
    """
    min_symmetric_diff = np.bitwise_count(left["parity"] ^ right["parity"]).sum(
        axis=-1, dtype=np.int64
    )
    min_symmetric_diff = np.maximum(
        min_symmetric_diff, np.abs(left["size"] - right["size"])
    )
    total_size = left["size"] + right["size"]
    passes_bound = threshold.denominator * (
        total_size - min_symmetric_diff
    ) >= threshold.numerator * (total_size + min_symmetric_diff)
    matches = (left["minhash"] == right["minhash"]).sum(axis=-1, dtype=np.uint8)
    expected = NUM_MINHASHES * float(threshold)
    return passes_bound & (
        matches
        >= expected
        - _MAX_STD_DEVIATIONS * math.sqrt(expected * (1 - expected / NUM_MINHASHES))
    )


def is_candidate_pair(
    left_column: str, right_column: str, threshold: Fraction
) -> Column:
    """Apply ``may_reach_threshold`` to two profile columns."""

    @arrow_udf("boolean")
    def profiles_may_reach_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        profiles = (
            Ragged.from_arrow(side).values.view(PROFILE_DTYPE) for side in (left, right)
        )
        return pa.array(may_reach_threshold(*profiles, threshold))

    return profiles_may_reach_threshold(left_column, right_column)


def meets_jaccard_threshold(
    left_column: str, right_column: str, width: int, threshold: Fraction
) -> Column:
    """Check whether the exact Jaccard similarity of two texts meets the threshold, using unhashed shingles."""

    @arrow_udf("boolean")
    def verify_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        # Pairs arrive sorted by one of their texts, so a small cache is enough.
        get_shingles = lru_cache(maxsize=4)(partial(shingle_set, width=width))
        results = []
        for pair in zip(
            Ragged.from_arrow(left_texts), Ragged.from_arrow(right_texts), strict=True
        ):
            left, right = (get_shingles(text.tobytes()) for text in pair)
            overlap = len(left & right)
            results.append(
                overlap > 0
                and Fraction(overlap, len(left) + len(right) - overlap) >= threshold
            )
        return pa.array(results, pa.bool_())

    return verify_jaccard(left_column, right_column)
