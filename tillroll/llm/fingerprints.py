"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Texts that would compress well together are parsed into many of the same dictionary phrases. The
overlap of two phrase sets therefore approximates compression-based similarity, and the smallest hashes
of each set are enough to estimate it. Both column functions work row by row, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillroll.llm.ragged import Ragged, decode_utf8, mix64

SIGNATURE_SIZE = 128
# Big-endian, so that a fingerprint is an ascending sequence of eight-digit hex numbers.
_HASH_DTYPE = np.dtype(">u4")
# Python hashes integers modulo this prime, so hashes are identical across 64-bit processes.
_PRIME = 2**61 - 1


def extract_phrases(data: bytes) -> set[int]:
    """Parse bytes into phrases, each the shortest not yet seen. A trailing duplicate phrase is ignored.

    A phrase is encoded as a base-257 integer: a leading 1 followed by its bytes. Long phrases are
    reduced to a rolling hash, which keeps the runtime linear even for highly repetitive text.
    """
    dictionary, phrase = set(), 1
    for byte in data:
        phrase = phrase * 257 + byte
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = 1
        elif phrase >= _PRIME:
            phrase %= _PRIME
    return dictionary


def _compute_signature(data: bytes, size: int) -> str:
    hashes = mix64(
        np.fromiter(map(hash, extract_phrases(data)), np.int64).view(np.uint64)
    ).astype(np.uint32)
    return np.sort(hashes)[:size].astype(_HASH_DTYPE).tobytes().hex()


def _estimate_jaccard(left: str, right: str, size: int) -> float:
    if left == right:
        return 1.0
    _, counts = np.unique(
        np.frombuffer(bytes.fromhex(left + right), _HASH_DTYPE).astype(np.uint32),
        return_counts=True,
    )
    return np.count_nonzero(counts[:size] > 1) / len(counts[:size])


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest phrase hashes of the full text's UTF-8 bytes as a hex string.

    Identical texts have identical fingerprints. Null or empty text returns the empty string.
    """

    @arrow_udf("string")
    def lempel_ziv_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_signature(data.tobytes(), size)
                for data in Ragged.from_arrow(texts)
            ],
            pa.string(),
        )

    return lempel_ziv_fingerprint(text)


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from fingerprints of the given ``size``.

    The result is exact if the union has at most ``size`` phrases. Identical fingerprints score 1,
    an empty fingerprint scores 0 against a non-empty one, and null is treated as empty.
    """

    @arrow_udf("double")
    def lempel_ziv_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(decode_utf8(left_batch), decode_utf8(right_batch), strict=True)
        return pa.array(
            [_estimate_jaccard(*pair, size) for pair in pairs], pa.float64()
        )

    return lempel_ziv_similarity(left, right)
