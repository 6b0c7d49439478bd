"""Ragged arrays stored as two flat NumPy arrays, for vectorized processing of many texts within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Tasks process texts in chunks of roughly this size to bound memory usage.
CHUNK_BYTES = 2**20
# Sized so that a batch of hashes and its temporary arrays fit in a core's cache.
_HASH_BATCH_SIZE = 2**15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = build_byte_lookup(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "Ragged":
        """Build from a list column's elements or a string or binary column's bytes. Nulls become empty rows."""
        if pa.types.is_list(column.type):
            return cls(
                column.flatten().to_numpy(),
                lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
            )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self, start: int, end: int) -> "Ragged":
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def chunks(self, size: int = CHUNK_BYTES) -> Iterator["Ragged"]:
        """Yield chunks of roughly ``size`` values without splitting any row."""
        boundaries = np.flatnonzero(np.diff(self.offsets[:-1] // size)) + 1
        return (
            self.rows(start, end)
            for start, end in pairwise([0, *boundaries, len(self)])
        )

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row of bytes. Rows must be non-empty."""
        sums = []
        for chunk in self.chunks(_HASH_BATCH_SIZE):
            indexed_bytes = (
                concat_ranges(0, chunk.lengths).view(np.uint64) << np.uint64(32)
                | chunk.values
            )
            sums.append(np.add.reduceat(mix64(indexed_bytes), chunk.offsets[:-1]))
        return mix64(np.concatenate(sums))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows as bytes and each row's dictionary index."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def decode_utf8(column: pa.Array) -> Iterator[str]:
    """Decode a string or binary column. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    for chunk in Ragged.from_arrow(column).chunks():
        for data in chunk.to_binary().to_numpy(False):
            yield data.decode(errors="replace")


def split_words(
    texts: Ragged, separators: np.ndarray, punctuation: np.ndarray | None = None
) -> tuple[Ragged, np.ndarray]:
    """Split texts into words, returning all words and the offsets that delimit each text's words.

    A word is a run of bytes between ``separators``, except that each ``punctuation`` byte is a separate word.
    """
    is_word_byte = ~separators.take(texts.values)
    is_boundary = np.ones(len(is_word_byte) + 1, bool)
    is_boundary[1:] = ~is_word_byte
    is_boundary[texts.offsets] = True
    if punctuation is not None:
        punctuation_indices = np.flatnonzero(punctuation.take(texts.values))
        is_boundary[punctuation_indices] = is_boundary[punctuation_indices + 1] = True
    is_word_start = is_boundary[:-1] & is_word_byte
    word_bytes = texts.values[is_word_byte]
    words = Ragged(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)
