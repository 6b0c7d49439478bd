"""Pack documents into training sequences using multiway differencing (Karmarkar and Karp, 1982).

Each task tokenizes its partition and packs the documents in pools of bounded size. There is no shuffle,
and a sequence only contains documents that are close in the input, so upstream mixing is preserved.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.ragged import decode_utf8
from tillroll.llm.vocabularies import ByteBpe

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("token_ids", pa.binary())]
)
# Fraction by which the window count grows, rounded up to at least one window.
_WINDOW_GROWTH_RATE = 0.002
# Maximum number of trimming rounds. After that, overflow is resolved only by adding windows.
_MAX_TRIMS = 4
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingSettings:
    capacity: int = 2048
    end_id: int = 1
    # Documents that fit in a window are split only if the padding fraction would otherwise exceed this.
    max_padding: float = 0.008
    pool_tokens: int = 2**23


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def balance_pieces(
    pieces: Sequence[Piece], n_windows: int
) -> list[tuple[int, tuple[Piece, ...]]]:
    """Balance pieces across at most ``n_windows`` windows and return a ``(load, pieces)`` pair for each.

    Every piece starts as a partial partition with one non-empty window. The two partitions with the
    largest spread between maximum and minimum load are merged, pairing the fullest windows of one with
    the emptiest of the other, until one remains. Each partition is a min-heap of its non-empty windows.
    """
    partitions = [
        (-piece.length, idx, piece.length, [(piece.length, (piece,))])
        for idx, piece in enumerate(pieces)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, idx, max_load, first), (_, _, second_max_load, second) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        incoming, windows = sorted((first, second), key=len)
        incoming.sort(reverse=True)
        n_empty = min(n_windows - len(windows), len(incoming))
        least_loaded = [(0, ())] * n_empty + [
            heapq.heappop(windows) for _ in incoming[n_empty:]
        ]
        for (load, window_pieces), (added_load, added_pieces) in zip(
            least_loaded, incoming, strict=True
        ):
            heapq.heappush(windows, (load + added_load, window_pieces + added_pieces))
            max_load = max(max_load, second_max_load, load + added_load)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(partitions, (min_load - max_load, idx, max_load, windows))
    return partitions[0][3] if partitions else []


def _trim_window(window: Sequence[Piece], excess: int) -> list[Piece]:
    """Return a window's pieces, splitting ``excess`` tokens off the longest into a separate piece."""
    *others, (length, doc_idx, start) = sorted(window)
    if not 0 < excess < length:
        return list(window)
    return [
        *others,
        Piece(length - excess, doc_idx, start),
        Piece(excess, doc_idx, start + length - excess),
    ]


def fill_windows(
    lengths: Sequence[int], settings: PackingSettings = PackingSettings()
) -> list[tuple[Piece, ...]]:
    """Pack documents of the given lengths into windows.

    Long documents fill whole windows first. The remainders are balanced across the minimum number of
    windows, and windows are added until none exceeds the capacity. If adding more would exceed
    ``max_padding``, overflowing windows are trimmed first, since short pieces help balance the loads.
    """
    capacity = settings.capacity
    full_windows, pieces = [], []
    for doc_idx, length in enumerate(lengths):
        full_windows += [
            (Piece(capacity, doc_idx, start),)
            for start in range(0, length - capacity + 1, capacity)
        ]
        if remainder := length % capacity:
            pieces.append(Piece(remainder, doc_idx, length - remainder))
    min_windows = sum(piece.length for piece in pieces) / capacity
    n_windows, n_trims = math.ceil(min_windows), 0
    while True:
        windows = balance_pieces(pieces, n_windows)
        if all(load <= capacity for load, _ in windows):
            return sorted(
                full_windows + [window for _, window in windows],
                key=lambda window: window[0][1:],
            )
        next_n_windows = n_windows + math.ceil(n_windows * _WINDOW_GROWTH_RATE)
        if (
            1 - min_windows / next_n_windows > settings.max_padding
            and n_trims < _MAX_TRIMS
        ):
            pieces = [
                piece
                for load, window in windows
                for piece in _trim_window(window, load - capacity)
            ]
            n_trims += 1
        else:
            n_windows = next_n_windows


def _batch_by_tokens(
    documents: Iterable[tuple], target_tokens: int
) -> Iterator[list[tuple]]:
    """Batch consecutive documents into pools of about ``target_tokens`` tokens. Token ids must be the last field."""
    pool, n_tokens = [], 0
    for document in documents:
        pool.append(document)
        n_tokens += len(document[-1])
        if n_tokens >= target_tokens:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _pack_partition(
    documents: Iterable[tuple], settings: PackingSettings
) -> Iterator[tuple]:
    """Pack one partition's ``(partition_id, doc_id, token_ids)`` tuples and yield one row per piece."""
    sequence_idx = 0
    for pool in _batch_by_tokens(documents, settings.pool_tokens):
        for window in fill_windows(
            [len(token_ids) for _, _, token_ids in pool], settings
        ):
            offset = 0
            for length, doc_idx, start in window:
                partition_id, doc_id, token_ids = pool[doc_idx]
                token_bytes = token_ids[start : start + length].tobytes()
                yield doc_id, start, length, len(
                    token_ids
                ), partition_id << 32 | sequence_idx, offset, token_bytes
                offset += length
            sequence_idx += 1
        pool.clear()


def pack_documents(
    docs: DataFrame, tokenizer_file: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` to each document, and assign every token to exactly one sequence.

    Returns one row per document piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id`` (unique, not consecutive), ``offset`` within the sequence
    (contiguous from 0) and ``token_ids`` as little-endian unsigned 32-bit integers.

    Null or empty text yields only ``end_id``. Duplicate rows are packed separately, a null ``doc_id`` is
    passed through, other columns are ignored, and empty input returns no rows. Rows are packed in input
    order, which also breaks ties, so packing a stored table is deterministic.
    """
    tokenizer_config = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(tokenizer_config.value)
        end_token = np.array([settings.end_id], np.uint32)
        documents = (
            (
                partition_id,
                doc_id,
                np.concatenate((tokenizer.encode(text), end_token), dtype="<u4"),
            )
            for partition_ids, doc_ids, texts in (batch.columns for batch in batches)
            for partition_id, doc_id, text in zip(
                partition_ids.to_pylist(),
                doc_ids.to_pylist(),
                decode_utf8(texts),
                strict=True,
            )
        )
        pieces = _pack_partition(documents, settings)
        while rows := list(islice(pieces, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows, strict=True)), _PIECES_SCHEMA)

    texts = docs.select(
        spark_partition_id(), col("doc_id").cast("bigint"), col("text").cast("string")
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with its ``length`` and unpadded ``token_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    token_ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["token_ids"])
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), token_ids.alias("token_ids")
    )
