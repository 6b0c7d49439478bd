"""A blocked Bloom filter stored as a table (Putze, Sanders and Singler, 2007).

Each key maps to one 512-bit block and sets one bit in each of its eight words. Each block is a row, so
the filter is built with an aggregation and probed with a single join, at any scale and entirely in Spark.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillroll.sources.scratch import materialize

_WORDS_PER_BLOCK = 8
_WORD_BITS = 64
# Broadcast threshold in blocks (32 MiB of filter data). Larger filters are joined on block number without a hint.
BROADCAST_BLOCKS = 2**19


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return the key's single-bit mask for each word in a block."""
    hash_bits = xxhash64(xxhash64(key))
    bit_positions = (
        shiftright(hash_bits, 6 * word_idx).bitwiseAND(_WORD_BITS - 1).cast("int")
        for word_idx in range(_WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks. ``blocks`` holds ``block_number`` and ``words`` for each non-empty one."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, materialized_df: DataFrame, key: str, bits_per_key: int = 16
    ) -> "BlockedBloomFilter":
        """Build a filter from a materialized table's keys. At 16 bits per key, the false positive rate is about 0.1%."""
        n_blocks = max(
            1,
            math.ceil(
                materialized_df.count() * bits_per_key / (_WORDS_PER_BLOCK * _WORD_BITS)
            ),
        )
        words = array(*(bit_or(mask) for mask in _bit_masks(key)))
        blocks_df = materialized_df.groupBy(
            _block_index(key, n_blocks).alias("block_number")
        ).agg(words.alias("words"))
        return cls(materialize(blocks_df, "bloom-filter"), n_blocks)

    def probe(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a ``possible`` column that is false only if the key is definitely not in the filter."""
        blocks_df = (
            broadcast(self.blocks) if self.n_blocks <= BROADCAST_BLOCKS else self.blocks
        )
        keyed_df = rows.withColumn("block_number", _block_index(key, self.n_blocks))
        bit_checks = (
            col("words")[word_idx].bitwiseAND(mask) != 0
            for word_idx, mask in enumerate(_bit_masks(key))
        )
        might_contain = reduce(operator.and_, bit_checks, col("words").isNotNull())
        return keyed_df.join(blocks_df, "block_number", "left").select(
            *rows.columns, might_contain.alias("possible")
        )
