"""All-pairs comparison within buckets, using tiles of bounded size regardless of bucket size.

Each row in a bucket is a query (``asks``), a candidate (``answers``) or both. Each side is hash-partitioned into
blocks, and a tile pairs one block from each side. Every query-candidate pair thus appears in exactly one tile.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillroll.llm.ragged import Ragged

# A row's bucket, its query and candidate flags, and the bucket's row count for each role.
ROLES_SCHEMA = "struct<bucket: bigint, asks: boolean, answers: boolean, n_asking: bigint, n_answering: bigint>"
# A tile holds one NumPy array per column. List and binary columns become matrices; strings remain Arrow arrays.
Tile = SimpleNamespace


def _replicate_to_tiles(df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each row to its blocks' tiles. A side uses smaller blocks if the other is small and cheap to copy."""

    def count_blocks(count_column: str, other_count_column: str) -> Column:
        return ceil(
            col(count_column)
            / least(
                lit(block_rows), greatest(other_count_column, lit(block_rows // 16))
            )
        )

    height = count_blocks("n_asking", "n_answering")
    width = count_blocks("n_answering", "n_asking")
    grid_row, grid_column = (
        pmod(xxhash64("id"), num_blocks) for num_blocks in (height, width)
    )
    query_tiles = when(
        col("asks"), sequence(grid_row * width, (grid_row + 1) * width - 1)
    ).otherwise(array())
    candidate_tiles = when(
        col("answers"), sequence(grid_column, height * width - 1, width)
    ).otherwise(array())
    roles = {
        "asks": col("asks") & (floor(col("tile") / width) == grid_row),
        "answers": col("answers") & (col("tile") % width == grid_column),
    }
    tiled_df = df.withColumn("tile", explode(array_union(query_tiles, candidate_tiles)))
    return tiled_df.withColumns(roles).drop("n_asking", "n_answering")


def _tile_starts(batch: pa.RecordBatch) -> list[int]:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return [
        0,
        *(
            np.flatnonzero((bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])) + 1
        ).tolist(),
    ]


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(batch)[-1]
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    columns = dict(zip(batch.column_names, batch.columns, strict=True))
    scalar_columns = {
        name: column.to_numpy(False)
        for name, column in columns.items()
        if pa.types.is_primitive(column.type)
    }
    scalar_columns |= {
        name: column
        for name, column in columns.items()
        if column.type in (pa.string(), pa.large_string())
    }
    array_columns = {
        name: Ragged.from_arrow(column)
        for name, column in columns.items()
        if name not in scalar_columns
    }
    for start, end in pairwise([*_tile_starts(batch), len(batch)]):
        yield Tile(
            **{name: values[start:end] for name, values in scalar_columns.items()},
            **{
                name: ragged.rows(start, end).values.reshape(end - start, -1)
                for name, ragged in array_columns.items()
            },
        )


def compare_in_tiles(
    df: DataFrame,
    compare: Callable[[Tile], Iterable[np.ndarray]],
    output_columns: list[str],
    block_rows: int,
) -> DataFrame:
    """Apply ``compare`` to every tile and return the integer matrices it yields as rows with ``output_columns``.

    ``df`` must contain ``id``, the ``ROLES_SCHEMA`` fields with positive counts, and any columns that
    ``compare`` needs. Nulls are not allowed.
    """

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            if results := [
                matrix for tile in _iter_tiles(batch) for matrix in compare(tile)
            ]:
                yield pa.record_batch(
                    list(np.concatenate(results, dtype=np.int64).T),
                    names=output_columns,
                )

    tiled_df = (
        _replicate_to_tiles(df, block_rows)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )
    return tiled_df.mapInArrow(
        compare_partition, ", ".join(f"{name} bigint" for name in output_columns)
    )
