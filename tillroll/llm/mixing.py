"""Mix sources to target weights with Pfair scheduling (Baruah et al., 1996), using only DataFrame functions.

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so after
any number of slots, every source deviates from its target share by less than one block.

Weights are never rounded to whole slots. Each block is scheduled by its own release time and deadline,
and each document's block is derived from its rank within its source, without a single-partition stage.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    inline,
    least,
    lit,
    rint,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.scheduling import integer_divide, assign_slots
from tillroll.operators.skew import get_shuffle_partitions
from tillroll.sources.scratch import materialize

# Either a DataFrame of any size with one (``source``, ``weight``) row per source, including the null source,
# or a mapping from source to weight, where the key None covers all unlisted and null sources.
Weights = DataFrame | Mapping[str | None, float]

_SLICES_PER_TASK = 4
# Relative tolerance for treating a floating-point quotient, such as 3 / 0.3, as an integer.
_QUOTIENT_TOLERANCE = 2e-15
# Upper bound that no mixture reaches. Keeps release times and deadlines within a bigint for near-zero weights.
_MAX_TIME = 2.0**62


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, keep: float = 0.8
) -> DataFrame:
    """Compute a temperature-scaled ``weight`` per ``source``, retaining at least the fraction ``keep`` of all rows.

    A source's quota is proportional to ``size ** exponent``, capped at its size. Rows with a null source
    count as one source. Only the distinct sizes are collected: fewer than ``sqrt(2 n)`` for n rows.
    """
    by_source = docs.groupBy(col("source").cast("string").alias("source"))
    source_sizes = materialize(
        by_source.agg(F.count("*").alias("size")), "source-sizes"
    )
    size_counts = sorted(
        source_sizes.groupBy("size").count().collect(), reverse=exponent < 1
    )
    total_rows = sum(size * count for size, count in size_counts)
    # Sizes are ordered by ascending sampling rate: a prefix is downsampled and the rest are kept in full.
    # Any incorrect split point underestimates the scale factor, so take the maximum.
    scale = 0.0
    downsampled_weight = 0.0
    remaining_rows = total_rows
    for size, count in size_counts:
        downsampled_weight = downsampled_weight + count * size**exponent
        remaining_rows = remaining_rows - count * size
        scale = max(scale, (keep * total_rows - remaining_rows) / downsampled_weight)
    quota = least("size", scale * col("size") ** exponent)
    return source_sizes.select("source", (quota / (keep * total_rows)).alias("weight"))


def _stream_key(source: Column) -> Column:
    """Build a non-null key that sorts sources by name, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _resolve_stream_weights(
    docs: DataFrame, weights: Weights
) -> tuple[Column, DataFrame]:
    """Return the stream key expression for documents and a DataFrame of ``weight`` per ``stream``."""
    source = col("source").cast("string")
    if isinstance(weights, Mapping):
        names = lit(list(weights)).cast("array<string>")
        values = lit([float(weight) for weight in weights.values()]).cast(
            "array<double>"
        )
        weights_df = docs.sparkSession.range(0, 1, 1, 1).select(
            inline(arrays_zip(names, values))
        )
        source, weights = when(array_contains(names, source), source), weights_df.toDF(
            "source", "weight"
        )
    return _stream_key(source), weights.select(
        _stream_key(col("source")).alias("stream"), col("weight").cast("double")
    )


def _rank_within_streams(
    docs: DataFrame, stream: Column, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its ``stream`` and random ``rank`` within it, plus the per-slice counts.

    Rows are bucketed into equal-width slices by the leading bits of their hash. Each slice is ranked independently
    and offset by the row count of the preceding slices, so a source of any size is distributed across all tasks.
    """
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 32)
    rows = docs.select(
        struct("*").alias("row"),
        stream.alias("stream"),
        sort_hash.alias("draw"),
        shiftright(
            sort_hash * (_SLICES_PER_TASK * get_shuffle_partitions(docs)), 32
        ).alias("slice"),
    )
    stream_window = Window.partitionBy("stream")
    count_cols = {
        "so_far": F.sum("count").over(stream_window.orderBy("slice")),
        "size": F.sum("count").over(stream_window),
    }
    slices = materialize(
        rows.groupBy("stream", "slice").count().withColumns(count_cols), "source-slices"
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("stream", "slice").orderBy("draw", "row.doc_id")
    )
    numbered = rows.withColumn("within", rank_in_slice).join(
        slices, ["stream", "slice"]
    )
    rank = col("so_far") - col("count") + col("within") - 1
    return numbered.select("row", "stream", rank.alias("rank")), slices


def _normalize_weights(weights: DataFrame) -> DataFrame:
    """Compute each stream's normalized ``target_weight``. Weights are summed as decimals to be order-independent."""
    weights = materialize(weights, "stream-weights")
    max_weight = weights.agg(F.max("weight")).first()[0] or 1.0
    scaled = col("weight") / 2.0 ** (math.frexp(max_weight)[1] - 1)
    total = weights.agg(F.sum(scaled.cast("decimal(38, 26)"))).first()[0] or 1
    return weights.select("stream", (scaled / float(total)).alias("target_weight"))


def _block_due_time(n_blocks: Column) -> Column:
    """Return the time at which a stream's target share of the slots reaches ``n_blocks``."""
    time = least(n_blocks / col("target_weight"), lit(_MAX_TIME))
    return when(
        F.abs(time - rint(time)) <= time * _QUOTIENT_TOLERANCE, rint(time)
    ).otherwise(time)


def _blocks(slices: DataFrame, weights: DataFrame, block_size: int) -> DataFrame:
    """Compute scheduling windows for each weighted stream's full blocks and its first incomplete (``missing``) block."""
    block = col("block")
    is_last_slice = col("so_far") == col("size")
    eligible_streams = slices.filter(is_last_slice & (col("size") >= block_size))
    target_weights = _normalize_weights(
        weights.filter("weight > 0").join(eligible_streams, "stream", "semi")
    )
    first_block = integer_divide(col("so_far") - col("count"), block_size)
    last_block = integer_divide(col("so_far"), block_size) - (~is_last_slice).cast(
        "int"
    )
    weighted_slices = slices.join(target_weights, "stream").repartition(
        get_shuffle_partitions(slices), "stream", "slice"
    )
    return (
        weighted_slices.filter(first_block <= last_block)
        .withColumn("block", explode(sequence(first_block, last_block)))
        .select(
            "stream",
            "block",
            "target_weight",
            floor(_block_due_time(block)).alias("release"),
            ceil(_block_due_time(block + 1)).alias("deadline"),
            (block == integer_divide(col("size"), block_size)).alias("missing"),
        )
    )


def _schedule_documents(
    docs: DataFrame, weights: Weights, block_size: int, seed: int
) -> DataFrame:
    """Return each ``row`` of ``docs`` as a struct, with the columns described in ``build_mix_schedule``."""
    stream, weights = _resolve_stream_weights(docs, weights)
    is_valid_weight = (col("weight") >= 0) & (col("weight") < math.inf)
    if (
        block_size < 1
        or not weights.filter(~is_valid_weight.eqNullSafe(True)).isEmpty()
    ):
        raise ValueError(
            "Blocks must hold a document, and weights must be finite and not negative"
        )
    ranked, slices = _rank_within_streams(docs, stream, seed)
    blocks = materialize(
        assign_slots(
            _blocks(slices, weights, block_size), ["deadline", "stream", "block"]
        ),
        "blocks",
    )
    end_slot = blocks.filter("missing").agg(F.min("slot")).first()[0] or 0
    scheduled = ranked.withColumn(
        "block", integer_divide(col("rank"), block_size)
    ).join(blocks, ["stream", "block"], "left")
    position = when(
        col("slot") < end_slot, col("slot") * block_size + col("rank") % block_size
    )
    return scheduled.select(
        "row",
        coalesce("target_weight", lit(0.0)).alias("target_weight"),
        "block",
        "release",
        "deadline",
        "slot",
        position.alias("position"),
        position.isNotNull().alias("kept"),
    )


def build_mix_schedule(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 1
) -> DataFrame:
    """Split each source's documents into blocks in seeded random order, and interleave the blocks by ``weights``.

    Returns one row per input row: ``doc_id``, ``source``, the effective ``target_weight``, its ``block``
    within the source, that block's ``release``, ``deadline`` and ``slot``, the document's ``position`` in
    the mixture (contiguous from 0) and ``kept``. Sampling is without replacement, so the mixture ends at
    the first slot that its source cannot fill; later documents have a null position and are not kept.
    Deadline ties are broken by source name, nulls last.

    Weights are relative, and sources without a full block are excluded from normalization. A source with
    no weight gets no slots. Null sources use the key None. Duplicate rows and rows with a null id are
    scheduled normally, with ties in unspecified order. Text and other columns are not read, and empty
    input returns no rows.
    """
    return (
        _schedule_documents(docs.select("doc_id", "source"), weights, block_size, seed)
        .select("row.*", "*")
        .drop("row")
    )


def mix(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 1
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``build_mix_schedule``, with all columns, in mixture order."""
    return (
        _schedule_documents(docs, weights, block_size, seed)
        .filter("kept")
        .orderBy("position")
        .select("row.*")
    )
