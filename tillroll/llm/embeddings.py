"""Embedding near-duplicate detection: cross-polytope LSH generates candidate pairs, exact cosine verifies them.

Identical vectors are hashed once. A pair is a candidate if the vector with the smaller id probes the
other's primary bucket, and it is counted only in the first hash table where that happens. Each tile can
therefore aggregate its links and reduce them to one edge per vector, so pairs are never shuffled.

A dense cluster of near duplicates would still need pairwise comparison. However, vectors within half the
threshold angle of the cluster centroid form a *clique*, so their links are counted without comparing them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    forall,
    inline,
    lit,
    mode,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillroll.llm.columns import let
from tillroll.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from tillroll.llm.cross_polytope import CrossPolytopeLsh, padded_width, rescale_vectors
from tillroll.llm.ragged import Ragged
from tillroll.llm.tables import Store, broadcast_if_small, working_tables
from tillroll.llm.tiles import ROLES_SCHEMA, Tile, compare_in_tiles
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_empty_df

# Coordinates per batch, sized so that all their rotations fit in a core's cache.
_HASH_BATCH_SIZE = 2**13
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class EmbeddingSettings:
    threshold: float = 0.95
    # Probability of finding a pair at the threshold. Recall is higher for more similar pairs.
    recall: float = 0.999
    probes: int = 4
    # Buckets with more vectors than this trigger clique detection, an optimization that does not affect the links.
    crowd_rows: int = 64
    block_rows: int = 1024
    seed: int = 1


def _probe_buckets(embedding_col: str, lsh: CrossPolytopeLsh) -> Column:
    """Return the bucket keys that each vector probes, ordered by hash table."""
    keys_per_vector = lsh.tables * lsh.probes

    @arrow_udf("array<bigint>")
    def cross_polytope_probes(embeddings: pa.Array) -> pa.Array:
        vectors = Ragged.from_arrow(embeddings)
        keys = np.empty((len(vectors), keys_per_vector), np.int64)
        for dimension in np.unique(vectors.lengths).tolist():
            same_dim_rows = np.flatnonzero(vectors.lengths == dimension)
            batch_size = max(1, _HASH_BATCH_SIZE // padded_width(dimension))
            for rows in np.split(
                same_dim_rows, range(batch_size, len(same_dim_rows), batch_size)
            ):
                matrix = vectors.values[
                    vectors.offsets[rows, None] + np.arange(dimension)
                ]
                keys[rows] = lsh.buckets(matrix).reshape(len(rows), -1)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys_per_vector).cast(
            pa.list_(pa.int64())
        )

    return cross_polytope_probes(embedding_col)


def _links(tile: Tile, threshold: float, probes: int) -> Iterator[np.ndarray]:
    """Yield the id, link count and local root id of each vector with links first found in this hash table."""
    queries = np.flatnonzero(tile.asks)
    targets = np.flatnonzero(tile.answers)
    vectors = rescale_vectors(tile.embedding)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    cosines = (
        vectors[queries] @ vectors[targets].T / (norms[queries, None] * norms[targets])
    )
    is_candidate = (tile.id[queries, None] < tile.id[targets]) & (
        tile.clique[queries, None] != tile.clique[targets]
    )
    rows, columns = np.nonzero(is_candidate & (cosines >= threshold))
    src, dst = queries[rows], targets[columns]
    for start in range(0, tile.earlier.shape[1], probes):
        if not len(src):
            break
        probed = tile.earlier[:, start : start + probes]
        is_new = (probed[src] != probed[dst, :1]).all(axis=1)
        src, dst = src[is_new], dst[is_new]
    if len(src):
        n_links = np.bincount(src, tile.copies[dst], len(vectors)) + np.bincount(
            dst, tile.copies[src], len(vectors)
        )
        root_ids = tile.id[find_local_roots(src, dst, len(vectors))]
        yield np.column_stack((tile.id, n_links.astype(np.int64), root_ids))[
            n_links > 0
        ]


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _unit_vector(vector_col: str) -> Column:
    """L2-normalize a vector. Components are null if the norm is too large or small to compute accurately."""
    doubles = col(vector_col).cast("array<double>")

    def normalize(norm: Column) -> Column:
        return transform(
            doubles, lambda value: when(norm.between(1e-100, 1e100), value / norm)
        )

    return let(sqrt(_dot(doubles, doubles)), normalize)


def _vector_digest(vector_col: str) -> Column:
    """Hash a vector of any dimension to a 128-bit join key. Return null for a null vector."""
    hashes = (xxhash64(lit(half), vector_col).alias(half) for half in ("high", "low"))
    return when(col(vector_col).isNotNull(), struct(*hashes)).alias("digest")


def _explode_probes(hashed: DataFrame, probes: int) -> DataFrame:
    """Return one row per probed ``bucket`` with the ``earlier`` tables' probes. ``answers`` flags primary buckets."""
    rank = col("place") % probes
    probe_cols = {
        "answers": rank == 0,
        "earlier": F.slice("probes", 1, col("place") - rank),
    }
    exploded = hashed.select("*", posexplode("probes").alias("place", "bucket"))
    return exploded.withColumns(probe_cols).drop("probes", "place")


def _find_cliques(
    hashed: DataFrame, probes: int, settings: EmbeddingSettings, store: Store
) -> DataFrame:
    """Return each member's ``id``, its in-clique ``links`` count, and the smallest member id as ``clique``."""
    primary = _explode_probes(hashed, probes).filter("answers")
    bucket_sizes = primary.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("leader")
    )
    hot_buckets = store(bucket_sizes.filter(col("size") > settings.crowd_rows))
    if hot_buckets.isEmpty():
        return create_empty_df(
            hashed.sparkSession, "id bigint, links bigint, clique bigint"
        )
    leaders = (
        primary.join(broadcast_if_small(hot_buckets), "bucket")
        .groupBy("id")
        .agg(F.min("leader").alias("leader"))
    )
    clustered = hashed.join(broadcast_if_small(store(leaders)), "id")
    members = store(
        clustered.select(
            "id", "copies", "leader", _unit_vector("embedding").alias("unit")
        )
    )

    coordinates = members.select("leader", posexplode("unit").alias("axis", "value"))
    sums = coordinates.groupBy("leader", "axis").agg(F.sum("value").alias("value"))
    summed = sums.groupBy("leader").agg(
        sort_array(collect_list(struct("axis", "value")))["value"].alias("sum")
    )
    centroids = store(summed.select("leader", _unit_vector("sum").alias("centre")))
    within_half_angle = (
        _dot("unit", "centre")
        >= math.sqrt((1 + settings.threshold) / 2) + _ROUNDING_MARGIN
    )
    core = store(
        members.join(centroids, "leader")
        .filter(within_half_angle)
        .drop("unit", "centre")
    )
    totals = store(
        core.groupBy("leader").agg(
            F.sum("copies").alias("total"), F.min("id").alias("clique")
        )
    )
    return store(
        core.join(totals, "leader").select(
            "id", (col("total") - col("copies")).alias("links"), "clique"
        )
    )


def _build_candidate_buckets(probe_rows: DataFrame, store: Store) -> DataFrame:
    """Build the input for ``compare_in_tiles``. Vectors are shuffled only to buckets with a candidate pair.

    A bucket with a single clique is split in two: all vectors against non-members, and non-members against the clique.
    """
    is_target = col("answers")
    in_clique = col("clique").isNotNull()
    has_single_clique = F.min("clique") == F.max("clique")
    n_queries = F.count("*")
    n_targets = count_if(is_target)
    n_clique_queries = when(has_single_clique, count_if(in_clique)).otherwise(0)
    n_clique_targets = when(
        has_single_clique, count_if(in_clique & is_target)
    ).otherwise(0)
    bucket_stats = probe_rows.groupBy("bucket").agg(
        n_queries.alias("all_asking"),
        (n_queries - n_clique_queries).alias("others_asking"),
        (n_targets - n_clique_targets).alias("others_answering"),
        n_clique_targets.alias("clique_answering"),
        (F.min("id") < F.max(when(is_target, col("id")))).alias("holds_pair"),
    )
    candidates = broadcast_if_small(
        store(
            bucket_stats.filter("holds_pair AND others_asking > 0").drop("holds_pair")
        )
    )
    member = in_clique & (col("others_asking") < col("all_asking"))
    against_others = struct(
        "bucket", lit(True), is_target & ~member, "all_asking", "others_answering"
    )
    against_clique = struct(
        bitwise_not("bucket"),
        ~member,
        is_target & member,
        "others_asking",
        "clique_answering",
    )
    roles = inline(
        array(against_others.cast(ROLES_SCHEMA), against_clique.cast(ROLES_SCHEMA))
    )
    payload = (
        "id",
        "copies",
        "embedding",
        "earlier",
        coalesce("clique", "id").alias("clique"),
    )
    return (
        probe_rows.join(candidates, "bucket")
        .select(*payload, roles)
        .filter("(asks OR answers) AND n_answering > 0")
    )


def _find_similar_vectors(
    distinct: DataFrame, settings: EmbeddingSettings, store: Store
) -> DataFrame:
    """Return rows of ``id``, a partial ``links`` count and a connected id (``reached``), without double counting."""
    count, dimension = distinct.agg(
        F.count("*"), mode(size("embedding"), deterministic=True)
    ).first()
    lsh = CrossPolytopeLsh.tuned(
        count,
        dimension or 1,
        settings.threshold,
        settings.recall,
        settings.probes,
        settings.seed,
    )
    hashed = store(distinct.withColumn("probes", _probe_buckets("embedding", lsh)))
    cliques = _find_cliques(hashed, lsh.probes, settings, store)
    with_cliques = hashed.join(broadcast_if_small(cliques.drop("links")), "id", "left")
    candidates = _build_candidate_buckets(
        _explode_probes(with_cliques, lsh.probes), store
    )
    compare = partial(_links, threshold=settings.threshold, probes=lsh.probes)
    return compare_in_tiles(
        candidates, compare, ["id", "links", "reached"], settings.block_rows
    ).union(cliques)


def find_embedding_duplicates(
    embeddings: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity meets the threshold, and keep one per component.

    Expects ``vec_id`` and ``embedding``. For each row, returns ``vec_id``, ``n_links`` (the number of other
    vectors linked directly), ``component_id`` (the smallest id in the connected component) and ``kept``.

    A vector that is null, empty or zero, or contains a null or non-finite value, has no links, and
    vectors of different dimensions are never linked. A row with a null id has no links, has a null
    component and is kept. A duplicate row counts as another vector, and vectors that share an id share
    their links. Other columns are ignored, and empty input returns no rows.
    """
    is_valid = (
        col("vec_id").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < float("inf"))
        & exists("embedding", lambda value: value != 0)
    )
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        when(is_valid, col("embedding")).alias("embedding"),
    )
    with working_tables(embeddings.sparkSession) as store:
        by_embedding = rows.dropna().groupBy("embedding")
        distinct = store(
            by_embedding.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        edges = store(_find_similar_vectors(distinct, settings, store))
        components = connected_components(edges.select("id", "reached"), store)
        link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
        distinct_digests = distinct.select("id", "copies", _vector_digest("embedding"))
        duplicates = distinct_digests.join(link_counts, "id", "left").filter(
            "copies > 1 OR links > 0"
        )
        duplicate_components = store(with_component(duplicates, components).drop("id"))
        component = coalesce("component", "vec_id")
        row_digests = rows.select("vec_id", _vector_digest("embedding"))
        result = row_digests.join(duplicate_components, "digest", "left").select(
            "vec_id",
            (coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))).alias(
                "n_links"
            ),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(result, "embedding-duplicates")
