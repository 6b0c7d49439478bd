"""The chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node of a random tree samples ``1 / threshold`` MinHash positions on average and partitions its
documents by their value at each. A pair at the threshold therefore shares one node per level on average,
while dissimilar pairs separate quickly. Small nodes are compared exhaustively, large ones are split
again, and independent trees raise the probability of finding a pair to the target recall.

Near-duplicates stay together, so a large cluster of them would never yield small nodes. Each node's
members are therefore first compared with one member, the pivot. After that, only members outside the
node's largest connected component count towards its size, and only unconnected pairs are compared.

Within a node, profiles are compared to generate candidate pairs, which are then verified individually.
If there are more than a few candidates per document, the pairs are not written. The documents of such a
*dense cluster* (flagged ``tangled``) are instead compared again in tiles, using their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tillroll.llm import shingles
from tillroll.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from tillroll.llm.tables import Store, broadcast_if_small
from tillroll.llm.tiles import Tile, compare_in_tiles

# Tree levels expanded between shuffles. Nodes above the first shuffle are never treated as leaves.
LEVELS_PER_STEP = 3
_HASH_RANGE = 2**20


@dataclass(frozen=True)
class ChosenPathSettings:
    shingle_words: int = 5
    threshold: float = 0.8
    # Probability that a pair at the threshold still shares a node at max_depth. Most pairs are compared
    # much earlier: after the first step, these defaults miss about one such pair in a million.
    recall: float = 0.99
    max_depth: int = 12
    # A node with at most this many members outside its largest component is compared exhaustively.
    leaf_rows: int = 2048
    # Documents per side of a tile, for profile and full-text comparisons respectively.
    block_rows: int = 1024
    text_block_rows: int = 128
    # A tile with more than this many candidate pairs per document is treated as a dense cluster.
    pairs_per_row: int = 4
    seed: int = 1

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def trees(self) -> int:
        """Number of trees needed for the target recall, given the probability that a shared path survives in one."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(self.max_depth):
            extinction_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - extinction_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * extinction_prob
            )
        return (
            math.ceil(math.log(1 - self.recall, 1 - survival_prob))
            if survival_prob < 1
            else 1
        )


def expand_to_child_nodes(members_df: DataFrame, threshold: float) -> DataFrame:
    """Explode rows with ``node`` and ``minhash`` into their descendant nodes ``LEVELS_PER_STEP`` levels down."""
    for _ in range(LEVELS_PER_STEP):
        n_branches = floor(
            1 / threshold + pmod(xxhash64("node"), lit(_HASH_RANGE)) / _HASH_RANGE
        )
        minhash_idx = pmod(F.hash("node", "choice"), lit(shingles.NUM_MINHASHES))
        token = substring(
            "minhash", minhash_idx * shingles.MINHASH_BYTES + 1, shingles.MINHASH_BYTES
        )
        branches_df = members_df.withColumn(
            "choice", explode(sequence(lit(1), n_branches))
        )
        members_df = branches_df.withColumn(
            "node", xxhash64("node", "choice", token)
        ).drop("choice")
    return members_df


def _find_candidate_pairs(
    tile: Tile, settings: ChosenPathSettings
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs that span two components, flagged 0.

    For a dense cluster, instead pair each document involved with the smallest ID among them, flagged 1.
    """
    profiles = tile.profile.view(shingles.PROFILE_DTYPE)[:, 0]
    threshold = settings.exact_threshold
    target_ids = tile.id[tile.answers]
    target_components = tile.component[tile.answers]
    is_outside = tile.outside[tile.answers]
    target_profiles = profiles[tile.answers]
    pair_chunks = [np.empty((0, 2), np.int64)]
    for query_idx in np.flatnonzero(tile.asks):
        should_compare = (target_components != tile.component[query_idx]) & ~(
            is_outside & (target_ids < tile.id[query_idx])
        )
        candidate_ids = target_ids[
            should_compare
            & shingles.may_reach_threshold(
                profiles[query_idx], target_profiles, threshold
            )
        ]
        if len(candidate_ids):
            pair_chunks.append(
                np.column_stack(
                    (
                        np.maximum(candidate_ids, tile.id[query_idx]),
                        np.minimum(candidate_ids, tile.id[query_idx]),
                    )
                )
            )
    pairs = np.concatenate(pair_chunks)
    if is_dense := len(pairs) > settings.pairs_per_row * len(tile.id):
        pairs = np.column_stack(np.broadcast_arrays(np.unique(pairs), pairs.min()))
    yield np.column_stack((pairs, np.full(len(pairs), is_dense)))


def _find_exact_edges(tile: Tile, settings: ChosenPathSettings) -> Iterator[np.ndarray]:
    """Yield an edge from each matched document to its component root in the tile, using exact Jaccard similarity."""
    shingle_sets = list(shingles.hash_shingle_sets(tile.text, settings.shingle_words))
    threshold = settings.exact_threshold
    query_indices = np.flatnonzero(tile.asks)
    target_indices = np.flatnonzero(tile.answers)
    set_sizes = np.array(list(map(len, shingle_sets)))
    intersection_sizes = shingles.count_shared_shingles(
        shingle_sets, query_indices, target_indices
    )
    union_sizes = (
        set_sizes[query_indices, None] + set_sizes[target_indices] - intersection_sizes
    )
    rows, columns = np.nonzero(
        (intersection_sizes > 0)
        & (
            threshold.denominator * intersection_sizes
            >= threshold.numerator * union_sizes
        )
    )
    root_ids = tile.id[
        find_local_roots(
            query_indices[rows], target_indices[columns], len(shingle_sets)
        )
    ]
    yield np.column_stack((tile.id, root_ids))[tile.id != root_ids]


def _assign_join_roles(members_df: DataFrame) -> DataFrame:
    """Mark members outside their node's largest component as queries (``asks``), and all as targets (``answers``)."""
    is_outside = col("component") != col("largest")
    role_columns = {
        "bucket": col("node"),
        "outside": is_outside,
        "asks": is_outside,
        "answers": lit(True),
    }
    return members_df.withColumns(role_columns).drop("node", "largest")


class ChosenPathJoin:
    """Clusters documents whose shingle sets meet the Jaccard threshold. Every edge is verified on the full sets."""

    def __init__(self, settings: ChosenPathSettings, store: Store):
        self._settings, self._store = settings, store

    def components(self, minhashes_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Return ``connected_components`` by ``id`` for the documents in ``minhashes_df``, whose sets must be distinct."""
        settings, store = self._settings, self._store
        members_df = store(self._shared_nodes(minhashes_df))
        member_texts_df = texts_df.join(
            broadcast_if_small(store(members_df.select("id").distinct())), "id", "semi"
        ).distinct()
        docs_df = store(
            member_texts_df.withColumn(
                "profile",
                shingles.profile("text", settings.shingle_words, settings.seed),
            )
        )

        components_df = connected_components(
            self._confirmed(self._pivot_pairs(members_df, docs_df), docs_df), store
        )
        leaf_dfs = list(
            self._leaves(
                with_component(members_df.select("id", "node"), components_df), docs_df
            )
        )
        if not leaf_dfs:
            return components_df
        leaf_members_df = reduce(DataFrame.unionByName, leaf_dfs).join(
            docs_df.select("id", "profile"), "id"
        )
        compare = partial(_find_candidate_pairs, settings=settings)
        candidates_df = store(
            compare_in_tiles(
                leaf_members_df,
                compare,
                ["one", "other", "tangled"],
                settings.block_rows,
            ).distinct()
        )
        pairs_df, dense_clusters_df = (
            candidates_df.filter(col("tangled") == flag).drop("tangled")
            for flag in (0, 1)
        )
        edges_df = self._confirmed(pairs_df, docs_df)
        if not dense_clusters_df.isEmpty():
            edges_df = edges_df.union(
                self._untangled(dense_clusters_df, components_df, docs_df)
            )
        return (
            components_df
            if edges_df.isEmpty()
            else connected_components(components_df.union(edges_df), store)
        )

    def _shared_nodes(self, minhashes_df: DataFrame) -> DataFrame:
        """Return ``node``, ``id`` and ``pivot`` for nodes with multiple documents after the first step."""
        root_nodes = array(
            *(
                xxhash64(lit(self._settings.seed), lit(tree_idx))
                for tree_idx in range(self._settings.trees)
            )
        )
        members_df = expand_to_child_nodes(
            minhashes_df.withColumn("node", explode(root_nodes)),
            self._settings.threshold,
        ).select("node", "id")
        nodes_df = members_df.groupBy("node").agg(
            F.min("id").alias("pivot"), F.max("id").alias("last")
        )
        return members_df.join(
            broadcast_if_small(
                self._store(nodes_df.filter("pivot < last").drop("last"))
            ),
            "node",
        )

    def _pivot_pairs(self, members_df: DataFrame, docs_df: DataFrame) -> DataFrame:
        pairs_df = (
            members_df.filter("id <> pivot")
            .select("id", "pivot")
            .toDF("one", "other")
            .distinct()
        )
        is_candidate = shingles.is_candidate_pair(
            "one_profile", "other_profile", self._settings.exact_threshold
        )
        return (
            self._with_both(pairs_df, docs_df, "profile")
            .filter(is_candidate)
            .select("one", "other")
        )

    def _confirmed(self, pairs_df: DataFrame, docs_df: DataFrame) -> DataFrame:
        settings = self._settings
        is_similar = shingles.meets_jaccard_threshold(
            "one_text", "other_text", settings.shingle_words, settings.exact_threshold
        )
        return self._store(
            self._with_both(pairs_df, docs_df, "text")
            .filter(is_similar)
            .select("one", "other")
        )

    @staticmethod
    def _with_both(pairs_df: DataFrame, docs_df: DataFrame, column: str) -> DataFrame:
        for side in ("one", "other"):
            pairs_df = pairs_df.join(
                docs_df.select("id", column).toDF(side, f"{side}_{column}"), side
            )
        return pairs_df

    def _mixed_nodes(self, members_df: DataFrame) -> DataFrame:
        """Return nodes with multiple components, with the ``largest`` one and member counts outside it and in total."""
        component_sizes_df = members_df.groupBy("node", "component").count()
        nodes_df = component_sizes_df.groupBy("node").agg(
            (F.sum("count") - F.max("count")).alias("n_asking"),
            F.sum("count").alias("n_answering"),
            max_by("component", "count").alias("largest"),
        )
        return self._store(nodes_df.filter("n_asking > 0"))

    def _untangled(
        self, dense_clusters_df: DataFrame, components_df: DataFrame, docs_df: DataFrame
    ) -> DataFrame:
        """Return the verified edges within dense clusters.

        All trees find largely the same clusters, so overlapping clusters are merged into one node.
        """
        settings, store = self._settings, self._store
        nodes_df = with_component(
            dense_clusters_df.select("one").distinct().toDF("id"),
            connected_components(dense_clusters_df, store),
        )
        members_df = store(with_component(nodes_df.toDF("id", "node"), components_df))
        member_texts_df = _assign_join_roles(
            members_df.join(self._mixed_nodes(members_df), "node")
        ).join(docs_df.select("id", "text"), "id")
        compare = partial(_find_exact_edges, settings=settings)
        return store(
            compare_in_tiles(
                member_texts_df, compare, ["one", "other"], settings.text_block_rows
            )
        )

    def _leaves(self, members_df: DataFrame, docs_df: DataFrame) -> Iterator[DataFrame]:
        """Yield, per step, the members of multi-component nodes that are small enough or at the maximum depth."""
        settings = self._settings
        minhashes_df = docs_df.select(
            "id", shingles.extract_minhash("profile").alias("minhash")
        )
        for depth in range(
            LEVELS_PER_STEP, settings.max_depth + LEVELS_PER_STEP, LEVELS_PER_STEP
        ):
            members_df = self._store(members_df)
            is_leaf = (col("n_asking") <= settings.leaf_rows) | lit(
                depth >= settings.max_depth
            )
            mixed_nodes_df = self._mixed_nodes(members_df)
            n_leaves, n_large = mixed_nodes_df.agg(
                count_if(is_leaf), count_if(~is_leaf)
            ).first()
            joined_df = members_df.join(mixed_nodes_df, "node")
            if n_leaves:
                yield _assign_join_roles(joined_df.filter(is_leaf))
            if not n_large:
                return
            non_leaf_df = joined_df.filter(~is_leaf).select(*members_df.columns)
            members_df = expand_to_child_nodes(
                non_leaf_df.join(minhashes_df, "id"), settings.threshold
            ).drop("minhash")
