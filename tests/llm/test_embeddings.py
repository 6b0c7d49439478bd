import numpy as np
import pytest

from tests.llm.support import reference_components, with_conflicting_columns
from tests.support import assert_rows, configured, create_df
from tillroll.llm import tables
from tillroll.llm.cross_polytope import CrossPolytopeLsh, apply_hadamard_transform
from tillroll.llm.embeddings import EmbeddingSettings, find_embedding_duplicates
from tillroll.llm.tiles import compare_in_tiles

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * normalized).sum(axis=1, keepdims=True) * normalized
    return cosine * normalized + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.eye(8)
    apply_hadamard_transform(matrix)
    assert matrix.tolist() == [
        [(-1) ** (row & column).bit_count() for column in range(8)] for row in range(8)
    ]


def test_rotations_preserve_angles():
    rng = np.random.default_rng(0)
    vector = rng.normal(size=(1, 100))
    rotated = CrossPolytopeLsh(3, 2, 4, seed=1).rotations(
        np.vstack((vector, generate_vectors_at_cosine(vector, 0.7, rng)))
    )
    normalized = rotated / np.linalg.norm(rotated, axis=3, keepdims=True)
    assert (normalized[0] * normalized[1]).sum(axis=2) == pytest.approx(0.7, abs=1e-5)


@pytest.mark.parametrize("vectors, dimension", [(500, 64), (10**6, 100), (10**10, 64)])
def test_tuned_lsh_reaches_target_recall_at_any_scale(vectors, dimension):
    lsh = CrossPolytopeLsh.tuned(vectors, dimension, 0.95, 0.999, 4, seed=1)
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(400, dimension))
    collisions = (
        lsh.buckets(queries)
        == lsh.buckets(generate_vectors_at_cosine(queries, 0.95, rng))[..., :1]
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.99
    assert (
        collisions.any(axis=2).mean() > 1.3 * collisions[..., 0].mean()
    ), "probing finds more than the own bucket"


@pytest.mark.parametrize(
    "settings, broadcast_rows",
    [
        (EmbeddingSettings(crowd_rows=1000), tables.BROADCAST_ROWS),
        (EmbeddingSettings(crowd_rows=1, block_rows=16), 0),
    ],
    ids=["plain", "cliques and tiles"],
)
def test_edges_and_components_match_brute_force(
    spark, monkeypatch, settings, broadcast_rows
):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(120, 64))
    chain = [base[:1]]
    for _ in range(8):
        chain.append(generate_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = np.vstack(
        [
            generate_vectors_at_cosine(np.repeat(base[1:2], 50, axis=0), cosine, rng)
            for cosine in (0.984, 0.995)
        ]
    )
    above_threshold = 7 * generate_vectors_at_cosine(base[2:20], 0.9502, rng)
    below_threshold = generate_vectors_at_cosine(base[20:40], 0.9498, rng)
    vectors = rng.permutation(
        np.vstack(
            [base, *chain, cluster, cluster[:5], above_threshold, below_threshold]
        )
    ).astype(np.float32)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    embeddings_df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert_rows(
            find_embedding_duplicates(embeddings_df, settings),
            brute_force_duplicates(vectors),
        )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    compared_row_counts = []
    cluster = generate_vectors_at_cosine(
        np.repeat(rng.normal(size=(1, 64)), 5000, axis=0), 0.995, rng
    )

    def count_and_compare(df, *args):
        compared_row_counts.append(df.count())
        return compare_in_tiles(df, *args)

    monkeypatch.setattr("tillroll.llm.embeddings.compare_in_tiles", count_and_compare)
    result_df = find_embedding_duplicates(
        create_df(spark, enumerate(cluster.tolist()), EMBEDDINGS_SCHEMA)
    )
    assert_rows(result_df, [(vec_id, 4999, 0, vec_id == 0) for vec_id in range(5000)])
    assert compared_row_counts == [0]


def test_invalid_vectors_have_no_matches(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [3e38, 3e38]),
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, [*enumerate(invalid), *valid], EMBEDDINGS_SCHEMA)
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 22, None)
    ]
    assert_rows(
        find_embedding_duplicates(df),
        [*singletons, (20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)],
    )


def test_groups_duplicates_without_broadcast_ignoring_sign_of_zero(spark, monkeypatch):
    vectors = [
        [0.0, 1.0],
        [-0.0, 1.0],
        [1.0, 0.0],
        [1.0, 0.01],
        [1.0, 0.01],
        [-1.0, 0.0],
        [1.0],
        None,
    ]
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = find_embedding_duplicates(
            create_df(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
        ).drop("kept")
    assert_rows(
        result_df,
        [
            (0, 1, 0),
            (1, 1, 0),
            (2, 2, 2),
            (3, 2, 2),
            (4, 2, 2),
            (5, 0, 5),
            (6, 0, 6),
            (7, 0, 7),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_embedding_duplicates(create_df(spark, [], EMBEDDINGS_SCHEMA)), [])
