import random

import numpy as np

from tests.llm.support import reference_components
from tests.support import assert_rows, configured, create_df
from tillroll.llm.components import connected_components
from tillroll.llm.tables import bounded_sample, working_tables
from tillroll.llm.tiles import compare_in_tiles
from tillroll.sources import files


def test_connected_components_converges_quickly_on_path_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(1000, 1200), 200)
    paths = [
        *zip(range(-100, 100), range(-99, 101), strict=True),
        *zip(shuffled, shuffled[1:], strict=False),
    ]
    edges = [
        *paths,
        *((5000, node) for node in range(4000, 4300)),
        (7000, 7000),
        (7001, 7002),
        (7002, 7001),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with working_tables(spark) as store:
        written_dfs = []
        edges_df = create_df(spark, [*edges, (None, 1)], "a bigint, b bigint")
        components_df = connected_components(
            edges_df, lambda df: written_dfs.append(df) or store(df)
        )
        assert_rows(
            components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
        )
        assert len(written_dfs) <= 2 * 14


def test_compares_each_query_candidate_pair_once_in_bounded_tiles(spark):
    def emit_pairs(tile):
        pairs = [
            (a, b, len(tile.id))
            for a in tile.id[tile.asks]
            for b in tile.id[tile.answers]
        ]
        yield np.array(pairs, int).reshape(-1, 3)

    query_ids = range(0, 70)
    candidate_ids = range(40, 130)
    rows = [
        (9, i, i in query_ids, i in candidate_ids, len(query_ids), len(candidate_ids))
        for i in range(130)
    ]
    schema = "bucket bigint, id bigint, asks boolean, answers boolean, n_asking bigint, n_answering bigint"
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result = compare_in_tiles(
            create_df(spark, rows, schema), emit_pairs, ["a", "b", "tile_rows"], 10
        ).collect()
    assert sorted((row.a, row.b) for row in result) == [
        (a, b) for a in query_ids for b in candidate_ids
    ]
    assert max(row.tile_rows for row in result) <= 40


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as store:
        path = store(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 50).collect() for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50
    assert bounded_sample(spark.range(30), "id", 50).count() == 30
