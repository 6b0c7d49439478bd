import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    create_documents_df,
    uses_python_execution,
    with_conflicting_columns,
)
from tests.support import assert_rows, configured
from tillroll.llm.mixing import mix, build_mix_schedule, tempered_weights


def create_documents_by_source(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_documents_df(
        spark,
        [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources)],
    )


def reference_earliest_deadline_first(slots: list[int], length: int) -> list[int]:
    weights = {
        stream: Fraction(n_slots, sum(slots))
        for stream, n_slots in enumerate(slots)
        if n_slots
    }
    served, order = Counter(), []
    for slot in range(length):
        released = [
            stream
            for stream, weight in weights.items()
            if served[stream] // weight <= slot
        ]
        order.append(
            min(
                released,
                key=lambda stream: math.ceil((served[stream] + 1) / weights[stream]),
            )
        )
        served[order[-1]] += 1
    return order


def max_deviation(order: list, weights: dict) -> float:
    served, max_error = Counter(), 0
    for length, source in enumerate(order, start=1):
        served[source] += 1
        max_error = max(
            max_error,
            *(abs(served[name] - length * weight) for name, weight in weights.items()),
        )
    return max_error


@pytest.mark.parametrize(
    "weights", [[0.5, 0.3, 0.2, 0], [20, 20, 20], [math.pi, math.e, 1], [1, 1e-6]]
)
def test_scheduling_windows_use_unrounded_weights(spark, weights):
    exact_weights = {str(i): Fraction(str(weight)) for i, weight in enumerate(weights)}
    docs = create_documents_by_source(spark, dict.fromkeys(exact_weights, 300))
    rows = (
        build_mix_schedule(docs, dict(zip(exact_weights, weights, strict=True)))
        .filter("slot IS NOT NULL")
        .collect()
    )
    assert Counter(row.source for row in rows) == {
        source: 300 for source in exact_weights if exact_weights[source]
    }
    for row in rows:
        share = exact_weights[row.source] / sum(exact_weights.values())
        assert row.target_weight == pytest.approx(float(share), rel=1e-14)
        assert (
            row.block // share
            == row.release
            <= row.slot
            < row.deadline
            == math.ceil((row.block + 1) / share)
        )


def test_rare_null_source_does_not_truncate_mixture(spark):
    id_col = col("id")
    source = when(id_col >= 20_000, "hot").when(
        id_col >= 2, (id_col % 19).cast("string")
    )
    docs = spark.range(30_000).select(id_col.alias("doc_id"), source.alias("source"))
    source_counts = Counter(
        dict(mix(docs, tempered_weights(docs)).groupBy("source").count().collect())
    )
    assert 24_000 <= source_counts.total() < 24_000 + len(source_counts)
    assert (
        source_counts[None] == 2
        and source_counts.total() - source_counts["hot"] == 20_000
    )


@pytest.mark.parametrize(
    "slots", [[1], [5, 3, 0, 2], [20, *[1] * 20], [97, 31, 13, 7, 2]]
)
def test_period_is_scheduled_earliest_deadline_first(spark, slots):
    sizes = {f"{i:02}": n_slots for i, n_slots in enumerate(slots)}
    order = [
        int(row.source)
        for row in mix(create_documents_by_source(spark, sizes), sizes).collect()
    ]
    assert order == reference_earliest_deadline_first(slots, sum(slots))
    assert (
        max_deviation(
            order, {i: Fraction(n_slots, sum(slots)) for i, n_slots in enumerate(slots)}
        )
        < 1
    )


@pytest.mark.parametrize("block_size", [1, 4])
def test_mixture_follows_weights_until_a_source_is_exhausted(spark, block_size):
    sizes = {"books": 130, "code": 90, "web": 2000}
    weights = {"books": 0.3, "code": 0.2, "web": 0.5}
    schedule_df = build_mix_schedule(
        create_documents_by_source(spark, sizes), weights, block_size
    )
    assert not uses_python_execution(schedule_df)
    rows = schedule_df.collect()
    kept_rows = sorted((row for row in rows if row.kept), key=lambda row: row.position)
    assert sorted(row.doc_id for row in rows) == list(range(2220))
    assert [row.position for row in kept_rows] == list(range(len(kept_rows)))
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_weight == weights[row.source]
        for row in rows
    )

    *order, exhausted_source = (
        list(sizes)[i]
        for i in reference_earliest_deadline_first(
            [3, 2, 5], len(kept_rows) // block_size + 1
        )
    )
    assert [row.source for row in kept_rows] == [
        source for source in order for _ in range(block_size)
    ]
    assert order.count(exhausted_source) == sizes[exhausted_source] // block_size
    assert max_deviation(order, weights) < 1


def test_order_is_independent_of_partitioning_and_columns_are_preserved(spark):
    docs = with_conflicting_columns(
        create_documents_by_source(spark, {"a": 300, "b": 100})
    )
    weights = {"a": 2, "b": 1}
    scheduled_rows = (
        build_mix_schedule(docs, weights).filter("kept").orderBy("position").collect()
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        mixed_rows = mix(docs.repartition(5), weights).collect()
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    assert mixed_rows == [docs_by_id[row.doc_id] for row in scheduled_rows]


def test_tempered_weights_favour_small_sources_up_to_their_row_count(spark):
    docs = create_documents_by_source(
        spark, {"web": 1600, "books": 400, "tiny": 1, None: 99}
    )
    sqrt_sizes = {"web": 40, "books": 20, None: math.sqrt(99)}
    downsampled = {
        source: 419 * sqrt_size / sum(sqrt_sizes.values())
        for source, sqrt_size in sqrt_sizes.items()
    }
    for target_rows, quotas in {
        420: {**downsampled, "tiny": 1},
        1500: {"web": 1000, "books": 400, "tiny": 1, None: 99},
    }.items():
        weights = dict(tempered_weights(docs, keep=target_rows / 2100).collect())
        assert weights == pytest.approx(
            {source: quota / target_rows for source, quota in quotas.items()}
        )


def test_each_long_tail_source_has_its_own_weight_and_scheduling_windows(spark):
    tail_sizes = {f"site{i}": 5 for i in range(1334)}
    docs = create_documents_by_source(spark, {"hot": 3330, **tail_sizes})
    quotas = {"hot": 1330, **tail_sizes}
    kept_rows = (
        build_mix_schedule(docs, tempered_weights(docs)).filter("kept").collect()
    )
    # The hot source gets one extra block, which is due before the first block the long-tail sources cannot fill.
    assert Counter(row.source for row in kept_rows) == {**quotas, "hot": 1331}
    assert sorted(row.position for row in kept_rows) == list(range(8001))
    for row in kept_rows:
        share = Fraction(quotas[row.source], 8000)
        assert (
            row.block // share
            == row.release
            <= row.slot
            < row.deadline
            == math.ceil((row.block + 1) / share)
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (None, "", None),
        (3, "x" * 3_000_000, "unnamed"),
        (4, "text", "unwanted"),
    ]
    schedule_df = build_mix_schedule(
        create_documents_df(spark, rows), {"a": 1, None: 1, "unwanted": 0, "absent": 5}
    )
    assert_rows(schedule_df.select("position"), [(0,), (1,), (2,), (3,), (None,)])
    assert_rows(
        schedule_df.filter("NOT kept").select("doc_id", "target_weight", "slot"),
        [(4, 0.0, None)],
    )
    with pytest.raises(ValueError):
        build_mix_schedule(create_documents_df(spark, rows), {"a": -1})


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert_rows(tempered_weights(docs), [])
    assert_rows(mix(docs, tempered_weights(docs)), [])
    assert_rows(build_mix_schedule(docs, {}), [])
