import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    brute_force_groups,
    create_documents_df,
    reference_shingles,
    generate_text,
    with_conflicting_columns,
    replace_words,
)
from tests.support import assert_rows
from tillroll.llm import tables
from tillroll.llm.chosen_path import ChosenPathSettings
from tillroll.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillroll.llm.shingles import hash_shingle_sets, count_shared_shingles, shingle_set

FOUR_WORD_SHINGLE_SETTINGS = ChosenPathSettings(shingle_words=4)


@pytest.fixture(scope="module")
def tangled_texts() -> dict[int, str]:
    """Generate a near-threshold cluster, a chain of overlapping texts, exact duplicates and texts sharing a passage."""
    rng = random.Random(4)
    original = generate_text(1, 150)
    passage = generate_text(2, 60)
    words = generate_text(3, 400).split()
    cluster = [
        replace_words(original, rng.sample(range(150), rng.randint(1, 6)), f"x{i}")
        for i in range(150)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    shared_passage_texts = [
        f"{passage} {generate_text(100 + i, rng.randint(3, 40))}" for i in range(50)
    ]
    texts = [
        *cluster,
        *chain,
        *shared_passage_texts,
        *[generate_text(5, 30)] * 120,
        *(generate_text(200 + i, 50) for i in range(30)),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@settings(max_examples=200)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_hashed_and_unhashed_shingle_overlaps_match_reference(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in hash_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    unhashed = [shingle_set((text or "").encode(), width) for text in texts]
    reference = [reference_shingles(text, width) for text in texts]
    overlaps = [
        [len(left & right) for left in sets for right in sets]
        for sets in (hashed, unhashed, reference)
    ]
    assert overlaps[0] == overlaps[1] == overlaps[2]


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathSettings(recall=0.9).trees
        < ChosenPathSettings().trees
        < ChosenPathSettings(recall=0.9999).trees
    )
    assert ChosenPathSettings(threshold=1).trees == 1


def test_groups_match_brute_force(spark, tangled_texts):
    result_df = find_near_duplicates(
        create_documents_df(spark, tangled_texts.items()), FOUR_WORD_SHINGLE_SETTINGS
    )
    assert_rows(result_df, brute_force_groups(tangled_texts, 4))


def test_groups_match_brute_force_with_deep_trees_tiling_and_shuffle_joins(
    spark, monkeypatch, tangled_texts
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    small_leaf_settings = ChosenPathSettings(
        shingle_words=4, recall=0.9999, max_depth=9, leaf_rows=4, block_rows=16
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, tangled_texts.items()), small_leaf_settings
    )
    assert_rows(result_df, brute_force_groups(tangled_texts, 4))


def test_groups_match_brute_force_with_full_set_comparison(spark, tangled_texts):
    full_set_settings = replace(
        FOUR_WORD_SHINGLE_SETTINGS, pairs_per_row=0, text_block_rows=32
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, tangled_texts.items()), full_set_settings
    )
    assert_rows(result_df, brute_force_groups(tangled_texts, 4))


def test_shared_shingle_counts_are_exact_for_large_sets():
    words = generate_text(9, 9000).split()
    texts = [" ".join(words[start : start + 6000]) for start in (0, 1000, 3000, 8999)]
    shingles = [reference_shingles(text, 4) for text in texts]
    indices = np.arange(len(texts))
    overlaps = count_shared_shingles(
        list(hash_shingle_sets(pa.array(texts), 4)), indices[:2], indices[2:]
    )
    assert overlaps.tolist() == [
        [len(left & right) for right in shingles[2:]] for left in shingles[:2]
    ]


def test_matches_pairs_at_threshold_but_not_just_below(spark):
    texts = {}
    for doc_id in range(0, 600, 2):
        words = generate_text(doc_id, 103).split()
        texts |= {
            doc_id: " ".join(words),
            doc_id + 1: " ".join(words[: 83 if doc_id < 400 else 82]),
        }
    expected = {
        doc_id: doc_id - doc_id % 2 if doc_id < 400 else doc_id for doc_id in texts
    }
    result_df = find_near_duplicates(
        create_documents_df(spark, texts.items()), FOUR_WORD_SHINGLE_SETTINGS
    )
    assert_rows(result_df.select("doc_id", "component_id"), expected.items())


def test_handles_edge_case_rows(spark):
    long_text = generate_text(6, 300_000)
    texts = {
        1: None,
        2: None,
        3: "",
        4: " \n",
        5: "Two words",
        6: "two\tWORDS ",
        7: "École",
        8: "école",
    }
    texts |= {
        9: long_text,
        10: f"{long_text} and a little more",
        11: f"{long_text[: len(long_text) // 2]} {generate_text(7, 150_000)}",
    }
    docs = with_conflicting_columns(
        create_documents_df(spark, [*texts.items(), (6, texts[6]), (None, "two words")])
    )
    expected = [*brute_force_groups(texts, 4), (6, 1, 5, False), (None, 1, None, True)]
    assert_rows(find_near_duplicates(docs, FOUR_WORD_SHINGLE_SETTINGS), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(8, 80)
    expected = [(1, text), (3, None), (4, ""), (None, text), (5, "a text")]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*expected, (1, text), (2, f"{text} end"), (5, "b text")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs.select(*reversed(docs.columns)))
    assert deduplicated_df.columns == docs.columns[::-1]
    assert_rows(
        deduplicated_df.select(*docs.columns),
        with_conflicting_columns(create_documents_df(spark, expected)).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicates(create_documents_df(spark, [])), [])
