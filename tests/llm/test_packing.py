import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from tillroll.llm.packing import (
    PackingSettings,
    Piece,
    balance_pieces,
    fill_windows,
    pack_documents,
    assemble_sequences,
)
from tillroll.llm.queries import PACKING_VOCABULARY
from tillroll.llm.vocabularies import ByteBpe, resolve_vocabulary_path


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_vocabulary_path(PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_bpe(vocabulary) -> ByteBpe:
    return ByteBpe(Path(vocabulary).read_text(encoding="utf-8"))


def reference_differencing(lengths: list[int], num_windows: int) -> list[int]:
    partitions = [[length] + [0] * (num_windows - 1) for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: max(loads) - min(loads)
        )
        partitions.append(
            [
                a + b
                for a, b in zip(sorted(left), sorted(right, reverse=True), strict=True)
            ]
        )
    return sorted(load for load in partitions[0] if load)


def get_balanced_loads(lengths: list[int], num_windows: int) -> list[int]:
    return sorted(
        load
        for load, _ in balance_pieces(
            [Piece(length, i, 0) for i, length in enumerate(lengths)], num_windows
        )
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.text(max_size=8)
        | st.sampled_from([" ", "  ", "\n", "'ll", "\xa0", "\x1c", "<|endoftext|>"])
    )
)
def test_byte_bpe_matches_tokenizers_library(byte_bpe, ids_of, parts):
    assert byte_bpe.encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_byte_bpe_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        ByteBpe(
            Path(resolve_vocabulary_path("word_bpe_49k.json")).read_text(
                encoding="utf-8"
            )
        )


def test_differencing_matches_textbook_partitions():
    assert get_balanced_loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert get_balanced_loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]


@pytest.mark.parametrize("count", [2, 5, 17, 80])
def test_balanced_loads_match_reference_differencing(count):
    lengths = random.Random(count).sample(range(1, 10**12), 60)
    assert get_balanced_loads(lengths, count) == reference_differencing(lengths, count)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 70), max_size=60), st.sampled_from([0, 0.015, 1]))
def test_each_token_is_packed_once_within_window_capacity(lengths, max_padding):
    windows = fill_windows(
        lengths, PackingSettings(capacity=16, max_padding=max_padding)
    )
    packed_positions = [
        (doc_idx, start + pos)
        for window in windows
        for length, doc_idx, start in window
        for pos in range(length)
    ]
    assert sorted(packed_positions) == [
        (doc_idx, pos)
        for doc_idx, length in enumerate(lengths)
        for pos in range(length)
    ]
    assert all(0 < sum(piece.length for piece in window) <= 16 for window in windows)


def test_window_count_grows_until_documents_fit_unsplit():
    assert len(fill_windows([1100] * 40, PackingSettings(max_padding=1))) == 40


@pytest.mark.parametrize(
    "shortest, longest", [(1, 5000), (1100, 1100), (700, 700), (1500, 1900), (300, 500)]
)
def test_padding_stays_low_across_length_distributions(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 2000).tolist()
    assert sum(lengths) / (2048 * len(fill_windows(lengths))) > 0.975


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, ids_of):
    texts = {doc_id: generate_text(doc_id, 5 * doc_id) for doc_id in range(1, 200)}
    texts |= {
        -1: None,
        -2: "",
        -3: generate_text(0, 60_000),
        -4: "x" * 100_000,
        -5: " " * 100_000 + "é😀",
        None: "no id",
    }
    docs = with_conflicting_columns(create_documents_df(spark, texts.items())).coalesce(
        2
    )
    pieces = pack_documents(docs, vocabulary, PackingSettings(pool_tokens=50_000))
    assert "Exchange" not in get_executed_plan(pieces)

    packed = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(pieces).collect()
    }
    expected = {doc_id: [*ids_of(text), 1] for doc_id, text in texts.items()}
    restored = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            len(restored[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        restored[piece.doc_id] += packed[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert restored == expected
    assert sum(map(len, packed.values())) == sum(map(len, expected.values()))
    assert max(map(len, packed.values())) == 2048


def test_packing_preserves_duplicates_and_handles_empty_input(spark, vocabulary):
    pieces = pack_documents(
        create_documents_df(spark, [(7, "the")] * 2).coalesce(1), vocabulary
    )
    assert_rows(pieces.drop("token_ids"), [(7, 0, 2, 2, 0, 0), (7, 0, 2, 2, 0, 2)])
    assert_rows(pack_documents(create_documents_df(spark, []), vocabulary), [])
