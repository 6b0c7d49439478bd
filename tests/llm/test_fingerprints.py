import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df
from tillroll.llm.fingerprints import (
    SIGNATURE_SIZE,
    fingerprint,
    fingerprint_similarity,
    extract_phrases,
)


def reference_phrases(data: bytes) -> set[bytes]:
    phrases, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def exact_jaccard(left_text: str, right_text: str) -> float:
    left = reference_phrases(left_text.encode())
    right = reference_phrases(right_text.encode())
    return len(left & right) / len(left | right)


def estimate_similarities(spark, pairs: list[tuple]) -> list[float]:
    df = create_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]


@settings(max_examples=200)
@given(
    st.binary(max_size=60) | st.text("ab\0", max_size=200).map(str.encode),
    st.binary(max_size=60),
)
def test_encoded_phrase_counts_and_overlap_match_reference(left, right):
    assert len(extract_phrases(left)) == len(reference_phrases(left))
    assert len(extract_phrases(left) & extract_phrases(right)) == len(
        reference_phrases(left) & reference_phrases(right)
    )


def test_similarity_is_exact_for_short_texts(spark):
    # Phrase sets of the first pair: {a, ab, b, aa} and {a, ab, c}
    assert estimate_similarities(
        spark, [("aabbaa", "aabc"), ("abc", "xyz"), ("héllo 😀", "héllo 😀")]
    ) == [2 / 5, 0, 1]


def test_similarity_approximates_jaccard_for_long_texts(spark):
    text = generate_text(1, 3000)
    pairs = [
        (
            text,
            text[: len(text) * quarters // 4]
            + generate_text(2, 750 * (4 - quarters)).upper(),
        )
        for quarters in range(5)
    ]
    estimated = estimate_similarities(spark, pairs)
    assert estimated == sorted(estimated)
    assert estimated == pytest.approx(
        [exact_jaccard(*pair) for pair in pairs], abs=0.12
    )


def test_null_matches_only_empty_text(spark):
    assert estimate_similarities(spark, [(None, ""), (None, "text")]) == [1, 0]


def test_suffix_of_very_long_text_affects_fingerprint(spark):
    body = "a" * 2_000_000
    rows = [(1, body), (1, body), (None, body + generate_text(3, 3000)), (3, None)]
    fingerprints_df = with_conflicting_columns(create_documents_df(spark, rows)).select(
        fingerprint("text")
    )
    original, duplicate, extended, empty = (row[0] for row in fingerprints_df.collect())
    assert original == duplicate != extended
    assert (len(original), empty) == (8 * SIGNATURE_SIZE, "")
    assert "Exchange" not in get_executed_plan(fingerprints_df)


def test_empty_input_returns_no_rows(spark):
    assert estimate_similarities(spark, []) == []
