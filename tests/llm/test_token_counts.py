import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from tillroll.llm.queries import WORD_PIECE_VOCABULARY
from tillroll.llm.token_counts import LongestMatchAutomaton, count_tokens
from tillroll.llm.vocabularies import read_word_pieces, resolve_vocabulary_path

ESCAPED_PUNCTUATION = re.escape(string.punctuation)


def greedy_token_count(word: str, pieces: set[str]) -> int:
    count = start = 0
    while start < len(word):
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * bool(start) + word[start:end] in pieces
        ]
        if not match_ends:
            return 0
        count, start = count + 1, match_ends[-1]
    return count


def test_failure_transition_can_emit_multiple_tokens():
    automaton = LongestMatchAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        automaton.count(word)
        for word in ("abcdz", "abcdy", "abcdx", "abcd", "abcz", "b")
    ] == [4, 3, 1, 0, 0, 0]


@settings(max_examples=500)
@given(
    st.sets(st.from_regex(r"(##)?[abé]{1,4}", fullmatch=True), max_size=25),
    st.lists(st.text("abé", min_size=1)),
)
def test_counts_match_greedy_reference(pieces, words):
    automaton = LongestMatchAutomaton(pieces)
    assert [automaton.count(word) for word in words] == [
        greedy_token_count(word, pieces) for word in words
    ]


def test_counts_match_wordpiece_tokenizer(spark):
    pieces = read_word_pieces(resolve_vocabulary_path(WORD_PIECE_VOCABULARY))
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])},
        unk_token="[UNK]",
    )
    texts = [
        generate_text(1, 3000),
        "Don't  split\tStraße, ##x… 東京 12345 \U000e0000!",
        "",
        None,
        " \n",
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        words = re.findall(
            rf"[{ESCAPED_PUNCTUATION}]|[^{ESCAPED_PUNCTUATION} \t-\r]+", text or ""
        )
        token_ids = [token.id for word in words for token in model.tokenize(word)]
        expected.append((doc_id, len(words), len(token_ids), token_ids.count(0)))
    counts = count_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)), pieces
    )
    assert_rows(counts, expected)
    assert expected[1][3] > 0
    assert "Exchange" not in get_executed_plan(counts)


def test_long_words_and_texts_are_not_truncated(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(f"a\n##a\n##{'a' * 500}b\n")
    docs = create_documents_df(spark, [(1, "a" * 1_000_000), (2, "aa b " * 1_000_000)])
    counts = count_tokens(docs, read_word_pieces(str(tmp_path / "vocab.txt")))
    assert_rows(counts, [(1, 1, 1_000_000, 0), (2, 2_000_000, 3_000_000, 1_000_000)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(count_tokens(create_documents_df(spark, []), ["a"]), [])
