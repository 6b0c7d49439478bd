"""Test the built-in queries on the full sample tables against independent reference implementations."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.support import assert_matches_sql, assert_rows, run_sql
from tillroll.llm import queries, queries_sql
from tillroll.llm.vocabularies import resolve_vocabulary_path


@pytest.fixture(scope="module")
def texts(sample_shop) -> dict[int, str]:
    return dict(
        run_sql(sample_shop, "SELECT doc_id, coalesce(text, '') FROM documents")[1]
    )


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card_number(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_PII_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_embedding_groups_match_all_pairs_reference(spark, sample_shop):
    assert_matches_sql(
        queries.embedding_groups(spark, sample_shop),
        sample_shop,
        queries_sql.EMBEDDING_GROUPS,
    )


def test_document_groups_match_all_pairs_reference(spark, sample_shop):
    assert_matches_sql(
        queries.document_groups(spark, sample_shop),
        sample_shop,
        queries_sql.DOCUMENT_GROUPS,
    )


def test_high_confidence_pii_matches_regex_reference(spark, sample_shop, texts):
    expected = []
    for doc_id, text in texts.items():
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PII_KINDS.items()
        ]
        serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_rows(
        queries.personal_data_report(spark, sample_shop).drop("spans"), expected
    )


def test_packing_plan_covers_each_document_once_with_low_padding(
    spark, sample_shop, texts
):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    pieces = queries.packing_plan(spark, sample_shop).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048
    assert sequence_lengths.total() >= 0.98 * 2048 * len(sequence_lengths)
