"""Count WordPiece tokens in linear time without materializing them (Song et al., 2021).

Greedy WordPiece tokenization takes the longest matching token and restarts after it, which rescans
characters. Here the vocabulary is stored in a trie. When a node has no edge for the next character,
its failure link points to the node for the suffix left after popping the longest matching tokens, and
the node stores the number of tokens popped. Each character is therefore read only once.
"""

import string
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.ragged import (
    WHITE_SPACE,
    Ragged,
    build_byte_lookup,
    decode_utf8,
    split_words,
)
from tillroll.llm.vocabularies import CONTINUATION_PREFIX

_PUNCTUATION = build_byte_lookup(string.punctuation.encode())
# Trie roots for word-initial and continuation tokens, and the sentinel for a missing failure link.
_BEGIN, _CONTINUE, _NOWHERE = 0, 1, -1


class LongestMatchAutomaton:
    """Count a word's tokens using greedy longest matching. Continuation tokens must be prefixed with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(token) for token in vocabulary}
        self._failure = [_NOWHERE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_BEGIN, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._inherited_link(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _insert(self, token: str) -> int:
        node = _CONTINUE if token.startswith(CONTINUATION_PREFIX) else _BEGIN
        for character in token.removeprefix(CONTINUATION_PREFIX):
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _inherited_link(self, parent: int, character: str) -> tuple[int, int]:
        """Follow the parent's failure links to an edge for ``character``; return its target and the total pop count."""
        node = self._failure[parent]
        pop_count = self._popped[parent]
        while node != _NOWHERE:
            if character in self._edges[node]:
                return self._edges[node][character], pop_count
            node, pop_count = self._failure[node], pop_count + self._popped[node]
        return _NOWHERE, 0

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching fails."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, num_tokens = _BEGIN, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                num_tokens += pop_counts[node]
                if (node := failure_links[node]) == _NOWHERE:
                    return 0
            node = next_node
        while node != _CONTINUE:
            num_tokens += pop_counts[node]
            if (node := failure_links[node]) == _NOWHERE:
                return 0
        return num_tokens


def _count_batch_tokens(automaton: LongestMatchAutomaton, texts: Ragged) -> np.ndarray:
    """Count the words, tokens and unknown words in each text, matching each distinct word only once."""
    words, offsets = split_words(texts, WHITE_SPACE, _PUNCTUATION)
    unique_words, word_indices = words.distinct()
    token_counts = np.fromiter(
        map(automaton.count, decode_utf8(unique_words)), np.int64, len(unique_words)
    )[word_indices]
    unknown_counts = Ragged(token_counts == 0, offsets).sums()
    return np.stack(
        [
            np.diff(offsets),
            Ragged(token_counts, offsets).sums() + unknown_counts,
            unknown_counts,
        ]
    )


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row's full ``text``.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. A word that
    cannot be tokenized with ``vocabulary`` counts as one unknown token, regardless of length. Null or empty
    texts have zero counts. Duplicate rows and null IDs are preserved, other columns are ignored, and
    empty input produces no rows.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(list(vocabulary))
    columns = ["doc_id", "n_words", "n_tokens", "n_unknown"]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LongestMatchAutomaton(broadcast_vocabulary.value)
        for batch in batches:
            counts = np.hstack(
                [
                    _count_batch_tokens(automaton, chunk)
                    for chunk in Ragged.from_arrow(batch["text"]).chunks()
                ]
            )
            yield pa.record_batch([batch["doc_id"], *counts], names=columns)

    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return texts.mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in columns)
    )
