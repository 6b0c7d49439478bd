"""Synthetic documents and pure-Python reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block bucket canonical_url component component_id count digest draw host id kept labels minhash n_rows node p path
    position rank row sketch slice slot spans stream toxic turn
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words. Texts with different seeds share almost no n-grams."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], replacement: str) -> str:
    words = text.split()
    for position in positions:
        words[position] = replacement
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    records = [
        (doc_id, text, "en", source[0] if source else "web", text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return create_df(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("theirs")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    """Compare all pairs and return each document's id, shingle count, component id and kept flag."""
    shingles = {
        doc_id: reference_shingles(text, width) for doc_id, text in texts.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in reference_components(shingles, edges).items()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_execution(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", get_executed_plan(df)))
