"""Predefined queries over a directory of corpus tables. Each query takes ``(spark, data_dir)``.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
* ``labels``: ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents
* ``embeddings``: ``vec_id``, ``embedding``
* ``pages``: ``page_id``, ``url``, ``html``

Vocabularies are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillroll.llm.chosen_path import ChosenPathSettings
from tillroll.llm.embeddings import find_embedding_duplicates
from tillroll.llm.html.extraction import extract_main_text
from tillroll.llm.mixing import build_mix_schedule, tempered_weights
from tillroll.llm.near_duplicates import find_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.pii.candidates import CERTAIN_KINDS
from tillroll.llm.pii.redaction import find_personal_data
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.toxicity import fit_chain, score_toxicity
from tillroll.llm.vocabularies import read_word_pieces, resolve_vocabulary_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def with_checksum(packed_df: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed segments so readers can verify the token IDs they load."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and duplicate cluster at a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category, using a classifier chain fitted on the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, fit_chain(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in 2,048-token sequences, with a checksum instead of token IDs."""
    packed_df = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(PACKING_VOCABULARY),
    )
    return with_checksum(packed_df).drop("token_ids")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    vocabulary = read_word_pieces(resolve_vocabulary_path(WORD_PIECE_VOCABULARY))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that weights sources by the square root of their size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_mix_schedule(docs, tempered_weights(docs))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts of high-confidence kinds, a digest of those spans, and all spans as text."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        ChosenPathSettings(shingle_words=4),
    )
