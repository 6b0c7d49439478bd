"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages but the last preserve their input columns, including
extra ones. Every stage returns an empty DataFrame for empty input.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm.mixing import mix, tempered_weights
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.pii.redaction import redact
from tillroll.llm.queries import PACKING_VOCABULARY, read_corpus_table, with_checksum
from tillroll.llm.stages import run_stages
from tillroll.llm.toxicity import drop_toxic, fit_chain
from tillroll.llm.vocabularies import resolve_vocabulary_path
from tillroll.session import create_session_builder
from tillroll.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier chain fitted on the ``labels`` table. Null and empty texts are kept."""
    return drop_toxic(docs, fit_chain(docs, read_corpus_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (five-word shingles, Jaccard similarity >= 0.8).

    Duplicate rows are kept once. Texts with no words and rows with a null id never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return redact(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using tempered weights, dropping rows that exceed a source's quota.

    Every source gets its own weight regardless of size. Rows with a null source are treated as one source.
    """
    return mix(docs, tempered_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 2,048-token sequences with their ids. Null or empty text yields only the end token."""
    return with_checksum(
        pack_documents(docs, resolve_vocabulary_path(PACKING_VOCABULARY))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn documents into training sequences, and keep every stage's table. Run it again to continue after a stop."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    spark = create_session_builder().getOrCreate()
    for name, path in run_stages(spark, STAGES, args.data, args.output).items():
        print(f"{name}\t{spark.read.parquet(path).count()} rows\t{path}")


if __name__ == "__main__":
    main()
