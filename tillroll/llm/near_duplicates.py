"""Near-duplicate document detection using the Jaccard similarity of word shingles.

The first pass computes a sketch of every text. Documents with identical shingle sets are represented by
their smallest id, and only those representatives enter the chosen-path join. The second pass rereads the
texts and processes only those that share a node with another document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, min_by, struct, when

from tillroll.llm.chosen_path import ChosenPathJoin, ChosenPathSettings
from tillroll.llm.components import with_component
from tillroll.llm.shingles import build_sketch
from tillroll.llm.tables import broadcast_if_small, working_tables
from tillroll.sources.scratch import materialize


def find_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Group documents into connected components, linking pairs with similarity at or above the threshold.

    Scans ``doc_id`` and ``text`` twice. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its component) and ``kept`` (whether the two ids are equal).

    Texts that are null or have no words are never linked. Neither are rows with a null id, which are kept
    with a null component. Duplicate rows get the same result, and texts with the same id share their
    links. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    sketched = texts.select(
        "doc_id",
        build_sketch("text", settings.shingle_words, settings.seed).alias("sketch"),
    )
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with working_tables(docs.sparkSession) as store:
        sketches = store(
            sketched.select("doc_id", "sketch.*").withColumn(
                "digest", when(is_linkable, col("digest"))
            )
        )
        by_digest = sketches.dropna().groupBy("digest")
        representatives = store(
            by_digest.agg(
                F.min("doc_id").alias("id"), first("minhash").alias("minhash")
            )
        )
        components = ChosenPathJoin(settings, store).components(
            representatives.select("id", "minhash"), texts.toDF("id", "text")
        )
        component_id = coalesce("component", "doc_id")
        result = sketches.join(
            with_component(representatives.select("id", "digest"), components),
            "digest",
            "left",
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicates``, with all columns.

    Rows with the same id are deduplicated, keeping the one whose text sorts first.
    """
    by_doc_id = find_near_duplicates(docs, settings).dropna().groupBy("doc_id")
    id_stats = by_doc_id.agg(count("*").alias("n_rows"), F.max("kept").alias("kept"))
    flagged_ids = materialize(
        id_stats.filter("n_rows > 1 OR NOT kept").drop("n_rows"), "dropped-or-repeated"
    )
    flagged_lookup = broadcast_if_small(flagged_ids)
    deduplicated = docs.join(flagged_lookup, "doc_id", "anti")
    if not flagged_ids.filter("kept").isEmpty():
        duplicate_id_rows = docs.join(
            flagged_lookup.filter("kept"), "doc_id", "semi"
        ).select(struct("*").alias("row"))
        first_row = min_by("row", coalesce("row.text", lit(""))).alias("row")
        deduplicated = deduplicated.unionByName(
            duplicate_id_rows.groupBy("row.doc_id").agg(first_row).select("row.*")
        )
    return deduplicated.to(docs.schema.toNullable())
