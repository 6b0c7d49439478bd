"""Run corpus pipeline stages with checkpointed outputs so an interrupted run can resume.

Each stage attempt writes to a new directory, and a marker file next to it records completion.
Outputs are nested under the ID of the upstream attempt they were built from, so they are never reused
with a different input. Nothing is overwritten or deleted.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.queries import read_corpus_table
from tillroll.sources import files
from tillroll.sources.tables import compute_fingerprint

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
INPUT_TABLES = ("documents", "labels")
_COMPLETE = ".complete"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Run the ``documents`` table through the named stages and return each stage's path under ``output_dir``.

    Previously completed stages are skipped unless a file in ``INPUT_TABLES`` has changed. Changes to
    stage code or vocabularies are not detected and require a new ``output_dir``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    paths = {}
    upstream_id = compute_fingerprint(
        spark, f"{data_dir}/{{{','.join(INPUT_TABLES)}}}.parquet"
    )
    for name, stage in stages:
        attempts_dir = f"{output_dir}/{name}/from-{upstream_id}"
        if markers := files.glob_paths(spark, f"{attempts_dir}/*{_COMPLETE}"):
            attempt_id = min(markers).rpartition("/")[2].removesuffix(_COMPLETE)
            log.info("Stage %s is already complete", name)
        else:
            attempt_id = uuid.uuid4().hex
            stage(spark, docs, data_dir).write.parquet(f"{attempts_dir}/{attempt_id}")
            files.write_text(spark, f"{attempts_dir}/{attempt_id}{_COMPLETE}")
            log.info("Stage %s is written", name)
        upstream_id, paths[name] = attempt_id, f"{attempts_dir}/{attempt_id}"
        docs = spark.read.parquet(paths[name])
    return paths
