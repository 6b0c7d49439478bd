"""Scratch tables on the cluster's shared storage.

Intermediate results used by several steps are materialized as Parquet under ``spark.checkpoint.dir``.
This truncates lineage, survives executor loss, and lets downstream steps prune columns and plan joins
from actual data sizes.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import TempFolder
from tillroll.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], TempFolder] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. If unset, fall back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's scratch root in the shared folder."""
    with _lock:
        app_id = spark.sparkContext.applicationId
        shared_folder = get_shared_folder(spark)
        if (app_id, shared_folder) not in _scratch_roots:
            _scratch_roots[app_id, shared_folder] = TempFolder(spark, shared_folder)
        return f"{_scratch_roots[app_id, shared_folder].path}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once."""
    return write_table(df, make_scratch_path(df.sparkSession, name))


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch tables now rather than on exit. DataFrames that read them become invalid."""
    with _lock:
        for key in [
            key for key in _scratch_roots if key[0] == spark.sparkContext.applicationId
        ]:
            _scratch_roots.pop(key).remove()
