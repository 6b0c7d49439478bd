"""Parquet readers and writers for the sales history, the live feed, small settings tables and job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, lit, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillroll.sources.schemas import FEED_SCHEMA, LINE_COLUMNS, RAW_SCHEMA

# A backlog larger than this is processed in multiple micro-batches.
BYTES_PER_TRIGGER = 64 * 2**30


def _restore_column_case(df: DataFrame) -> DataFrame:
    """Rename a stored table's lowercase columns to the export casing used throughout the library."""
    return df.withColumnsRenamed({name.lower(): name for name in LINE_COLUMNS})


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales history as raw invoice lines with eight string columns."""
    return _restore_column_case(spark.read.schema(RAW_SCHEMA.lower()).parquet(path))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed messages received so far: ``message_id``, ``received_at`` and the raw invoice line columns."""
    return _restore_column_case(spark.read.schema(FEED_SCHEMA).parquet(path))


def create_file_stream_reader(
    spark: SparkSession, schema: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataStreamReader:
    """Create a file stream reader that ingests every file regardless of age.

    Copied or restored files often keep their modification time, and by default Spark skips files more
    than a week older than the newest one.
    """
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_trigger, maxFileAge="36500d"
    )


def stream_feed(
    spark: SparkSession, path: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream feed messages from a landing folder or a single file."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = create_file_stream_reader(spark, FEED_SCHEMA, bytes_per_trigger)
    # The file stream source treats a plain path as a folder, whereas a glob can also match a single file.
    return _restore_column_case(reader.parquet(f"{parent}{separator}{{{name}}}"))


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads metadata only."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    checksum = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return files_df.agg(concat_ws("_", count("*"), checksum)).first()[0]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )


def _rebalance_by_partition(rows: DataFrame, partition: str | None) -> DataFrame:
    """Rebalance by ``partition`` to avoid writing one file per task per partition. Spark splits large partitions."""
    return rows.hint("rebalance", partition) if partition else rows


def _overwrite(
    rows: DataFrame, path: str, partition: str | None, overwrite_mode: str
) -> DataFrame:
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).parquet(path, partitionBy=partition)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition else written_df


def write_table(rows: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return _overwrite(
        _rebalance_by_partition(rows, partition), path, partition, "static"
    )


def write_gathered(rows: DataFrame, path: str, partition: str | None) -> DataFrame:
    """Like ``write_table``, but without a shuffle. Use when each task already holds only a few partition values."""
    return _overwrite(rows, path, partition, "static")


def replace_partitions(rows: DataFrame, path: str, partition: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite) and return the full table."""
    return _overwrite(
        _rebalance_by_partition(rows, partition), path, partition, "dynamic"
    )
