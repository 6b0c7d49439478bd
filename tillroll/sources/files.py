"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches a path or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether a file exists and is not empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).getLen() > 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file, such as a settings file, into a string."""
    row = spark.read.text(path, wholetext=True).first()
    return row.value if row else ""


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file, such as a report or an empty completion marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class TempFolder:
    """A randomly named temporary folder under ``parent``, deleted on process exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/tillroll-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
