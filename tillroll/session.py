"""SparkSession configuration for the CLI. Library functions work with any session passed to them."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression costs several JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job or micro-batch exceeds the default cache of 100 generated classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Invoice lines compress to about 10 bytes each, so 1 MB is enough data to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
}


def create_session_builder() -> SparkSession.Builder:
    """Return a builder with ``SESSION_SETTINGS``. Master, memory and shuffle partitions are left to the cluster."""
    return SparkSession.builder.appName("tillroll").config(map=SESSION_SETTINGS)
