"""Spark session builder with the default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Adaptive query execution splits skewed join partitions and oversized output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables compress so well that even a file of a few megabytes is worth several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Iterative jobs leave one checkpoint per iteration unless Spark cleans up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session. With an isolated class loader, tasks would make a
    # network request to the driver for every class name that codegen tries to resolve.
    "spark.sql.artifact.isolation.enabled": "false",
    # One load generates more classes than the default cache size of 100, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("gaugeworks").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
