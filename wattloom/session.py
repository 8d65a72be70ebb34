"""SparkSession builder with recommended tuning for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every lookup partition is small at runtime, to avoid sorting the readings.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One wide plan overflows the default codegen cache. These settings let micro-batches reuse generated classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The plan description is regenerated after every stage, and the default format is slow for hundreds of columns.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the master set by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("wattloom").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
