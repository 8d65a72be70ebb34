"""Read Parquet with input splits sized by cell count rather than compressed bytes.

A shuffle into many tasks buffers all rows of a split in memory. Measurements are over ten times larger in memory than
on disk, so a default-sized split spills and is written to disk twice.
"""

import math

from pyspark.sql import DataFrame, SparkSession

# A split with this many numeric cells can be shuffled in about 400 MB of memory.
CELLS_PER_SPLIT = 40_000_000


def _session_for_splits(spark: SparkSession, num_splits: int) -> SparkSession:
    """Clone the session, configured to read in about ``num_splits`` splits. Spark has no per-read option for this."""
    reader_session = spark.newSession()
    # PySpark binds RDD.toDF to the most recently wrapped session, so rebind it to the caller's.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            reader_session.conf.set(key, value)
    reader_session.conf.set("spark.sql.files.minPartitionNum", num_splits)
    return reader_session


def read_in_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read a numeric Parquet table in splits of up to about ``CELLS_PER_SPLIT`` cells. Row groups are never split.

    Runs a row count first, which reads no column data. The caller's session configuration is not modified.
    """
    df = spark.read.parquet(path)
    num_splits = math.ceil(df.count() * len(df.columns) / CELLS_PER_SPLIT)
    if num_splits <= 1 or num_splits <= df.rdd.getNumPartitions():
        return df
    # A union uses the session of its first input, while a scan keeps the split settings of the session that created it.
    return df.limit(0).union(
        _session_for_splits(spark, num_splits).read.schema(df.schema).parquet(path)
    )
