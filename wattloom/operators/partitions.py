"""Repartitioning that scales the partition count with data volume to bound per-task memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Aggregating or sorting this many rows of about 20 numeric columns fits in roughly 200 MB.
ROWS_PER_TASK = 250_000


def gather(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, using enough partitions for an estimated total of ``n_rows`` rows.

    Later aggregations and windows on these keys, or a superset, need no further shuffle. This helps when most groups
    have a single row: map-side aggregation then saves nothing and needs a hash table as large as the input split.
    """
    num_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)
