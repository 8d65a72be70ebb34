"""Tests that each task reads a bounded number of rows from a large feed, regardless of compression ratio."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.plain_feeds import make_clean_feeds
from tests.support import assert_same_rows, collect_sorted_rows, session_settings
from wattloom import Deliveries
from wattloom.queries.quality import feature_target_correlation
from wattloom.sources.schemas import FORECAST, OBSERVED, READINGS

# Make Spark pack input splits to their maximum size, as it does once a table is large enough to keep all cores busy.
FULL_SPLITS_CONF = {"spark.sql.files.minPartitionNum": "1"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    feeds_dir = tmp_path_factory.mktemp("split-feeds")
    for source, df in make_clean_feeds(spark).items():
        df.repartition(4).write.parquet(f"{feeds_dir}/{source.name}.parquet")
    return str(feeds_dir)


@pytest.mark.parametrize(
    "source", [READINGS, OBSERVED, FORECAST], ids=lambda source: source.name
)
def test_highly_compressed_feed_is_read_in_small_splits(spark, tmp_path, source):
    schema = to_arrow_schema(StructType.fromDDL(source.schema))
    null_table = pa.table(
        [pa.nulls(500_000, field.type) for field in schema], schema=schema
    )
    (feed_dir := tmp_path / f"{source.name}.parquet").mkdir()
    for file_index in range(20):
        pq.write_table(null_table, feed_dir / f"{file_index}.parquet")
    with session_settings(spark, FULL_SPLITS_CONF):
        partition_ids_df = (
            Deliveries.from_parquet(spark, str(tmp_path))
            .raw(source)
            .selectExpr("spark_partition_id() AS task")
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(partition_ids_df.groupBy("task").count())
        ]
    assert sum(partition_sizes) == 10_000_000
    assert max(partition_sizes) * len(schema) <= 45_000_000


def test_split_feed_preserves_rows_predicate_pushdown_and_session(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr("wattloom.sources.splits.CELLS_PER_SPLIT", 100)
    # Calling getOrCreate() on an existing session leaves configs in it that cannot be set on a new session.
    SparkSession.builder.config("spark.ui.retainedJobs", "1000").getOrCreate()
    baseline_df = spark.read.parquet(f"{folder}/{READINGS.name}.parquet")
    with session_settings(spark, FULL_SPLITS_CONF):
        original_conf = spark.conf.getAll
        readings_df = Deliveries.from_parquet(spark, folder).raw(READINGS)
        assert (
            baseline_df.rdd.getNumPartitions(),
            readings_df.rdd.getNumPartitions(),
        ) == (1, 4)
        assert (
            spark.conf.getAll
            == baseline_df.rdd.toDF(baseline_df.schema).sparkSession.conf.getAll
            == original_conf
        )
    assert (readings_df.sparkSession, readings_df.schema) == (spark, baseline_df.schema)
    assert_same_rows(readings_df, baseline_df, 0)
    readings_df.where("data_block_id = 3").select("row_id").explain()
    plan = capsys.readouterr().out
    assert (
        "EqualTo(data_block_id,3)" in plan
        and "target" not in plan
        and "Union" not in plan
    )


def test_correlations_are_independent_of_split_size(spark, folder, monkeypatch):
    with session_settings(spark, FULL_SPLITS_CONF):
        expected = feature_target_correlation(spark, folder).toArrow()
        monkeypatch.setattr("wattloom.sources.splits.CELLS_PER_SPLIT", 100)
        assert_same_rows(feature_target_correlation(spark, folder), expected)
