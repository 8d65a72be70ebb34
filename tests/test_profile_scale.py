"""Tests that per-task data volume stays bounded as the area grows when building and profiling the feature table."""

import pytest

from tests.plain_feeds import make_clean_feeds
from tests.support import session_settings, table
from wattloom import Deliveries
from wattloom.operators.joins import Salting
from wattloom.quality.datasets import profile_features


@pytest.fixture(scope="module")
def plain(spark):
    return Deliveries.from_tables(spark, make_clean_feeds(spark)).prepare()


def test_salted_repartition_splits_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("wattloom.operators.joins.ROWS_PER_PIECE", 100)
    skewed_df = spark.range(5000).selectExpr(
        "id", "if(id < 4000, 0, 1 + id % 50) AS key"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        repartitioned_df = Salting.of(skewed_df, ["key"], "id").gather(skewed_df, 5000)
        task_assignments = repartitioned_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toPandas()
    assert (repartitioned_df.columns, sorted(task_assignments.id)) == (
        skewed_df.columns,
        list(range(5000)),
    )
    assert (
        task_assignments[task_assignments.key > 0].groupby("key").task.nunique().max()
        == 1
    )
    assert (
        task_assignments[task_assignments.key == 0]
        .task.value_counts(normalize=True)
        .max()
        < 0.4
    )
