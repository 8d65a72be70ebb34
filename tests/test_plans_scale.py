"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from tests.support import session_settings
from wattloom import Deliveries
from wattloom.operators.joins import BROADCAST_ROWS_SETTING, join_lookup
from wattloom.plans.readings import lagged_targets
from wattloom.plans.weather import build_weather_grid
from wattloom.sources.schemas import FORECAST, READINGS

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data(spark, small_folder):
    return Deliveries.from_parquet(spark, small_folder)


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def _left_branch_operators(plan: str) -> list[str]:
    """Return the operators from the plan root down to the leftmost file scan, excluding the scan."""
    lines = plan.splitlines()
    return lines[: next(i for i, line in enumerate(lines) if "FileScan" in line)]


def test_large_grid_is_joined_after_deduplication(spark, data, plan_of):
    with session_settings(
        spark, NO_AUTOMATIC_BROADCAST | {BROADCAST_ROWS_SETTING: "5"}
    ):
        operators = _left_branch_operators(plan_of(build_weather_grid(data, FORECAST)))
    (dedup_index,) = (i for i, line in enumerate(operators) if "partial_min_by" in line)
    join_shuffle_indices = [
        i for i, line in enumerate(operators) if "hashpartitioning(latitude" in line
    ]
    assert join_shuffle_indices and max(join_shuffle_indices) < dedup_index


@pytest.mark.parametrize(
    "build, limit", [(lagged_targets, "1000000"), (lagged_targets, "0")]
)
def test_duplicate_readings_are_spread_across_partitions_with_identical_values(
    spark, data, build, limit
):
    readings_df = data.raw(READINGS)
    original_df = (
        readings_df.where("data_block_id = 5 AND is_consumption = 1")
        .orderBy("row_id")
        .limit(1)
    )
    duplicates_df = original_df.drop("row_id").selectExpr(
        "*", "explode(sequence(1000001L, 1150000L)) AS row_id"
    )
    no_aqe_conf = {"spark.sql.adaptive.enabled": "false", BROADCAST_ROWS_SETTING: limit}
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | no_aqe_conf):
        result_df = build(
            data.with_tables({READINGS: readings_df.unionByName(duplicates_df)})
        )
        hot_key_df = result_df.where(
            f"row_id > 1000000 OR row_id = {original_df.first().row_id}"
        ).drop("row_id")
        task_assignments = hot_key_df.selectExpr(
            "spark_partition_id() AS task", "hash(*) AS content"
        ).toPandas()
    assert (len(task_assignments), task_assignments.content.nunique()) == (150_001, 1)
    assert task_assignments.task.value_counts(normalize=True).max() < 0.4


def test_aqe_splits_skewed_partition_in_unsalted_lookup_join(spark, plan_of):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id % 999, 0) AS key"
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | low_skew_threshold_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in plan_of(joined_df)
