"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

import numpy as np
import pandas as pd

from tests import brute_force
from tests.support import assert_same_rows
from wattloom import Deliveries
from wattloom.quality import feeds
from wattloom.quality.distributions import approx_quantiles
from wattloom.queries import quality
from wattloom.sources.schemas import FORECAST, OBSERVED, READINGS


def assert_quantiles_are_close(
    estimates: pd.DataFrame, values: pd.DataFrame, keys: list[str]
) -> None:
    groups = values[np.isfinite(values.value)].groupby(keys).value
    assert len(estimates) == groups.ngroups
    for key, row in estimates.set_index(keys).iterrows():
        sorted_values = np.sort(groups.get_group(key))
        assert row.n == len(sorted_values)
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.001 * row.n + 1


def test_weather_quantiles(spark, odd_folder):
    values = pd.concat(
        pd.read_parquet(f"{odd_folder}/{source.name}.parquet")
        .drop(columns=["latitude", "longitude"])
        .set_index("data_block_id")
        .select_dtypes(float)
        .melt(var_name="measure", ignore_index=False)
        .assign(source=source.name)
        for source in (OBSERVED, FORECAST)
    )
    estimates = quality.approx_weather_quantiles(spark, odd_folder).toPandas()
    assert_quantiles_are_close(
        estimates, values.reset_index(), ["source", "data_block_id", "measure"]
    )


def test_quantiles_for_groups_exceeding_sketch_size(spark):
    values_df = spark.range(0, 600_000, numPartitions=7).selectExpr(
        "id % 2 AS key", "exp(3 * randn(1)) AS value"
    )
    estimates = approx_quantiles(values_df, ["key"], ["value"]).toPandas()
    assert_quantiles_are_close(
        estimates, values_df.toPandas().assign(measure="value"), ["key", "measure"]
    )


def test_small_key_counts_are_exact(spark, odd_folder):
    expected = brute_force.query_to_pandas("duplicate_key_report", odd_folder).rename(
        columns={"n_keys": "approx_keys"}
    )
    expected = expected[
        expected.source.isin([READINGS.name, OBSERVED.name, FORECAST.name])
    ]
    estimates = quality.approx_key_counts(spark, odd_folder)
    assert_same_rows(estimates, expected[estimates.columns])


def test_large_key_counts_are_within_tolerance_and_ignore_duplicates(spark, odd_folder):
    data = Deliveries.from_parquet(spark, odd_folder)
    constant_exprs = [
        f"0 AS {name}"
        for name in ("data_block_id", "is_business", "product_type", "is_consumption")
    ]
    id_exprs = [f"id AS {name}" for name in ("row_id", "county", "prediction_unit_id")]
    readings_df = spark.range(200_000).selectExpr(
        *id_exprs, *constant_exprs, "0D AS target", "DATE '2022-03-20' AS datetime"
    )

    def estimate_key_counts(df):
        return (
            feeds.approx_key_counts(data.with_tables({READINGS: df}))
            .where(f"source = '{READINGS.name}'")
            .first()
        )

    baseline = estimate_key_counts(readings_df.coalesce(1))
    with_duplicates = estimate_key_counts(readings_df.union(readings_df).repartition(7))
    assert abs(baseline.approx_keys / 200_000 - 1) < 0.05
    assert (with_duplicates.n_rows, with_duplicates.approx_keys) == (
        400_000,
        baseline.approx_keys,
    )
