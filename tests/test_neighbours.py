"""Tests that neighbour operations are independent of how the grid is partitioned into patches."""

import pytest

from tests import brute_force
from tests.support import assert_same_rows
from wattloom import Deliveries
from wattloom.keys import BLOCK, STEP
from wattloom.operators.neighbours import compute_neighbour_means
from wattloom.plans.weather import clean_observations
from wattloom.quality import stations
from wattloom.queries.weather import neighbour_filled_observations
from wattloom.settings import OBSERVED_CHANNELS


@pytest.fixture(scope="module")
def expected(odd_folder):
    observations = brute_force.query_to_pandas("clean_observed_weather", odd_folder)
    return brute_force.fill_from_neighbours(observations, list(OBSERVED_CHANNELS))


def test_outage_fill_matches_full_grid_reference(spark, odd_folder, expected):
    assert_same_rows(neighbour_filled_observations(spark, odd_folder), expected)


def test_fill_propagates_across_patches_until_convergence(
    spark, odd_folder, expected, tmp_path
):
    assert expected.last_round.max() > 3 * 5
    data = Deliveries.from_parquet(spark, odd_folder)
    assert_same_rows(
        stations.neighbour_filled_observations(
            data, str(tmp_path), patch_size=4, halo=5
        ),
        expected,
    )


def test_neighbour_means_are_independent_of_patch_size(spark, odd_folder):
    data = Deliveries.from_parquet(spark, odd_folder)
    cells_df = clean_observations(data, ["temperature"])
    multi_patch_df, single_patch_df = (
        compute_neighbour_means(
            cells_df, [BLOCK, STEP], ["temperature"], data.grid.shape, size
        )
        for size in (2, 64)
    )
    assert_same_rows(multi_patch_df, single_patch_df)
