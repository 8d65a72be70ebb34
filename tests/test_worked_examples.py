"""Query tests on small synthetic feeds, with expected values computed by hand.

The grid has two latitudes and two longitudes. County 0 has both southern points, county 1 has the north-western one,
and the fourth is offshore. Block ``b`` targets day ``b`` of April. Blocks 2 to 5 have readings.
"""

from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from tests.support import collect_sorted_rows, table
from wattloom.queries import clients, datasets, quality, readings, weather
from wattloom.sources.schemas import (
    CLIENTS,
    ELECTRICITY,
    FORECAST,
    GAS,
    OBSERVED,
    READINGS,
    STATIONS,
)

BLOCKS = (2, 3, 4, 5)
POINTS = list(product((58.0, 59.0), (24.0, 25.0)))


def block_timestamp(block: int, hour: float = 0) -> datetime:
    return datetime(2022, 4, block) + timedelta(hours=hour)


def _make_readings() -> list[tuple]:
    """Build one series with a null target and two missing hours around midnight at the end of block 2."""
    hours = [
        (block, hour)
        for block in BLOCKS
        for hour in range(24)
        if (block, hour) not in ((2, 23), (3, 0))
    ]
    rows = [
        (
            100 * b + h,
            b,
            0,
            0,
            1,
            1,
            block_timestamp(b, h),
            None if (b, h) == (2, 22) else 1.0,
            0,
        )
        for b, h in hours
    ]
    return [
        *rows,
        (1, 5, 0, 0, 1, 1, block_timestamp(5, 23), float("nan"), 0),
        (999, 2, 0, 0, 1, 1, block_timestamp(2, 22), 7.0, 0),
    ]


def _make_observations() -> list[tuple]:
    """Build observations where each measure is 10 * hours since April 1 + point index. One row is missing."""

    def make_row(
        line_no: int, block: int, point: tuple, hour: float, point_index: int = 0
    ) -> tuple:
        return (
            line_no,
            block,
            *point,
            block_timestamp(block, hour),
            *[10.0 * (24 * (block - 1) + hour) + point_index] * 14,
        )

    keys = [
        key for key in product(BLOCKS, range(4), range(-37, -13)) if key != (3, 1, -20)
    ]
    invalid_keys = [
        (1, POINTS[0], -20),
        (2, (58.5, 24.0), -99),
        (2, POINTS[0], -38),
        (2, POINTS[0], -13.5),
    ]
    invalid_keys += [(2, POINTS[0], -20.5), (2, (57.999999, 24.0), -20)]
    rows = [
        make_row(line_no, block, POINTS[index], hour, index)
        for line_no, (block, index, hour) in enumerate(keys)
    ]
    return rows + [
        make_row(line_no, *key) for line_no, key in enumerate(invalid_keys, 1000)
    ]


def _make_forecasts() -> list[tuple]:
    """Build forecasts where each measure is 1000 * block + 10 * hour of the target day + point index."""
    keys = enumerate(product(BLOCKS, range(4), range(-21, 26)))
    return [
        (
            i,
            b,
            *POINTS[n],
            block_timestamp(b, -22),
            block_timestamp(b, h),
            h + 22,
            *[1000.0 * b + 10 * h + n] * 12,
        )
        for i, (b, n, h) in keys
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    client_sizes = [
        (1, 1, 99.0, 99.0),
        (2, 3, 0.0, None),
        (3, 3, 8.0, 8.0),
        (4, 4, float("inf"), 50.0),
        (5, 6, 7.0, 7.0),
    ]
    feeds = {
        READINGS: _make_readings(),
        OBSERVED: _make_observations(),
        FORECAST: _make_forecasts(),
        CLIENTS: [
            (line_no, block, 0, 0, 1, date(2022, 3, block), *size)
            for line_no, block, *size in client_sizes
        ],
        ELECTRICITY: [
            (line_no, 2, block_timestamp(1), block_timestamp(2, hour), 5.0)
            for line_no, hour in enumerate([0, 0, 1, 23])
        ],
        GAS: [(0, 1, date(2022, 4, 1), date(2022, 4, 1), 1.0, 2.0)],
        STATIONS: [
            (*point, county, None)
            for point, county in zip(POINTS * 2, [0, 0, 1, None, 0])
        ],
    }
    path = tmp_path_factory.mktemp("worked-example")
    for source, rows in feeds.items():
        table(spark, source.schema, rows).coalesce(1).write.parquet(
            f"{path}/{source.name}.parquet"
        )
    return str(path)


def test_gaps_span_blocks_and_deduplicate_by_lowest_row_id(spark, folder):
    gaps = collect_sorted_rows(
        readings.reading_gaps(spark, folder),
        "gap_start",
        "gap_end",
        "n_hours",
        "n_absent",
    )
    assert gaps == [
        (block_timestamp(2, 22), block_timestamp(3, 0), 3, 2),
        (block_timestamp(5, 23), block_timestamp(5, 23), 1, 0),
    ]


def test_client_size_columns_are_forward_filled_independently(spark, folder):
    last_known = collect_sorted_rows(
        clients.last_known_clients(spark, folder).drop(
            "county", "is_business", "product_type"
        )
    )
    assert last_known == [
        (2, 6, None, 168, None),
        (3, 0, 3, 168, None),
        (4, 0, 3, 50, 4),
        (5, 0, 3, 50, 4),
    ]


def test_grid_weights_scale_with_county_size_and_have_unit_mean(spark, folder):
    ((_, _, weights),) = datasets.grid_weights(spark, folder).collect()
    np.testing.assert_allclose(weights, [[1.6, 1.6], [0.8, 0]], rtol=1e-6)


def _expand_to_grid(values: np.ndarray) -> np.ndarray:
    """Broadcast ``values`` over the two grid axes and add each point's index."""
    return values[..., None, None] + np.arange(4.0).reshape(2, 2)


def test_labels_match_target_day_observations(spark, folder):
    labels = datasets.weather_labels(spark, folder).orderBy("data_block_id").collect()
    assert [(row.data_block_id, row.date) for row in labels] == [
        (2, block_timestamp(2)),
        (3, block_timestamp(3, 1)),
    ]
    expected = _expand_to_grid(10 * np.arange(24, 72)).reshape(2, 24, 2, 2)
    expected[0, 4, 0, 1] = np.nan
    np.testing.assert_array_equal(
        np.array([row.y for row in labels], float)[..., 0], expected
    )


def test_tensors_are_indexed_by_hour_and_grid_point(spark, folder):
    sample = datasets.tensor_dataset(spark, folder).where("data_block_id = 3").first()
    x1, x2, x3 = (np.array(sample[name], float) for name in ("x1", "x2", "x3"))
    day_hours = np.arange(24)
    morning_hours = np.arange(-19, -13)
    window_offsets = np.arange(-2, 3)
    np.testing.assert_array_equal(
        x1[..., 0], _expand_to_grid(3000 + 10 * (day_hours[:, None] + window_offsets))
    )
    np.testing.assert_array_equal(
        x2[..., 0],
        _expand_to_grid(3000 + 10 * (morning_hours[:, None] + window_offsets)),
    )
    np.testing.assert_array_equal(
        x3[..., 0], _expand_to_grid(10 * (48 + morning_hours))
    )
    np.testing.assert_allclose(
        x1[:, 2, 0, 0, -1], np.sin(2 * np.pi * day_hours / 24), atol=1e-6
    )


def test_tensor_profile_counts_each_frame_once_per_window(spark, folder):
    profile = (
        quality.tensor_quality_profile(spark, folder)
        .toPandas()
        .set_index(["data_block_id", "channel", "tensor"])
    )
    assert len(profile) == 2 * 47
    assert {
        name: tuple(row) for name, row in profile.sort_index().loc[2, 0].iterrows()
    } == {
        "x1": (24 * 5 * 4, 0, 1980, 2253),
        "x2": (6 * 5 * 4, 0, 1790, 1883),
        "x3": (6 * 4, 0, 50, 103),
        "y": (24 * 4, 1, 240, 473),
        "w": (4, 0, 0, pytest.approx(1.6)),
    }


def test_coverage_counts_required_keys_once(spark, folder):
    coverage = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.spine_coverage(spark, folder))
    }
    assert len(coverage) == 4 * 5
    assert [coverage[block, "revealed_targets"] for block in BLOCKS] == [
        (23, 0, 23),
        (23, 0, 23),
        *[(24, 23, 1)] * 2,
    ]
    assert [coverage[block, "client_snapshots"][1] for block in BLOCKS] == [0, 1, 1, 0]
    assert [coverage[block, "observed_weather"] for block in (2, 3)] == [
        (96, 96, 0),
        (96, 95, 1),
    ]
    assert (coverage[2, "electricity_prices"], coverage[2, "forecast_weather"]) == (
        (23, 2, 21),
        (188, 188, 0),
    )


def test_rejected_rows_report_first_matching_reason(spark, folder):
    reasons = ["block_not_kept", "off_grid", "too_old", "too_new", "off_hour", "repeat"]
    assert collect_sorted_rows(
        quality.rejected_weather_rows(spark, folder), "line_no", "reason"
    ) == list(enumerate(reasons, 1000))


def test_forecast_revisions_compare_23_overlapping_hours(spark, folder):
    revisions = (
        quality.forecast_revisions(spark, folder)
        .where("measure = 'temperature'")
        .drop("measure")
    )
    assert collect_sorted_rows(revisions) == [
        (block, 0, 23, 1000 - 240, 1000 - 240) for block in (3, 4, 5)
    ]


def test_county_stats_aggregate_over_reading_hours_and_full_horizon(spark, folder):
    stats = (
        weather.county_forecast_stats(spark, folder).where("data_block_id = 2").first()
    )
    actual = [
        stats[f"for_wea_{scope}_temperature_{stat}"]
        for scope in ("half", "full")
        for stat in ("mean", "std")
    ]
    assert actual == pytest.approx(
        [2110.5, 10 * (23 * 24 / 12) ** 0.5, 2020.5, 10 * (47 * 48 / 12) ** 0.5]
    )
