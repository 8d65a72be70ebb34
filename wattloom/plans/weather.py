"""Normalize observed and forecast weather to a shared schema, aligned to the grid and to each block's hours.

Cleaning shuffles a feed once, by block and spatial patch, before its measures are converted. Deduplication,
conversion and gap filling all reuse that partitioning. A task keeps one row per point and hour, so a point with
millions of duplicates increases its run time but not its memory use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions import weather as convert
from wattloom.functions.sql import is_in, quote
from wattloom.functions.times import add_hours
from wattloom.keys import BLOCK, CELL, POINT, STEP
from wattloom.operators.aggregates import deduplicate_by_key
from wattloom.operators.columns import (
    with_columns,
    drop_columns,
    get_float_columns,
    project,
    select_matching,
    sort_columns,
)
from wattloom.operators.donors import overwrite_from_donors
from wattloom.operators.fills import (
    FillDirection,
    complete_series,
    build_in_place_fills,
)
from wattloom.operators.joins import union_by_name
from wattloom.operators.partitions import ROWS_PER_TASK, gather
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.grid import quantize_coordinates
from wattloom.settings import TARGET_DAY, HourSpan, Settings
from wattloom.sources.schemas import FORECAST, LINE_NO, OBSERVED, Source

# Measures common to both feeds after normalization. Feed-specific measures follow them in column order.
SHARED_MEASURES = (
    "temperature",
    "dewpoint",
    "cloudcover_total",
    "cloudcover_low",
    "cloudcover_mid",
    "direct_solar_radiation",
    "rain",
    "snowfall",
    "total_precipitation",
    convert.WIND_SPEED,
    convert.WIND_U,
    convert.WIND_V,
    convert.WIND_COS,
    convert.WIND_SIN,
)
NON_ANGLE_PATTERN = r"^(?!(sin|cos)_)"
POINT_HOUR_KEYS = (BLOCK, *POINT, "datetime")

# A row's hash bucket within its block. Each task gets only a few buckets, so it writes to only a few blocks.
BUCKET_COLUMN = "_lot"
_BUCKETS_PER_TASK = 16

# A spatial patch has up to 16 by 16 points. Most counties fit in one, and computing its key needs no join.
PATCH_KEY_EXPRS = tuple(f"shiftright({axis}, 4)" for axis in POINT)

_MAX_LINE_NO = f"{2**63 - 1}L"


def get_hour_span(source: Source, settings: Settings) -> HourSpan:
    """Return the range of hours that a block covers for a weather feed."""
    return {OBSERVED: settings.observed_hours, FORECAST: settings.forecast_hours}[
        source
    ]


def max_grid_rows(data: Deliveries, source: Source) -> int:
    """Return an upper bound on the row count of a cleaned weather feed."""
    return (
        data.blocks.count * data.grid.size * len(get_hour_span(source, data.settings))
    )


def normalize_weather_keys(df: DataFrame, source: Source) -> DataFrame:
    """Quantize the coordinates, rename the feed's valid time column to ``datetime`` and drop ``origin_datetime``."""
    return (
        quantize_coordinates(df)
        .withColumnRenamed(source.time_column, "datetime")
        .drop("origin_datetime")
    )


def with_shared_measures(df: DataFrame, source: Source) -> DataFrame:
    """Convert wind and precipitation to the shared measures. The feed's keys must already be normalized."""
    if source is OBSERVED:
        replaced_cols = ["winddirection_10m"]
        wind_exprs = convert.wind_from_polar("windspeed_10m", *replaced_cols)
        precipitation_exprs = convert.precipitation_from_parts("rain", "snowfall")
    else:
        replaced_cols = ["u_wind_component_10m", "v_wind_component_10m"]
        wind_exprs = convert.wind_from_components(*replaced_cols)
        precipitation_exprs = convert.precipitation_from_total(
            "total_precipitation", "snowfall"
        )
    converted_df = drop_columns(
        with_columns(df, wind_exprs | precipitation_exprs), replaced_cols
    )
    measures = [
        *SHARED_MEASURES,
        *get_float_columns(converted_df, exclude=SHARED_MEASURES),
    ]
    return project(
        converted_df,
        [*(name for name in converted_df.columns if name not in measures), *measures],
        {},
    )


def normalize_weather(df: DataFrame, source: Source) -> DataFrame:
    """Convert every row of a feed to the shared schema, with all five wind and three precipitation measures."""
    return with_shared_measures(normalize_weather_keys(df, source), source)


def repartition_by_bucket(
    df: DataFrame,
    n_rows: int,
    n_blocks: int,
    bucket_by: Sequence[str] = PATCH_KEY_EXPRS,
) -> DataFrame:
    """Repartition about ``n_rows`` rows with normalized keys by block and ``BUCKET_COLUMN``.

    Rows in the same block with equal values for the ``bucket_by`` expressions go to the same bucket.
    """
    n_buckets = 1 + _BUCKETS_PER_TASK * n_rows // (ROWS_PER_TASK * max(n_blocks, 1))
    return gather(
        with_columns(
            df, {BUCKET_COLUMN: f"pmod(hash({', '.join(bucket_by)}), {n_buckets})"}
        ),
        [BLOCK, BUCKET_COLUMN],
        n_rows,
    )


def deduplicate_weather(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first delivered row for each block, point and timestamp.

    ``within`` lists existing partitioning columns that are determined by those keys. Passing them avoids a shuffle.
    """
    return deduplicate_by_key(df, [*POINT_HOUR_KEYS, *within], LINE_NO)


def stacked_weather(data: Deliveries) -> DataFrame:
    """Union both normalized feeds, without the wind angle columns. Measures missing from a feed are null."""
    union_df = union_by_name(
        with_columns(
            normalize_weather(data.table(source), source),
            {"source": f"'{source.name}'"},
        )
        for source in (OBSERVED, FORECAST)
    )
    return sort_columns(
        select_matching(union_df, NON_ANGLE_PATTERN),
        ["source", LINE_NO, *POINT_HOUR_KEYS, "hours_ahead"],
    )


def repair_stations(
    observations_df: DataFrame, settings: Settings, time: str = "datetime"
) -> DataFrame:
    """Overwrite unreliable stations' normalized observations with their donor stations' values at the same time."""
    measures = get_float_columns(observations_df)
    is_delivered_expr = f"{LINE_NO} < {_MAX_LINE_NO}"
    donors = settings.station_donors
    return overwrite_from_donors(
        observations_df,
        POINT,
        [BLOCK, time],
        donors,
        measures,
        "repaired",
        is_delivered_expr,
    )


def filter_valid_rows(data: Deliveries, source: Source) -> DataFrame:
    """Filter a feed to the rows that are on the grid and match one of their block's hours, keeping duplicates.

    The timestamp is replaced by its step index within those hours.
    """
    data.prepare(source)
    span = get_hour_span(source, data.settings)
    hours_df = data.blocks.lookup(data.blocks.hours(span), len(span))
    on_grid_df = normalize_weather_keys(data.kept(source), source).where(
        data.grid.holds_row
    )
    return on_grid_df.join(hours_df, [BLOCK, "datetime"]).drop(
        "datetime", "hours_ahead"
    )


def deduplicate_grid_cells(
    df: DataFrame, data: Deliveries, source: Source, measures: Sequence[str] | None
) -> DataFrame:
    """Keep the first ``filter_valid_rows`` row per point and hour, normalized and partitioned by block and bucket."""
    bucketed_df = repartition_by_bucket(
        data.grid.thin_out(df), max_grid_rows(data, source), data.blocks.count
    )
    deduped_df = with_shared_measures(
        data.grid.locate(
            deduplicate_by_key(
                bucketed_df, [BLOCK, BUCKET_COLUMN, *POINT, STEP], LINE_NO
            )
        ),
        source,
    )
    if source is OBSERVED and data.settings.repair_stations:
        deduped_df = repair_stations(deduped_df, data.settings, time=STEP).drop(
            "repaired"
        )
    unused_cols = (
        [] if measures is None else get_float_columns(deduped_df, exclude=measures)
    )
    return deduped_df.drop(LINE_NO, *unused_cols)


def clean_observations(
    data: Deliveries, measures: Sequence[str] | None = None
) -> DataFrame:
    """Return cleaned observations without adding rows for missing ones, which means and comparisons do not need."""
    return deduplicate_grid_cells(
        filter_valid_rows(data, OBSERVED), data, OBSERVED, measures
    ).drop(BUCKET_COLUMN)


def build_weather_grid(
    data: Deliveries, source: Source, measures: Sequence[str] | None = None
) -> DataFrame:
    """Build a dense table with one row per block, grid point and expected hour, including tile indices.

    Gaps in forecasts are filled from the point's nearest hours. Gaps in observations stay null.
    If ``measures`` is given, only those measures are returned.
    """
    return data.grid.with_tile(
        build_bucketed_weather_grid(data, source, measures).drop(BUCKET_COLUMN)
    )


def build_bucketed_weather_grid(
    data: Deliveries, source: Source, measures: Sequence[str] | None = None
) -> DataFrame:
    """Build the rows of ``build_weather_grid``, with the partitioning column ``BUCKET_COLUMN`` instead of the tile."""
    # A null placeholder at the first hour gives every point a series to fill. Deduplication prefers any real row.
    placeholders_df = project(
        data.blocks.table, [BLOCK], {STEP: "0", LINE_NO: _MAX_LINE_NO}
    )
    df = union_by_name(
        [filter_valid_rows(data, source), data.grid.spread(placeholders_df)]
    )
    df = deduplicate_grid_cells(df, data, source, measures)
    fill_specs = build_in_place_fills(
        get_float_columns(df),
        FillDirection.NEAREST if source is FORECAST else FillDirection.NOWHERE,
    )
    last_step = len(get_hour_span(source, data.settings)) - 1
    return complete_series(
        df, [*CELL, BLOCK, BUCKET_COLUMN], STEP, fill_specs, str(last_step)
    )


def with_datetime(df: DataFrame, data: Deliveries, source: Source) -> DataFrame:
    """Add ``datetime``, computed from the block's anchor time and the row's step index."""
    datetime_expr = add_hours(
        "anchor", f"{STEP} + {get_hour_span(source, data.settings).first}"
    )
    return with_columns(
        data.blocks.annotate(df, "anchor"), {"datetime": datetime_expr}
    ).drop("anchor")


def clean_weather(data: Deliveries, source: Source) -> DataFrame:
    """Return a feed's dense grid, keyed by block, coordinates and timestamp."""
    grid_df = build_weather_grid(data, source)
    return project(
        with_datetime(grid_df, data, source),
        [*POINT_HOUR_KEYS, *get_float_columns(grid_df)],
        {},
    )


def index_observed_hours(data: Deliveries) -> DataFrame:
    """Map each observed hour to the lowest block that covers it and its step index in that block."""
    return deduplicate_by_key(
        data.blocks.hours(data.settings.observed_hours), ["datetime"], BLOCK
    )


def get_target_day_hours(data: Deliveries) -> DataFrame:
    """Return each block's forecast hours that fall on its target day."""
    horizon = data.settings.forecast_hours
    return data.blocks.hours(horizon).where(is_in(STEP, horizon.steps_of(TARGET_DAY)))


def join_forecasts_to_observations(
    data: Deliveries, hours_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Join cleaned forecasts to the later observations for the same point and time, as ``observed_<measure>``.

    ``hours_df`` is the subset of the blocks' forecast hours to include. Forecasts without an observation are dropped.
    """
    observed_keys = {"observed_block": BLOCK, "observed_step": STEP}
    hour_mapping_df = hours_df.join(
        project(index_observed_hours(data), ["datetime"], observed_keys), "datetime"
    ).drop("datetime")
    hour_mapping_df = data.blocks.lookup(
        hour_mapping_df, len(data.settings.forecast_hours)
    )
    observed_measures = {f"observed_{name}": quote(name) for name in measures}
    observed_df = project(
        clean_observations(data), CELL, observed_keys | observed_measures
    )
    return (
        build_weather_grid(data, FORECAST)
        .join(hour_mapping_df, [BLOCK, STEP])
        .join(observed_df.hint("merge"), [*CELL, *observed_keys])
    )
