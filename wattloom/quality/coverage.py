"""Reports on how well the feeds cover the keys that the readings require, and on rows rejected during cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import first_matching_name, is_in
from wattloom.functions.times import add_hours, is_on_the_hour
from wattloom.keys import BLOCK, POINT, SEGMENT, STEP
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project
from wattloom.operators.joins import (
    SALT_COLUMN,
    Salting,
    join_lookup,
    shift_periods,
    union_by_name,
)
from wattloom.operators.partitions import gather
from wattloom.operators.spines import build_key_spine
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.grid import count_points_per_county
from wattloom.plans.readings import SERIES_HOUR_KEYS, with_clock_hour
from wattloom.plans.weather import (
    POINT_HOUR_KEYS,
    get_hour_span,
    filter_valid_rows,
    normalize_weather_keys,
)
from wattloom.quality.feeds import with_source_name
from wattloom.sources.schemas import (
    CLIENTS,
    ELECTRICITY,
    FORECAST,
    LINE_NO,
    OBSERVED,
    READINGS,
    REVEALED_TARGETS,
    Source,
)


def _compute_key_coverage(
    required_df: DataFrame, delivered_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the distinct required keys per block and how many were delivered, using a single shuffle."""
    keys = [BLOCK, *keys]
    union_df = project(required_df, keys, {"needed": "true"}).union(
        project(delivered_df, keys, {"needed": "false"})
    )
    flags_df = aggregate(
        union_df,
        keys,
        {"is_required": "bool_or(needed)", "is_present": "bool_or(NOT needed)"},
    )
    count_exprs = {"n_required": "count(*)", "n_present": "count_if(is_present)"}
    return aggregate(flags_df.where("is_required"), [BLOCK], count_exprs)


def _compute_grid_coverage(data: Deliveries, source: Source) -> DataFrame:
    """Count a weather feed's required and delivered keys per block, without materializing the required keys."""
    delivered_df = build_key_spine(
        filter_valid_rows(data, source), [BLOCK, *POINT, STEP]
    )
    present_counts_df = aggregate(delivered_df, [BLOCK], {"n_present": "count(*)"})
    n_required = data.grid.size * len(get_hour_span(source, data.settings))
    count_exprs = {
        "n_required": f"{n_required}L",
        "n_present": "coalesce(n_present, 0)",
    }
    return project(
        data.blocks.table.join(present_counts_df, BLOCK, "left"), [BLOCK], count_exprs
    )


def spine_coverage(data: Deliveries) -> DataFrame:
    """Count the required, present and absent keys per retained block and source, before any gap filling."""
    data.prepare(CLIENTS, ELECTRICITY, OBSERVED, FORECAST)
    readings_df = with_clock_hour(data.kept(READINGS))
    revealed_df = shift_periods(
        with_clock_hour(data.raw(READINGS)), BLOCK, data.settings.reveal_lag
    )
    prices_df = with_columns(data.raw(ELECTRICITY), {"hour": "hour(forecast_date)"})
    coverage_by_source = {
        REVEALED_TARGETS: _compute_key_coverage(
            readings_df, revealed_df, SERIES_HOUR_KEYS
        ),
        CLIENTS.name: _compute_key_coverage(readings_df, data.raw(CLIENTS), SEGMENT),
        ELECTRICITY.name: _compute_key_coverage(
            data.blocks.clock_hours(), prices_df, ["hour"]
        ),
        OBSERVED.name: _compute_grid_coverage(data, OBSERVED),
        FORECAST.name: _compute_grid_coverage(data, FORECAST),
    }
    report_df = union_by_name(
        with_source_name(coverage_df, name)
        for name, coverage_df in coverage_by_source.items()
    )
    return project(
        report_df,
        [BLOCK, "source", "n_required", "n_present"],
        {"n_absent": "n_required - n_present"},
    )


def _find_rejected_rows(data: Deliveries, source: Source) -> DataFrame:
    df = normalize_weather_keys(data.raw(source), source).select(
        LINE_NO, *POINT_HOUR_KEYS
    )
    n_rows = df.count()
    salting = Salting.of(df, [BLOCK, *POINT], LINE_NO)
    agg_exprs = {"first_line": f"min({LINE_NO})", "n_copies": "count(*)"}
    key_counts_df = aggregate(
        gather(df, POINT_HOUR_KEYS, n_rows), POINT_HOUR_KEYS, agg_exprs
    )
    df = join_lookup(
        gather(salting.deal(df), [SALT_COLUMN], n_rows),
        key_counts_df.where("n_copies > 1"),
        POINT_HOUR_KEYS,
        salting,
    )
    df = data.blocks.annotate(df, "anchor", how="left")

    span = get_hour_span(source, data.settings)
    rejection_rules = {
        "block_not_kept": "anchor IS NULL",
        "off_grid": f"NOT {data.grid.holds_row}",
        "too_old": f"datetime < {add_hours('anchor', span.first)}",
        "too_new": f"datetime > {add_hours('anchor', span.last)}",
        "off_hour": f"NOT {is_on_the_hour('datetime')}",
        "repeat": f"{LINE_NO} > first_line",
    }
    classified_df = project(
        df,
        [LINE_NO, *POINT_HOUR_KEYS],
        {"reason": first_matching_name(rejection_rules)},
    )
    return with_source_name(classified_df.where("reason IS NOT NULL"), source.name)


def rejected_weather_rows(data: Deliveries) -> DataFrame:
    """Return the key of every weather row rejected during cleaning, with the first matching reason."""
    data.prepare(OBSERVED, FORECAST)
    return union_by_name(
        _find_rejected_rows(data, source) for source in (OBSERVED, FORECAST)
    )


def county_station_coverage(data: Deliveries) -> DataFrame:
    """Report each county's grid point count, reading count and weather source (own, donor or none)."""
    reading_counts_df = aggregate(
        data.kept(READINGS), ["county"], {"n_readings": "count(*)"}
    )
    counties_df = aggregate(
        union_by_name([count_points_per_county(data.grid), reading_counts_df]),
        ["county"],
        {name: f"coalesce(sum({name}), 0)" for name in ("n_points", "n_readings")},
    )
    donors = data.settings.county_donors
    eligible_donors = counties_df.where(
        f"{is_in('county', donors.values())} AND n_points > 0 AND n_readings > 0"
    )
    eligible_donors = {row.county for row in eligible_donors.take(len(donors))}
    source_rules = {
        "own": "n_points > 0",
        "donor": is_in(
            "county",
            [
                recipient
                for recipient, donor in donors.items()
                if donor in eligible_donors
            ],
        ),
        "none": "true",
    }
    return with_columns(
        counties_df, {"weather_source": first_matching_name(source_rules)}
    )
