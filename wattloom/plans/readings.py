"""Transformations that depend only on the readings: calendar features, lagged values, gap detection and filling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.calendar import (
    CALENDAR_PARTS,
    cyclic_encodings,
    date_parts,
    is_day_off,
)
from wattloom.functions.sql import window_clause
from wattloom.functions.times import add_hours, hours_between, start_of_hour
from wattloom.keys import BLOCK, SERIES
from wattloom.operators.aggregates import deduplicate_by_key
from wattloom.operators.columns import with_columns, project
from wattloom.operators.fills import FillDirection, FillSpec, complete_series
from wattloom.operators.joins import PeriodSlot, join_lagged
from wattloom.operators.spines import build_key_spine
from wattloom.plans.deliveries import Deliveries
from wattloom.settings import TARGET_DAY, Settings
from wattloom.sources.schemas import READINGS

SERIES_HOUR_KEYS = (*SERIES, "hour")

_CLOCK_HOUR_SLOT = PeriodSlot("hour", len(TARGET_DAY))
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def with_clock_hour(readings_df: DataFrame) -> DataFrame:
    """Add the hour of day, which is the join key for matching deliveries across days."""
    return with_columns(readings_df, date_parts("datetime", ["hour"]))


def with_calendar_features(
    readings_df: DataFrame, settings: Settings, parts: Sequence[str] = CALENDAR_PARTS
) -> DataFrame:
    """Add calendar parts, their cyclic encodings and ``is_holiday``, which includes weekends."""
    holiday_exprs = {"is_holiday": is_day_off("datetime", settings.holidays)}
    return with_columns(
        readings_df,
        date_parts("datetime", parts)
        | cyclic_encodings("datetime", parts)
        | holiday_exprs,
    )


def with_revealed_value(
    df: DataFrame,
    history_df: DataFrame,
    data: Deliveries,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest ``value_col`` available at each row's forecast time as ``output_col``.

    This is the value for the same series and hour of day ``reveal_lag`` deliveries earlier. ``df`` must have an
    ``hour`` column. If ``history_df`` has duplicate readings, the one with the lowest ``row_id`` is used.
    """
    values_df = project(
        with_clock_hour(history_df),
        [BLOCK, *SERIES_HOUR_KEYS, "row_id"],
        {output_col: value_col},
    )
    return join_lagged(
        df,
        data.reading_salts.gather(values_df, data.kept(READINGS).count()),
        output_col,
        keys=SERIES,
        period=BLOCK,
        lag=data.settings.reveal_lag,
        slot=_CLOCK_HOUR_SLOT,
        order_by="row_id",
        salting=data.reading_salts if "row_id" in df.columns else None,
    )


def with_revealed_target(df: DataFrame, data: Deliveries) -> DataFrame:
    """Add the lagged target as ``rev_target``. Its values may also come from excluded blocks."""
    return with_revealed_value(df, data.table(READINGS), data, "target", "rev_target")


def lagged_targets(data: Deliveries) -> DataFrame:
    """Return every reading in the retained blocks with its revealed target."""
    lagged_df = with_revealed_target(with_clock_hour(data.kept(READINGS)), data)
    return lagged_df.select(
        "row_id", BLOCK, *SERIES, "datetime", "target", "rev_target"
    )


def revealed_targets(data: Deliveries) -> DataFrame:
    """Return the revealed target for each distinct block, series and hour of day in the retained readings."""
    return with_revealed_target(
        build_key_spine(
            with_clock_hour(data.kept(READINGS)), [BLOCK, *SERIES_HOUR_KEYS]
        ),
        data,
    )


def _deduplicate_hourly_readings(readings_df: DataFrame) -> DataFrame:
    """Keep the first reading per series and hour, with the hours since the epoch in ``tick``."""
    tick_expr = hours_between(_EPOCH, start_of_hour("datetime"))
    return deduplicate_by_key(
        project(readings_df, [*SERIES, "row_id", "target"], {"tick": tick_expr}),
        [*SERIES, "tick"],
        "row_id",
    )


def filled_target_series(readings_df: DataFrame) -> DataFrame:
    """Reindex each series to a complete hourly timeline, with forward, backward and nearest fills of the target."""
    fill_specs = {
        "target": FillSpec("target", FillDirection.NOWHERE),
        "forward_filled": FillSpec("target", FillDirection.FORWARD),
        "backward_filled": FillSpec("target", FillDirection.BACKWARD),
        "nearest_filled": FillSpec("target", FillDirection.NEAREST),
    }
    filled_df = complete_series(
        _deduplicate_hourly_readings(readings_df), SERIES, "tick", fill_specs
    )
    return with_columns(filled_df, {"datetime": add_hours(_EPOCH, "tick")}).select(
        *SERIES, "datetime", *fill_specs
    )


def reading_gaps(readings_df: DataFrame) -> DataFrame:
    """Find each maximal run of hours in which a series has no target, and count its hours with no reading at all.

    Each gap is derived from the row that ends it, so the missing hours are never materialized.
    """
    series_window = window_clause(SERIES, "tick")
    numbered_df = with_columns(
        _deduplicate_hourly_readings(readings_df),
        {
            "nth": f"row_number() {series_window}",
            "is_last": f"lead(tick) {series_window} IS NULL",
        },
    )
    preceding_window = window_clause(
        SERIES, "tick", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    has_target_expr = "int(target IS NOT NULL)"
    gaps_df = with_columns(
        numbered_df,
        {
            "since": f"coalesce(max(nvl2(target, tick + 1, NULL)) {preceding_window}, min(tick) {preceding_window}, tick)",
            "until": f"tick - {has_target_expr}",
            "n_present": f"nth - {has_target_expr} - coalesce(max(nvl2(target, nth, NULL)) {preceding_window}, 0)",
        },
    )
    return project(
        gaps_df.where("(target IS NOT NULL OR is_last) AND since <= until"),
        SERIES,
        {
            "gap_start": add_hours(_EPOCH, "since"),
            "gap_end": add_hours(_EPOCH, "until"),
            "n_hours": "until - since + 1L",
            "n_absent": "until - since + 1L - n_present",
        },
    )
