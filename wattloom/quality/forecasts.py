"""Error metrics for the baseline forecasts that a trained model must outperform."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattloom.functions.numeric import error_metrics
from wattloom.functions.sql import window_clause
from wattloom.keys import BLOCK, CELL, STEP
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, melt, project
from wattloom.plans.counties import (
    COUNTY_DAY_KEYS,
    CountyWeather,
    clean_county_points,
    counties_with_readings,
)
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.grid import compute_point_weights
from wattloom.plans.readings import lagged_targets
from wattloom.plans.tensors import labelled_blocks
from wattloom.plans.weather import join_forecasts_to_observations, get_target_day_hours
from wattloom.sources.schemas import FORECAST, OBSERVED

SKY_MEASURES = (
    "direct_solar_radiation",
    "cloudcover_total",
    "cloudcover_low",
    "cloudcover_mid",
)
SCORED_MEASURES = (
    "temperature",
    "dewpoint",
    *SKY_MEASURES,
    "windspeed_10m",
    "total_precipitation",
)


def _unpivot_errors(
    pairs_df: DataFrame, id_cols: Sequence[str], error_exprs: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per pair and measure, dropping rows with a null ``error``."""
    unpivoted_df = melt(
        pairs_df,
        id_cols,
        "measure",
        {name: {"error": expr} for name, expr in error_exprs.items()},
    )
    return unpivoted_df.where("error IS NOT NULL")


def forecast_error_by_lead(
    data: Deliveries, measures: Sequence[str] = SCORED_MEASURES
) -> DataFrame:
    """Compute weather error metrics (forecast minus observed) by measure and 1-based lead hour."""
    data.prepare(OBSERVED, FORECAST)
    pairs_df = join_forecasts_to_observations(
        data, data.blocks.hours(data.settings.forecast_hours), measures
    )
    errors_df = _unpivot_errors(
        with_columns(pairs_df, {"lead_hour": f"{STEP} + 1"}),
        ["lead_hour"],
        {name: f"{name} - observed_{name}" for name in measures},
    )
    return aggregate(
        errors_df,
        ["measure", "lead_hour"],
        {"n_pairs": "count(*)"} | error_metrics("error"),
    )


def forecast_revisions(
    data: Deliveries, measures: Sequence[str] = SCORED_MEASURES
) -> DataFrame:
    """Measure how much the county forecast changes between consecutive blocks, over their overlapping hours."""
    weather = CountyWeather.from_points(
        data, {FORECAST: clean_county_points(data, FORECAST, measures)}
    )
    days_df = weather.days.join(
        counties_with_readings(data), list(COUNTY_DAY_KEYS), "left_semi"
    )
    days_df = with_columns(
        days_df,
        {
            "previous": f"lag(struct({BLOCK}, {FORECAST.name} AS hours)) {window_clause(['county'], BLOCK)}"
        },
    )
    hours_df = days_df.where(f"previous.{BLOCK} = {BLOCK} - 1").selectExpr(
        "*", f"explode({FORECAST.name}) AS (time, newer)"
    )
    revisions_df = _unpivot_errors(
        with_columns(hours_df, {"older": "previous.hours[time]"}).where(
            "older IS NOT NULL"
        ),
        COUNTY_DAY_KEYS,
        {
            name: f"newer[{i}] - older[{i}]"
            for i, name in enumerate(weather.measures[FORECAST])
        },
    )
    agg_exprs = {
        "n_hours": "count(*)",
        "mean_change": "avg(error)",
        "max_abs_change": "max(abs(error))",
    }
    return aggregate(revisions_df, [*COUNTY_DAY_KEYS, "measure"], agg_exprs)


def weighted_forecast_loss(
    data: Deliveries, measures: Sequence[str] = SKY_MEASURES
) -> DataFrame:
    """Compute the point-weighted MAE and MSE of the raw forecast against the tensor labels, per labelled block."""
    labelled_df = labelled_blocks(data.prepare(OBSERVED, FORECAST))
    pairs_df = join_forecasts_to_observations(
        data, get_target_day_hours(data), measures
    )
    weights_df = (
        compute_point_weights(data.grid).where("weight > 0").select(*CELL, "weight")
    )
    errors_df = _unpivot_errors(
        pairs_df.join(data.grid.lookup(weights_df), list(CELL)),
        [BLOCK, "weight"],
        {name: f"{name} - float(observed_{name})" for name in measures},
    )
    loss_exprs = {
        "n_pairs": "count(*)",
        "weighted_mae": "sum(weight * abs(error)) / sum(weight)",
        "weighted_mse": "sum(weight * error * error) / sum(weight)",
    }
    spine_df = melt(labelled_df, [BLOCK], "measure", dict.fromkeys(measures, {}))
    report_df = spine_df.join(
        aggregate(errors_df, [BLOCK, "measure"], loss_exprs), [BLOCK, "measure"], "left"
    )
    return with_columns(report_df, {"n_pairs": "coalesce(n_pairs, 0)"})


def lag_baseline_error(data: Deliveries) -> DataFrame:
    """Compute error metrics for using the revealed target as the prediction, by county and customer class."""
    keys = ["county", "is_business", "is_consumption"]
    errors_df = project(lagged_targets(data), keys, {"error": "rev_target - target"})
    return aggregate(
        errors_df,
        keys,
        {"n_rows": "count(*)", "n_scored": "count(error)"} | error_metrics("error"),
    )
