"""Baseline linear regression of observed on forecast weather, per grid point and measure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import literal
from wattloom.keys import CELL, POINT
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, melt, project
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.weather import join_forecasts_to_observations, get_target_day_hours
from wattloom.sources.schemas import FORECAST, OBSERVED

CORRECTED_MEASURES = (
    "temperature",
    "direct_solar_radiation",
    "cloudcover_total",
    "cloudcover_low",
    "cloudcover_mid",
)

# Forecasts with a smaller range than this are treated as constant and get null coefficients.
_MIN_VALUE_RANGE = 1e-6


def fit_forecast_corrections(
    data: Deliveries, measures: Sequence[str] = CORRECTED_MEASURES
) -> DataFrame:
    """Regress observations on target-day forecasts by least squares, with the RMSE before and after correction."""
    data.prepare(OBSERVED, FORECAST)
    joined = join_forecasts_to_observations(data, get_target_day_hours(data), measures)
    pairs = melt(
        joined,
        CELL,
        "measure",
        {name: {"x": name, "y": f"observed_{name}"} for name in measures},
    )
    moments = aggregate(
        pairs.where("x IS NOT NULL AND y IS NOT NULL"),
        [*CELL, "measure"],
        {
            "n_pairs": "count(*)",
            "x_mean": "avg(x)",
            "y_mean": "avg(y)",
            "x_variance": f"if(max(x) - min(x) >= {literal(_MIN_VALUE_RANGE)}, var_pop(x), NULL)",
            "y_variance": "var_pop(y)",
            "covariance": "covar_pop(x, y)",
            "mse": "avg((y - x) * (y - x))",
        },
    )
    return project(
        with_columns(
            data.grid.with_coordinates(moments), {"slope": "covariance / x_variance"}
        ),
        [*POINT, "measure", "n_pairs"],
        {
            "intercept": "y_mean - slope * x_mean",
            "slope": "slope",
            "rmse_before": "sqrt(mse)",
            "rmse_after": "nvl2(slope, sqrt(least(mse, greatest(y_variance - slope * covariance, 0))), NULL)",
        },
    )
