"""Profiling of the feature table and tensors before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.numeric import finite_or_null
from wattloom.functions.sql import literal
from wattloom.keys import BLOCK, STEP
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, melt, project
from wattloom.operators.joins import union_by_name
from wattloom.operators.moments import compute_column_moments
from wattloom.operators.profiles import column_ranges
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.features import LABEL, value_columns
from wattloom.plans.grid import compute_point_weights
from wattloom.plans.tensors import (
    channel_values,
    label_hours,
    labelled_blocks,
    observation_uses,
    to_samples,
)
from wattloom.settings import TARGET_DAY, HourSpan, Settings
from wattloom.sources.schemas import FORECAST, OBSERVED, Source

# A column with a smaller value range is treated as constant, so its correlation is null.
_MIN_VALUE_RANGE = 1e-9


def profile_features(features_df: DataFrame) -> DataFrame:
    """Report the missing value count and value range of every float column in a feature table."""
    return column_ranges(features_df, value_columns(features_df))


def compute_target_correlations(
    features_df: DataFrame, group_col: str = "is_consumption"
) -> DataFrame:
    """Compute the Pearson correlation of every feature with the label, grouped by ``group_col``."""
    feature_cols = [
        name for name in value_columns(features_df) if name not in (LABEL, group_col)
    ]
    has_variance_expr = (
        f"least(max_x - min_x, max_y - min_y) >= {literal(_MIN_VALUE_RANGE)}"
    )
    return project(
        compute_column_moments(
            features_df, feature_cols, against=LABEL, group=group_col
        ),
        [],
        {
            group_col: "int(group)",
            "feature": "column_name",
            "n_pairs": "n",
            "correlation": f"if({has_variance_expr}, greatest(-1D, least(1D, xy / sqrt(xx * yy))), NULL)",
        },
    )


def _aggregate_value_ranges(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    finite_expr = finite_or_null("value")
    agg_exprs = {
        "n": "count(*)",
        "n_known": f"count({finite_expr})",
        "low": f"min({finite_expr})",
        "high": f"max({finite_expr})",
    }
    return aggregate(values_df, keys, agg_exprs)


def _aggregate_hourly_ranges(data: Deliveries, source: Source) -> DataFrame:
    values_df = channel_values(data, source).selectExpr(
        BLOCK, STEP, "posexplode(channels) AS (channel, value)"
    )
    return _aggregate_value_ranges(values_df, [BLOCK, STEP, "channel"])


def _window_count_expr(centres: HourSpan, settings: Settings) -> str:
    """Build a SQL expression for the number of windows around ``centres`` that contain a forecast hour."""
    steps = settings.forecast_hours.steps_of(centres)
    radius = settings.window_radius
    return f"least({STEP} + {radius}, {steps[-1]}) - greatest({STEP} - {radius}, {steps[0]}) + 1"


def profile_tensors(data: Deliveries) -> DataFrame:
    """Report the missing value count and value range of every tensor channel, per labelled block.

    Tensors are not materialized. Each hour is aggregated once, then weighted by how often it occurs in the samples.
    """
    data.prepare(OBSERVED, FORECAST)
    settings = data.settings
    labelled_df = labelled_blocks(data)
    window_counts = {
        name: {"copies": _window_count_expr(centres, settings)}
        for name, centres in (("x1", TARGET_DAY), ("x2", settings.morning_hours))
    }
    forecast_df = _aggregate_hourly_ranges(data, FORECAST).join(
        data.blocks.lookup(labelled_df), BLOCK
    )
    forecast_df = melt(forecast_df, forecast_df.columns, "tensor", window_counts).where(
        "copies > 0"
    )
    observed_df = to_samples(
        _aggregate_hourly_ranges(data, OBSERVED),
        data,
        observation_uses(label_hours(data), settings),
    )

    weight_stats_df = _aggregate_value_ranges(
        project(compute_point_weights(data.grid), [], {"value": "weight"}), []
    )
    weights_df = labelled_df.withColumn(
        "grid", weight_stats_df.selectExpr("struct(*)").scalar()
    ).where("grid.n > 0")
    weights_df = weights_df.selectExpr(BLOCK, "grid.*", "'w' AS tensor", "0 AS channel")

    return aggregate(
        with_columns(
            union_by_name([forecast_df, observed_df, weights_df]),
            {"copies": "coalesce(copies, 1)"},
        ),
        [BLOCK, "tensor", "channel"],
        {
            "n_values": "sum(n * copies)",
            "n_missing": "sum((n - n_known) * copies)",
            "min_value": "min(low)",
            "max_value": "max(high)",
        },
    )
