"""Approximate quantiles for detecting unit changes, broken feeds and badly scaled targets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import array, literal, quote
from wattloom.keys import BLOCK, POINT
from wattloom.models.scaling import capacity_scaled_targets
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, get_float_columns, melt, project
from wattloom.operators.joins import union_by_name
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.readings import with_clock_hour
from wattloom.quality.feeds import with_source_name
from wattloom.sources.schemas import FORECAST, OBSERVED

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# The KLL sketch is exact up to this many values. Above that, the rank error is under 0.04% with 99% confidence.
_SKETCH_SIZE = 8192


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the non-null count and three approximate quantiles per key and measure. Only sketches are shuffled."""
    probabilities = array(map(literal, _QUANTILES.values()))
    agg_exprs, cols_by_measure = {}, {}
    for i, name in enumerate(measures):
        agg_exprs[f"n_{i}"] = f"count({quote(name)})"
        agg_exprs[f"sketch_{i}"] = (
            f"kll_sketch_agg_double({quote(name)}, {_SKETCH_SIZE})"
        )
        cols_by_measure[name] = {"n": f"n_{i}", "sketch": f"sketch_{i}"}
    sketches_df = melt(
        aggregate(df, keys, agg_exprs), keys, "measure", cols_by_measure
    ).where("n > 0")
    quantiles_df = with_columns(
        sketches_df,
        {"quantiles": f"kll_sketch_get_quantile_double(sketch, {probabilities})"},
    )
    return project(
        quantiles_df,
        [*keys, "measure", "n"],
        {name: f"quantiles[{i}]" for i, name in enumerate(_QUANTILES)},
    )


def compute_weather_quantiles(data: Deliveries) -> DataFrame:
    """Compute quantiles of every raw weather measure per block."""
    dfs_by_source = {source.name: data.table(source) for source in (OBSERVED, FORECAST)}
    return union_by_name(
        with_source_name(
            approx_quantiles(df, [BLOCK], get_float_columns(df, POINT)), name
        )
        for name, df in dfs_by_source.items()
    )


def compute_target_quantiles(data: Deliveries) -> DataFrame:
    """Compute quantiles of the raw and capacity-scaled targets, by customer class and hour of day."""
    keys = ["is_business", "is_consumption", "hour"]
    quantiles_df = approx_quantiles(
        with_clock_hour(capacity_scaled_targets(data)),
        keys,
        ["target", "scaled_target"],
    )
    return quantiles_df.select("measure", *keys, "n", *_QUANTILES)
