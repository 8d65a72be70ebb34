"""Grouped aggregations. All use map-side partial aggregation, so a hot key shuffles only one row per task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.sql import array, literal, alias_expressions, quote

_STATISTICS = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}

# The rank error of a quantile sketch is at most the row count divided by this value.
_SKETCH_ACCURACY = 100_000


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. Returns a single row if ``keys`` is empty."""
    return df.groupBy(*map(quote, keys)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` for each key, preserving its null values.

    ``order_by`` must be non-null and unique within a key. Each column is selected by a separate aggregate,
    which lets Catalyst push column pruning down to the scan.
    """
    order_col = quote(order_by)
    first_values = {
        name: f"min_by({quote(name)}, {order_col})"
        for name in df.columns
        if name not in keys
    }
    return aggregate(df, keys, first_values | {order_by: f"min({order_col})"})


def mean_by(df: DataFrame, keys: Sequence[str], measures: Iterable[str]) -> DataFrame:
    """Compute the unweighted mean of each measure per key, ignoring nulls and keeping the column names."""
    return aggregate(df, keys, {name: f"avg({quote(name)})" for name in measures})


def statistics(measures: Iterable[str], stats: Sequence[str]) -> dict[str, str]:
    """Build aggregate expressions named ``<measure>_<stat>``. Supports mean, std (sample), min and max."""
    return {
        f"{name}_{stat}": f"{_STATISTICS[stat]}({quote(name)})"
        for name in measures
        for stat in stats
    }


def exact_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = _SKETCH_ACCURACY
) -> dict[str, str]:
    """Build aggregate expressions named ``median_<column>`` that compute exact medians over all of ``df``.

    Spark's exact median holds all distinct values in one task, so an approximate percentile pass first finds bounds
    around the median. Clamping to those bounds preserves the median and leaves very few distinct values.
    """
    margin = min(4 / accuracy, 0.5)
    quantiles = array([literal(0.5 - margin), literal(0.5 + margin)])
    bound_exprs = {
        name: f"approx_percentile({quote(name)}, {quantiles}, {accuracy:d})"
        for name in columns
    }
    medians = {}
    for name, bounds in aggregate(df, [], bound_exprs).first().asDict().items():
        value, (low, high) = quote(name), map(literal, bounds or (None, None))
        medians[f"median_{name}"] = (
            f"median(if({value} IS NULL, NULL, least(greatest({value}, {low}), {high})))"
        )
    return medians
