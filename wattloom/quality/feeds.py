"""Data quality checks on the raw feeds: completeness, duplicate keys, missing values and skew."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from wattloom.functions.numeric import to_tenths_of_degree
from wattloom.functions.sql import literal, quote
from wattloom.keys import BLOCK, POINT, SEGMENT, SERIES
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, get_float_columns, project
from wattloom.operators.joins import union_by_name
from wattloom.operators.profiles import count_special_cells
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.grid import quantize_coordinates
from wattloom.settings import Settings
from wattloom.sources.schemas import (
    CLIENTS,
    DAILY_FEEDS,
    ELECTRICITY,
    FORECAST,
    GAS,
    OBSERVED,
    READINGS,
    TRAINING_SOURCES,
    Source,
)

_QUANTIZED_POINT_EXPRS = {axis: to_tenths_of_degree(axis) for axis in POINT}

# The natural key of each feed, which should identify a row within its block.
_KEY_EXPRS_BY_SOURCE = {
    READINGS: {name: name for name in SERIES} | {"hour": "hour(datetime)"},
    CLIENTS: {name: name for name in SEGMENT},
    OBSERVED: _QUANTIZED_POINT_EXPRS | {"datetime": "datetime"},
    FORECAST: _QUANTIZED_POINT_EXPRS | {"datetime": "forecast_datetime"},
    ELECTRICITY: {"hour": "hour(forecast_date)"},
    GAS: {},
}
_UNIQUE_KEY_FEEDS = (READINGS, CLIENTS, ELECTRICITY)

_COUNT_COLUMN_BY_SOURCE = {
    READINGS: "n_readings",
    CLIENTS: "n_clients",
    OBSERVED: "n_observed",
    FORECAST: "n_forecast",
    ELECTRICITY: "n_electricity",
    GAS: "n_gas",
}

# A theta sketch with 2^14 entries is exact up to that many keys. Above that, its standard error is 0.8%.
_SKETCH_BITS = 14


class DuplicateKeysError(ValueError):
    """Raised when a feed that requires unique keys contains duplicates."""


def with_source_name(df: DataFrame, name: str) -> DataFrame:
    """Prepend a ``source`` column containing the feed name."""
    return df.selectExpr(f"{literal(name)} AS source", "*")


def source_quality_profile(data: Deliveries) -> DataFrame:
    """Count the null, NaN and infinite values in every column of every source."""
    return union_by_name(
        with_source_name(count_special_cells(data.raw(source)), source.name)
        for source in TRAINING_SOURCES
    )


def block_completeness(
    feeds: Mapping[Source, DataFrame], settings: Settings
) -> DataFrame:
    """Count each block's rows in the six daily feeds and the revealed targets, and flag blocks where none is empty.

    Also supports streaming DataFrames. Each feed is read once.
    """
    tagged_dfs, count_cols = [], []
    for source in DAILY_FEEDS:
        lags = {_COUNT_COLUMN_BY_SOURCE[source]: 0} | (
            {"n_revealed": settings.reveal_lag} if source is READINGS else {}
        )
        stack_rows = [
            f"{BLOCK} + {lag}, {len(count_cols) + i}"
            for i, lag in enumerate(lags.values())
        ]
        tagged_dfs.append(
            feeds[source].selectExpr(
                f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({BLOCK}, counter)"
            )
        )
        count_cols += lags
    count_exprs = {
        name: f"count_if(counter = {i})" for i, name in enumerate(count_cols)
    }
    completeness_exprs = {"is_complete": f"least({', '.join(count_cols)}) > 0"}
    return with_columns(
        aggregate(union_by_name(tagged_dfs), [BLOCK], count_exprs), completeness_exprs
    )


def _count_rows_per_key(data: Deliveries, source: Source) -> DataFrame:
    """Count the rows per key and flag keys whose rows have conflicting measures.

    Rows are compared by a 64-bit hash, so only one value is shuffled instead of all measures.
    """
    df = data.table(source)
    hash_args = ", ".join(
        f"coalesce({quote(name)}, double('nan'))"
        for name in get_float_columns(df, POINT)
    )
    keyed_df = project(
        df,
        [BLOCK],
        _KEY_EXPRS_BY_SOURCE[source] | {"fingerprint": f"xxhash64({hash_args})"},
    )
    agg_exprs = {
        "n_copies": "count(*)",
        "is_conflicting": "min(fingerprint) <> max(fingerprint)",
    }
    return aggregate(keyed_df, [BLOCK, *_KEY_EXPRS_BY_SOURCE[source]], agg_exprs)


def find_duplicate_keys(
    data: Deliveries, sources: Iterable[Source] = DAILY_FEEDS
) -> DataFrame:
    """Return every key that is duplicated within a block, as JSON, with its row count."""

    def find_source_duplicates(source: Source) -> DataFrame:
        key_expr = f"to_json(struct({', '.join(_KEY_EXPRS_BY_SOURCE[source])}))"
        duplicates_df = _count_rows_per_key(data, source).where("n_copies > 1")
        return with_source_name(
            project(duplicates_df, [BLOCK], {"key": key_expr, "n_copies": "n_copies"}),
            source.name,
        )

    return union_by_name(map(find_source_duplicates, sources))


def require_unique_keys(data: Deliveries) -> None:
    """Raise if a reading, client or electricity key is duplicated. Duplicates are expected in the other feeds."""
    if duplicate := find_duplicate_keys(data, _UNIQUE_KEY_FEEDS).first():
        raise DuplicateKeysError(
            f"{duplicate.source} has {duplicate.n_copies} rows for {duplicate.key} in block {duplicate[BLOCK]}"
        )


def duplicate_key_report(data: Deliveries, *, strict: bool = False) -> DataFrame:
    """Count rows, keys, duplicates and conflicts per feed and block. ``strict`` runs ``require_unique_keys`` first."""
    if strict:
        require_unique_keys(data)
    agg_exprs = {
        "n_rows": "sum(n_copies)",
        "n_keys": "count(*)",
        "n_repeated_keys": "count_if(n_copies > 1)",
        "max_copies": "max(n_copies)",
        "n_conflicting_keys": "count_if(is_conflicting)",
    }
    return union_by_name(
        with_source_name(
            aggregate(_count_rows_per_key(data, source), [BLOCK], agg_exprs),
            source.name,
        )
        for source in DAILY_FEEDS
    )


def approx_key_counts(data: Deliveries) -> DataFrame:
    """Count rows and estimate distinct keys per block for the three large feeds. Only sketches are shuffled.

    A theta sketch keeps the smallest hashes, so its estimate is independent of row order and duplicates.
    """

    def estimate_key_counts(source: Source) -> DataFrame:
        hashed_df = project(
            data.raw(source),
            [BLOCK],
            {"key": f"xxhash64({', '.join(_KEY_EXPRS_BY_SOURCE[source].values())})"},
        )
        estimate_expr = f"theta_sketch_estimate(theta_sketch_agg(key, {_SKETCH_BITS}))"
        return with_source_name(
            aggregate(
                hashed_df, [BLOCK], {"n_rows": "count(*)", "approx_keys": estimate_expr}
            ),
            source.name,
        )

    return union_by_name(map(estimate_key_counts, (READINGS, OBSERVED, FORECAST)))


def find_heavy_hitter_points(weather_df: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return the points that account for at least ``min_percent`` percent of a weather feed's rows.

    Point cardinality is low relative to the row count, so exact counts cost no more than a sketch would.
    """
    total_rows = weather_df.count()
    counts_df = aggregate(
        quantize_coordinates(weather_df), POINT, {"approx_rows": "count(*)"}
    )
    return with_columns(counts_df, {"total_rows": f"{total_rows}L"}).where(
        f"approx_rows * 100 >= total_rows * {min_percent:d}"
    )
