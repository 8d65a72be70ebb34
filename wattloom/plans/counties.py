"""County-level weather: hourly means over each county's grid points, and their daily statistics.

Points are pre-aggregated within each bucket to one row per county and hour. A single shuffle of those partial sums
computes the means and packs them into one row per county and block. Donor imputation operates on that packed row,
and the readings are joined to it before the vectors are unpacked, which keeps the join narrow.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from re import search

from pyspark.sql import DataFrame

from wattloom.functions import vectors
from wattloom.functions.sql import array, quote
from wattloom.functions.times import add_hours
from wattloom.keys import BLOCK, STEP
from wattloom.operators.aggregates import aggregate, mean_by, statistics
from wattloom.operators.columns import (
    with_columns,
    with_columns_once,
    get_float_columns,
    project,
)
from wattloom.operators.donors import pack_and_fill_from_donors
from wattloom.operators.joins import join_lookup, union_by_name
from wattloom.operators.partitions import gather
from wattloom.operators.spines import extend_spine, build_key_spine, add_time_axis
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.weather import (
    BUCKET_COLUMN,
    NON_ANGLE_PATTERN,
    deduplicate_grid_cells,
    max_grid_rows,
    get_hour_span,
    filter_valid_rows,
    build_bucketed_weather_grid,
)
from wattloom.sources.schemas import FORECAST, OBSERVED, READINGS, Source

COUNTY_DAY_KEYS = (BLOCK, "county")

_PREFIX_BY_SOURCE = {OBSERVED: "his_wea_", FORECAST: "for_wea_"}

# Readings match observations on hour of day, regardless of date, and match forecasts on exact timestamp.
_TIME_KEY_BY_SOURCE = {OBSERVED: "hour", FORECAST: "datetime"}

_IS_DONOR_EXPR = "array_contains(donors, county)"


def clean_county_points(
    data: Deliveries, source: Source, measures: Sequence[str] | None = None
) -> DataFrame:
    """Return a feed's cleaned rows, excluding those that cannot affect any county mean."""
    if source is FORECAST:
        return build_bucketed_weather_grid(data.on_land(), FORECAST, measures)
    data = data if data.settings.repair_stations else data.on_land()
    return deduplicate_grid_cells(
        filter_valid_rows(data, OBSERVED), data, OBSERVED, measures
    )


def _compute_partial_sums(
    points_df: DataFrame, measures: Sequence[str], feed_index: int
) -> DataFrame:
    """Sum and count each measure per block, county, hour and bucket (if present), naming columns by measure index."""
    partial_aggs = {
        f"{function}_{i}": f"{function}({quote(name)})"
        for function in ("sum", "count")
        for i, name in enumerate(measures)
    }
    keys = [
        name
        for name in (*COUNTY_DAY_KEYS, STEP, BUCKET_COLUMN)
        if name in points_df.columns
    ]
    return with_columns(
        aggregate(points_df.where("county IS NOT NULL"), keys, partial_aggs).drop(
            BUCKET_COLUMN
        ),
        {"feed": str(feed_index)},
    )


def counties_with_readings(data: Deliveries) -> DataFrame:
    """Return the distinct block and county pairs in the included readings."""
    return build_key_spine(data.kept(READINGS), COUNTY_DAY_KEYS)


@dataclass(frozen=True)
class WeatherLookup:
    """County weather lookup table for joining to readings.

    Attributes:
        days: One row per block and county, with a map of vectors per feed and an optional ``statistics`` array.
        measures: The names of each feed's vector elements.
        statistics: The names of the elements of the ``statistics`` array.
    """

    days: DataFrame
    measures: Mapping[Source, Sequence[str]]
    statistics: Sequence[str]

    def attach_to(self, readings_df: DataFrame, data: Deliveries) -> DataFrame:
        """Add the county weather for each reading's timestamp and ``hour``, plus any daily statistics."""
        joined_df = join_lookup(
            data.spread(readings_df), self.days, COUNTY_DAY_KEYS, data.reading_salts
        )
        vectors_df = with_columns(
            joined_df, {s.name: _vector_lookup_expr(s) for s in self.measures}
        )
        measure_exprs = {}
        for source, measures in self.measures.items():
            measure_exprs |= _unpack_vector_exprs(
                source.name, [_PREFIX_BY_SOURCE[source] + name for name in measures]
            )
        return project(
            vectors_df,
            readings_df.columns,
            measure_exprs | _unpack_vector_exprs("statistics", self.statistics),
        )


@dataclass(frozen=True)
class CountyWeather:
    """Hourly weather means per county and block.

    Attributes:
        days: One row per block and county with weather data. Each feed has a column of the same name that maps
            a clock hour or timestamp to the vector of means for that hour.
        measures: The names of each feed's vector elements.
    """

    days: DataFrame
    measures: Mapping[Source, Sequence[str]]

    @classmethod
    def of(cls, data: Deliveries, *sources: Source) -> "CountyWeather":
        """Build county weather from one or both weather feeds."""
        data.prepare(*sources)
        return cls.from_points(
            data, {source: clean_county_points(data, source) for source in sources}
        )

    @classmethod
    def from_points(
        cls, data: Deliveries, points_by_source: Mapping[Source, DataFrame]
    ) -> "CountyWeather":
        """Average cleaned weather by county, imputing from a donor county if the donor has readings in the block."""
        measures = {
            source: get_float_columns(points_df)
            for source, points_df in points_by_source.items()
        }
        partial_sums_df = union_by_name(
            _compute_partial_sums(points_by_source[s], measures[s], feed_index)
            for feed_index, s in enumerate(points_by_source)
        )

        def compute_means(sums_df: DataFrame, keys: Sequence[str]) -> DataFrame:
            max_measures = max(map(len, measures.values()))
            mean_aggs = {
                f"mean_{i}": f"try_divide(sum(sum_{i}), sum(count_{i}))"
                for i in range(max_measures)
            }
            partitioned_df = gather(
                sums_df,
                COUNTY_DAY_KEYS,
                max(max_grid_rows(data, source) for source in points_by_source),
            )
            vector_exprs = {
                source.name: f"if(feed = {feed_index}, {array(list(mean_aggs)[: len(names)])}, NULL)"
                for feed_index, (source, names) in enumerate(measures.items())
            }
            return project(
                aggregate(partitioned_df, [*keys, "feed"], mean_aggs),
                keys,
                vector_exprs,
            )

        days_df = pack_and_fill_from_donors(
            data.blocks.annotate(partial_sums_df, "donors"),
            "county",
            [BLOCK],
            STEP,
            [source.name for source in points_by_source],
            data.settings.county_donors,
            may_lend=_IS_DONOR_EXPR,
            combine=compute_means,
        )

        def rekey_by_time_expr(source: Source) -> str:
            time_expr = add_hours(
                "anchor", f"step + {get_hour_span(source, data.settings).first}"
            )
            if source is FORECAST:
                return f"transform_keys({source.name}, (step, vector) -> {time_expr})"
            return vectors.filter_by_times(
                f"transform_keys({source.name}, (step, vector) -> hour({time_expr}))",
                "clock_hours",
            )

        days_df = data.blocks.annotate(days_df, "anchor", "clock_hours", "target_times")
        return cls(
            project(
                days_df,
                [*COUNTY_DAY_KEYS, "target_times"],
                {s.name: rekey_by_time_expr(s) for s in points_by_source},
            ),
            measures,
        )

    def _with_statistics(
        self, passthrough_exprs: Mapping[str, str], kind: str
    ) -> tuple[DataFrame, list[str]]:
        """Return daily rows with ``passthrough_exprs`` and a ``statistics`` array, plus the array's element names.

        The input is already partitioned by block and county, so exploding and aggregating it needs no shuffle.
        """
        scopes = {
            "his_wea_": (OBSERVED, OBSERVED.name, ""),
            "for_wea_half_": (
                FORECAST,
                vectors.filter_by_times(FORECAST.name, "target_times"),
                NON_ANGLE_PATTERN,
            ),
            "for_wea_full_": (FORECAST, FORECAST.name, NON_ANGLE_PATTERN),
        }
        active_scopes = {
            prefix: scope
            for prefix, scope in scopes.items()
            if scope[0] in self.measures
        }
        max_measures = max(map(len, self.measures.values()))
        measure_indices = {
            prefix + name: (scope_id, position)
            for scope_id, (prefix, (source, _, pattern)) in enumerate(
                active_scopes.items(), 1
            )
            for position, name in enumerate(self.measures[source])
            if search(pattern, name)
        }
        # Scope 0 has no hourly data. Its single row carries the passthrough columns through the first aggregation.
        hours_expr = array(
            [
                "NULL",
                *(f"map_values({series})" for _, series, _ in active_scopes.values()),
            ]
        )
        scopes_df = self.days.selectExpr(
            "*", f"posexplode({hours_expr}) AS (scope, hours)"
        )
        scope_zero_exprs = {
            name: f"if(scope = 0, {expr}, NULL)"
            for name, expr in passthrough_exprs.items()
        }
        vectors_df = with_columns(
            project(scopes_df, [*COUNTY_DAY_KEYS, "scope", "hours"], scope_zero_exprs),
            {"vector": "explode_outer(hours)"},
        )
        mean_std_expr = array(
            f"{statistic}(get(vector, {i}))"
            for i in range(max_measures)
            for statistic in ("avg", "stddev_samp")
        )
        scope_stats_df = aggregate(
            vectors_df,
            [*COUNTY_DAY_KEYS, "scope", *scope_zero_exprs],
            {"both": f"CAST({mean_std_expr} AS array<{kind}>)"},
        )

        pivot_aggs = {
            f"scope_{n}": f"any_value(both) FILTER (WHERE scope = {n})"
            for n in range(1, len(active_scopes) + 1)
        }
        days_df = aggregate(
            scope_stats_df,
            COUNTY_DAY_KEYS,
            {name: f"any_value({name}, true)" for name in scope_zero_exprs}
            | pivot_aggs,
        )
        stats_expr = array(
            f"scope_{n}[{2 * position + i}]"
            for n, position in measure_indices.values()
            for i in range(2)
        )
        stat_names = list(statistics(measure_indices, ["mean", "std"]))
        return (
            with_columns_once(days_df, {"statistics": stats_expr}).drop(*pivot_aggs),
            stat_names,
        )

    def hourly(self, data: Deliveries, source: Source) -> DataFrame:
        """Return a feed's hourly means for every county with readings.

        Observations cover the readings' clock hours, and forecasts cover the full horizon.
        """
        joined_df = join_lookup(
            counties_with_readings(data), self.days, COUNTY_DAY_KEYS
        )
        days_df = data.blocks.annotate(joined_df, "anchor", "clock_hours")
        if source is FORECAST:
            horizon = data.settings.forecast_hours
            hours_df = add_time_axis(
                days_df,
                add_hours("anchor", horizon.first),
                len(horizon),
                STEP,
                "datetime",
            )
        else:
            hours_df = extend_spine(days_df, "hour", "clock_hours")
        keys = [*COUNTY_DAY_KEYS, _TIME_KEY_BY_SOURCE[source]]
        vectors_df = project(hours_df, keys, {"vector": _vector_lookup_expr(source)})
        return project(
            vectors_df, keys, _unpack_vector_exprs("vector", self.measures[source])
        )

    def daily(self, data: Deliveries) -> DataFrame:
        """Return the daily mean and standard deviation of each measure for every county with readings.

        Forecasts are aggregated over the hours with readings (``half``) and over the full horizon (``full``),
        and exclude wind angles.
        """
        stats_df, stat_names = self._with_statistics({}, "double")
        joined_df = join_lookup(counties_with_readings(data), stats_df, COUNTY_DAY_KEYS)
        return project(
            joined_df, COUNTY_DAY_KEYS, _unpack_vector_exprs("statistics", stat_names)
        )

    def lookup(self, *, with_daily: bool, kind: str = "double") -> WeatherLookup:
        """Build a lookup table restricted to the hours with readings, optionally including daily statistics.

        ``kind`` is the SQL type of the values; casting to float before the join halves the shuffle size.
        """
        hourly_exprs = {
            OBSERVED: OBSERVED.name,
            FORECAST: vectors.filter_by_times(FORECAST.name, "target_times"),
        }
        cast_exprs = {
            source.name: f"transform_values({hourly_exprs[source]}, (time, vector) -> CAST(vector AS array<{kind}>))"
            for source in self.measures
        }
        days_df = project(self.days, COUNTY_DAY_KEYS, cast_exprs)
        stat_names = []
        if with_daily:
            days_df, stat_names = self._with_statistics(cast_exprs, kind)
        return WeatherLookup(days_df, self.measures, stat_names)

    def attach_to(
        self,
        readings_df: DataFrame,
        data: Deliveries,
        *,
        with_daily: bool,
        kind: str = "double",
    ) -> DataFrame:
        """Add the county weather for each reading's timestamp and ``hour``, optionally with daily statistics."""
        return self.lookup(with_daily=with_daily, kind=kind).attach_to(
            readings_df, data
        )


def with_county_means(
    readings_df: DataFrame,
    points_df: DataFrame,
    data: Deliveries,
    measures: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Add the county means of hourly point measures to each reading, matched on block, county and exact timestamp.

    Donor imputation follows the same rules as for the weather feeds.
    """
    hourly_df = mean_by(
        points_df.where("county IS NOT NULL"), [*COUNTY_DAY_KEYS, "datetime"], measures
    )
    hourly_df = project(
        hourly_df,
        [*COUNTY_DAY_KEYS, "datetime"],
        {"means": array(map(quote, measures))},
    )
    with_donors_df = data.blocks.annotate(hourly_df, "donors")
    days_df = pack_and_fill_from_donors(
        with_donors_df,
        "county",
        [BLOCK],
        "datetime",
        ["means"],
        data.settings.county_donors,
        _IS_DONOR_EXPR,
    )
    joined_df = join_lookup(readings_df, days_df, COUNTY_DAY_KEYS, data.reading_salts)
    vectors_df = with_columns(joined_df, {"means": "try_element_at(means, datetime)"})
    return project(
        vectors_df,
        readings_df.columns,
        _unpack_vector_exprs("means", [prefix + name for name in measures]),
    )


def _vector_lookup_expr(source: Source) -> str:
    # Avoid a subscript: Catalyst would inline it into every measure and keep the whole map until the final projection.
    return f"try_element_at({source.name}, {_TIME_KEY_BY_SOURCE[source]})"


def _unpack_vector_exprs(vector_col: str, names: Sequence[str]) -> dict[str, str]:
    return {name: f"{vector_col}[{i}]" for i, name in enumerate(names)}
