"""Delivery block metadata: each block's target day and the hours of data it requires."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattloom.functions.sql import array, is_in
from wattloom.functions.times import add_hours, is_on_the_hour, start_of_day
from wattloom.keys import BLOCK, SEGMENT, SERIES, STEP
from wattloom.operators.aggregates import aggregate
from wattloom.operators.joins import broadcast_if_bounded, collect_if_small
from wattloom.operators.spines import extend_spine, add_time_axis
from wattloom.settings import HourSpan, Settings

# At or below this average row count per block, writing one file per task and block would produce small files.
_SMALL_BLOCK_ROWS = 10_000


@dataclass(frozen=True)
class Blocks:
    """Per-block summary of the readings, which determines the data required from the other feeds.

    Attributes:
        table: One row per block. ``first_time`` is the earliest reading time and ``anchor`` the start of that
            day. ``clock_hours`` lists the hours of the day that have readings, ``target_times`` the forecast
            hours that have a reading, and ``donors`` the donor counties present in the block.
        count: The number of blocks.
    """

    table: DataFrame
    count: int

    @classmethod
    def from_readings(cls, readings_df: DataFrame, settings: Settings) -> "Blocks":
        """Build the block summary in a single scan of a few reading columns."""
        donors = sorted(set(settings.county_donors.values()))
        donor_flags = {
            f"has_{i}": f"bool_or(county = {donor})" for i, donor in enumerate(donors)
        }
        times_df = aggregate(
            readings_df, [BLOCK, "datetime"], {"n_readings": "count(*)"} | donor_flags
        )
        present_donors = array(
            f"if(bool_or({flag}), {donor}, NULL)"
            for flag, donor in zip(donor_flags, donors)
        )
        anchor = start_of_day("min(datetime)")
        whole_hours = (
            f"collect_set(datetime) FILTER (WHERE {is_on_the_hour('datetime')})"
        )
        summary_aggs = {
            "first_time": "min(datetime)",
            "anchor": anchor,
            "clock_hours": "collect_set(hour(datetime))",
            "target_times": f"filter({whole_hours}, time -> time <= {add_hours(anchor, settings.forecast_hours.last)})",
            "donors": f"array_compact(CAST({present_donors} AS array<bigint>))",
        }
        return cls(*collect_if_small(aggregate(times_df, [BLOCK], summary_aggs)))

    def only(self, block_ids: Collection[int]) -> "Blocks":
        """Return a copy filtered to ``block_ids``."""
        return Blocks(
            self.table.where(is_in(BLOCK, block_ids)), min(self.count, len(block_ids))
        )

    def in_latest_month(self) -> set[int]:
        """Return the IDs of blocks whose target day is in the same year and month as the latest target day."""
        month_by_block = dict(
            self.table.selectExpr(BLOCK, "12 * year(anchor) + month(anchor)").collect()
        )
        latest_month = max(month_by_block.values(), default=None)
        return {
            block_id
            for block_id, month in month_by_block.items()
            if month == latest_month
        }

    def lookup(self, lookup_df: DataFrame, max_rows_per_block: int = 1) -> DataFrame:
        """Broadcast a lookup table if it is small enough, given at most ``max_rows_per_block`` rows per block."""
        return broadcast_if_bounded(lookup_df, self.count * max_rows_per_block)

    def annotate(self, df: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
        """Join ``columns`` from the block table onto ``df``. The default inner join drops rows of other blocks."""
        return df.join(self.lookup(self.table.select(BLOCK, *columns)), BLOCK, how)

    def for_writing(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Rebalance small blocks so that each is written as one file. Large blocks are written without a shuffle."""
        return (
            df
            if n_rows > _SMALL_BLOCK_ROWS * self.count
            else df.hint("rebalance", BLOCK)
        )

    def hours(self, span: HourSpan) -> DataFrame:
        """Return one row per block and hour of ``span``, with the hour's index in the span and its timestamp."""
        spine_df = add_time_axis(
            self.table, add_hours("anchor", span.first), len(span), STEP, "datetime"
        )
        return spine_df.select(BLOCK, STEP, "datetime")

    def clock_hours(self) -> DataFrame:
        """Return one row per block and hour of the day that has readings."""
        return extend_spine(self.table, "hour", "clock_hours").select(BLOCK, "hour")


def collect_block_ids(df: DataFrame) -> set[int]:
    """Collect the distinct block IDs to the driver. There is one per delivery, regardless of the row count."""
    return {block_id for (block_id,) in df.select(BLOCK).distinct().collect()}


def get_latest_block_ids(df: DataFrame, n: int) -> list[int]:
    """Return the ``n`` highest block IDs in ``df``."""
    return [
        block_id
        for (block_id,) in df.select(BLOCK)
        .distinct()
        .orderBy(BLOCK, ascending=False)
        .take(n)
    ]


def block_anchors(readings_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each block's target day, required weather time ranges and distinct key counts."""
    # Encode clock hours as a bitmask to reduce the readings to one row per series before the distinct counts.
    series_df = aggregate(
        readings_df,
        [BLOCK, *SERIES],
        {"since": "min(datetime)", "hours": "bit_or(shiftleft(1, hour(datetime)))"},
    )
    anchor = start_of_day("min(since)")
    return aggregate(
        series_df,
        [BLOCK],
        {
            "first_time": "min(since)",
            "anchor": anchor,
            "observed_from": add_hours(anchor, settings.observed_hours.first),
            "observed_to": add_hours(anchor, settings.observed_hours.last),
            "forecast_from": add_hours(anchor, settings.forecast_hours.first),
            "forecast_to": add_hours(anchor, settings.forecast_hours.last),
            "n_hours": "bigint(bit_count(bit_or(hours)))",
            "n_counties": "count(DISTINCT county)",
            "n_segments": f"count(DISTINCT {', '.join(SEGMENT)})",
            "n_series_hours": "sum(bit_count(hours))",
        },
    )
