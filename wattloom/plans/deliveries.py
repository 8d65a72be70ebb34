"""Inputs shared by all plans: the source feeds, the settings, and the small block and grid tables."""

import math
from collections.abc import Callable, Collection, Mapping
from copy import copy
from functools import cache, cached_property, partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.sql import is_in
from wattloom.keys import BLOCK
from wattloom.operators.columns import (
    nullify_non_finite,
    parse_timestamps,
    require_columns,
)
from wattloom.operators.joins import SALT_COLUMN, Salting, get_shuffle_partitions
from wattloom.parallel import run_concurrently
from wattloom.plans.blocks import Blocks
from wattloom.plans.grid import Grid
from wattloom.settings import Settings
from wattloom.sources.csv_files import read_csv
from wattloom.sources.schemas import FORECAST, OBSERVED, READINGS, STATIONS, Source
from wattloom.sources.splits import read_in_splits

# Sorting this many narrow reading rows, together with their lookup rows, fits in roughly 300 MB.
READINGS_PER_TASK = 1_000_000

# Feeds with one row per hour for every series or grid point.
_LARGE_FEEDS = (READINGS, OBSERVED, FORECAST)


def exclude_blocks(df: DataFrame, block_ids: Collection[int]) -> DataFrame:
    """Filter out the rows that belong to ``block_ids``."""
    return df.where(f"NOT {is_in(BLOCK, block_ids)}")


class Deliveries:
    """Access to all delivered feeds. Each feed is loaded lazily by calling ``load`` on first use."""

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[Source], DataFrame],
        settings: Settings | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings or Settings()
        self._load = cache(load)
        self._wanted_blocks: Collection[int] | None = None

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, input_dir: str, settings: Settings | None = None
    ) -> "Deliveries":
        """Create an instance that reads each feed from ``<input_dir>/<name>.parquet``."""

        def load(source: Source) -> DataFrame:
            path = f"{input_dir}/{source.name}.parquet"
            return (
                read_in_splits(spark, path)
                if source in _LARGE_FEEDS
                else spark.read.parquet(path)
            )

        return cls(spark, load, settings)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, input_dir: str, settings: Settings | None = None
    ) -> "Deliveries":
        """Create an instance that reads each feed from ``<input_dir>/<name>.csv``."""
        return cls(spark, lambda source: read_csv(spark, input_dir, source), settings)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        tables: Mapping[Source, DataFrame],
        settings: Settings | None = None,
    ) -> "Deliveries":
        """Create an instance from existing DataFrames."""
        return cls(spark, tables.__getitem__, settings)

    def with_tables(self, tables: Mapping[Source, DataFrame]) -> "Deliveries":
        """Return a copy with the given feeds replaced and their dependent cached properties invalidated."""
        updated = copy(self)
        updated._load = lambda source: (
            tables[source] if source in tables else self._load(source)
        )
        for source, cached_attr in (
            (READINGS, "blocks"),
            (READINGS, "reading_salts"),
            (STATIONS, "grid"),
        ):
            if source in tables:
                vars(updated).pop(cached_attr, None)
        return updated

    def with_blocks(self, blocks: Blocks) -> "Deliveries":
        """Return a copy that uses precomputed ``blocks``, avoiding a scan of the readings."""
        updated = copy(self)
        updated.blocks = blocks
        return updated

    def only(self, block_ids: Collection[int]) -> "Deliveries":
        """Return a copy that restricts plan output to ``block_ids``. Lags can still read the other blocks."""
        filtered = copy(self)
        filtered._wanted_blocks = block_ids
        if "blocks" in vars(self):
            filtered.blocks = self.blocks.only(block_ids)
        return filtered

    def on_land(self) -> "Deliveries":
        """Return a copy whose grid excludes points that have no county."""
        filtered = copy(self)
        filtered.blocks, filtered.grid = self.blocks, self.grid.on_land()
        return filtered

    def prepare(self, *sources: Source) -> "Deliveries":
        """Load ``sources``, the blocks and the grid concurrently instead of one by one on first use."""
        loaders = [
            lambda: self.blocks,
            lambda: self.grid,
            *(partial(self.raw, source) for source in sources),
        ]
        if not {"blocks", "grid"} <= vars(self).keys():
            run_concurrently(self.spark, loaders, call)
        return self

    def raw(self, source: Source) -> DataFrame:
        """Return a feed as stored, after validating its required columns and parsing string timestamps."""
        df = self._load(source)
        require_columns(df.columns, source.required, source.name)
        string_timestamp_cols = [
            name
            for name, dtype in df.dtypes
            if (dtype, source.columns.get(name)) == ("string", "timestamp_ntz")
        ]
        return (
            parse_timestamps(df, string_timestamp_cols) if string_timestamp_cols else df
        )

    def table(self, source: Source) -> DataFrame:
        """Return all blocks of a feed, with NaN and infinite values replaced by null."""
        return nullify_non_finite(self.raw(source))

    def kept(self, source: Source) -> DataFrame:
        """Return ``table(source)`` without the excluded blocks, restricted to any blocks selected with ``only``."""
        df = exclude_blocks(self.table(source), self.settings.excluded_blocks)
        return (
            df
            if self._wanted_blocks is None
            else df.where(is_in(BLOCK, self._wanted_blocks))
        )

    def spread(self, readings_df: DataFrame) -> DataFrame:
        """Salt the included readings and repartition them if needed so that large lookup joins do not spill to disk."""
        if SALT_COLUMN in readings_df.columns:
            return readings_df
        salted_df = self.reading_salts.deal(readings_df)
        num_partitions = math.ceil(self.kept(READINGS).count() / READINGS_PER_TASK)
        return (
            salted_df.repartition(num_partitions, BLOCK, SALT_COLUMN)
            if num_partitions > get_shuffle_partitions(readings_df)
            else salted_df
        )

    @cached_property
    def reading_salts(self) -> Salting:
        """The salting that lookup joins use for skewed block and county keys in the included readings."""
        return Salting.of(self.kept(READINGS), [BLOCK, "county"], "row_id", [BLOCK])

    @cached_property
    def blocks(self) -> Blocks:
        """The included blocks that have readings."""
        return Blocks.from_readings(self.kept(READINGS), self.settings)

    @cached_property
    def grid(self) -> Grid:
        """The weather grid."""
        return Grid.from_stations(self.raw(STATIONS), self.settings.tile_shape)
