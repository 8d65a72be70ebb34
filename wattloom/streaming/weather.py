"""Streaming jobs for weather forecasts and observations."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wattloom.functions.sql import quote
from wattloom.jobs.saved_samples import SavedSamples
from wattloom.keys import BLOCK, POINT
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import get_float_columns, nullify_non_finite
from wattloom.operators.joins import broadcast_or_salted_join
from wattloom.plans.blocks import collect_block_ids
from wattloom.plans.deliveries import Deliveries
from wattloom.plans.grid import Grid
from wattloom.plans.weather import (
    BUCKET_COLUMN,
    PATCH_KEY_EXPRS,
    deduplicate_weather,
    repartition_by_bucket,
    normalize_weather_keys,
    with_shared_measures,
)
from wattloom.sources.saved_tables import SavedTable
from wattloom.sources.schemas import FORECAST, LINE_NO, OBSERVED, Source
from wattloom.streaming.runner import History, StreamJob


def _start_block_upsert_stream(
    stream_df: DataFrame,
    source: Source,
    path: str,
    transform: Callable[[DataFrame, int, int], DataFrame],
) -> StreamJob:
    """Upsert whole blocks using ``transform``, which takes their key-normalized rows, row count and block count."""
    history = History(stream_df, f"{path}_deliveries")
    output_table = SavedTable(stream_df.sparkSession, path, BLOCK, rebalance=False)

    def transform_blocks(block_ids: set[int]) -> DataFrame:
        df = normalize_weather_keys(nullify_non_finite(history.read(block_ids)), source)
        return transform(df, df.count() if block_ids else 0, len(block_ids))

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        output_table.overwrite_partitions(transform_blocks(collect_block_ids(batch_df)))

    output_table.create_if_absent(transform_blocks(set()).schema)
    return StreamJob(history.arrivals(), apply_batch, output_table, history)


def track_deduplicated_forecasts(forecasts_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the unified forecasts, deduplicated by keeping the lowest line number regardless of arrival order."""

    def deduplicate_forecasts(df: DataFrame, n_rows: int, n_blocks: int) -> DataFrame:
        # Spread each point's hours across tasks to avoid skew from points that are delivered very often.
        bucketed_df = repartition_by_bucket(
            df, n_rows, n_blocks, [*PATCH_KEY_EXPRS, "datetime"]
        )
        deduplicated_df = with_shared_measures(
            deduplicate_weather(bucketed_df, within=[BUCKET_COLUMN]).drop(
                BUCKET_COLUMN
            ),
            FORECAST,
        )
        return deduplicated_df.sortWithinPartitions(BLOCK, LINE_NO)

    return _start_block_upsert_stream(
        forecasts_df, FORECAST, f"{output_dir}/first_forecasts", deduplicate_forecasts
    )


def track_county_weather(
    observations_df: DataFrame, grid: Grid, output_dir: str
) -> StreamJob:
    """Maintain mean observations per county, for exactly the timestamps that were reported.

    Deduplication, aggregation and the write share one shuffle by county and time, sized to the row count.
    """
    county_lookup_df = grid.on_land().points.select(*POINT, "county")

    def compute_county_means(df: DataFrame, n_rows: int, n_blocks: int) -> DataFrame:
        on_land_df = broadcast_or_salted_join(
            df, county_lookup_df, POINT, grid.size, LINE_NO, "inner"
        )
        bucketed_df = repartition_by_bucket(
            on_land_df, n_rows, n_blocks, ["county", "datetime"]
        )
        deduplicated_df = with_shared_measures(
            deduplicate_weather(bucketed_df, within=[BUCKET_COLUMN, "county"]), OBSERVED
        )
        mean_exprs = {
            name: f"avg({quote(name)})"
            for name in get_float_columns(deduplicated_df, POINT)
        }
        return aggregate(
            deduplicated_df,
            [BLOCK, BUCKET_COLUMN, "county", "datetime"],
            {"n_points": "count(*)"} | mean_exprs,
        ).drop(BUCKET_COLUMN)

    return _start_block_upsert_stream(
        observations_df, OBSERVED, f"{output_dir}/county_weather", compute_county_means
    )


class TensorTracker:
    """Updates the tensor dataset as observations arrive. The other feeds in ``deliveries`` must be complete.

    Each micro-batch rebuilds the samples that depend on its blocks: each block's own sample, for the morning
    observations, and the samples of the preceding days, for their labels.
    """

    def __init__(
        self, observations_df: DataFrame, deliveries: Deliveries, output_dir: str
    ) -> None:
        self._samples = SavedSamples(deliveries, output_dir)
        self._history = History(observations_df, f"{output_dir}/observations")
        self.job = StreamJob(
            self._history.arrivals(),
            self._apply_batch,
            self._samples.table,
            self._history,
        )

    def _apply_batch(self, batch_df: DataFrame, _: int) -> None:
        self._rebuild(self._samples.drawing_on(collect_block_ids(batch_df)))

    def _rebuild(self, block_ids: set[int]) -> None:
        self._samples.rebuild(
            block_ids, self._history.read(self._samples.sources_of(block_ids))
        )

    def finish(self) -> DataFrame:
        """Backfill the samples that never received observations, with null labels, and return the dataset."""
        self._rebuild(self._samples.missing())
        return self._samples.read()
