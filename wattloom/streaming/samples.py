"""Incrementally update the tensor dataset from streams of readings, observations and forecasts.

Which block provides the labels for another depends on each block's target day, which is known only from its readings.
The stream therefore maintains a calendar table with one row per block. Each micro-batch upserts the rows for its
blocks and rebuilds the samples that depend on them, so it reads only a few blocks per feed regardless of history size.
A sample takes only its timestamp from the readings, so new readings trigger a rebuild only if they are the earliest
in their block.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.sql import literal
from wattloom.jobs.saved_samples import SavedSamples
from wattloom.keys import BLOCK
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import project
from wattloom.operators.joins import collect_if_small, union_by_name
from wattloom.plans.blocks import Blocks
from wattloom.plans.deliveries import Deliveries, exclude_blocks
from wattloom.settings import Settings
from wattloom.sources.saved_tables import SavedTable
from wattloom.sources.schemas import FORECAST, OBSERVED, READINGS
from wattloom.streaming.runner import StreamJob, follow, landed

SAMPLE_FEEDS = (READINGS, OBSERVED, FORECAST)


def _refresh_blocks(
    calendar: SavedTable, deliveries: Deliveries, batch_block_ids: set[int]
) -> Blocks:
    """Return all known blocks, recomputing the summaries of ``batch_block_ids`` from all of their readings."""
    blocks_df = exclude_blocks(calendar.read(), batch_block_ids).unionByName(
        deliveries.only(batch_block_ids).blocks.table
    )
    return Blocks(*collect_if_small(blocks_df))


def _get_first_time_by_block(blocks: Blocks) -> dict[int, datetime]:
    return dict(blocks.table.select(BLOCK, "first_time").collect())


def track_samples(
    spark: SparkSession,
    landing: str,
    folder: str,
    settings: Settings | None = None,
    blocks_per_write: int = 16,
) -> StreamJob:
    """Update the tensor dataset as Parquet files for its three feeds arrive, in any order and however they are split.

    ``landing`` contains one directory per feed, named after it and possibly empty, and one for the stations, which are
    assumed to be static. Once the job has caught up, the dataset matches a batch run over all landed files.
    A sample is saved as soon as its label blocks have readings, with nulls for weather that has not arrived yet.
    It is rebuilt whenever more weather arrives, and deleted if it loses its labels.

    A dataset saved in ``folder`` by another job is rejected, because its blocks may be missing from the landed files.
    """
    empty_deliveries = landed(spark, landing, settings).only([])
    saved_samples = SavedSamples(empty_deliveries, folder)
    calendar = SavedTable(spark, f"{saved_samples.table.path}_calendar")
    if not calendar.exists():
        if saved_samples.table.exists():
            raise ValueError(
                f"another job has saved the tensors in {folder}; stream into a new folder"
            )
        calendar.create_if_absent(empty_deliveries.blocks.table.schema)
    saved_samples.create_if_absent()

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        has_weather = dict(
            aggregate(
                batch_df, [BLOCK], {"has_weather": "bool_or(is_weather)"}
            ).collect()
        )
        deliveries = landed(spark, landing, settings)
        previous_blocks = Blocks(*collect_if_small(calendar.read()))
        blocks = _refresh_blocks(calendar, deliveries, set(has_weather))
        previous_first_times = _get_first_time_by_block(previous_blocks)
        new_or_shifted_ids = {
            block_id
            for block_id, _ in _get_first_time_by_block(blocks).items()
            - previous_first_times.items()
        }
        changed_ids = new_or_shifted_ids.union(filter(has_weather.get, has_weather))
        if new_or_shifted_ids & previous_first_times.keys():
            # When a block's first_time changes, the samples it used to label may take their labels from another block.
            changed_ids |= saved_samples.with_data(
                deliveries.with_blocks(previous_blocks)
            ).drawing_on(new_or_shifted_ids)
        samples = saved_samples.with_data(deliveries.with_blocks(blocks))
        affected_ids = sorted(samples.drawing_on(changed_ids) | samples.missing())
        for start in range(0, len(affected_ids), blocks_per_write):
            samples.rebuild(affected_ids[start : start + blocks_per_write])
        if unlabelled_ids := samples.unlabelled():
            samples.rewrite(unlabelled_ids)
        # Write the calendar last so that a micro-batch replayed after a failure still detects the first_time changes.
        calendar.replace(blocks.table.hint("rebalance"))

    feed_streams = (
        project(
            follow(spark, f"{landing}/{feed.name}", feed),
            [BLOCK],
            {"is_weather": literal(feed is not READINGS)},
        )
        for feed in SAMPLE_FEEDS
    )
    return StreamJob(union_by_name(feed_streams), apply_batch, saved_samples.table)
