"""Small streaming aggregations backed by Spark's state store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wattloom.operators.columns import nullify_non_finite
from wattloom.plans.clients import get_latest_clients
from wattloom.plans.deliveries import exclude_blocks
from wattloom.quality.feeds import block_completeness
from wattloom.settings import Settings
from wattloom.sources.schemas import Source
from wattloom.streaming.runner import StreamJob, publish_aggregate


def track_clients(
    snapshots_df: DataFrame, settings: Settings, output_dir: str
) -> StreamJob:
    """Maintain the latest size of every segment seen. A late-arriving older block never overwrites a newer one."""
    filtered_df = exclude_blocks(
        nullify_non_finite(snapshots_df), settings.excluded_blocks
    )
    return publish_aggregate(get_latest_clients(filtered_df), f"{output_dir}/clients")


def track_readiness(
    feeds: Mapping[Source, DataFrame], settings: Settings, output_dir: str
) -> StreamJob:
    """Maintain per-block row counts for the six daily feeds, and mark a block complete once all have arrived."""
    return publish_aggregate(
        block_completeness(feeds, settings), f"{output_dir}/block_status"
    )
