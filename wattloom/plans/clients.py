"""Client segment sizes: metering point count and installed solar capacity."""

from pyspark.sql import DataFrame

from wattloom.keys import BLOCK, SEGMENT
from wattloom.operators.aggregates import aggregate, exact_medians, deduplicate_by_key
from wattloom.operators.columns import with_columns, project
from wattloom.operators.fills import (
    FillDirection,
    fill_defaults,
    fill_gaps,
    build_in_place_fills,
)
from wattloom.operators.joins import join_lookup, union_by_name
from wattloom.operators.snapshots import carry_forward, find_dropped_keys
from wattloom.operators.spines import align_to_spine, build_key_spine
from wattloom.plans.deliveries import Deliveries
from wattloom.sources.files import materialize, new_scratch_folder
from wattloom.sources.schemas import CLIENTS, LINE_NO, READINGS

SIZE_COLUMNS = ("eic_count", "installed_capacity")

_SNAPSHOT_KEYS = (BLOCK, *SEGMENT)


def _select_snapshot_rows(data: Deliveries) -> DataFrame:
    return data.kept(CLIENTS).select(*_SNAPSHOT_KEYS, LINE_NO, *SIZE_COLUMNS)


def _deduplicate_snapshots(data: Deliveries) -> DataFrame:
    """Deduplicate the included client snapshots by block and segment, keeping the first row delivered."""
    return deduplicate_by_key(
        _select_snapshot_rows(data), _SNAPSHOT_KEYS, LINE_NO
    ).drop(LINE_NO)


def aligned_clients(data: Deliveries) -> DataFrame:
    """Return the size of each segment in a block's readings, using defaults where the block has no value."""
    aligned_df = align_to_spine(
        _select_snapshot_rows(data),
        data.kept(READINGS).select(*_SNAPSHOT_KEYS),
        LINE_NO,
    )
    return fill_defaults(aligned_df, data.settings.client_defaults, flag="defaulted")


def with_client_size(readings_df: DataFrame, data: Deliveries) -> DataFrame:
    """Add the segment size to readings from included blocks, with the same values as ``aligned_clients``."""
    joined_df = join_lookup(
        readings_df, _deduplicate_snapshots(data), _SNAPSHOT_KEYS, data.reading_salts
    )
    return fill_defaults(joined_df, data.settings.client_defaults)


def materialize_readings_with_capacity(data: Deliveries) -> DataFrame:
    """Materialize the included readings with their capacity in the shared scratch folder for repeated reads."""
    readings_df = with_client_size(data.kept(READINGS), data).drop(
        "eic_count", "prediction_unit_id"
    )
    return materialize(readings_df, new_scratch_folder(data.spark, "sized-readings"))


def with_capacity_ratios(readings_df: DataFrame) -> DataFrame:
    """Add metering points and revealed target per unit of capacity; null where the capacity is zero."""
    numerators = {"eic_per_cap": "eic_count", "rev_tar_per_cap": "rev_target"}
    return with_columns(
        readings_df,
        {
            name: f"try_divide({numerator}, installed_capacity)"
            for name, numerator in numerators.items()
        },
    )


def carried_clients(data: Deliveries) -> DataFrame:
    """Return each block's client snapshot, with missing segments carried forward from their latest earlier row."""
    filled_df = carry_forward(
        _deduplicate_snapshots(data), SEGMENT, BLOCK, origin="source_block"
    )
    return filled_df.select(*_SNAPSHOT_KEYS, "source_block", *SIZE_COLUMNS)


def vanished_clients(data: Deliveries) -> DataFrame:
    """Return the segments dropped from each block's snapshot since the previous one, with their previous sizes."""
    dropped_df = find_dropped_keys(
        _deduplicate_snapshots(data), SEGMENT, BLOCK, origin="previous_block"
    )
    return dropped_df.select(*_SNAPSHOT_KEYS, "previous_block", *SIZE_COLUMNS)


def last_known_clients(data: Deliveries) -> DataFrame:
    """Return the last known sizes and their source blocks for segments with readings, falling back to defaults."""
    lineage_cols = {"eic_block": "eic_count", "capacity_block": "installed_capacity"}
    snapshots_df = with_columns(
        _deduplicate_snapshots(data),
        {
            name: f"nvl2({size_col}, {BLOCK}, NULL)"
            for name, size_col in lineage_cols.items()
        },
    )
    spine_df = with_columns(
        build_key_spine(data.kept(READINGS), _SNAPSHOT_KEYS), {"needed": "true"}
    )
    # Snapshot rows have a null flag, so each spine row sorts just after its block's snapshot and is forward-filled.
    timeline_df = with_columns(
        union_by_name([snapshots_df, spine_df]), {"moment": f"struct({BLOCK}, needed)"}
    )
    forward_filled_df = fill_gaps(
        timeline_df,
        SEGMENT,
        "moment",
        build_in_place_fills([*SIZE_COLUMNS, *lineage_cols], FillDirection.FORWARD),
    )
    filled_df = fill_defaults(
        forward_filled_df.where("needed"), data.settings.client_defaults
    )
    return filled_df.select(
        *_SNAPSHOT_KEYS,
        "eic_count",
        "eic_block",
        "installed_capacity",
        "capacity_block",
    )


def new_client_defaults(snapshots_df: DataFrame) -> DataFrame:
    """Return the median initial size of the segments that first appeared after the first delivery."""
    (first_block_id,) = aggregate(
        snapshots_df, [], {"block": f"coalesce(min({BLOCK}), 0)"}
    ).first()
    sequenced_df = project(
        snapshots_df,
        [*SEGMENT, *SIZE_COLUMNS],
        {"moment": f"struct({BLOCK}, {LINE_NO})"},
    )
    new_segments_df = deduplicate_by_key(sequenced_df, SEGMENT, "moment").where(
        f"moment.{BLOCK} > {first_block_id}"
    )
    return aggregate(
        new_segments_df,
        [],
        {"n_new_segments": "count(*)"} | exact_medians(new_segments_df, SIZE_COLUMNS),
    )


def get_latest_clients(snapshots_df: DataFrame) -> DataFrame:
    """Return each segment's first block, last block and latest size. Also supports streaming DataFrames."""
    recency_key = f"struct({BLOCK}, ~{LINE_NO})"
    size_aggs = {name: f"max_by({name}, {recency_key})" for name in SIZE_COLUMNS}
    return aggregate(
        snapshots_df,
        SEGMENT,
        {"first_block": f"min({BLOCK})", "last_block": f"max({BLOCK})"} | size_aggs,
    )
