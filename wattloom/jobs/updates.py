"""Incremental updates of the saved training sets after late, restated or withdrawn deliveries.

Each training set has a companion table with the input checksums of its blocks. An update compares these with the
current feeds and rewrites only the blocks that differ. The result has the same rows as a full build.

Checksums are written after the data. A block without checksums, because a run was interrupted between the two writes
or another job wrote it, is rebuilt once. If corrections have been applied to the saved features, pass the corrected
readings so that the rebuild does not revert them.
"""

from collections.abc import Callable, Collection
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.functions.sql import is_in
from wattloom.jobs.saved_features import SavedFeatures
from wattloom.jobs.saved_samples import SavedSamples
from wattloom.keys import BLOCK
from wattloom.operators.joins import collect_if_small
from wattloom.plans.blocks import collect_block_ids
from wattloom.plans.deliveries import Deliveries, exclude_blocks
from wattloom.plans.inputs import changed_blocks, feature_inputs, sample_inputs
from wattloom.sources.saved_tables import SavedTable

_CHANGE_SCHEMA = pa.struct(
    {BLOCK: pa.int64(), "action": pa.string(), "changed_inputs": pa.string()}
)


def _filter_blocks_since(blocks: set[int], since: int | None) -> set[int]:
    return {block for block in blocks if since is None or block >= since}


def _rewrite_stale_blocks(
    table: SavedTable,
    input_checksums: DataFrame,
    rewrite: Callable[[Collection[int]], None],
    since: int | None,
    blocks_per_write: int,
) -> DataFrame:
    """Rewrite blocks from ``since`` onward whose stored checksums do not match, and return the changes."""
    spark = input_checksums.sparkSession
    input_checksums = collect_if_small(input_checksums)[0]
    checksum_table = SavedTable(spark, f"{table.path}/_inputs/checksums")
    saved_blocks = table.partitions()
    stored_checksums = input_checksums.limit(0)
    candidate_blocks = _filter_blocks_since(saved_blocks | table.unfinished(), since)
    if checksum_table.exists():
        unmodified_blocks = saved_blocks - table.changed_since(
            checksum_table.properties["version"]
        )
        stored_checksums = collect_if_small(
            checksum_table.read().where(is_in(BLOCK, unmodified_blocks))
        )[0]

    diff_df = changed_blocks(
        stored_checksums.where(is_in(BLOCK, candidate_blocks)), input_checksums
    )
    changes = {row[BLOCK]: tuple(row) for row in diff_df.collect()}
    for untracked_block in candidate_blocks - collect_block_ids(stored_checksums):
        changes[untracked_block] = (
            untracked_block,
            "rebuilt" if untracked_block in changes else "removed",
            None,
        )

    stale_blocks = sorted(changes)
    for start in range(0, len(stale_blocks), blocks_per_write):
        processed_blocks = stale_blocks[: start + blocks_per_write]
        rewrite(processed_blocks[start:])
        checksums = exclude_blocks(stored_checksums, processed_blocks).unionByName(
            input_checksums.where(is_in(BLOCK, processed_blocks))
        )
        checksum_table.replace(
            checksums.hint("rebalance"), version=table.versions[-1].number
        )
    return spark.createDataFrame(
        pa.Table.from_struct_array(
            pa.array([changes[block] for block in stale_blocks], _CHANGE_SCHEMA)
        )
    )


def update_features(
    deliveries: Deliveries,
    folder: str,
    since: int | None = None,
    blocks_per_write: int = 366,
) -> DataFrame:
    """Sync the feature table with ``deliveries`` and return each changed block's ``action`` and ``changed_inputs``.

    Blocks missing from ``deliveries`` are removed, but files from earlier runs and indicator columns are retained.
    Blocks before ``since`` are final: they are left unchanged, and their weather, clients and prices are not read.
    ``changed_inputs`` is null for blocks that are added or removed, or that had no stored checksums.
    """
    features = SavedFeatures(deliveries.spark, folder)
    features.create_if_absent(deliveries.prepare().only([]))
    input_checksums = feature_inputs(
        deliveries.only(
            _filter_blocks_since(collect_block_ids(deliveries.blocks.table), since)
        )
    )
    return _rewrite_stale_blocks(
        features.table,
        input_checksums,
        partial(features.rewrite, deliveries),
        since,
        blocks_per_write,
    )


def update_samples(
    deliveries: Deliveries,
    folder: str,
    since: int | None = None,
    blocks_per_write: int = 16,
) -> DataFrame:
    """Sync the tensor dataset like ``update_features``. Late observations also change the labels of earlier days."""
    samples = SavedSamples(deliveries.prepare(), folder)
    samples.create_if_absent()
    dependencies = samples.uses.where(
        is_in(
            "sample_block",
            _filter_blocks_since(collect_block_ids(deliveries.blocks.table), since),
        )
    )
    return _rewrite_stale_blocks(
        samples.table,
        sample_inputs(deliveries, dependencies),
        samples.rewrite,
        since,
        blocks_per_write,
    )
