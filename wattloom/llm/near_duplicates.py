"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

Two texts share an edge if the probability Jaccard similarity of their weighted shingles reaches the threshold. A
cluster (the ``class`` column) is a connected component of that graph. Identical texts map to a single node. Nodes that
match on a whole band of registers share an LSH bucket.

Buckets are neither capped in size nor expanded into all pairs:

1. Each member is verified against its bucket's pivot, the most central member. This resolves groups of copies.
2. Buckets that still contain several clusters are pooled by their pivot's cluster. Members that share too few registers
   with all other clusters combined cannot match any of them and are pruned, which empties buckets caused by a shared
   passage.
3. Pools that still share a cluster are merged, so that each text belongs to one pool. An exact similarity join finds
   their edges using an inverted index with prefix and weight filters; see ``pools``.

Verification rereads only candidate texts, runs in tiles of bounded size, and emits only edges that merge clusters.
With the defaults, the false negative rate is below 1 in 10,000 at a similarity of exactly 0.8 and negligible at 0.9.

Texts are never truncated. All texts without words, including null, are treated as equal.
The row with the largest ``doc_id`` in each cluster is kept; null sorts lowest.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.functions.sql import array
from wattloom.llm.batches import TEXT, VALID_TEXT, map_texts, matrix_to_list_array
from wattloom.llm.bloom import BloomFilter
from wattloom.llm.components import connected_components
from wattloom.llm.exact_duplicates import DIGEST, deduplicate_by_digest
from wattloom.llm.pools import build_posting_tiles, build_text_profiles, find_tile_edges
from wattloom.llm.probminhash import (
    NUM_REGISTERS,
    compute_signatures,
    find_spanning_edges,
    weighted_shingles,
)
from wattloom.llm.tables import MaterializedResult
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns
from wattloom.operators.joins import salted_join

_NODE_BYTES = 16
_NODE = f"substring({DIGEST}, 1, {_NODE_BYTES})"

# Number of bits per register stored in a sketch, laid out as consecutive bit planes.
_SKETCH_BITS = 4
_PLANE_WORDS = NUM_REGISTERS // 64


class NearDuplicateConfig(NamedTuple):
    """Similarity and partitioning settings for near-duplicate detection.

    Attributes:
        threshold: Minimum similarity for two texts to be near duplicates.
        shingle_words: Number of words per shingle.
        band_registers: Number of registers per LSH band. Lower it when lowering the threshold.
        tile_rows: Approximate maximum number of texts on each side of a tile.
        tile_bytes: Approximate maximum size in bytes of the texts, or their deviations, on each side of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_registers: int = 5
    tile_rows: int = 1024
    tile_bytes: int = 4 << 20

    @property
    def least_agreement(self) -> int:
        """Minimum matching registers for a candidate pair: 4.5 standard deviations below the mean at the threshold."""
        mean = NUM_REGISTERS * self.threshold
        return math.floor(mean - 4.5 * math.sqrt(mean * (1 - self.threshold)))

    def sketches_agree(self, left: str, right: str) -> str:
        """Return a SQL predicate that checks whether two sketches are similar enough to verify the pair."""

        def mismatch_count_expr(word: int) -> str:
            plane_indices = range(word, _SKETCH_BITS * _PLANE_WORDS, _PLANE_WORDS)
            return f"bit_count({' | '.join(f'({left}[{i}] ^ {right}[{i}])' for i in plane_indices)})"

        return f"{' + '.join(map(mismatch_count_expr, range(_PLANE_WORDS)))} <= {NUM_REGISTERS - self.least_agreement}"


def _compute_signatures(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return ``doc_id``, ``node`` (the text digest), ``bytes``, ``registers`` and ``sketch`` for each row."""

    def compute_batch_signatures(texts: pa.Array) -> list[pa.Array]:
        registers = compute_signatures(*weighted_shingles(texts, config.shingle_words))
        bit_planes = np.hstack(
            [registers >> bit & 1 == 1 for bit in range(_SKETCH_BITS)]
        )
        sketches = np.packbits(bit_planes, axis=1).view(np.int64)
        return [
            matrix_to_list_array(registers.astype(np.int32)),
            matrix_to_list_array(sketches),
        ]

    keyed_docs = docs.selectExpr(
        "doc_id", f"{_NODE} AS node", f"octet_length({TEXT}) AS bytes", "text"
    )
    return MaterializedResult(
        map_texts(
            keyed_docs,
            compute_batch_signatures,
            "registers array<int>, sketch array<bigint>",
        ),
        "signatures",
    ).rows


def _find_candidate_nodes(
    signatures: DataFrame, config: NearDuplicateConfig
) -> MaterializedResult:
    """Return ``node``, ``bytes``, ``sketch``, ``buckets`` and ``centrality`` for nodes that share an LSH bucket."""
    band_size = config.band_registers
    band_hashes = array(
        f"xxhash64({start}, {', '.join(f'registers[{start + i}]' for i in range(band_size))})"
        for start in range(0, NUM_REGISTERS - band_size + 1, band_size)
    )
    members = signatures.selectExpr(
        "* EXCEPT (registers)",
        "xxhash64(node) AS mark",
        f"explode({band_hashes}) AS bucket",
    )
    bucket_stats = aggregate(
        members, ["bucket"], {"size": "count(*)", "is_shared": "min(mark) != max(mark)"}
    )
    candidates = MaterializedResult(
        bucket_stats.where("is_shared").drop("is_shared"), "buckets"
    ).join_to(members, "bucket", "doc_id", "inner")
    node_aggs = {
        "sketch": "any_value(sketch)",
        "buckets": "collect_set(bucket)",
        "centrality": "avg(size)",
    }
    nodes = with_columns(
        aggregate(candidates, ["node", "bytes"], node_aggs),
        {"centrality": "centrality * size(buckets)"},
    )
    return MaterializedResult(nodes, "neighbours")


def _members(candidates: MaterializedResult) -> DataFrame:
    """Return ``bucket``, ``pivot``, ``node``, ``bytes`` and ``sketch`` for each non-pivot member of each bucket."""
    members = candidates.rows.selectExpr(
        "node", "bytes", "sketch", "centrality", "explode(buckets) AS bucket"
    )
    pivots = MaterializedResult(
        aggregate(members, ["bucket"], {"pivot": "max(struct(centrality, node)).node"}),
        "pivots",
    )
    return pivots.join_to(members.drop("centrality"), "bucket", "node").where(
        "node != pivot"
    )


def _build_pivot_pools(
    members: DataFrame, candidates: MaterializedResult, config: NearDuplicateConfig
) -> DataFrame:
    """Build one pool per pivot, with the pivot as probe plus the members of its buckets that pass the sketch filter."""
    pivot_columns = ["node AS pivot", "bytes AS pivot_bytes", "sketch AS pivot_sketch"]
    pairs = candidates.join_to(members, "pivot", "node", columns=pivot_columns, width=3)
    stack_expr = "stack(2, node, bytes, false, pivot, pivot_bytes, true) AS (node, bytes, is_probe)"
    pools = pairs.where(config.sketches_agree("sketch", "pivot_sketch")).selectExpr(
        "pivot AS pool", stack_expr
    )
    return with_columns(pools.distinct(), {"class": "node"})


def _with_cluster_id(
    df: DataFrame,
    clusters: MaterializedResult,
    node_col: str,
    output_col: str,
    salt_by: str,
) -> DataFrame:
    joined = clusters.join_to(
        df, node_col, salt_by, columns=[f"node AS {node_col}", f"root AS {output_col}"]
    )
    return with_columns(joined, {output_col: f"coalesce({output_col}, {node_col})"})


def _find_unresolved_pools(
    members: DataFrame, clusters: MaterializedResult
) -> MaterializedResult:
    """Return the members of buckets with pairs left to compare, with ``pool`` set to the pivot's cluster."""
    clustered = _with_cluster_id(
        _with_cluster_id(members, clusters, "node", "class", "bucket"),
        clusters,
        "pivot",
        "pool",
        "node",
    )
    unresolved_buckets = aggregate(
        clustered, ["bucket"], {"is_open": "bool_or(class != pool) AND count(*) > 1"}
    ).where("is_open")
    unresolved_members = MaterializedResult(
        unresolved_buckets, "unsettled-buckets"
    ).join_to(clustered, "bucket", "node", "left_semi")
    return MaterializedResult(
        unresolved_members.select("pool", "node", "class").distinct(), "unsettled-pools"
    )


def _prune_candidates(
    pools: MaterializedResult, signatures: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Keep only the members that share enough registers with other clusters to have a near duplicate in one."""
    nodes = MaterializedResult(
        pools.rows.select("node", "class").distinct(), "unsettled-nodes", pools.count
    )
    registers = (
        nodes.join_to(signatures, "node", "doc_id", "inner")
        .select("node", "class", "registers")
        .distinct()
    )
    register_values = registers.selectExpr(
        "node", "xxhash64(class) AS mark", "posexplode(registers)"
    )
    register_values = register_values.selectExpr(
        "node", "mark", f"bigint(col) * {NUM_REGISTERS} + pos AS value"
    )
    value_stats = aggregate(
        register_values, ["value"], {"is_shared": "min(mark) != max(mark)"}
    )
    shared_values = MaterializedResult(
        value_stats.where("is_shared"), "shared-registers"
    ).join_to(register_values, "value", "node", "left_semi")
    candidates = aggregate(shared_values, ["node"], {"shared": "count(*)"}).where(
        f"shared >= {config.least_agreement}"
    )
    return pools.rows.join(candidates, "node", "left_semi")


def _lookup_texts(nodes: MaterializedResult, docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``node`` in ``nodes``, plus a few Bloom filter false positives."""
    texts = docs if nodes.count else docs.limit(0)
    _, matched_texts = BloomFilter.of(nodes.rows, "xxhash64(node)", nodes.count).split(
        texts, f"xxhash64({_NODE})"
    )
    return matched_texts.selectExpr(
        f"{_NODE} AS node", f"{VALID_TEXT} AS text"
    ).dropDuplicates(["node"])


def _split_into_tiles(
    pools: MaterializedResult, config: NearDuplicateConfig
) -> DataFrame:
    """Hash-partition each pool's members into tiles of bounded size, replicating its probe to every tile."""
    load_expr = f"greatest(1 / {config.tile_rows}, bytes / {config.tile_bytes})"
    tile_counts = MaterializedResult(
        aggregate(pools.rows, ["pool"], {"n_tiles": f"ceil(sum({load_expr}))"}),
        "shapes",
        pools.count,
    )
    tile_expr = "explode(if(is_probe, sequence(0, n_tiles - 1), array(pmod(xxhash64(node), n_tiles)))) AS tile"
    return tile_counts.join_to(pools.rows, "pool", "node", "inner").selectExpr(
        "pool", tile_expr, "node", "class", "is_probe"
    )


def _verify_candidates(
    pools: DataFrame, docs: DataFrame, config: NearDuplicateConfig
) -> MaterializedResult:
    """Return (``node``, ``other``) edges connecting each pool's probe to all members that reach the threshold."""
    pools = MaterializedResult(pools, "pools")
    tiles = salted_join(
        _split_into_tiles(pools, config),
        _lookup_texts(pools, docs),
        ["node"],
        "tile",
        "inner",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        cluster_ids = (
            tile["class"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        probes = np.flatnonzero(tile["is_probe"])
        texts = tile["text"].combine_chunks()
        edges = find_spanning_edges(
            texts, probes, cluster_ids, config.shingle_words, config.threshold
        )
        return pa.table(
            {
                name: tile["node"].take(indices)
                for name, indices in zip(("node", "other"), edges.T)
            }
        )

    return MaterializedResult(
        tiles.groupBy("pool", "tile").applyInArrow(
            verify_tile, "node binary, other binary"
        ),
        "verified-links",
    )


def _similarity_join_pools(
    pools: DataFrame, docs: DataFrame, config: NearDuplicateConfig
) -> MaterializedResult:
    """Return edges connecting the clusters of all similar texts in the same or overlapping pools."""
    merged_pools = connected_components(
        pools.selectExpr("class AS node", "pool AS other")
    )
    members = _with_cluster_id(
        pools.select("node", "class").distinct(), merged_pools, "class", "pool", "node"
    )
    members = MaterializedResult(
        with_columns(members, {"pool": "xxhash64(pool)"}), "pool-members"
    )
    texts = members.join_to(_lookup_texts(members, docs), "node", "node", "inner")
    profiles = build_text_profiles(texts, config.threshold, config.shingle_words)
    tiles = build_posting_tiles(profiles, config.tile_rows, config.tile_bytes).groupBy(
        "key", "low", "high"
    )
    edges = tiles.applyInArrow(
        lambda tile: find_tile_edges(tile, config.threshold),
        "node binary, other binary",
    )
    return MaterializedResult(edges, "further-links")


def _assign_clusters(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return ``doc_id``, ``node`` and ``class`` (the cluster ID) for each row."""
    signatures = _compute_signatures(docs, config)
    candidates = _find_candidate_nodes(signatures, config)
    members = _members(candidates)
    clusters = connected_components(
        _verify_candidates(
            _build_pivot_pools(members, candidates, config), docs, config
        ).rows
    )
    unresolved = MaterializedResult(
        _prune_candidates(
            _find_unresolved_pools(members, clusters), signatures, config
        ),
        "thinned-pools",
    )
    if (
        unresolved.count
        and (extra_edges := _similarity_join_pools(unresolved.rows, docs, config)).count
    ):
        clusters = connected_components(extra_edges.rows.union(clusters.rows))
    return _with_cluster_id(
        signatures.select("doc_id", "node"), clusters, "node", "class", "doc_id"
    )


def _with_representatives(clustered: DataFrame) -> DataFrame:
    """Add ``class_size`` and ``keeper`` (the representative's ID and node). Both are null for single-row clusters."""
    cluster_stats = aggregate(
        clustered,
        ["class"],
        {"class_size": "count(*)", "keeper": "max(struct(doc_id, node))"},
    )
    return MaterializedResult(cluster_stats.where("class_size > 1"), "classes").join_to(
        clustered, "class", "doc_id, node", width=2
    )


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the kept document's ID), ``class_size`` and ``kept`` for each input row.

    Rows with the same ID and text get the same result, and each counts towards ``class_size``. Extra columns are
    ignored, and empty input returns no rows.
    """
    return _with_representatives(_assign_clusters(docs, config)).selectExpr(
        "doc_id",
        "coalesce(keeper.doc_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "keeper IS NULL OR keeper = struct(doc_id, node) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns. Almost all rows without duplicates skip the shuffle."""
    duplicates = _with_representatives(_assign_clusters(docs, config)).where(
        "keeper IS NOT NULL"
    )
    nodes = MaterializedResult(
        duplicates.selectExpr("node", "node = keeper.node AS stays").distinct(),
        "grouped-nodes",
    )
    unique_docs, candidate_docs = BloomFilter.of(
        nodes.rows, "xxhash64(node)", nodes.count
    ).split(docs, f"xxhash64({_NODE})")
    deduplicated = deduplicate_by_digest(candidate_docs).selectExpr(
        f"substring(digest, 1, {_NODE_BYTES}) AS node", "document"
    )
    return unique_docs.union(
        deduplicated.join(nodes.rows.where("NOT stays"), "node", "left_anti").select(
            "document.*"
        )
    )
