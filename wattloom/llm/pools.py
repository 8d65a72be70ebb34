"""Exact similarity join within pools of heavily overlapping texts, using an inverted index of their deviations.

Such texts, for example pages generated from one template, match on most LSH bands without being near duplicates, and
even their rarest shingles are frequent within the pool. They are distinguished by their *deviations* from the pool's
template (the shingles that most of them contain): missing template shingles and extra shingles.

At threshold ``t``, the combined unshared weight fraction of two similar texts is at most ``2 (1 - t) / (1 + t)``. Each
text starts with half of that budget as its *slack*, less the weight fraction of shingles found in no other cluster. Its
deviations are then sorted rarest first and indexed, each with the slack that remains if all earlier ones are unshared.
Similar texts appear in the posting list of their first common deviation, or of the end sentinel, with slacks that sum
to at least 0.

Only the deviations are shuffled, never the texts, and they suffice to compute the exact similarity. Long posting lists
are split into tiles so that each pair is compared in exactly one tile. A tile emits only edges that merge clusters.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.llm.batches import flatten_list_array, map_texts, to_list_array
from wattloom.llm.probminhash import (
    ROUNDING_TOLERANCE,
    similarity_of_shared,
    weighted_shingles,
)
from wattloom.llm.tables import MaterializedResult
from wattloom.llm.words import Hashes
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns
from wattloom.operators.joins import salted_join

_PROFILES_SCHEMA = """node binary, class binary, total double, template_total double, elements array<bigint>,
    weights array<double>, usual array<double>, costs array<double>, slacks array<double>, last_slack double"""
_BYTES_PER_ELEMENT = 32


def _find_shared_elements(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each node's ``weight`` per ``element`` shared with another cluster, and its ``total`` shingle weight.

    Shingles that occur in the same texts with the same weights are merged into one element. This preserves all
    similarities and reduces a shared passage of any length to a single entry.
    """

    def shingle_batch(batch: pa.Array) -> list:
        shingles, weights = weighted_shingles(batch, shingle_words)
        return [
            to_list_array(*shingles),
            to_list_array(weights, shingles.bounds),
            np.add.reduceat(weights, shingles.bounds[:-1]),
        ]

    shingled = map_texts(
        texts,
        shingle_batch,
        "shingles array<bigint>, weights array<double>, total double",
    )
    node_columns = ["pool", "node", "class", "total"]
    rows = MaterializedResult(shingled, "shingles").rows.selectExpr(
        *node_columns, "inline(arrays_zip(shingles, weights)) AS (shingle, weight)"
    )
    rows = with_columns(
        rows, {"shingle": "xxhash64(pool, shingle)", "mark": "xxhash64(class)"}
    )
    shingle_aggs = {
        "element": "bit_xor(xxhash64(node, weight))",
        "is_shared": "min(mark) != max(mark)",
    }
    shared_shingles = MaterializedResult(
        aggregate(rows, ["shingle"], shingle_aggs).where("is_shared").drop("is_shared"),
        "shared-shingles",
    )
    node_elements = aggregate(
        shared_shingles.join_to(rows, "shingle", "node", "inner"),
        [*node_columns, "element"],
        {"weight": "sum(weight)"},
    )
    return MaterializedResult(node_elements, "held-elements").rows


def _profile_expressions(node: dict, start: float) -> dict:
    """Build a text's profile against the template: sorted deviations, an end sentinel, then reweighted elements.

    ``start`` is the initial slack.
    """
    node_elements = {entry["element"]: entry for entry in node["held"]}
    template = {entry["element"]: entry for entry in node["template"] or ()}
    missing = [
        (e["rarity"], key, 0, e["usual"], e["least_share"])
        for key, e in template.items()
        if key not in node_elements
    ]
    extra = [
        (e["rarity"], key, e["weight"], 0, e["share"])
        for key, e in node_elements.items()
        if key not in template
    ]
    common = [
        (key, node_elements[key]["weight"], entry["usual"], 0)
        for key, entry in template.items()
        if key in node_elements
    ]
    deviations = [
        *(entry[1:] for entry in sorted(missing + extra)),
        (node["pool"], 0, 0, 0),
    ]
    elements, weights, template_weights, costs = zip(
        *deviations, *(entry for entry in common if entry[1] != entry[2])
    )

    slack = start - 1 + sum(entry["share"] for entry in node_elements.values())
    slacks = slack - np.cumsum([0, *costs[: len(deviations) - 1]])
    scalar_fields = {
        "template_total": sum(entry["usual"] for entry in template.values()),
        "last_slack": slacks[-1],
    }
    array_fields = {
        "elements": elements,
        "weights": weights,
        "usual": template_weights,
        "costs": costs,
    }
    return node | scalar_fields | array_fields | {"slacks": slacks[slacks >= -start]}


def build_text_profiles(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Build deviation profiles for distinct texts, each with a ``node``, a ``class`` and a 64-bit ``pool`` key."""
    node_elements = _find_shared_elements(texts, shingle_words)
    pool_sizes = MaterializedResult(
        aggregate(node_elements, ["pool"], {"size": "count(DISTINCT node)"}),
        "pool-sizes",
    )
    element_aggs = {
        "holders": "count(*)",
        "usual": "min(weight)",
        "least_share": "min(weight / total)",
    }
    element_stats = pool_sizes.join_to(
        aggregate(node_elements, ["pool", "element"], element_aggs), "pool", "element"
    )
    elements = MaterializedResult(
        with_columns(element_stats, {"rarity": "least(holders, size - holders)"}),
        "elements",
    )

    # The collected list is bounded: a template has at most twice as many elements as the average text in its pool.
    collect_aggs = {
        "template": "collect_list(struct(element, rarity, usual, least_share))"
    }
    templates = aggregate(
        elements.rows.where("2 * holders > size"), ["pool"], collect_aggs
    )
    with_rarity = elements.join_to(
        node_elements, "element", "node", columns=["element", "rarity"]
    )
    collect_aggs = {
        "held": "collect_list(struct(element, rarity, weight, weight / total AS share))"
    }
    nodes = aggregate(with_rarity, ["node", "pool", "class", "total"], collect_aggs)
    initial_slack = (1 - threshold) / (1 + threshold) + ROUNDING_TOLERANCE
    schema = to_arrow_schema(StructType.fromDDL(_PROFILES_SCHEMA))

    def build_profile_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = (
                _profile_expressions(batch[i : i + 1].to_pylist()[0], initial_slack)
                for i in range(len(batch))
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {name: profile[name] for name in schema.names}
                    for profile in profiles
                ],
                schema,
            )

    return MaterializedResult(
        salted_join(nodes, templates, ["pool"], "node", "left").mapInArrow(
            build_profile_batches, _PROFILES_SCHEMA
        ),
        "profiles",
    ).rows


def _build_inverted_index(
    profiles: DataFrame, tile_rows: int, tile_bytes: int
) -> DataFrame:
    """Return the (``key``, ``node``) postings whose ``slack`` plus the key's maximum slack is non-negative."""
    load_expr = f"greatest(1 / {tile_rows}, size(elements) * {_BYTES_PER_ELEMENT} / {tile_bytes}) AS load"
    postings_expr = (
        "inline(arrays_zip(slice(elements, 1, size(slacks)), slacks)) AS (key, slack)"
    )
    postings = profiles.selectExpr(
        "node", "xxhash64(class) AS mark", load_expr, postings_expr
    )
    max_slacks = MaterializedResult(
        aggregate(postings, ["key"], {"best": "max(slack)"}).where("best >= 0"),
        "best-slacks",
    )
    return (
        max_slacks.join_to(postings, "key", "node", "inner")
        .where("slack + best >= 0")
        .drop("best")
    )


def build_posting_tiles(
    profiles: DataFrame, tile_rows: int, tile_bytes: int
) -> DataFrame:
    """Assign profiles to tiles, each identified by a ``key`` and two ``block`` numbers, ``low`` and ``high``.

    The largest cluster in a posting list gets dedicated blocks that are never paired with each other, so its cost is
    linear in its size.
    """
    postings = _build_inverted_index(profiles, tile_rows, tile_bytes)
    cluster_loads = aggregate(postings, ["key", "mark"], {"load": "sum(load)"})
    block_aggs = {
        "largest": "max_by(mark, load)",
        "n_inside": "ceil(max(load))",
        "n_outside": "if(count(*) > 1, ceil(sum(load) - max(load)), 0)",
    }
    block_counts = MaterializedResult(
        aggregate(cluster_loads, ["key"], block_aggs).where("n_outside > 0"),
        "posting-shapes",
    )
    block_exprs = {
        "block": "if(mark = largest, n_outside + pmod(xxhash64(node), n_inside), pmod(xxhash64(node), n_outside))",
        "facing": "explode(sequence(0, n_outside - 1 + if(mark = largest, 0, n_inside)))",
    }
    assignments = with_columns(
        block_counts.join_to(postings, "key", "node", "inner"), block_exprs
    )
    tile_exprs = ["least(block, facing) AS low", "greatest(block, facing) AS high"]
    return assignments.selectExpr("key", *tile_exprs, "block", "node", "slack").join(
        profiles.drop("slacks"), "node"
    )


class _Tile(NamedTuple):
    """The profiles of one tile, sorted by descending slack, with elements encoded as zero-based IDs."""

    elements: Hashes
    weights: np.ndarray
    usual: np.ndarray
    totals: np.ndarray
    template_total: float

    def similarity(self, *pair: int) -> float:
        """Return the exact similarity of two texts. Template elements in neither profile form one shared element."""
        spans = [self.elements.span(text_index) for text_index in pair]
        element_ids = np.unique(
            np.concatenate([self.elements.values[span] for span in spans])
        )
        remaining_weight = self.template_total - self.usual[element_ids].sum()
        pair_weights = np.tile(
            np.append(self.usual[element_ids], remaining_weight), (2, 1)
        )
        for text_weights, span in zip(pair_weights, spans):
            text_weights[element_ids.searchsorted(self.elements.values[span])] = (
                self.weights[span]
            )
        return similarity_of_shared(
            *pair_weights[:, pair_weights.min(axis=0) > 0], *self.totals[list(pair)]
        )


def find_tile_edges(rows: pa.Table, threshold: float) -> pa.Table:
    """Return a minimal set of edges connecting the clusters of all similar texts on opposite sides of a tile.

    Each text probes only those that precede it in descending slack order and keep the combined slack non-negative.
    One vectorized pass then sums each pair's unshared weight, and the few pairs with slack left are verified exactly.
    """
    rows = rows.sort_by([("slack", "descending")])
    first_row, (values, offsets), costs = (
        rows[:1].to_pylist()[0],
        flatten_list_array(rows["elements"]),
        flatten_list_array(rows["costs"])[0],
    )
    elements = Hashes(pd.factorize(values)[0], offsets)
    template_weights, probe_costs = np.zeros((2, elements.values.max() + 1))
    template_weights[elements.values] = flatten_list_array(rows["usual"])[0]
    tile = _Tile(
        elements,
        flatten_list_array(rows["weights"])[0],
        template_weights,
        rows["total"].to_numpy(),
        first_row["template_total"],
    )
    blocks, slacks, last_slacks = (
        rows[name].to_numpy() for name in ("block", "slack", "last_slack")
    )
    cluster_ids = pd.factorize(rows["class"].to_numpy())[0]
    edges = []
    scan_limits = np.minimum(
        np.arange(len(rows)), np.searchsorted(-slacks, slacks, "right")
    )

    for probe_block, target_block in {
        (first_row["low"], first_row["high"]),
        (first_row["high"], first_row["low"]),
    }:
        targets = np.flatnonzero(blocks == target_block)
        target_mask = np.repeat(blocks == target_block, elements.sizes)
        target_element_ids = elements.values[target_mask]
        target_costs = costs[target_mask]
        starts = np.append(0, elements.sizes[targets].cumsum())
        for probe in np.flatnonzero(blocks == probe_block):
            if not (n := targets.searchsorted(scan_limits[probe])):
                continue
            probe_span = elements.span(probe)
            probe_costs[elements.values[probe_span]] = costs[probe_span]
            matched_costs = probe_costs.take(target_element_ids[: starts[n]])
            probe_costs[elements.values[probe_span]] = 0
            shared_costs = np.add.reduceat(
                matched_costs + target_costs[: starts[n]] * (matched_costs > 0),
                starts[:n],
            )
            candidates = targets[:n][
                last_slacks[probe] + last_slacks[targets[:n]] + shared_costs >= 0
            ]
            for candidate in candidates[cluster_ids[candidates] != cluster_ids[probe]]:
                if (
                    cluster_ids[candidate] != cluster_ids[probe]
                    and tile.similarity(probe, candidate)
                    >= threshold - ROUNDING_TOLERANCE
                ):
                    cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[
                        probe
                    ]
                    edges.append((probe, candidate))
    edge_array = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {
            name: rows["node"].take(indices)
            for name, indices in zip(("node", "other"), edge_array.T)
        }
    )
