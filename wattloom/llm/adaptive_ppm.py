"""Adaptive prediction by partial matching (PPM), which starts each text with an empty trie and updates it online.

Escapes and exclusion work as in ``ppm``. The code length measures how compressible a text is: repetitive boilerplate
costs well under one bit per byte, and random characters cost more than prose. No training corpus or shuffle is needed.

The trie is not built byte by byte. A node's count at any position equals its number of earlier visits, so one sorted
array per depth supports vectorised lookups for all positions.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.batches import sizes_to_offsets, map_texts, offsets_to_segment_ids
from wattloom.llm.ppm import ALPHABET_SIZE, make_byte_key_extractor
from wattloom.llm.words import Hashes


class _NodeVisits:
    """A sorted index of the positions at which each trie node of one depth was visited."""

    def __init__(self, nodes: np.ndarray, positions: np.ndarray) -> None:
        self._nodes, self._stride = nodes, len(nodes)
        self._stamps = np.sort(nodes[positions] * self._stride + positions)
        self._starts = sizes_to_offsets(
            np.bincount(nodes[positions], minlength=nodes.max() + 1)
        )

    def count(self, positions: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Count visits to the node at each of ``positions`` prior to the corresponding position in ``before``."""
        nodes = self._nodes[positions]
        return (
            np.searchsorted(self._stamps, nodes * self._stride + before)
            - self._starts[nodes]
        )

    def earlier(self, positions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the indices of ``positions`` after their node's n-th visit, and that visit's position."""
        counts = self.count(positions, positions)
        indices = np.arange(len(positions))
        for visit in range(counts.max(initial=0)):
            indices = indices[counts[indices] > visit]
            yield indices, self._stamps[
                self._starts[self._nodes[positions[indices]]] + visit
            ] % self._stride


def _children(nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return pd.factorize(nodes * ALPHABET_SIZE + symbols % ALPHABET_SIZE)[0]


def _code_lengths(keys: Hashes, order: int) -> np.ndarray:
    """Return each text's code length in bits. Only positions that escape a context back off to the next shorter one."""
    packed = keys.values.view(np.int64)
    all_positions = np.arange(len(keys.values))
    contexts = [offsets_to_segment_ids(keys.bounds)]
    for depth in range(1, order + 1):
        contexts.append(_children(contexts[-1], packed >> 8 * depth))

    bits = np.zeros(len(packed))
    uncoded = all_positions
    escapes = _NodeVisits(contexts[-1], all_positions[:0])
    for context in reversed(contexts):
        edges = _NodeVisits(_children(context, packed), all_positions)
        symbol_counts = edges.count(uncoded, uncoded)
        context_counts = _NodeVisits(context, all_positions).count(uncoded, uncoded)
        # Each earlier escape from the longer context added one symbol to it, which is now excluded.
        for indices, escape_positions in escapes.earlier(uncoded):
            context_counts[indices] -= edges.count(escape_positions, uncoded[indices])
        num_excluded = escapes.count(uncoded, uncoded)
        escapes = _NodeVisits(context, uncoded[symbol_counts == 0])
        escape_counts = np.maximum(escapes.count(uncoded, uncoded) - num_excluded, 1)
        bits[uncoded] += np.log2(
            (context_counts + escape_counts)
            / np.where(symbol_counts > 0, symbol_counts, escape_counts)
        )
        uncoded = uncoded[symbol_counts == 0]
    bits[uncoded] += np.log2(ALPHABET_SIZE - escapes.count(uncoded, uncoded))
    return np.add.reduceat(bits, keys.bounds[:-1])


def adaptive_code_lengths(
    docs: DataFrame, order: int = 4, *, fold_case: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``byte_length``, ``bits`` and ``bits_per_byte`` for each input row.

    ``byte_length`` includes a one-byte end-of-text marker. Null or empty text has only that marker, which costs 8 bits.
    Each text is encoded independently and in full, using memory proportional to its length, so duplicate rows get the
    same score. Extra columns are ignored, and empty input produces an empty result.
    """
    extract_keys = make_byte_key_extractor(order, fold_case)

    def compute_lengths(texts: pa.Array) -> list[np.ndarray]:
        keys = extract_keys(texts)
        return [keys.sizes, _code_lengths(keys, order)]

    lengths_df = map_texts(
        docs.select("doc_id", "text"),
        compute_lengths,
        "byte_length bigint, bits double",
    )
    return lengths_df.selectExpr("*", "bits / byte_length AS bits_per_byte")
