"""Bloom filters over 64-bit hashes, built with Spark and broadcast for map-side probing.

Each hash sets four bits in a single 64-bit word. The broadcast filter is folded down to at most ``max_bytes``.
Inserting too many hashes for that size raises the false positive rate but never causes false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.tables import MaterializedResult
from wattloom.llm.words import mix64
from wattloom.operators.aggregates import aggregate

MAX_BYTES = 64 << 20

_BITS_PER_HASH = 4
_WORDS_PER_TASK = 2_000_000
_WORDS_SCHEMA = "word bigint, once bigint, twice bigint"


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _locate_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each hash in a filter of ``size`` words."""
    mixed = mix64(hashes.view(np.uint64))
    masks = np.zeros(len(hashes), np.uint64)
    for _ in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << (mixed & 63)
        mixed >>= 6
    return hashes.view(np.int64) & (size - 1), masks.view(np.int64)


def _merge_words(
    indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    """Merge entries by word index. A bit set in the ``once`` masks of two entries is also set in ``twice``."""
    order = np.argsort(indices)
    indices = indices[order]
    once = once[order]
    twice = twice[order]
    step = 1
    while (is_same_word := indices[step:] == indices[:-step]).any():
        twice[:-step] |= np.where(
            is_same_word, twice[step:] | once[step:] & once[:-step], 0
        )
        once[:-step] |= np.where(is_same_word, once[step:], 0)
        step *= 2
    is_first = np.diff(indices, prepend=-1) != 0
    return pa.record_batch(
        {"word": indices[is_first], "once": once[is_first], "twice": twice[is_first]}
    )


def _build_partial_filters(df: DataFrame, key: str, size: int) -> DataFrame:
    """Build a sparse partial filter for each Arrow batch, with one row per non-zero word."""

    def insert_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, masks = _locate_bits(batch[0].to_numpy(), size)
            yield _merge_words(indices, masks, np.zeros_like(masks))

    return df.selectExpr(f"{key} AS hash").mapInArrow(insert_hashes, _WORDS_SCHEMA)


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        yield _merge_words(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )


def _might_contain(words: Broadcast, hashes: np.ndarray) -> np.ndarray:
    indices, masks = _locate_bits(hashes, len(words.value))
    return words.value[indices] & masks == masks


class BloomFilter:
    """A probabilistic set of hashes with no false negatives. Each ``key`` is a SQL expression for a non-null hash.

    ``may_hold`` is the probe function to send to executors. It returns false for hashes definitely not in the set.
    """

    def __init__(self, words: DataFrame, bits: str, size: int, max_bytes: int) -> None:
        size = min(size, _next_power_of_two(max_bytes // 16 + 1))
        folded = words.selectExpr(f"word & {size - 1} AS word", bits)
        merged = aggregate(folded, ["word"], {"bits": f"bit_or({bits})"}).toArrow()
        bitset = np.zeros(size, np.int64)
        bitset[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        self.may_hold = partial(
            _might_contain, words.sparkSession.sparkContext.broadcast(bitset)
        )

    @classmethod
    def of(
        cls, df: DataFrame, key: str, expected_rows: int, max_bytes: int = MAX_BYTES
    ) -> "BloomFilter":
        """Build a filter of all keys in ``df``, sized for about ``expected_rows`` rows."""
        size = _next_power_of_two(4 * expected_rows)
        return cls(_build_partial_filters(df, key, size), "once", size, max_bytes)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: str, expected_rows: int, max_bytes: int = MAX_BYTES
    ) -> "BloomFilter":
        """Build a filter of the duplicate keys in ``df``, sized for about ``expected_rows`` rows.

        Uses a distributed counting Bloom filter with one word per row and counters that saturate at two. Only
        bits set twice are collected, so the broadcast size scales with the duplicates rather than the row count.
        """
        size = _next_power_of_two(expected_rows)
        partitioned = _build_partial_filters(df, key, size).repartition(
            expected_rows // _WORDS_PER_TASK + 1, "word"
        )
        duplicates = MaterializedResult(
            partitioned.mapInArrow(_merge_batches, _WORDS_SCHEMA)
            .where("twice != 0")
            .drop("once"),
            "repeated-bits",
        )
        return cls(
            duplicates.rows,
            "twice",
            min(size, _next_power_of_two(duplicates.count)),
            max_bytes,
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key is definitely absent and rows whose key may be present, with no shuffle."""
        probe = self.may_hold

        @F.arrow_udf("boolean")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(probe(hashes.to_numpy()))

        # Mark the UDF nondeterministic so the optimizer does not copy the predicate to the other side of later joins.
        is_candidate = might_contain.asNondeterministic()(F.expr(key))
        return df.where(~is_candidate), df.where(is_candidate)
