"""Counting and scoring for language models whose log probability is a sum of one weight per key.

A key is a word or a byte with its context. The key table grows with the corpus and is never pruned. A bounded number
of the most frequent keys are broadcast and scored map-side. Only the remaining occurrences are shuffled and joined to
the table, which avoids skew from hot keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wattloom.llm.batches import VALID_TEXT, map_texts, split_batches, to_list_array
from wattloom.llm.tables import MaterializedResult
from wattloom.llm.words import Hashes
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project
from wattloom.operators.joins import union_by_name

# Every text has at least one key, for the end-of-text marker.
KeyExtractor = Callable[[pa.Array], Hashes]

MAX_FREQUENT_KEYS = 500_000

# A task merges and flushes its buffered counts once it has this many.
_MAX_BUFFERED_COUNTS = 1_000_000


def _merge_counts(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, counts = map(np.concatenate, zip(*buffer, strict=True))
    codes, unique_keys = pd.factorize(keys.view(np.int64))
    return pa.record_batch(
        {"key": unique_keys, "count": np.bincount(codes, counts).astype(np.int64)}
    )


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the ``count`` of each ``key`` across all texts. Counts are pre-aggregated per task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in split_batches(batches):
            buffer.append(
                np.unique(extract_keys(batch["text"]).values, return_counts=True)
            )
            if (
                buffer_size := buffer_size + len(buffer[-1][0])
            ) >= _MAX_BUFFERED_COUNTS:
                yield _merge_counts(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = docs.selectExpr(f"{VALID_TEXT} AS text").mapInArrow(
        count_partition, "key bigint, count bigint"
    )
    return aggregate(partial_counts, ["key"], {"count": "sum(count)"})


@dataclass(frozen=True)
class AdditiveModel(ABC):
    """A model with a ``table`` of each known ``key`` and its ``count``, and a SQL expression for the key's ``weight``."""

    keys_of: KeyExtractor
    table: MaterializedResult
    weight: str

    @abstractmethod
    def weigh_unknown(self, keys: DataFrame) -> DataFrame:
        """Convert occurrences (``row``, ``key``) of unknown keys into additive score terms (``row``, ``weight``)."""

    def frequent(self, max_keys: int) -> Broadcast:
        """Broadcast an index of up to ``max_keys`` most frequent keys, and their weights with a trailing 0 for misses."""
        bucket_expr = "floor(log2(count))"
        histogram = aggregate(
            self.table.rows.selectExpr(f"{bucket_expr} AS octave"),
            ["octave"],
            {"size": "count(*)"},
        ).collect()
        min_bucket = next(
            bucket
            for bucket in range(65)
            if sum(row.size for row in histogram if row.octave >= bucket) <= max_keys
        )
        top_keys = (
            self.table.rows.where(f"{bucket_expr} >= {min_bucket}")
            .selectExpr("key", f"{self.weight} AS weight")
            .toArrow()
        )
        lookup = pd.Index(top_keys["key"].to_numpy()), np.append(
            top_keys["weight"].to_numpy(), 0
        )
        return self.table.rows.sparkSession.sparkContext.broadcast(lookup)

    def rare_terms(self, keys: DataFrame) -> DataFrame:
        """Convert key occurrences (``row``, ``key``) into partial sums (``row``, ``known``, ``weight``)."""
        weighted_df = self.table.join_to(
            keys, "key", "row", columns=["key", f"{self.weight} AS weight"], width=4
        )
        agg_exprs = {
            "unknown": "collect_list(key) FILTER (WHERE weight IS NULL)",
            "known": "count(weight)",
            "weight": "sum(weight)",
        }
        totals_df = MaterializedResult(
            aggregate(weighted_df, ["row"], agg_exprs), "rare-keys"
        ).rows
        unknown_df = self.weigh_unknown(
            totals_df.selectExpr("row", "explode(unknown) AS key")
        )
        return union_by_name([totals_df.drop("unknown"), unknown_df])


def score_texts(
    docs: DataFrame,
    models: Mapping[str, AdditiveModel],
    frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Score each input row with all models in a single scan, returning ``doc_id`` and three columns per model.

    ``<name>_length`` is the number of keys in the text, ``<name>_known`` is the number the model has seen, and
    ``<name>_score`` is the text's log10 probability. Null or empty text has only the end-of-text key. Duplicate rows
    and ids are scored independently, and text is never truncated. Extra columns of any name are ignored, and empty
    input produces an empty result. ``frequent_keys`` limits the broadcast size and does not affect the result.
    """
    lookups = [
        (model.keys_of, model.frequent(frequent_keys)) for model in models.values()
    ]

    def score_frequent_keys(texts: pa.Array) -> list:
        columns = []
        for extract_keys, lookup in lookups:
            keys, (index, weights) = extract_keys(texts), lookup.value
            positions = index.get_indexer(keys.values.view(np.int64))
            rare_keys = keys.where(positions < 0)
            scores = np.add.reduceat(weights[positions], keys.bounds[:-1])
            columns += [
                keys.sizes,
                keys.sizes - rare_keys.sizes,
                scores,
                to_list_array(*rare_keys),
            ]
        return columns

    schema_fields = (
        f"{name}_length long, {name}_known long, {name}_score double, {name}_rare array<long>"
        for name in models
    )
    scored_df = map_texts(
        docs.select("doc_id", "text"), score_frequent_keys, ", ".join(schema_fields)
    )
    materialized_df = MaterializedResult(
        with_columns(scored_df, {"row": "monotonically_increasing_id()"}),
        "frequent-keys",
    ).rows
    partial_scores = [materialized_df]
    for name, model in models.items():
        rare_df = model.rare_terms(
            materialized_df.selectExpr("row", f"explode({name}_rare) AS key")
        )
        partial_scores.append(
            project(
                rare_df, ["row"], {f"{name}_known": "known", f"{name}_score": "weight"}
            )
        )
    agg_exprs = {
        f"{name}_{metric}": f"sum({name}_{metric})"
        for name in models
        for metric in ("length", "known", "score")
    }
    return aggregate(
        union_by_name(partial_scores), ["row"], {"doc_id": "max(doc_id)"} | agg_exprs
    ).drop("row")
