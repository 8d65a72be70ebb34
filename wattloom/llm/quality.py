"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularized-leader (FTRL).

In each training round, every shard of the labeled documents computes its gradient, Spark sums the gradients, and the
sum updates a single shared FTRL-Proximal state (McMahan et al., 2013). Gradients are summed as integers, so the model
is independent of the shard count, and an n-gram seen at most once per shard is learned as well as on a single machine.

Scores depend only on ``text``. Texts are never truncated, and null is treated as empty. Extra columns are ignored
regardless of name. Scoring an empty table returns no rows; training on one gives a model that scores every text 0.5.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.batches import VALID_TEXT, map_texts, split_batches
from wattloom.llm.logistic import SparseRows, sigmoid
from wattloom.llm.tables import MaterializedResult
from wattloom.llm.words import (
    GOLDEN_GAMMA,
    SPLIT_KEEP_SYMBOLS,
    Hashes,
    TokenizedTexts,
    mix64,
    hash_ngrams,
    count_distinct_hashes,
)
from wattloom.operators.aggregates import aggregate
from wattloom.sources.files import scratch_scope
from wattloom.sources.saved_tables import LARGE_ROW_WRITE_OPTIONS
from wattloom.sources.versions import VersionStore

# Value of each document-level summary feature. The n-gram features have an L2 norm of 1.
_SUMMARY_FEATURE_VALUE = 0.25

# Gradients are quantized to multiples of this unit and shuffled in this many compressed parts, each summed separately.
_GRADIENT_UNIT = 2.0**-20
_GRADIENT_PARTS = 4
_GRADIENTS_SCHEMA = "part int, sums binary"

# Each batch of examples is stored as one row, with these arrays serialized as binary columns.
_PACKED_DTYPES = {
    "bounds": np.int64,
    "columns": np.int32,
    "values": np.float32,
    "labels": np.float64,
}


class HashedNgramFeatures(NamedTuple):
    """N-grams of up to ``longest_ngram`` lowercase words or symbol runs, hashed into ``2 ** bits`` buckets."""

    longest_ngram: int = 2
    bits: int = 20

    def of(self, texts: pa.Array) -> SparseRows:
        """Return a sparse feature vector per text, holding the square root of each n-gram's relative frequency.

        Individual n-grams cannot show that a text is short or repetitive, so two extra features encode its binned
        length and its binned ratio of distinct n-grams. A third serves as the intercept.
        """
        word_hashes = TokenizedTexts(pc.utf8_lower(texts), SPLIT_KEEP_SYMBOLS).hashes()
        ngrams = [
            hash_ngrams(word_hashes, length)
            for length in range(1, self.longest_ngram + 1)
        ]
        buckets, counts = count_distinct_hashes(
            *(Hashes(self._slots(ngram.values), ngram.bounds) for ngram in ngrams)
        )
        totals = np.maximum(sum(ngram.sizes for ngram in ngrams), 1)
        values = np.sqrt(counts / np.repeat(totals, buckets.sizes))

        bins = np.column_stack(
            [np.zeros(len(texts)), 2 * np.log2(totals), 16 * buckets.sizes / totals]
        )
        width = bins.shape[1]
        summary_buckets = self._slots(
            mix64(
                (width * bins.astype(np.uint64) + np.arange(width, dtype=np.uint64))
                * GOLDEN_GAMMA
            )
        )
        row_ends = np.repeat(buckets.bounds[1:], width)
        indices = np.insert(buckets.values, row_ends, summary_buckets.ravel()).astype(
            np.int32
        )
        bounds = buckets.bounds + width * np.arange(len(texts) + 1)
        return SparseRows(
            bounds,
            indices,
            np.insert(values, row_ends, _SUMMARY_FEATURE_VALUE).astype(np.float32),
            1 << self.bits,
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self.bits)


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    rounds: int = 20

    def learn(
        self, gradient_fn: Callable[[np.ndarray], np.ndarray], n_features: int
    ) -> np.ndarray:
        """Fit ``n_features`` weights by minimizing a loss, given its gradient function, plus an L1 penalty.

        Round t has weight t. The result is the weighted average of the iterates, and each gradient is evaluated at
        the predicted next average. This acceleration (Joulani et al., 2020) is why a few rounds are enough.
        """
        z, grad_norms, iterate, average = np.zeros((4, n_features))
        for t in range(1, self.rounds + 1):
            total_weight = t * (t + 1) / 2
            gradient = t * gradient_fn(average + t / total_weight * (iterate - average))
            new_norms = np.hypot(grad_norms, gradient)
            z = z + gradient - (new_norms - grad_norms) / self.alpha * iterate
            grad_norms = new_norms
            iterate = (z.clip(-total_weight * self.l1, total_weight * self.l1) - z) / (
                (self.beta + grad_norms) / self.alpha + self.l2
            )
            average = average + t / total_weight * (iterate - average)
        return average


def _pack_examples(
    docs: DataFrame, labels: DataFrame, features: HashedNgramFeatures
) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    targets = MaterializedResult(
        aggregate(valid_labels, ["doc_id"], {"label": "avg(double(quality))"}),
        "quality-labels",
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            arrays = features.of(batch["text"])._asdict() | {
                "labels": batch["label"].to_numpy()
            }
            packed = {
                name: [arrays[name].astype(dtype).tobytes()]
                for name, dtype in _PACKED_DTYPES.items()
            }
            yield pa.record_batch(
                packed | {"bytes": [sum(len(value) for (value,) in packed.values())]}
            )

    examples = targets.join_to(docs.select("doc_id", "text"), "doc_id", "text", "inner")
    schema = ", ".join(
        [*(f"`{name}` binary" for name in _PACKED_DTYPES), "bytes bigint"]
    )
    packed_df = examples.selectExpr("label", f"{VALID_TEXT} AS text").mapInArrow(
        pack_batches, schema
    )
    return MaterializedResult(
        packed_df,
        "quality-examples",
        options=LARGE_ROW_WRITE_OPTIONS | {"compression": "zstd"},
    ).rows


def _serialize_gradients(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part, part_sums in enumerate(sums.reshape(_GRADIENT_PARTS, -1)):
        if part_sums.any():
            yield pa.record_batch(
                {
                    "part": np.int32([part]),
                    "sums": [pa.compress(part_sums, "zstd", asbytes=True)],
                }
            )


def _sum_gradients(batches: Iterable[pa.RecordBatch], n_features: int) -> np.ndarray:
    sums = np.zeros((_GRADIENT_PARTS, n_features // _GRADIENT_PARTS), np.int64)
    for row in (row for batch in batches for row in batch.to_pylist()):
        sums[row["part"]] += np.frombuffer(
            pa.decompress(row["sums"], sums[0].nbytes, "zstd"), np.int64
        )
    return sums.ravel()


def _compute_gradient(
    examples: DataFrame, n_shards: int, weights: np.ndarray
) -> np.ndarray:
    """Compute the log-loss gradient. One vector is broadcast and one collected, regardless of the example count."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(
        weights.astype(np.float32)
    )
    n_features = len(weights)

    def compute_shard_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_features, np.int64)
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            *csr_arrays, labels = (
                np.frombuffer(row[name][0].as_py(), dtype)
                for name, dtype in _PACKED_DTYPES.items()
            )
            inputs = SparseRows(*csr_arrays, n_features)
            errors = np.repeat(
                (sigmoid(inputs.times(broadcast_weights.value)) - labels)
                / _GRADIENT_UNIT,
                np.diff(inputs.bounds),
            )
            np.add.at(
                sums, inputs.columns, np.rint(errors * inputs.values).astype(np.int64)
            )
        return _serialize_gradients(sums)

    partial_sums = examples.coalesce(n_shards).mapInArrow(
        compute_shard_gradient, _GRADIENTS_SCHEMA
    )
    if n_shards > 1:
        by_part = partial_sums.repartitionById(_GRADIENT_PARTS, "part")
        partial_sums = by_part.mapInArrow(
            lambda batches: _serialize_gradients(_sum_gradients(batches, n_features)),
            _GRADIENTS_SCHEMA,
        )
    total = _sum_gradients(partial_sums.toArrow().to_batches(), n_features)
    broadcast_weights.destroy()
    return total * _GRADIENT_UNIT


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash bucket of ``features``."""

    features: HashedNgramFeatures
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        features: HashedNgramFeatures = HashedNgramFeatures(),
        learner: FtrlConfig = FtrlConfig(),
        shard_bytes: int = 128 << 20,
    ) -> "QualityModel":
        """Train on all documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Null ids and null labels are ignored, multiple labels for one id are averaged, and duplicate documents count as
        separate examples. Each shard streams about ``shard_bytes`` of features; shard size does not affect the weights.
        """
        with scratch_scope():
            examples = _pack_examples(docs, labels, features)
            n_shards = examples.selectExpr(
                f"coalesce(sum(bytes), 0) DIV {shard_bytes:d} + 1"
            ).first()[0]
            weights = learner.learn(
                lambda w: _compute_gradient(examples, n_shards, w), 1 << features.bits
            )
        return cls(features, weights.astype(np.float32))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the nonzero weights, replacing any previous model in ``folder``."""
        indices = np.flatnonzero(self.weights)
        metadata = {
            "features": self.features,
            "slots": indices.tolist(),
            "weights": self.weights[indices].tolist(),
        }
        VersionStore(spark, folder).begin().complete(metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load the latest model saved in ``folder``."""
        metadata = VersionStore(spark, folder).newest().notes
        features = HashedNgramFeatures(*metadata["features"])
        weights = np.zeros(1 << features.bits, np.float32)
        weights[metadata["slots"]] = metadata["weights"]
        return cls(features, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (the probability of label 1) for each row, including null and empty texts."""
        features = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> list[np.ndarray]:
            return [sigmoid(features.of(texts).times(broadcast_weights.value))]

        return map_texts(docs.select("doc_id", "text"), predict_proba, "score double")
