"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are the text's terms and the probabilities of all preceding categories.
Each model is trained on out-of-fold probabilities from the preceding models, which are as uncertain as those it will
receive at inference time. The chain is fitted on a bounded sample of the labelled documents, using all their terms; an
L1 (lasso) penalty zeroes the weights of uninformative terms. Scoring is a single scan with no shuffle.

Texts are never truncated, and null is treated as empty. Extra columns of any name are ignored by ``fit`` and ``score``
and preserved by ``drop_rejected``. Empty input produces no rows, or a chain that scores every text 0.5.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.sql import array, literal, quote
from wattloom.llm.batches import (
    TEXT,
    sizes_to_offsets,
    flatten_list_array,
    map_texts,
    matrix_to_list_array,
    apply_text_kernel,
    to_list_array,
)
from wattloom.llm.logistic import SparseRows, fit_logistic, sigmoid
from wattloom.llm.words import (
    SPLIT_KEEP_SYMBOLS,
    Hashes,
    TokenizedTexts,
    count_distinct_hashes,
)
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project
from wattloom.sources.versions import VersionStore

# Byte lengths of the word prefixes that also count as terms, so inflected and obfuscated variants share features.
_STEM_LENGTHS = (4, 6)

_NO_FOLD = -1


class TrainingConfig(NamedTuple):
    """Hyperparameters for fitting a classifier chain.

    Attributes:
        max_examples: Maximum number of labelled documents to use, sampled by a hash of their id.
        folds: Number of folds for the out-of-fold probabilities.
        lasso: L1 penalty on the term weights.
        ridge: L2 penalty, applied to half the square of every weight.
    """

    max_examples: int = 8000
    folds: int = 3
    lasso: float = 0.3
    ridge: float = 0.01


class Terms(NamedTuple):
    """The distinct terms of each text as 32-bit hashes, with their term frequencies."""

    hashes: Hashes
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Extract the terms of each text: lowercase words, runs of symbols and the stems of both."""
        words = TokenizedTexts(pc.utf8_lower(texts), SPLIT_KEEP_SYMBOLS)
        distinct_hashes, counts = count_distinct_hashes(
            words.hashes(), *map(words.stems, _STEM_LENGTHS)
        )
        return cls(
            Hashes(distinct_hashes.values.astype(np.int32), distinct_hashes.bounds),
            counts.astype(np.int32),
        )

    def to_columns(self) -> list[pa.Array]:
        """Return the hashes and counts as two list columns with one row per text."""
        return [
            to_list_array(values, self.hashes.bounds)
            for values in (self.hashes.values, self.counts)
        ]


def _values(counts: np.ndarray) -> np.ndarray:
    """Convert term counts to log-scaled feature values."""
    return np.log2(1 + counts, dtype=np.float32)


def _add_intercept(upstream_probs: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(upstream_probs)), upstream_probs])


class CategoryModel(NamedTuple):
    """The linear model for one category, with weights for its terms, the intercept and the preceding categories."""

    vocabulary: pd.Index
    term_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, terms: Terms, upstream_probs: np.ndarray) -> np.ndarray:
        """Return this category's probability for each text."""
        columns = self.vocabulary.get_indexer(terms.hashes.values)
        in_vocabulary = Hashes(columns, terms.hashes.bounds).where(columns >= 0)
        features = SparseRows(
            in_vocabulary.bounds,
            in_vocabulary.values,
            _values(terms.counts[columns >= 0]),
            len(self.vocabulary),
        )
        return sigmoid(
            features.times(self.term_weights)
            + (_add_intercept(upstream_probs) * self.chain_weights).sum(axis=1)
        )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample documents with their per-category ``labels``, terms and ``fold``. Duplicate texts share a fold."""
    label_aggs = {"labels": array(f"avg(double({quote(name)}))" for name in categories)}
    valid_labels = aggregate(
        labels.where("doc_id IS NOT NULL"), ["doc_id"], label_aggs
    ).where("array_max(labels) IS NOT NULL")
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    labelled_docs = docs.select("doc_id", "text").join(
        sampled_labels.hint("broadcast"), "doc_id"
    )
    deduplicated_docs = aggregate(
        labelled_docs, sampled_labels.columns, {"text": f"max({TEXT})"}
    )
    docs_with_fold = with_columns(
        deduplicated_docs, {"fold": f"pmod(hash(text), {config.folds})"}
    )
    return map_texts(
        docs_with_fold,
        lambda texts: Terms.of(texts).to_columns(),
        "hashes array<int>, counts array<int>",
    )


class TrainingSample:
    """A bounded sample of labelled documents, stored as a sparse document-term matrix."""

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        config: TrainingConfig,
    ) -> None:
        examples = _sample_training_examples(docs, labels, categories, config).toArrow()
        order = pc.sort_indices(examples["doc_id"]).to_numpy()
        self.labels = flatten_list_array(examples["labels"])[0].reshape(
            len(examples), len(categories)
        )[order]
        self._folds = examples["fold"].to_numpy()[order]
        self._training = config

        def get_row_arrays(name: str) -> list[np.ndarray]:
            return [np.zeros(0, np.int32), *examples[name].to_numpy()[order]]

        self._vocabulary = np.sort(
            pc.unique(pc.list_flatten(examples["hashes"])).to_numpy()
        )
        columns = np.concatenate(
            [
                self._vocabulary.searchsorted(hashes).astype(np.int32)
                for hashes in get_row_arrays("hashes")
            ]
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(examples["hashes"]).to_numpy()[order]
        )
        self._inputs = SparseRows(
            offsets,
            columns,
            _values(np.concatenate(get_row_arrays("counts"))),
            len(self._vocabulary),
        )

    def _fit(
        self, upstream_probs: np.ndarray, holdout_fold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        labels = np.where(
            self._folds == holdout_fold, np.nan, self.labels[:, upstream_probs.shape[1]]
        )
        return fit_logistic(
            self._inputs,
            _add_intercept(upstream_probs),
            labels,
            self._training.lasso,
            self._training.ridge,
        )

    def link(self, upstream_probs: np.ndarray) -> CategoryModel:
        """Fit the next category's model, given one column of ``upstream_probs`` per preceding category."""
        weights, chain_weights = self._fit(upstream_probs, _NO_FOLD)
        return CategoryModel(
            pd.Index(self._vocabulary[weights != 0]),
            weights[weights != 0],
            chain_weights,
        )

    def out_of_fold(self, upstream_probs: np.ndarray) -> np.ndarray:
        """Return the next category's probability for each text, from a model trained without it or its duplicates."""
        probabilities = np.zeros(len(upstream_probs))
        for fold in range(self._training.folds):
            weights, chain_weights = self._fit(upstream_probs, fold)
            fold_probs = sigmoid(
                self._inputs.times(weights)
                + _add_intercept(upstream_probs) @ chain_weights
            )
            probabilities = np.where(self._folds == fold, fold_probs, probabilities)
        return probabilities


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one model per category, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityChain":
        """Fit the chain on ``labels``, which has ``doc_id`` and a 0/1 column for each category.

        A null label excludes the document from that category only, and a null id excludes it from all. For duplicate
        ids, the labels are averaged and the lexicographically greatest text is used. A category with no labels
        scores every text 0.5.
        """
        sample = TrainingSample(docs, labels, categories, config)
        upstream_probs = np.zeros((len(sample.labels), 0))
        models = [sample.link(upstream_probs)]
        while len(models) < len(categories):
            upstream_probs = np.column_stack(
                [upstream_probs, sample.out_of_fold(upstream_probs)]
            )
            models.append(sample.link(upstream_probs))
        return cls(tuple(categories), tuple(models))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the chain to ``folder``, replacing any previous version."""
        serialized_models = [
            [field.tolist() for field in model] for model in self.links
        ]
        VersionStore(spark, folder).begin().complete(
            {"categories": self.categories, "links": serialized_models}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityChain":
        """Load the latest chain saved in ``folder``."""
        metadata = VersionStore(spark, folder).newest().notes
        models = (
            CategoryModel(pd.Index(terms, np.int32), *map(np.array, weights))
            for terms, *weights in metadata["links"]
        )
        return cls(tuple(metadata["categories"]), tuple(models))

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        terms = Terms.of(texts)
        probabilities = np.zeros((len(texts), 0))
        for model in self.links:
            probabilities = np.column_stack(
                [probabilities, model.predict(terms, probabilities)]
            )
        return probabilities

    def _positions(self, reject_categories: Sequence[str] | None) -> list[int]:
        return [
            self.categories.index(name) for name in reject_categories or self.categories
        ]

    def score(
        self,
        docs: DataFrame,
        reject_categories: Sequence[str] | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Return ``doc_id``, ``rejected`` and one ``<category>_probability`` per category for each input row.

        A text is rejected if its probability for any of ``reject_categories`` (all by default) is strictly greater
        than ``threshold``. Null and empty texts are scored as having no terms.
        """
        scored_df = map_texts(
            docs.select("doc_id", "text"),
            lambda texts: [matrix_to_list_array(self._probabilities(texts))],
            "chances array<double>",
        )
        rejected_expr = " OR ".join(
            f"chances[{index}] > {literal(threshold)}"
            for index in self._positions(reject_categories)
        )
        probability_exprs = {
            f"{name}_probability": f"chances[{index}]"
            for index, name in enumerate(self.categories)
        }
        return project(
            scored_df, ["doc_id"], {"rejected": rejected_expr} | probability_exprs
        )

    def drop_rejected(
        self,
        docs: DataFrame,
        reject_categories: Sequence[str] | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Filter out the rows that ``score`` rejects, preserving all columns."""
        category_indices = self._positions(reject_categories)

        def is_accepted(texts: pa.Array) -> pa.Array:
            return pa.array(
                (self._probabilities(texts)[:, category_indices] <= threshold).all(
                    axis=1
                )
            )

        return docs.where(apply_text_kernel(is_accepted, "boolean"))
