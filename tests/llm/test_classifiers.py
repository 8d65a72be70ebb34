"""Tests for the quality and toxicity classifiers, evaluated on held-out documents.

The toxic words in the small corpora are synthetic.
"""

import math
import os
import random
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    random_words,
    with_conflicting_columns,
    disable_broadcasts,
)
from tests.support import collect_sorted_rows, session_settings, table
from wattloom.llm import queries
from wattloom.llm.logistic import SparseRows, fit_logistic, sigmoid
from wattloom.llm.quality import FtrlConfig, QualityModel
from wattloom.llm.toxicity import TrainingSample, ToxicityChain, TrainingConfig

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
EDGE_CASE_ROWS = [
    (None, "w1 w2"),
    (1, None),
    (2, ""),
    (3, "w3"),
    (3, "w3"),
    (4, random_words(1, 200_000, vocabulary=50)),
]


def _assert_edge_case_scores(scores: list[tuple]) -> None:
    ids, values = zip(*scores)
    assert ids == (None, 1, 2, 3, 3, 4)
    assert (
        all(0 <= value <= 1 for value in values)
        and values[1] == values[2]
        and values[3] == values[4]
    )


def mix_hash(value: int) -> int:
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


@cache
def word_hash(word: bytes) -> int:
    chunks = (
        (word[offset : offset + 8].rjust(8, b"\0"), len(word) - offset)
        for offset in range(0, len(word), 8)
    )
    return (
        sum(
            mix_hash(int.from_bytes(chunk, "little") + remaining * GOLDEN_RATIO_64)
            for chunk, remaining in chunks
        )
        % 2**64
    )


def tokenize_words(text: str | None) -> list[bytes]:
    word_chars = "0-9a-z\u00c0-\u1fff\u3000-\U0010ffff"
    whitespace = " \t-\r"
    return [
        word.encode()
        for word in re.findall(
            f"[{word_chars}]+|[^{word_chars}{whitespace}]+", (text or "").lower()
        )
    ]


def quality_features(text: str | None) -> list[tuple[int, float]]:
    hashes = list(map(word_hash, tokenize_words(text)))
    counts = Counter(
        mix_hash(ngram) >> 44
        for ngram in hashes
        + [a * GOLDEN_RATIO_64 + b for a, b in zip(hashes, hashes[1:])]
    )
    total = max(counts.total(), 1)
    bins = enumerate([0, int(2 * math.log2(total)), 16 * len(counts) // total])
    summary_features = [
        (mix_hash((3 * value + i) * GOLDEN_RATIO_64) >> 44, 0.25) for i, value in bins
    ]
    return [
        (index, math.sqrt(count / total)) for index, count in counts.items()
    ] + summary_features


def toxicity_terms(text: str | None) -> dict[int, float]:
    words = tokenize_words(text)
    prefix_hashes = [
        ~word_hash(word[:length])
        for word in words
        for length in (4, 6)
        if len(word) > length
    ]
    counts = Counter(
        (term + 2**31) % 2**32 - 2**31
        for term in [*map(word_hash, words), *prefix_hashes]
    )
    return {term: math.log2(1 + count) for term, count in counts.items()}


@pytest.fixture(scope="module")
def quality_scores(spark, small_folder):
    docs, labels = (
        queries.read_table(spark, small_folder, name)
        for name in ("documents", "labels")
    )
    return (
        queries.quality_scores(spark, small_folder)
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
        .toPandas()
    )


class TestQuality:
    def test_ftrl_updates_match_published_algorithm(self):
        rng = np.random.default_rng(1)
        learner = FtrlConfig(alpha=0.5, beta=1, l1=1.5, l2=0.2, rounds=30)
        features = rng.normal(size=(40, 8))
        labels = rng.integers(2, size=40)
        z = [0.0] * 8
        n = [0.0] * 8
        iterates = [np.zeros(8)]

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            return (1 / (1 + np.exp(-features @ weights)) - labels) @ features

        def compute_weight(i: int, l1: float) -> float:
            return (
                0
                if abs(z[i]) <= l1
                else -(z[i] - math.copysign(l1, z[i]))
                / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
            )

        for step in range(1, 31):
            step_weights = range(1, step + 1)
            for i, g in enumerate(
                step
                * compute_gradient(
                    np.average(iterates[1:] + iterates[-1:], 0, step_weights)
                )
            ):
                z[i] += (
                    g
                    - (math.sqrt(n[i] + g * g) - math.sqrt(n[i]))
                    / 0.5
                    * iterates[-1][i]
                )
                n[i] += g * g
            iterates.append(
                [compute_weight(i, 1.5 * sum(step_weights)) for i in range(8)]
            )
        learned_weights = learner.learn(compute_gradient, 8)
        assert learned_weights == pytest.approx(
            np.average(iterates[1:], 0, step_weights)
        )
        assert 0 < np.count_nonzero(learned_weights) < 8

    def test_held_out_accuracy(self, quality_scores):
        held_out = quality_scores[
            quality_scores.held_out & quality_scores.quality.notna()
        ]
        recalls = (
            (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
        )
        assert len(held_out) > 100 and recalls[1] > 0.98 and recalls[0] > 0.85

    def test_query_matches_reference_implementation(self, quality_scores):
        rows = [
            tuple(map(np.array, zip(*quality_features(text))))
            for text in quality_scores.text
        ]
        held_out = [
            zlib.crc32(str(doc_id).encode()) % 3 == 1
            for doc_id in quality_scores.doc_id
        ]

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            gradient = np.zeros(len(weights))
            for (indices, values), label, is_held_out in zip(
                rows, quality_scores.quality, held_out
            ):
                if not (is_held_out or math.isnan(label)):
                    np.add.at(
                        gradient,
                        indices,
                        (sigmoid(weights[indices] @ values) - label) * values,
                    )
            return gradient

        weights = FtrlConfig().learn(compute_gradient, 2**20)
        assert quality_scores.held_out.tolist() == held_out
        expected = [sigmoid(weights[indices] @ values) for indices, values in rows]
        assert quality_scores.score.tolist() == pytest.approx(expected, abs=1e-3)

    def test_learns_rare_features_regardless_of_shard_count(self, spark, tmp_path):
        rng = random.Random(3)
        labels = [(n, int(rng.random() > 0.3)) for n in range(22_000)]
        rare_terms = [f"cue{i}" for i in range(600)]
        rows = [
            (
                n,
                (
                    random_words(n, 60)
                    if label
                    else random_words(n, 58) + rng.choices(rare_terms, k=2)
                ),
            )
            for n, label in labels
        ]
        docs = documents(spark, rows)
        train_labels = table(spark, "doc_id bigint, quality int", labels[:20_000])
        QualityModel.fit(docs, train_labels).save(spark, str(tmp_path))
        partition_settings = dict.fromkeys(
            ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"], "20"
        )
        with disable_broadcasts(spark), session_settings(
            spark, partition_settings | {"spark.sql.adaptive.enabled": "false"}
        ):
            sharded_model = QualityModel.fit(
                docs.repartition(5), train_labels.repartition(3), shard_bytes=1_000_000
            )
        assert (
            sharded_model.weights == QualityModel.load(spark, str(tmp_path)).weights
        ).all()

        is_positive = np.array(labels)[20_000:, 1] == 1
        is_accepted = (
            np.array(
                collect_sorted_rows(sharded_model.score(docs.where("doc_id >= 20000")))
            )[:, 1]
            >= 0.5
        )
        assert (
            is_accepted[is_positive].mean() > 0.95
            and is_accepted[~is_positive].mean() < 0.2
        )

    def test_edge_case_rows(self, spark):
        docs = documents(spark, EDGE_CASE_ROWS)
        rows = [(None, 1), (1, 0), (2, None), (3, 0), (3, 1), (4, 1), (9, 1)]
        labels = table(spark, "doc_id bigint, quality int", rows)
        model = QualityModel.fit(
            docs, with_conflicting_columns(labels), learner=FtrlConfig(rounds=3)
        )
        _assert_edge_case_scores(collect_sorted_rows(model.score(docs)))

    def test_empty_tables(self, spark):
        labels = table(spark, "doc_id bigint, quality int", [])
        model = QualityModel.fit(
            documents(spark, []), labels, learner=FtrlConfig(rounds=3)
        )
        assert collect_sorted_rows(model.score(documents(spark, [(1, "text")]))) == [
            (1, 0.5)
        ]
        assert model.score(documents(spark, [])).isEmpty()


class TestToxicity:
    LABELS = "doc_id bigint, insult int, threat int, toxic int"
    CATEGORIES = ["insult", "threat", "toxic"]

    def test_logistic_fit_satisfies_optimality_conditions(self):
        rng = np.random.default_rng(0)
        features = rng.normal(size=(900, 1500)) * (rng.random((900, 1500)) < 0.02)
        intercept_column = np.ones((900, 1))
        labels = (features[:, :400].sum(axis=1) > 0).astype(float)
        rows, columns = np.nonzero(features)
        sparse_features = SparseRows(
            np.searchsorted(rows, range(901)), columns, features[rows, columns], 1500
        )
        weights, intercept = fit_logistic(
            sparse_features, intercept_column, labels, 0.3, 0.1
        )
        errors = sigmoid(features @ weights + intercept) - labels
        gradient = errors @ features + 0.1 * weights
        is_nonzero = weights != 0
        np.testing.assert_allclose(
            gradient[is_nonzero], -0.3 * np.sign(weights[is_nonzero]), atol=1e-2
        )
        assert (
            np.abs(gradient[~is_nonzero]).max() < 0.31
            and abs(errors.sum() + 0.1 * intercept[0]) < 1e-2
        )
        assert 300 < is_nonzero.sum() < 1000

    def test_query_matches_reference_chain_and_training_labels(
        self, spark, small_folder
    ):
        chain = queries.fit_toxicity_chain(spark, small_folder)
        expected = []
        weights = [
            dict(zip(classifier.vocabulary, classifier.term_weights))
            for classifier in chain.links
        ]
        for doc_id, text in collect_sorted_rows(
            queries.read_table(spark, small_folder, "documents"), "doc_id", "text"
        ):
            terms, probabilities = toxicity_terms(text), []
            for classifier, term_weights in zip(chain.links, weights):
                margin = sum(
                    term_weights.get(term, 0) * value for term, value in terms.items()
                )
                probabilities.append(
                    sigmoid(margin + classifier.chain_weights @ [1, *probabilities])
                )
            expected.append((doc_id, probabilities[-1] > 0.5, *probabilities))
        scores = collect_sorted_rows(queries.toxicity_scores(spark, small_folder))
        np.testing.assert_allclose(scores, expected, atol=1e-5)
        train_labels = collect_sorted_rows(
            queries.read_table(spark, small_folder, "labels"), "doc_id", "toxic"
        )
        assert set(train_labels) <= {row[:2] for row in scores}

    def test_supports_large_vocabulary(self, spark):
        rows = [
            (n, random_words(n, 10, vocabulary=30) + [f"{n // 2 % 1500:04}"] * (n % 2))
            for n in range(9000)
        ]
        docs = documents(spark, rows)
        labels = table(spark, self.LABELS, [(n, 0, 0, n % 2) for n in range(6000)])
        clean_docs = ToxicityChain.fit(docs, labels, ["toxic"]).drop_rejected(
            docs.where("doc_id >= 6000")
        )
        assert collect_sorted_rows(clean_docs, "doc_id") == [
            (n,) for n in range(6000, 9000, 2)
        ]

    def test_sparsely_labelled_category_benefits_from_earlier_classifiers(
        self, spark, tmp_path
    ):
        def make_example(n: int) -> tuple[list[str], tuple]:
            insult, threat = n % 3 == 0, n % 5 == 0
            toxic_words = [f"{n % 19}gob"] * insult + [f"{n % 13}zap"] * threat
            toxic = int(insult or threat) if n < 30 else None
            return random_words(n, 20, vocabulary=50) + toxic_words, (
                n,
                int(insult),
                int(threat),
                toxic,
            )

        texts, labels = zip(*map(make_example, range(800)))
        docs = documents(spark, list(enumerate(texts)))
        train_labels = table(spark, self.LABELS, labels[:600])
        clean_ids = [(n,) for n in range(600, 800) if n % 3 and n % 5]
        chain, baseline = (
            ToxicityChain.fit(docs, train_labels, categories)
            for categories in (self.CATEGORIES, ["toxic"])
        )
        test_docs = docs.where("doc_id >= 600")
        assert (
            collect_sorted_rows(chain.drop_rejected(test_docs, ["toxic"]), "doc_id")
            == clean_ids
        )
        chain.save(spark, str(tmp_path))
        assert (
            collect_sorted_rows(
                ToxicityChain.load(spark, str(tmp_path))
                .score(test_docs)
                .where("NOT rejected"),
                "doc_id",
            )
            == clean_ids
        )
        assert len(
            set(collect_sorted_rows(baseline.drop_rejected(test_docs), "doc_id"))
            - set(clean_ids)
        ) > 0.3 * len(clean_ids)

    def test_out_of_fold_probabilities_have_no_label_leakage(self, spark):
        random_labels = np.random.default_rng(1).integers(2, size=90)
        docs = documents(
            spark, [(n, random_words(n, 2000, vocabulary=20_000)) for n in range(90)]
        )
        labels = table(
            spark,
            self.LABELS,
            [(n, label, 0, 0) for n, label in enumerate(random_labels)],
        )
        in_sample = collect_sorted_rows(
            ToxicityChain.fit(docs, labels, ["insult"]).score(docs),
            "doc_id",
            "rejected",
        )
        out_of_fold = TrainingSample(
            docs, labels, self.CATEGORIES, TrainingConfig()
        ).out_of_fold(np.zeros((90, 0)))
        assert (np.array(in_sample)[:, 1] == random_labels).mean() > 0.9
        assert (out_of_fold.round() == random_labels).mean() < 0.65

    def test_held_out_accuracy(self, spark):
        folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
        docs, labels = (
            queries.read_table(spark, folder, name) for name in ("documents", "labels")
        )
        chain = ToxicityChain.fit(
            docs, labels.where("doc_id % 4 != 0"), ["quality", "toxic"]
        )
        held_out = (
            chain.score(docs, ["toxic"])
            .join(labels.where("doc_id % 4 = 0"), "doc_id")
            .toPandas()
        )
        rejection_rates = held_out.groupby("toxic").rejected.mean()
        assert rejection_rates[0] < 0.01 and rejection_rates[1] > 0.92

    def test_edge_case_rows(self, spark):
        docs = documents(spark, EDGE_CASE_ROWS)
        rows = [(None, 1, 1, 1), (1, 0, None, 0), (2, None, None, None)]
        rows += [(3, 0, None, 1), (3, 1, None, 1), (4, 0, None, 0)]
        chain = ToxicityChain.fit(
            docs,
            with_conflicting_columns(table(spark, self.LABELS, rows)),
            self.CATEGORIES,
        )
        _assert_edge_case_scores(
            collect_sorted_rows(chain.score(docs), "doc_id", "toxic_probability")
        )
        filtered_on_unlabelled = chain.drop_rejected(docs, ["threat"])
        assert (filtered_on_unlabelled.columns, filtered_on_unlabelled.count()) == (
            docs.columns,
            len(EDGE_CASE_ROWS),
        )

    def test_empty_tables(self, spark):
        chain = ToxicityChain.fit(
            documents(spark, []), table(spark, self.LABELS, []), self.CATEGORIES
        )
        assert collect_sorted_rows(chain.score(documents(spark, [(1, "text")]))) == [
            (1, False, 0.5, 0.5, 0.5)
        ]
        assert chain.score(documents(spark, [])).isEmpty()
