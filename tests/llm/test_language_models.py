"""Test prediction by partial matching (PPM) against a reference trie, and unigram scores against SQL."""

import math
import random
import string
import zlib

import duckdb
import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, random_words, disable_broadcasts
from tests.support import assert_same_rows, collect_sorted_rows
from wattloom.llm import queries, statements
from wattloom.llm.adaptive_ppm import adaptive_code_lengths
from wattloom.llm.additive_models import score_texts
from wattloom.llm.ppm import PpmModel
from wattloom.llm.unigrams import UnigramModel

TRAINING_TEXTS = [
    "abracadabra",
    "Abracadabra",
    "cadabra, ça va",
    "",
    None,
    " ".join(random_words(1, 300, vocabulary=40)),
]
TEXTS = [
    *TRAINING_TEXTS,
    "abrabra",
    "zebra 🙂",
    "ÇA\0",
    "a",
    " ".join(random_words(2, 100, vocabulary=60)),
]


def _ppm_scores(spark, training_texts, texts, order, **options) -> list[float]:
    model = PpmModel.fit(documents(spark, list(enumerate(training_texts))), order)
    scored_df = score_texts(
        documents(spark, list(enumerate(texts))), {"byte": model}, **options
    )
    return [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "byte_score")
    ]


@pytest.mark.parametrize("order", [1, 4, 6])
def test_code_lengths_match_reference_trie(spark, order):
    assert _ppm_scores(spark, TRAINING_TEXTS, TEXTS, order) == pytest.approx(
        brute_force.ppm_scores(TRAINING_TEXTS, TEXTS, order)
    )


def test_code_lengths_match_reference_with_broadcasts_disabled(spark):
    with disable_broadcasts(spark):
        scores = _ppm_scores(spark, TRAINING_TEXTS, TEXTS, 3, frequent_keys=20)
    assert scores == pytest.approx(brute_force.ppm_scores(TRAINING_TEXTS, TEXTS, 3))


def test_escape_and_exclusion_match_hand_computed_score(spark):
    # The start context has only seen "a", so escape with probability 1/2. With "a" excluded, "b" competes only with
    # end-of-text and has probability 1/4. End-of-text was seen once after "b", which gives 1/2.
    assert _ppm_scores(spark, ["aab"], ["b"], 1) == pytest.approx(
        [math.log10(1 / 2 * 1 / 4 * 1 / 2)]
    )


def test_edge_cases(spark):
    training_df = documents(spark, [(None, "A b\ta"), (None, None)])
    rows = [(None, "a"), (1, None), (2, "É a"), (2, "É a"), (3, "b " * 400_000 + "c")]
    scored_df = score_texts(
        documents(spark, rows),
        {"word": UnigramModel.fit(training_df), "byte": PpmModel.fit(training_df)},
    )
    actual = collect_sorted_rows(
        scored_df, "doc_id", "word_length", "word_known", "byte_length", "word_score"
    )
    logp_a, logp_b, logp_eos, logp_unk = (
        math.log10(count / 9) for count in (3, 2, 3, 1)
    )
    expected = [
        (None, 2, 2, 2, logp_a + logp_eos),
        (1, 1, 1, 1, logp_eos),
        *[(2, 3, 2, 5, logp_unk + logp_a + logp_eos)] * 2,
    ]
    expected += [(3, 400_002, 400_001, 800_002, 400_000 * logp_b + logp_unk + logp_eos)]
    assert actual == [
        (*counts, pytest.approx(score, rel=1e-9)) for *counts, score in expected
    ]


def test_empty_inputs(spark):
    assert _ppm_scores(spark, [], ["ab"], 2) == pytest.approx([3 * math.log10(1 / 256)])
    assert score_texts(
        documents(spark, []), {"word": UnigramModel.fit(documents(spark, []))}
    ).isEmpty()


class TestAdaptive:
    NOISE = "".join(random.Random(3).choices(string.printable, k=3000))

    @pytest.mark.parametrize("order", [1, 4, 6])
    def test_code_lengths_match_adaptive_reference_trie(self, spark, order):
        texts = [*TEXTS, self.NOISE]
        code_lengths_df = adaptive_code_lengths(
            documents(spark, list(enumerate(texts))), order
        )
        expected = [
            -math.log2(10) * brute_force.ppm_scores([], [text], order, adapts=True)[0]
            for text in texts
        ]
        assert [
            bits for _, bits in collect_sorted_rows(code_lengths_df, "doc_id", "bits")
        ] == pytest.approx(expected)

    def test_code_length_matches_hand_computed_value(self, spark):
        # The first "a" has probability 1/256 and the second has 1/2 in the empty context. End-of-text escapes from
        # context "a" with 1/2, has no candidates left in the empty context after exclusion, and falls back to 1/255.
        code_lengths_df = adaptive_code_lengths(documents(spark, [(1, "aa")]), 1)
        assert code_lengths_df.first().bits == pytest.approx(
            math.log2(256 * 2 * 2 * 255)
        )

    def test_bits_per_byte_is_lowest_for_repetitive_text_and_highest_for_noise(
        self, spark
    ):
        docs = documents(
            spark, list(enumerate(["buy now " * 400, random_words(1, 600), self.NOISE]))
        )
        repetitive_bpb, prose_bpb, noise_bpb = (
            bpb
            for _, bpb in collect_sorted_rows(
                adaptive_code_lengths(docs), "doc_id", "bits_per_byte"
            )
        )
        assert repetitive_bpb < 0.1 < prose_bpb < 4 < noise_bpb

    def test_edge_cases(self, spark):
        rows = [
            (None, ""),
            (1, None),
            (2, "É"),
            (2, "É"),
            (3, "b " * 400_000),
            (4, "b " * 400_000 + "c"),
        ]
        *short_rows, long_row, longer_row = collect_sorted_rows(
            adaptive_code_lengths(documents(spark, rows)),
            "doc_id",
            "byte_length",
            "bits",
        )
        accented_char_bits = pytest.approx(math.log2(256 * 2 * 255 * 2 * 254))
        assert short_rows == [
            (None, 1, 8),
            (1, 1, 8),
            (2, 3, accented_char_bits),
            (2, 3, accented_char_bits),
        ]
        assert (
            longer_row[1] == long_row[1] + 1 == 800_002
            and longer_row[2] > long_row[2] + 8
        )
        assert adaptive_code_lengths(documents(spark, [])).isEmpty()


def test_query_matches_unigram_sql_and_compresses_held_out_text(spark, small_folder):
    scores = queries.language_model_scores(spark, small_folder).toPandas()
    held_out_ids = [
        doc_id for doc_id in scores.doc_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(
            statements.UNIGRAM_SCORES_SQL, {"held_out": held_out_ids}
        ).df()
    assert_same_rows(scores[expected.columns], expected)
    assert 1 < scores.bits_per_byte[scores.held_out].median() < 3
