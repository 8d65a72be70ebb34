"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, replace_words, random_words, disable_broadcasts
from tests.support import collect_sorted_rows
from wattloom.llm import pools, queries
from wattloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from wattloom.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_of_shared,
    weighted_shingles,
)
from wattloom.llm.words import Hashes, mix64

LONG_DOC_WORDS = random_words(1, 150_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "two words"),
    (5, "Two  words"),
    (6, "two others"),
    (7, LONG_DOC_WORDS),
]
EDGE_CASE_ROWS += [
    (8, replace_words(LONG_DOC_WORDS, 149_999)),
    (9, LONG_DOC_WORDS[:100_000] + random_words(2, 50_000)),
    (None, random_words(3, 50)),
]
EDGE_CASE_ROWS += [
    (10, random_words(4, 90)),
    (10, random_words(4, 90)),
    (None, replace_words(random_words(4, 90), 0)),
]


@pytest.mark.parametrize("seed", range(5))
def test_probability_jaccard_matches_reference(seed):
    texts = [
        " ".join(random_words(seed + offset, 60, vocabulary=6)) for offset in (0, 100)
    ]
    shingles, weights = weighted_shingles(pa.array(texts), 2)
    jaccard_args = [
        values[shingles.span(text_index)]
        for text_index in (0, 1)
        for values in (shingles.values, weights)
    ]
    expected = brute_force.probability_jaccard(
        *(brute_force.shingle_weights(text, 2) for text in texts)
    )
    assert probability_jaccard(*jaccard_args) == pytest.approx(expected)


@pytest.mark.parametrize(
    "x, y",
    [
        ([1, 1, 1], [1, 1, 1]),
        ([9, 1], [1, 9]),
        ([1, 2, 30, 4], [5, 2, 3]),
        ([1] * 900, [1] * 600),
    ],
)
def test_register_collision_rate_estimates_probability_jaccard(x, y):
    trials, sizes = 100, [len(x), len(y)]
    elements = mix64(
        np.uint64(
            [
                1000 * trial + i
                for trial in range(trials)
                for n in sizes
                for i in range(n)
            ]
        )
    )
    signatures = compute_signatures(
        Hashes(elements, np.cumsum([0, *sizes * trials])),
        np.array((x + y) * trials, float),
    )
    expected = brute_force.probability_jaccard(dict(enumerate(x)), dict(enumerate(y)))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        expected, abs=0.015
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(
        [
            " ".join(random_words(seed, length))
            for seed, length in enumerate([3000, 7, 0])
        ]
    )
    batch_signatures = compute_signatures(*weighted_shingles(texts, 5))
    assert all(
        (
            compute_signatures(*weighted_shingles(texts[i : i + 1], 5))
            == batch_signatures[i]
        ).all()
        for i in range(len(texts))
    )


def _make_adversarial_corpus() -> dict[int, str]:
    rng = random.Random(5)
    base = random_words(10, 100)
    passage = random_words(11, 60)
    near_threshold_docs = [
        replace_words(base, *rng.sample(range(100), rng.randrange(1, 5)))
        for _ in range(30)
    ]
    chained_docs = [
        random_words(12, 200)[start : start + 100] for start in range(0, 100, 9)
    ]
    shared_passage_docs = [
        passage + random_words(100 + i, rng.randrange(5, 50)) for i in range(40)
    ]
    near_duplicate_docs = [
        replace_words(words, len(words) - 1) for words in shared_passage_docs[:8]
    ]
    threshold_boundary_docs = [
        random_words(13, 54),
        random_words(13, 44),
        random_words(14, 54),
        random_words(14, 43),
    ]
    texts = [
        *near_threshold_docs,
        *chained_docs,
        *shared_passage_docs,
        *near_duplicate_docs,
        *threshold_boundary_docs,
        *chained_docs[:2],
    ]
    rng.shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


def _assert_clusters_match_reference(spark, config: NearDuplicateConfig) -> None:
    texts = _make_adversarial_corpus()
    clusters = brute_force.near_duplicate_clusters(texts)
    assert 20 < len(set(clusters.values())) < len(texts) - 20
    actual_df = find_near_duplicates(documents(spark, list(texts.items())), config)
    assert collect_sorted_rows(actual_df) == [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for doc_id, ids in clusters.items()
    ]


def test_clusters_match_brute_force(spark):
    _assert_clusters_match_reference(spark, NearDuplicateConfig())


def test_clusters_match_brute_force_with_small_tiles_and_broadcasts_disabled(spark):
    with disable_broadcasts(spark):
        _assert_clusters_match_reference(spark, NearDuplicateConfig(tile_rows=3))


def _make_templated_pages(count: int) -> list[list[str]]:
    rng = random.Random(6)
    template = random_words(20, 200)
    edit_positions = (rng.sample(range(200), 4) for _ in range(count))
    return [
        [f"p{n}x{i}" if i in positions else word for i, word in enumerate(template)]
        for n, positions in enumerate(edit_positions)
    ]


def _compute_pool_edges(
    spark, texts: list, threshold: float = 0.8, tile_rows: int = 1024
) -> list[tuple[int, int]]:
    """Return the edges for a single pool of all texts. Tiles run on the driver so that tests can instrument them."""
    node_expr = "binary(string(doc_id))"
    pool_df = documents(spark, list(enumerate(texts))).selectExpr(
        "1L AS pool", f"{node_expr} node", f"{node_expr} class", "text"
    )
    postings = pools.build_posting_tiles(
        pools.build_text_profiles(pool_df, threshold, 5), tile_rows, 1 << 22
    ).toArrow()
    tiles = (
        postings.select(["key", "low", "high"])
        .to_pandas()
        .groupby(["key", "low", "high"])
        .indices.values()
    )
    edges = (
        edge
        for tile in tiles
        for edge in pools.find_tile_edges(postings.take(tile), threshold).to_pylist()
    )
    return [(int(edge["node"]), int(edge["other"])) for edge in edges]


def test_templated_pages_match_brute_force_with_few_exact_comparisons(
    spark, monkeypatch
):
    pages = _make_templated_pages(1500)
    comparisons = []
    shingles = [brute_force.shingle_weights(" ".join(page)) for page in pages]
    template = brute_force.shingle_weights(" ".join(random_words(20, 200)))
    membership = np.array(
        [
            [shingle in page_shingles for shingle in template]
            for page_shingles in shingles
        ],
        float,
    )
    overlap = membership @ membership.T
    clusters = brute_force.find_connected_components(
        range(1500),
        np.argwhere(np.triu(overlap / (2 * 196 - overlap), 1) >= 0.8).tolist(),
    )
    assert 100 < len(set(clusters.values())) < 1450

    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, list(enumerate(pages)))),
        "doc_id",
        "class_id",
    )
    assert actual == [(doc_id, max(ids)) for doc_id, ids in clusters.items()]
    monkeypatch.setattr(
        pools,
        "similarity_of_shared",
        lambda *args: comparisons.append(1) or similarity_of_shared(*args),
    )
    assert (
        brute_force.find_connected_components(
            range(1500), _compute_pool_edges(spark, pages)
        )
        == clusters
    )
    assert 0 < len(comparisons) < 2 * len(pages)


def test_pool_with_repeated_shingles_matches_brute_force(spark):
    rng = random.Random(7)
    phrases = [random_words(30 + i, 6) for i in range(5)]
    texts = [
        " ".join(sum(rng.choices(phrases, [9, 5, 1, 1, 1], k=rng.randrange(3, 14)), []))
        for _ in range(70)
    ]
    clusters = brute_force.near_duplicate_clusters(dict(enumerate(texts)), 0.75)
    assert 10 < len(set(clusters.values())) < 60
    assert (
        brute_force.find_connected_components(
            range(70), _compute_pool_edges(spark, texts, 0.75, tile_rows=5)
        )
        == clusters
    )


def test_query_matches_brute_force(spark, small_folder):
    docs = collect_sorted_rows(
        queries.read_table(spark, small_folder, "documents"), "doc_id", "text"
    )
    weights = {doc_id: brute_force.shingle_weights(text) for doc_id, text in docs}
    shingle_hashes = {
        doc_id: set(map(hash, doc_weights)) for doc_id, doc_weights in weights.items()
    }

    def is_near_duplicate(a: int, b: int) -> bool:
        x, y = (
            np.array(
                [weights[doc_id].get(shingle, 0) for shingle in weights[a] | weights[b]]
            )
            for doc_id in (a, b)
        )
        return (
            sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(x * y))
            > 0.8 - 1e-9
        )

    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingle_hashes, 2)
        if not shingle_hashes[a].isdisjoint(shingle_hashes[b])
    )
    clusters = brute_force.find_connected_components(
        shingle_hashes, (pair for pair in candidate_pairs if is_near_duplicate(*pair))
    )
    actual = collect_sorted_rows(queries.near_duplicates(spark, small_folder))
    assert actual == [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for doc_id, ids in clusters.items()
    ]


def test_edge_cases(spark):
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    ) == [
        (None, None, 1, True),
        (None, 10, 3, False),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 10, 3, True),
        (10, 10, 3, True),
    ]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "node") == [
        (doc_id, "node") for doc_id in (None, 3, 5, 6, 8, 9, 10)
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
