"""Tests for benchmark decontamination, validated against brute-force alignment of all document-item pairs."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_words,
    random_words,
    with_conflicting_columns,
    disable_broadcasts,
)
from tests.support import collect_sorted_rows, run_sql, table
from wattloom.llm import queries
from wattloom.llm.alignment import ScoringScheme
from wattloom.llm.decontamination import (
    CandidatePairs,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from wattloom.llm.seeds import extract_seeds, compute_seed_weights

BENCHMARK_ITEM = random_words(1, 30)
WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=15)


def make_benchmark_df(spark, rows):
    text_rows = [
        (item_id, " ".join(text) if isinstance(text, list) else text)
        for item_id, text in rows
    ]
    return with_conflicting_columns(
        table(spark, "item_id bigint, text string", text_rows)
    )


def corrupt_words(words: list[str], edit_rate: float, rng: random.Random) -> list[str]:
    edits = (
        rng.choice([[], ["x"], [word, "x"]]) if rng.random() < edit_rate else [word]
        for word in words
    )
    return [token for edit in edits for token in edit]


@settings(deadline=None)
@given(
    WORDS,
    WORDS,
    st.builds(ScoringScheme, st.integers(1, 3), st.integers(1, 3), st.integers(1, 3)),
)
def test_alignment_score_and_span_match_smith_waterman(item, passage, scoring):
    alignment = scoring.align(np.array(item), np.array(passage), 1)
    expected = brute_force.smith_waterman(item, passage, *scoring)
    assert (alignment.score if alignment else 0) == expected
    if alignment:
        assert (
            brute_force.smith_waterman(
                item, passage[alignment.words.start : alignment.words.stop], *scoring
            )
            == expected
        )


def test_edited_copy_scores_match_full_alignment(spark):
    rng = random.Random(2)
    template = "which of the following is true of".split()
    items = [
        (item_id, template + random_words(item_id, rng.randrange(10, 30)))
        for item_id in range(12)
    ]

    copies = [corrupt_words(rng.choice(items)[1], n / 100, rng) for n in range(60)]
    docs = [
        (n, random_words(100 + n, 20) + copy + random_words(200 + n, 20))
        for n, copy in enumerate(copies)
    ]
    scores = (
        (n, i, brute_force.smith_waterman(item, words) / 2 / len(item))
        for n, words in docs
        for i, item in items
    )
    expected = [leak for leak in scores if leak[2] >= 0.5]
    assert 30 < len(expected) < 60
    with disable_broadcasts(spark):
        leaks = find_leaks(documents(spark, docs), make_benchmark_df(spark, items))
        assert collect_sorted_rows(leaks, "doc_id", "item_id", "similarity") == expected


def brute_force_leaks(docs, items):
    scores = (
        (n, i, brute_force.smith_waterman(item, words) / 2 / len(item))
        for n, words in docs
        for i, item in items
    )
    return [leak for leak in scores if leak[2] >= 0.5]


def test_finds_all_matching_items_when_items_share_text(spark):
    # The items and their edited copies are synthetic.
    passage = random_words(2, 60)
    prefix = random_words(3, 12)
    items = [(n, passage + random_words(10 + n, 10)) for n in range(9)]
    items += [(n, prefix + random_words(10 + n, 18)) for n in range(9, 21)]
    items += [(n, random_words(4, 70)) for n in range(21, 30)]
    edited_after_prefix = replace_words(items[9][1], *range(12, 30, 3))
    docs = list(
        enumerate(
            [
                random_words(5, 20) + passage + random_words(6, 20),
                edited_after_prefix,
                random_words(4, 60),
                prefix,
            ]
        )
    )
    expected = brute_force_leaks(docs, items)
    assert [leak[0] for leak in expected] == [0] * 9 + [1] + [2] * 9
    with disable_broadcasts(spark):
        leaks = find_leaks(documents(spark, docs), make_benchmark_df(spark, items))
        assert collect_sorted_rows(leaks, "doc_id", "item_id", "similarity") == expected
    assert collect_sorted_rows(
        drop_contaminated(documents(spark, docs), make_benchmark_df(spark, items)),
        "doc_id",
    ) == [(3,)]


def test_finds_leak_in_every_document_without_rare_seeds(spark):
    docs = documents(
        spark,
        [
            (n, random_words(50 + n, 5) + replace_words(BENCHMARK_ITEM, 9, 19))
            for n in range(40)
        ],
    )
    assert drop_contaminated(
        docs, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()


@pytest.mark.parametrize(
    "own_words, search", [(0, LeakSearchConfig()), (5, LeakSearchConfig(rare_pairs=2))]
)
def test_finds_two_seed_leak_regardless_of_copy_count(spark, own_words, search):
    # The item and its edited copies are synthetic.
    items = [(1, BENCHMARK_ITEM[:15])]
    docs = [
        (
            n,
            random_words(50 + n, own_words)
            + replace_words(BENCHMARK_ITEM[:15], 3, 7, 10, 13),
        )
        for n in range(21)
    ] + [(21, BENCHMARK_ITEM[:15])]
    expected = brute_force_leaks(docs, items)
    assert len(expected) == 22
    leaks = find_leaks(
        documents(spark, [*docs, (22, BENCHMARK_ITEM[:3] + random_words(9, 20))]),
        make_benchmark_df(spark, items),
        search,
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "similarity") == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.booleans() | st.just(True), min_size=1, max_size=40),
    st.randoms(use_true_random=False),
)
def test_sufficient_seed_coverage_meets_threshold_regardless_of_frequency(
    is_intact, rng
):
    item = np.arange(1, len(is_intact) + 1)
    min_covered = (len(is_intact) + 1) // 2
    shapes = LeakSearchConfig().shapes(len(item))
    seed_matches = (
        extract_seeds(item, shapes)[0] == extract_seeds(item * is_intact, shapes)[0]
    )
    spans = [
        (start, *shape)
        for shape in shapes
        for start in range(len(item) - shape.length + 1)
    ]
    covered = {
        start + i
        for (start, length, gap), is_match in zip(spans, seed_matches)
        if is_match
        for i in range(length)
        if i != gap
    }
    frequencies = np.array([rng.choice([0, 99, 999, 9999]) for _ in spans])
    weights, threshold = compute_seed_weights(
        len(item), shapes, frequencies, frequencies == 0, min_covered
    )
    if len(covered) >= min_covered or (frequencies[seed_matches] == 0).any():
        assert weights[seed_matches].sum() >= threshold > 0


@pytest.mark.parametrize(
    "phrase",
    ["one of the", "which of the following is the best answer to this question"],
)
def test_common_phrase_does_not_inflate_candidate_pairs(spark, phrase):
    items = [
        (n, random_words(n, 10) + phrase.split() + random_words(1000 + n, 10))
        for n in range(400)
    ]
    docs = [
        (n, random_words(2000 + n, 50) + phrase.split() + random_words(4000 + n, 50))
        for n in range(1000)
    ]
    candidates = CandidatePairs(
        documents(spark, [*docs, (1000, items[7][1])]), make_benchmark_df(spark, items)
    )
    assert (
        candidates.pairs.count
        <= candidates.seeded.count()
        < 0.003 * len(docs) * len(items)
    )
    assert collect_sorted_rows(candidates.leaks(), "similarity") == [(1,)]


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(rare_pairs=0)],
    ids=["rare seeds", "only common seeds"],
)
def test_recall_of_edited_copies_in_long_texts(spark, search, record_property):
    rng = random.Random(4)
    docs = []
    expected_by_rate = {0.1: set(), 0.2: set(), 0.3: set()}
    items = [
        (item_id, random_words(item_id, rng.randrange(14, 60)))
        for item_id in range(200)
    ]
    for edit_rate, (item_id, item) in (
        (edit_rate, item) for edit_rate in expected_by_rate for item in items
    ):
        if brute_force.smith_waterman(
            item, copy := corrupt_words(item, edit_rate, rng)
        ) >= len(item):
            expected_by_rate[edit_rate].add((len(docs), item_id))
        docs.append(
            (
                len(docs),
                random_words(1000 + len(docs), 300)
                + copy
                + random_words(2000 + len(docs), 300),
            )
        )
    detected = set(
        collect_sorted_rows(
            find_leaks(documents(spark, docs), make_benchmark_df(spark, items), search),
            "doc_id",
            "item_id",
        )
    )
    recalls = {
        edit_rate: len(expected & detected) / len(expected)
        for edit_rate, expected in expected_by_rate.items()
    }
    record_property("recalls", recalls)
    assert min(recalls.values()) > 0.9


def test_finds_short_items_unsegmented_scripts_and_copies_without_shared_trigrams(
    spark,
):
    # The sentences are synthetic.
    chinese = "小明有三个苹果，他又买了五个，现在一共有几个？"
    thai = "แมวสามตัวกินปลาห้าตัว"
    items = [
        (1, chinese),
        (2, "Purple Elephants"),
        (3, "supercalifragilistic"),
        (4, thai),
        (5, BENCHMARK_ITEM),
    ]
    texts = [
        f"请看题目{chinese}答案是八",
        "two purple elephants!",
        "so Supercalifragilistic",
        f"วันนี้{thai}แล้ว",
    ]
    texts += [
        replace_words(BENCHMARK_ITEM, *range(2, 30, 3)),
        chinese.replace("苹果", "香蕉"),
        "purple rain, elephants",
        "他有一个问题",
    ]
    leaks = collect_sorted_rows(
        find_leaks(
            documents(spark, list(enumerate(texts, 1))), make_benchmark_df(spark, items)
        )
    )
    assert [leak[:2] for leak in leaks] == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 1),
    ]
    assert leaks[0][2:] == (1, 4, 4 + len(chinese) - 1)


@pytest.fixture(scope="module")
def odd(spark):
    uppercase_text = f"Ünï: “{', '.join(BENCHMARK_ITEM).upper()}” and on"
    rows = [
        (1, None),
        (2, ""),
        (3, uppercase_text),
        (4, random_words(7, 200_000) + BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (5, "clean twin"),
    ]
    rows += [
        (None, BENCHMARK_ITEM[:15]),
        (None, BENCHMARK_ITEM[:14]),
        (6, sorted(BENCHMARK_ITEM)),
        (7, "so short"),
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (3, None),
        (4, ""),
        (5, "so short"),
    ]
    return documents(spark, rows), make_benchmark_df(spark, items), uppercase_text


def test_edge_case_rows(odd):
    docs, items, uppercase_text = odd
    flagged = collect_sorted_rows(flag_contaminated(docs, items))
    clean = (False, 0, None, 0)
    full_match = (True, 3, 2, 1)
    assert [(row[0], row[1:5]) for row in flagged] == [
        (None, clean),
        (None, (True, 3, 2, 0.5)),
        *zip(
            [1, 2, 3, 4, 5, 5, 5, 6],
            [
                clean,
                clean,
                full_match,
                full_match,
                clean,
                full_match,
                full_match,
                clean,
            ],
        ),
        (7, (True, 1, 5, 1)),
    ]
    assert flagged[4][5:] == (uppercase_text.index("“") + 1, uppercase_text.index("”"))


def test_drop_contaminated_filters_by_text_not_id(odd):
    docs, items, _ = odd
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "row") == [
        (doc_id, "row") for doc_id in (None, 1, 2, 5, 6)
    ]


def test_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_flags_exactly_the_documents_containing_an_item(spark, small_folder):
    normalize_expr = r"regexp_replace(lower({}.text), '[^\pL]+', '', 'g')".format
    reference_sql = f"SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains({normalize_expr('d')}, {normalize_expr('b')})"
    flagged = queries.benchmark_contamination(spark, small_folder).toPandas()
    assert set(flagged.doc_id[flagged.similarity == 1]) == set(
        run_sql(reference_sql, small_folder)["doc_id"].to_pylist()
    )
    assert flagged.similarity[flagged.contaminated].min() > 0.8
