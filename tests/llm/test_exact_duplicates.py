"""Test exact deduplication of documents by text."""

from hashlib import sha256

import pytest

from tests.llm.corpora import documents, disable_broadcasts
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from wattloom.llm import queries, statements
from wattloom.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = "long " * 400_000
ROWS = [
    (1, "a"),
    (2, "a"),
    (None, "a"),
    (3, "A"),
    (4, "a "),
    (5, None),
    (6, ""),
    (7, "b"),
    (7, "b"),
    (None, "c"),
]
ROWS += [(8, LONG_TEXT + "x"), (9, LONG_TEXT + "y"), (10, LONG_TEXT + "x")]


def test_query_matches_sql(spark, small_folder):
    assert_same_rows(
        queries.exact_duplicates(spark, small_folder),
        run_sql(statements.EXACT_DUPLICATES_SQL, small_folder),
    )


def test_query_matches_python_reference(spark, small_folder):
    ids_by_text = {}
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, small_folder, "documents"), "doc_id", "text"
    ):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    assert max(map(len, ids_by_text.values())) > 1
    assert collect_sorted_rows(queries.exact_duplicates(spark, small_folder)) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_edge_case_results_are_independent_of_filter_size(spark, filter_bytes):
    with disable_broadcasts(spark):
        actual = collect_sorted_rows(
            find_exact_duplicates(documents(spark, ROWS), filter_bytes)
        )
    assert [row[:4] for row in actual] == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 2, True),
        (7, 7, 2, True),
        (8, 10, 2, False),
        (9, 9, 1, True),
        (10, 10, 2, True),
    ]
    assert actual[6][4] == sha256(b"").hexdigest()


def test_deduplication_keeps_one_row_per_text_with_all_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "digest") == [
        (doc_id, "digest") for doc_id in (None, 2, 3, 4, 6, 7, 9, 10)
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
