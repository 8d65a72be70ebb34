"""Test the source divergence audit against pure Python and SQL references. All documents are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import with_conflicting_columns, disable_broadcasts
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, table
from wattloom.llm import divergence, queries, statements
from wattloom.llm.divergence import (
    AuditConfig,
    audit_counts,
    audit_sources,
    count_terms,
)
from wattloom.llm.term_counts import partial_term_counts


def make_corpus_df(spark, rows):
    docs = with_conflicting_columns(
        table(spark, "lang string, source string, text string", rows)
    )
    return docs.selectExpr("*", "'x' AS term", "'x' AS total", "'x' AS p").coalesce(3)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_audit(rows: list[tuple], top_terms: int, weight: int = 1) -> list[tuple]:
    docs = [
        (lang or "", source or "", extract_terms(text)) for lang, source, text in rows
    ]
    report = []

    def compute_distribution(lang: str, sources: set[str]) -> tuple[dict, Counter]:
        doc_freqs = Counter(
            term
            for doc_lang, _, terms in docs
            if doc_lang == lang
            for term in set(terms)
        )
        vocab = {term for term, n in doc_freqs.items() if n >= 3}
        term_lists = (
            terms
            for doc_lang, source, terms in docs
            if doc_lang == lang and source in sources
        )
        counts = Counter(
            term for terms in term_lists for term in terms if term in vocab
        )
        return {
            t: 1
            + 10**9 * (weight * counts[t] + 1) // (weight * counts.total() + len(vocab))
            for t in vocab
        }, counts

    for lang, source in {doc[:2] for doc in docs}:
        sources = {doc[1] for doc in docs if doc[0] == lang}
        (p, counts), (q, _) = compute_distribution(
            lang, {source}
        ), compute_distribution(lang, sources)
        other_distributions = {
            other: compute_distribution(lang, {other})[0]
            for other in sources - {source}
        }
        pair_scores = {
            other: sum((p[t] - r[t]) ** 2 // r[t] for t in p)
            for other, r in other_distributions.items()
        }
        term_scores = {t: (p[t] - q[t]) ** 2 // q[t] for t in counts if p[t] > q[t]}
        for part, scores, limit in (
            ("pair", pair_scores, None),
            ("term", term_scores, top_terms),
        ):
            ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                :limit
            ]
            report += [
                (lang, source, part, item, scores[item], rank)
                for rank, item in enumerate(ranked, 1)
            ]
    return sorted(report)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    words = [
        "Ab",
        "aB",
        "É",
        "é",
        "世界",
        "😀",
        "￮",
        "x_y",
        "k9k",
        "\0",
        "tie",
        "eit",
        "…",
    ]
    rows = [
        ("en", f"s{rng.randrange(7)}", " ".join(rng.choices(words, k=rng.randrange(9))))
        for _ in range(60)
    ]
    rows += [
        ("en", "silent", None),
        ("en", None, "ab"),
        ("en", "", "12 34"),
        ("en", "long", "ab é once " * 100_000),
    ]
    rows += (
        [(None, "a", "twin words")] * 3
        + [("", "b", "")]
        + [("bare", "a", "rare"), ("bare", "b", "rare")]
    )
    return rows + [("alone", "a", "word")] * 3


@pytest.mark.parametrize(
    "audit", [AuditConfig(), AuditConfig(top_terms=2, shard_terms=3, block_sources=2)]
)
def test_edge_cases_match_reference_regardless_of_sharding(spark, audit):
    with disable_broadcasts(spark):
        assert collect_sorted_rows(
            audit_sources(make_corpus_df(spark, make_edge_case_rows()), audit)
        ) == reference_audit(make_edge_case_rows(), audit.top_terms)


def test_audit_of_saved_per_crawl_counts_matches_full_audit(spark, tmp_path):
    for crawl in range(3):
        count_terms(
            make_corpus_df(spark, make_edge_case_rows()[crawl::3])
        ).write.parquet(f"{tmp_path}/crawl={crawl}")
    assert collect_sorted_rows(
        audit_counts(spark.read.parquet(str(tmp_path)))
    ) == reference_audit(make_edge_case_rows(), 200)


def test_large_counts_do_not_lose_precision(spark, monkeypatch):
    def scaled_term_counts(docs):
        return partial_term_counts(docs).selectExpr(
            "* EXCEPT (count)", f"count * {10**12 + 1} AS count"
        )

    monkeypatch.setattr(divergence, "partial_term_counts", scaled_term_counts)
    assert collect_sorted_rows(
        audit_sources(make_corpus_df(spark, make_edge_case_rows()))
    ) == reference_audit(make_edge_case_rows(), 200, 10**12 + 1)


@pytest.mark.parametrize("held_rows, n_rows", [(1, 6), (1000, 2)])
def test_task_pre_aggregates_counts_until_buffer_is_full(spark, held_rows, n_rows):
    docs = make_corpus_df(
        spark, [("en", "hot", "Aaaaaaaaaa bbbbbbbbbb aaaaaaaaaa " * 100_000)] * 3
    ).coalesce(1)
    counts = partial_term_counts(docs, held_rows).toPandas()
    assert len(counts) == n_rows
    assert counts.groupby("term")[["count", "documents"]].sum().values.tolist() == [
        [600_000, 3],
        [300_000, 3],
    ]


def test_query_matches_sql(spark, small_folder):
    expected = run_sql(statements.SOURCE_DIVERGENCES_SQL, small_folder)
    assert_same_rows(queries.source_divergences(spark, small_folder), expected)


def test_empty_input(spark):
    report = audit_sources(make_corpus_df(spark, []))
    assert report.isEmpty() and report.columns == [
        "lang",
        "source",
        "part",
        "item",
        "value",
        "rank",
    ]
