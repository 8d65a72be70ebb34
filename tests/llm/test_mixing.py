"""Test source mixing by Poisson resampling."""

import math
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import with_conflicting_columns, disable_broadcasts
from tests.support import collect_sorted_rows, session_settings, table
from wattloom.llm import queries
from wattloom.llm.mixing import mix_sources, compute_sampling_rates, resample_documents

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'123456789' AS text", source_expr
    )


def test_sampling_rates_scale_sources_to_target_proportions(docs):
    rates = collect_sorted_rows(
        compute_sampling_rates(
            docs, {"web": 7, "books": 12, None: 1, "absent": 5}, epochs=2
        )
    )
    expected = [
        (None, 20_000, 0.05, 1),
        ("books", 40_000, 0.6, 6),
        ("web", 140_000, 0.35, 1),
    ]
    assert rates == list(map(pytest.approx, expected))
    assert [
        rate
        for (rate,) in collect_sorted_rows(
            compute_sampling_rates(docs, exponent=1), "rate"
        )
    ] == pytest.approx([1, 1, 1])
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, {"web": -1})


def test_copy_counts_follow_poisson_distribution(docs):
    mixed = mix_sources(docs, {"web": 0.35, "books": 0.65}).toPandas()
    assert mixed.source.value_counts(dropna=False).to_dict() == pytest.approx(
        {"web": 7000, "books": 13_000}, rel=0.03
    )
    copies = mixed[mixed.source == "books"].groupby("doc_id")["copy"]
    assert (copies.max() + 1 == copies.nunique()).all()
    for count, fraction in (copies.size().value_counts() / 4000).items():
        assert fraction == pytest.approx(
            math.exp(-3.25) * 3.25**count / math.factorial(count), abs=0.02
        )


def spark_hash(*values: int | str) -> int:
    state = 42
    for value in values:
        state = xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.to_bytes(8, "little"),
            state,
        )
    return state


def test_query_matches_poisson_inverse_transform_sampling(spark, small_folder):
    docs = collect_sorted_rows(
        queries.read_table(spark, small_folder, "documents"), "doc_id", "text", "source"
    )
    source_sizes, expected = Counter(), []
    for _, text, source in docs:
        source_sizes[source] += len(text.encode()) + 1
    for doc_id, text, source in docs:
        rate = (
            source_sizes.total()
            / sum(map(math.sqrt, source_sizes.values()))
            / math.sqrt(source_sizes[source])
        )
        doc_hash = spark_hash(0, doc_id, text)
        copy_index = 0
        remaining_mass = (spark_hash(doc_hash) >> 11) / 2**53
        while (
            remaining_mass := remaining_mass
            - math.exp(-rate) * rate**copy_index / math.factorial(copy_index)
        ) >= 0:
            expected.append(
                ((spark_hash(doc_hash, copy_index) >> 11) / 2**53, doc_id, copy_index)
            )
            copy_index += 1
    mixed = queries.mixed_sources(spark, small_folder).select(
        "shuffle_key", "doc_id", "copy"
    )
    assert list(map(tuple, mixed.collect())) == sorted(expected)


def test_large_rate_does_not_underflow(spark):
    rates = table(spark, "source string, rate double", [("rare", 10_000.0)])
    copies = resample_documents(
        table(spark, SOURCE_DOCS_SCHEMA, [(1, "x", "rare")]), rates
    ).toPandas()["copy"]
    assert sorted(copies) == list(range(len(copies)))
    assert len(copies) == pytest.approx(10_000, abs=400)


def test_row_order_is_random_and_depends_only_on_seed(spark, docs):
    mixed = mix_sources(docs).toPandas()
    assert mixed.shuffle_key.is_monotonic_increasing
    assert (
        abs(mixed.doc_id.corr(mixed.shuffle_key)) < 0.03
        and (mixed.doc_id.diff() == 0).mean() < 0.001
    )
    with disable_broadcasts(spark), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        assert mix_sources(docs.repartition(5)).toPandas().equals(mixed)
    assert mix_sources(docs, seed=1).first().doc_id != mixed.doc_id[0]


def test_plan_is_jvm_only_with_single_shuffle(docs, capsys):
    mix_sources(docs).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\bExchange", plan)) == 1


def test_edge_cases(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "same", "a"),
        (2, "same", "a"),
        (3, "long " * 100_000, "b"),
    ]
    docs = with_conflicting_columns(table(spark, SOURCE_DOCS_SCHEMA, rows)).selectExpr(
        "*", "'old' AS Copy"
    )
    mixed = mix_sources(docs, exponent=1, epochs=20)
    assert mixed.columns == [*docs.columns[:-1], "copy", "shuffle_key"]
    counts = dict(collect_sorted_rows(mixed.groupBy("doc_id").count()))
    assert counts.keys() == {None, 1, 2, 3} and counts[2] % 2 == 0


def test_empty_input_or_unmatched_weights_return_no_rows(docs):
    assert mix_sources(docs.limit(0)).isEmpty()
    assert mix_sources(docs, {"absent": 1}).isEmpty()
