"""Audit how term distributions diverge between the sources of each language, using exact integer arithmetic.

A language's vocabulary is the V terms that meet a minimum document frequency. In a group (a language and a source) or a
whole language with N occurrences of those terms, each term has the smoothed fixed-point share
``p = 1 + floor(10 ** 9 * (count + 1) / (N + V))``. The divergence of a share ``p`` from a share ``q`` is the
chi-squared term ``floor((p - q) ** 2 / q)``.

Tasks compute partial term counts with Arrow, and Spark merges them. The counts are then partitioned into columnar
shards with a bounded number of terms and sources, and each shard computes partial divergences between its sources. No
task holds a language's full vocabulary, and terms absent from both sources of a pair are accounted for without a row.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattloom.llm.tables import MaterializedResult
from wattloom.llm.term_counts import GROUP_KEY_EXPRS, partial_term_counts
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns
from wattloom.operators.joins import broadcast_or_salted_join

_GROUP_KEYS = ["lang", "source"]
_SHARD_KEYS = ["lang", "shard", "low_block", "high_block"]
_COUNT_AGGREGATES = {"count": "sum(count)", "documents": "sum(documents)"}


class AuditConfig(NamedTuple):
    """Reporting and sharding settings for the audit.

    Attributes:
        min_documents: Minimum document frequency within a language for a term to be retained.
        top_terms: Number of most over-represented terms to report per group.
        shard_terms: Approximate maximum number of terms per shard. Does not affect the result.
        block_sources: Approximate maximum number of sources in each of a shard's two blocks. Does not affect the result.
    """

    min_documents: int = 3
    top_terms: int = 200
    shard_terms: int = 8192
    block_sources: int = 32


def _fixed_point_share(count: str, total: str) -> str:
    """Build the SQL for a smoothed share. The product is a decimal because a count of ten billion would overflow 64 bits."""
    return f"1 + CAST({count} + 1 AS decimal(19, 0)) * 1000000000 DIV greatest({total} + n_terms, 1)"


def _aggregate_retained_terms(
    partial_counts: DataFrame, config: AuditConfig
) -> DataFrame:
    """Return each group's ``count`` and the ``lang_count`` for the retained terms that occur in the group.

    ``is_first`` marks exactly one row per term and language.
    """
    merged = aggregate(
        partial_counts.repartition("term", "lang"),
        ["term", *_GROUP_KEYS],
        _COUNT_AGGREGATES,
    )
    lang_exprs = {
        "lang_count": "sum(count)",
        "documents": "sum(documents)",
        "is_first": "source = min(source)",
    }
    with_totals = with_columns(
        merged,
        {
            name: f"{expr} OVER (PARTITION BY term, lang)"
            for name, expr in lang_exprs.items()
        },
    )
    return MaterializedResult(
        with_totals.where(f"documents >= {config.min_documents:d}").drop("documents"),
        "term-counts",
    ).rows


def _compute_group_stats(
    group_rows: DataFrame, counts: DataFrame, config: AuditConfig
) -> MaterializedResult:
    """Compute the group total, language totals, and shard and block counts for every group that has documents."""
    rows = counts.select(*_GROUP_KEYS, "count", "is_first").union(
        group_rows.selectExpr(*GROUP_KEY_EXPRS, "0L", "false")
    )
    totals = MaterializedResult(
        aggregate(
            rows, _GROUP_KEYS, {"total": "sum(count)", "firsts": "count_if(is_first)"}
        ),
        "group-totals",
    )
    lang_exprs = {
        "lang_total": "sum(total)",
        "n_terms": "sum(firsts)",
        "n_shards": f"int(sum(firsts) DIV {config.shard_terms:d}) + 1",
        "n_blocks": f"int(ceil(count(*) / {config.block_sources:d}))",
    }
    lang_stats = aggregate(totals.rows, ["lang"], lang_exprs)
    return MaterializedResult(
        broadcast_or_salted_join(
            totals.rows.drop("firsts"), lang_stats, ["lang"], totals.count, "source"
        ),
        "groups",
        totals.count,
    )


def _shard_divergences(rows: pa.Table) -> pa.Table:
    """Compute a shard's partial divergences between the sources of its two blocks, in both directions.

    Rows with a null term list the sources, each with its baseline share ``p`` for an absent term. Shard 0 adds the
    baseline divergence for all ``n_terms``, as if both sources lacked every term, and each shard replaces that baseline
    with the actual divergence for its own terms.
    """
    source_rows = rows.filter(pc.is_null(rows["term"]))
    term_rows = rows.filter(pc.is_valid(rows["term"]))
    sources = source_rows["source"].combine_chunks()
    baseline = source_rows["p"].to_numpy()
    sides = source_rows["block"].to_numpy()
    terms = pc.dictionary_encode(term_rows["term"].combine_chunks())
    shares = np.repeat(baseline[:, None], len(terms.dictionary), axis=1)
    shares[
        pc.index_in(term_rows["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["p"].to_numpy()

    shard_info = source_rows.slice(0, 1).to_pylist()[0]
    baseline_weight = (
        shard_info["n_terms"] if shard_info["shard"] == 0 else 0
    ) - shares.shape[1]
    if shard_info["low_block"] == shard_info["high_block"]:
        sides = np.arange(len(sources))
    left, right = np.nonzero(sides[:, None] != sides)
    term_divergences = np.array(
        [
            ((shares[i] - shares[j]) ** 2 // shares[j]).sum()
            for i, j in zip(left, right)
        ],
        np.int64,
    )
    divergences = term_divergences + baseline_weight * (
        (baseline[left] - baseline[right]) ** 2 // baseline[right]
    )
    pairs = {
        "lang": source_rows["lang"].take(left),
        "source": sources.take(left),
        "item": sources.take(right),
    }
    return pa.table(pairs | {"value": divergences})


def _pairwise_source_divergences(
    shares: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Compute each group's divergence from every other source of the same language."""
    common_columns = [*_GROUP_KEYS, "n_blocks"]
    term_rows = shares.selectExpr(
        *common_columns,
        "int(pmod(xxhash64(term), n_shards)) AS shard",
        "term",
        "p",
        "0L AS n_terms",
    )
    source_rows = group_stats.selectExpr(
        *common_columns,
        "explode(sequence(0, n_shards - 1))",
        "NULL",
        _fixed_point_share("0", "total"),
        "n_terms",
    )
    block_exprs = {
        "block": "int(pmod(xxhash64(source), n_blocks))",
        "facing": "explode(sequence(0, n_blocks - 1))",
    }
    block_pair_exprs = {
        "low_block": "least(block, facing)",
        "high_block": "greatest(block, facing)",
    }
    sharded = with_columns(
        with_columns(term_rows.union(source_rows), block_exprs), block_pair_exprs
    ).drop("n_blocks", "facing")
    schema = "lang string, source string, item string, value bigint"
    partial_divergences = sharded.groupBy(*_SHARD_KEYS).applyInArrow(
        _shard_divergences, schema
    )
    return aggregate(
        partial_divergences, [*_GROUP_KEYS, "item"], {"value": "sum(value)"}
    )


def _rank_items(rows: DataFrame, part: str) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
    )
    return rows.selectExpr(
        *_GROUP_KEYS, f"'{part}' AS part", "item", "value", f"{rank_expr} AS rank"
    )


def _build_report(
    partial_counts: DataFrame, group_rows: DataFrame, config: AuditConfig
) -> DataFrame:
    """Build the ``pair`` and ``term`` rankings from partial term counts, for every group in ``group_rows``."""
    counts = _aggregate_retained_terms(partial_counts, config)
    group_stats = _compute_group_stats(group_rows, counts, config)
    with_stats = broadcast_or_salted_join(
        counts, group_stats.rows, _GROUP_KEYS, 2 * group_stats.count, "term", "inner"
    )
    shares = with_columns(
        with_stats,
        {
            "p": _fixed_point_share("count", "total"),
            "q": _fixed_point_share("lang_count", "lang_total"),
        },
    )
    term_scores = shares.where("p > q").selectExpr(
        *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) DIV q AS value"
    )
    top_terms = _rank_items(term_scores, "term").where(f"rank <= {config.top_terms:d}")
    return _rank_items(
        _pairwise_source_divergences(shares, group_stats.rows), "pair"
    ).union(top_terms)


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, with the columns ``part``, ``item``, ``value`` and ``rank``.

    - Part ``pair`` ranks every other source of the language by the group's divergence from it, summed over all retained
      terms. Groups without terms are included, and the divergence is 0 if the language has no retained terms.
    - Part ``term`` ranks, by divergence, the terms that occur in the group with a higher share than in its language.

    Ranks start at 1 for the highest value, with ties broken by the item's byte order. A null text, language or source
    is treated as empty, texts are never truncated, and duplicate rows count as separate documents. ``doc_id`` and extra
    columns are ignored, and empty input yields no rows.
    """
    return _build_report(partial_term_counts(docs), docs, config)


def count_terms(docs: DataFrame) -> DataFrame:
    """Return mergeable counts for ``audit_counts``: ``lang``, ``source``, ``term``, ``count`` and ``documents``.

    No terms are filtered out, since a rare term may be retained once more documents arrive. Each group also has a row
    with a null term and its total document count. Nulls and duplicates are handled as in ``audit_sources``.
    """
    rows = partial_term_counts(docs).union(
        docs.selectExpr(*GROUP_KEY_EXPRS, "NULL", "0L", "1L")
    )
    return aggregate(rows, [*_GROUP_KEYS, "term"], _COUNT_AGGREGATES)


def audit_counts(counts: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Build the ``audit_sources`` report from a union of ``count_terms`` outputs, so incremental runs read each text once."""
    return _build_report(
        counts.where("term IS NOT NULL"), counts.where("term IS NULL"), config
    )
