"""Mixing sources to target weights by Poisson replication, with built-in functions only.

A source's repetition rate is its target size over its actual size. Each document is repeated a number of times
that is Poisson distributed with that mean, drawn by inverting the distribution at a hash of the document. No
document depends on another, so a dominant source is spread like any other, and retries draw the same numbers.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.sql import literal, window_clause, quote
from wattloom.llm.batches import TEXT
from wattloom.llm.tables import MaterializedResult
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns
from wattloom.operators.joins import get_shuffle_partitions

_ADDED_COLUMNS = ("copy", "shuffle_key")

# Copies are numbered in runs of this length, so that no row ever holds a list of all of them.
_COPIES_PER_RUN = 4096


def _uniform(*inputs: str) -> str:
    """A number in [0, 1) that is fixed by the inputs."""
    return f"shiftrightunsigned(xxhash64({', '.join(inputs)}), 11) / {literal(2.0**53)}"


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Per ``source``: its ``size`` in bytes, its target ``share`` of the mix and the ``rate`` that reaches it.

    ``weights`` need not add up to 1. Sources that it lacks get no share, and the shares of sources without
    documents go to the others. Without it, a source weighs its size to the power of ``exponent``. The mix is
    ``epochs`` times as large as the corpus. Null is a source of its own. Every document counts one byte for its
    end, so a source of null or empty texts has a size too.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    weight = f"pow(size, {literal(exponent)})"
    if weights is not None:
        cases = (
            f"WHEN source <=> {literal(name)} THEN {literal(float(value))}"
            for name, value in weights.items()
        )
        weight = f"CASE {' '.join(cases)} ELSE 0D END" if weights else "0D"
    sizes = MaterializedResult(
        aggregate(docs, ["source"], {"size": f"sum(octet_length({TEXT}) + 1L)"}),
        "source-sizes",
    ).rows
    total_size, total_weight = sizes.selectExpr("sum(size)", f"sum({weight})").first()
    shares = with_columns(
        sizes, {"share": f"{weight} / {literal(total_weight or 1.0)}"}
    )
    return with_columns(
        shares, {"rate": f"share * {literal(epochs * float(total_size or 0))} / size"}
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Per source, the ``cumulative`` probabilities of ``fewest``, ``fewest + 1``, ... copies.

    A table spans ten standard deviations to each side, beyond which a double cannot tell the probability from 0.
    Masses are built up from ``fewest`` in logarithms, so large rates do not underflow.
    """
    spans = with_columns(
        rates.where("rate > 0"),
        {"fewest": "greatest(0, floor(rate - 10 * sqrt(rate)))"},
    )
    counts = with_columns(
        spans,
        {"copies": "explode(sequence(fewest, ceil(rate + 10 * sqrt(rate)) + 10))"},
    )
    so_far = window_clause(["source"], "copies")
    masses = with_columns(
        counts,
        {"mass": f"exp(sum(if(copies = fewest, 0, ln(rate / copies))) {so_far})"},
    )
    steps = with_columns(
        masses, {"step": f"sum(mass) {so_far} / sum(mass) {window_clause(['source'])}"}
    )
    return aggregate(
        steps, ["source", "fewest"], {"cumulative": "sort_array(collect_list(step))"}
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document a Poisson number of times at its source's ``rate``, and shuffle all copies.

    Returns the input columns, ``copy`` (from 0) and ``shuffle_key``, which replace input columns of those names.
    The rows are in ascending order of that key, whatever the partitioning. A draw depends on ``seed``, ``doc_id``
    and ``text``, each of which may be null or of any length. Repeated rows draw alike, so their copies tie in
    ``shuffle_key`` and lie side by side. Sources without a rate are left out.
    """
    tables = MaterializedResult(_build_poisson_cdfs(rates), "poisson-tables")
    steps = tables.rows.selectExpr("avg(size(cumulative))").first()[0] or 0
    draws = docs.selectExpr(
        "struct(*) AS document",
        "array(source) AS source",
        f"xxhash64({seed:d}L, doc_id, text) AS draw",
    )
    columns = ["array(source) AS source", "fewest", "cumulative"]
    inverse = f"fewest + size(filter(cumulative, step -> step <= {_uniform('draw')}))"
    counted = tables.join_to(
        draws, "source", "draw", "inner", columns=columns, width=steps / 4
    )
    copies = (
        counted.selectExpr("document", "draw", f"{inverse} AS copies")
        .where("copies > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_RUN}L)) AS run"
        )
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_COPIES_PER_RUN}, copies) - 1)) AS copy",
        )
    )
    kept = [
        f"document.{quote(name)}"
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    keyed = copies.selectExpr(
        *kept, "copy", f"{_uniform('draw', 'copy')} AS shuffle_key"
    )
    # The key is uniform, so its ranges are known without the sampling pass that a global sort would make.
    partitions = get_shuffle_partitions(docs)
    ranges = keyed.repartitionById(
        partitions, F.expr(f"int(shuffle_key * {partitions})")
    )
    return ranges.sortWithinPartitions("shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """A shuffled corpus in which each ``source`` has its target share of the bytes, in expectation.

    See ``repetition_rates`` for the targets and ``replicate`` for the result. An empty table stays empty.
    """
    return resample_documents(
        docs,
        compute_sampling_rates(docs, weights, exponent=exponent, epochs=epochs),
        seed,
    )
