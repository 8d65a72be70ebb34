"""Term counts by language and source, using Arrow compute functions so terms are never converted to Python objects.

A term is a sequence of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattloom.llm.batches import VALID_TEXT, iter_slices

# SQL expressions for a document's grouping keys.
GROUP_KEY_EXPRS = [
    f"make_valid_utf8(coalesce(string({name}), '')) AS {name}"
    for name in ("lang", "source")
]

_SEPARATOR_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_KEYS = ["lang", "source", "term"]

_SLICE_BYTES = 4 << 20


def _sum_by_keys(
    table: pa.Table, keys: list[str], aggregations: dict[str, tuple]
) -> pa.Table:
    grouped = table.group_by(keys, use_threads=False).aggregate(
        list(aggregations.values())
    )
    return pa.table(
        [*grouped.select(keys).columns, *grouped.drop_columns(keys).columns],
        [*keys, *aggregations],
    )


def _count_batch_terms(batch: pa.RecordBatch) -> pa.Table:
    """Count the terms in a batch of documents. Groups by dictionary indices and decodes them only at the end."""
    term_lists = pc.split_pattern_regex(
        pc.ascii_lower(batch["text"]), _SEPARATOR_PATTERN
    )
    encoded_keys = {
        name: pc.dictionary_encode(batch[name]) for name in ("lang", "source")
    }
    terms = pc.dictionary_encode(pc.list_flatten(term_lists))
    occurrences = pa.table(
        {
            "doc": pc.list_parent_indices(term_lists).cast(pa.int32()),
            "term": terms.indices,
        }
    )
    by_doc = _sum_by_keys(occurrences, ["doc", "term"], {"count": ([], "count_all")})
    for name, column in encoded_keys.items():
        by_doc = by_doc.append_column(name, column.indices.take(by_doc["doc"]))
    counts = _sum_by_keys(
        by_doc, _TERM_KEYS, {"count": ("count", "sum"), "documents": ([], "count_all")}
    )
    for position, column in enumerate([*encoded_keys.values(), terms]):
        counts = counts.set_column(
            position, _TERM_KEYS[position], column.dictionary.take(counts[position])
        )
    return counts.filter(pc.not_equal(counts["term"], ""))


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    return _sum_by_keys(
        pa.concat_tables(partial_counts),
        _TERM_KEYS,
        {name: (name, "sum") for name in ("count", "documents")},
    )


def partial_term_counts(docs: DataFrame, buffer_rows: int = 1_000_000) -> DataFrame:
    """Return partial ``count`` and ``documents`` aggregates by ``lang``, ``source`` and ``term``. Sum them for totals.

    Each task buffers about ``buffer_rows`` rows, then merges and emits them. Null keys and texts are treated as empty.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for row_slice in iter_slices(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES, len(batch)
            ):
                buffer.append(_count_batch_terms(batch[row_slice]))
                if sum(map(len, buffer)) >= buffer_rows:
                    yield from _merge_counts(buffer).to_batches()
                    buffer = []
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    schema = "lang string, source string, term string, count bigint, documents bigint"
    return docs.selectExpr(*GROUP_KEY_EXPRS, f"{VALID_TEXT} AS text").mapInArrow(
        count_partition, schema
    )
