"""Two-pass exact deduplication that uses a Bloom filter to minimise shuffling.

The first pass builds a filter of the text hashes that may be duplicated. In the second, rows that do not match it are
unique and bypass the shuffle. Only the remaining candidates are shuffled and compared by SHA-256.

Texts are compared without normalisation, and null equals empty. Among duplicates, the row with the largest ``doc_id``
is kept; a null ID sorts lowest.
"""

from pyspark.sql import DataFrame

from wattloom.llm.batches import TEXT
from wattloom.llm.bloom import MAX_BYTES, BloomFilter
from wattloom.llm.tables import MaterializedResult
from wattloom.operators.aggregates import aggregate

DIGEST = f"unhex(sha2({TEXT}, 256))"


def find_exact_duplicates(docs: DataFrame, filter_bytes: int = MAX_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    A row is ``kept`` if its ID equals its group's ``keep_id``. Rows with the same ID and text therefore get the same
    flag, and each counts towards ``group_size``. ``filter_bytes`` caps the size of the broadcast Bloom filter and does
    not affect the result. Extra columns are ignored, and empty input yields no rows.
    """
    digests = MaterializedResult(
        docs.selectExpr("doc_id", f"{DIGEST} AS digest"), "digests"
    )
    hash_expr = "xxhash64(digest)"
    unique, candidates = BloomFilter.of_repeats(
        digests.rows, hash_expr, digests.count, filter_bytes
    ).split(digests.rows, hash_expr)
    groups = aggregate(
        candidates, ["digest"], {"keep_id": "max(doc_id)", "group_size": "count(*)"}
    )
    grouped = MaterializedResult(groups, "equal-texts").join_to(
        candidates, "digest", "doc_id", width=2
    )
    singletons = unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    return singletons.unionByName(grouped).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def deduplicate_by_digest(docs: DataFrame) -> DataFrame:
    """Return the ``digest`` of each distinct text, with the retained row as the struct ``document``.

    Duplicates are combined map-side before the shuffle. A row hash breaks ties between rows with the same ID and text.
    """
    hashed_docs = docs.selectExpr(f"{DIGEST} AS digest", "struct(*) AS document")
    sort_key = "struct(document.doc_id, xxhash64(string(document)))"
    return aggregate(
        hashed_docs, ["digest"], {"document": f"max_by(document, {sort_key})"}
    )


def drop_exact_duplicates(docs: DataFrame, filter_bytes: int = MAX_BYTES) -> DataFrame:
    """Keep exactly one row per distinct text, with all its columns, even when entire rows are duplicated."""
    hash_expr = f"xxhash64({TEXT})"
    unique, candidates = BloomFilter.of_repeats(
        docs, hash_expr, docs.count(), filter_bytes
    ).split(docs, hash_expr)
    return unique.union(deduplicate_by_digest(candidates).select("document.*"))
