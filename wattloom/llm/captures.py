"""Assemble the WARC records of each transaction into one nested row.

The request, response and metadata records of a capture reference each other through ``WARC-Concurrent-To``. The link
direction varies by crawler, and the records may be in different files, so links are followed in both directions
using joins on ids only.
"""

import itertools

from pyspark.sql import DataFrame

from wattloom.llm.tables import MaterializedResult
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns, project
from wattloom.operators.joins import salted_join

_RESPONSE, _REQUEST, _METADATA = range(3)
_RECORD_ROLE = f"""CASE WHEN record_type IN ('response', 'revisit', 'resource') THEN {_RESPONSE}
    WHEN record_type = 'request' THEN {_REQUEST} WHEN record_type = 'metadata' THEN {_METADATA} END"""


def _hash_record_id(record_id: str) -> str:
    """Return SQL that hashes a record id into a shuffle key. Raw ids are long and share a prefix, so sort slowly."""
    return f"unhex(md5({record_id}))"


def _resolve_capture_ids(nodes: DataFrame) -> DataFrame:
    """Map each record's ``key`` to a ``capture_id`` by label propagation.

    The label is the id of the nearest response, falling back to the nearest request and then the record's own id.
    """
    directed_edges = nodes.selectExpr(
        "key", "explode(concurrent_to) AS other"
    ).selectExpr("key", f"{_hash_record_id('other')} AS other")
    edges = directed_edges.union(directed_edges.select("other", "key"))
    labels = initial_labels = nodes.selectExpr(
        "key", "struct(role, 0 AS hops, record_id AS id) AS claim"
    )
    for hops in itertools.count(1):
        neighbor_labels = salted_join(
            edges, labels.toDF("other", "claim"), ["other"], "key", "inner"
        )
        propagated = neighbor_labels.selectExpr(
            "key", "struct(claim.role, claim.hops + 1 AS hops, claim.id) AS claim"
        )
        labels = MaterializedResult(
            aggregate(
                initial_labels.union(propagated), ["key"], {"claim": "min(claim)"}
            ),
            "claims",
        ).rows
        # Labels propagate one hop per iteration, so only those with the current hop count have just changed.
        if (
            labels.where(f"claim.role != {_RESPONSE}").isEmpty()
            or labels.where(f"claim.hops = {hops}").isEmpty()
        ):
            break
    return labels.selectExpr("key", "claim.id AS capture_id")


def assemble_captures(records: DataFrame, *, records_per_row: int = 1000) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``part``, ``response``, and the arrays ``requests`` and ``metadata``.

    ``records`` must have ``record_id``, ``record_type`` and ``concurrent_to``. Each record is nested as a struct of
    all its columns, regardless of their names. Response payloads are shuffled only once.

    - Each response, revisit or resource record defines a capture. Request and metadata records are assigned to the
      nearest one over any number of links, with ties broken by lowest id. Arrays are sorted by record id.
    - Records whose response is missing form a capture with a null ``response``.
    - Records are deduplicated by id. Records with a null id or any other type are dropped.
    - A capture with more than ``records_per_row`` request and metadata records overflows into rows with ``part``
      above 0 and a null response. Empty input returns no rows.
    """
    packed = records.selectExpr(
        "record_id", f"{_RECORD_ROLE} AS role", "concurrent_to", "struct(*) AS record"
    )
    packed = packed.where("role IS NOT NULL AND record_id IS NOT NULL")
    pruned = with_columns(
        packed,
        {
            "key": _hash_record_id("record_id"),
            "record": f"if(role = {_RESPONSE}, NULL, record)",
        },
    )
    nodes = MaterializedResult(pruned.dropDuplicates(["key"]), "record-links").rows
    non_responses = nodes.where(f"role != {_RESPONSE}").join(
        _resolve_capture_ids(nodes), "key"
    )
    non_responses = MaterializedResult(
        non_responses.select("capture_id", "role", "record"), "linked-records"
    ).rows

    part_counts = aggregate(
        non_responses,
        ["capture_id"],
        {"parts": f"int(ceil(count(*) / {records_per_row:d}))"},
    )
    non_responses = MaterializedResult(
        part_counts.where("parts > 1"), "large-captures"
    ).join_to(non_responses, "capture_id", "record.record_id")
    non_responses = with_columns(
        non_responses, {"part": "coalesce(pmod(hash(record.record_id), parts), 0)"}
    ).drop("parts")
    responses = packed.where(f"role = {_RESPONSE}").selectExpr(
        "record_id AS capture_id", "role", "record", "0 AS part"
    )

    def collect_sorted(role: int) -> str:
        id_comparator = (
            "(a, b) -> int(a.record_id > b.record_id) - int(a.record_id < b.record_id)"
        )
        return f"array_sort(collect_list(record) FILTER (WHERE role = {role}), {id_comparator})"

    aggregations = {
        "response": f"any_value(record) FILTER (WHERE role = {_RESPONSE})",
        "requests": collect_sorted(_REQUEST),
        "metadata": collect_sorted(_METADATA),
    }
    keyed = with_columns(
        responses.unionByName(non_responses), {"key": _hash_record_id("capture_id")}
    )
    return aggregate(keyed, ["key", "capture_id", "part"], aggregations).drop("key")


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Return one row per response, with the maximum ``page_id`` and first request across all parts of its capture."""
    overflow_aggs = {
        "other_page": "max(page_id)",
        "other_id": "min(request_id)",
        "line": "min_by(request_line, request_id)",
    }
    overflow = MaterializedResult(
        aggregate(parts.where("part > 0"), ["capture_id"], overflow_aggs),
        "continued-captures",
    )
    joined = overflow.join_to(
        parts.where("record_id IS NOT NULL"), "capture_id", "capture_id", width=4
    )
    merged_columns = {
        "page_id": "greatest(page_id, other_page)",
        "request_line": "if(request_id IS NULL OR other_id < request_id, line, request_line)",
    }
    return with_columns(joined, merged_columns).drop(*overflow_aggs)


def list_archived_pages(records: DataFrame) -> DataFrame:
    """List archived pages, resolving each revisit to the original response that contains its payload.

    Returns ``page_id`` (from the capture's metadata record), ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``, ``url`` and ``request_line``. For a revisit, ``refers_to`` and ``payload_bytes``
    are the page id and payload length of the original response; both are null if it is not in ``records``.
    Each capture yields one row regardless of its record count, and payloads are measured without truncation.
    """
    derived_columns = {
        "page_id": "if(record_type = 'metadata', regexp_extract(string(payload), 'page-id: (-?[0-9]+)'), NULL)",
        "first_line": "if(record_type = 'request', substring_index(http_header, '\\r', 1), NULL)",
    }
    header_columns = [
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "target_uri",
        "payload_bytes",
        "payload_digest",
    ]
    headers = MaterializedResult(
        project(records, header_columns, derived_columns), "record-headers"
    ).rows
    flattened = assemble_captures(headers).selectExpr(
        "capture_id",
        "part",
        *(f"response.{name}" for name in header_columns),
        "try_cast(array_max(metadata.page_id) AS bigint) AS page_id",
        "get(requests, 0).record_id AS request_id",
        "get(requests, 0).first_line AS request_line",
    )
    pages = with_columns(
        _merge_parts(MaterializedResult(flattened, "captures").rows),
        {"source": "coalesce(refers_to, record_id)"},
    )
    revisited_ids = pages.where("record_type = 'revisit'").select("source").distinct()
    originals = pages.where("record_type != 'revisit'").join(
        revisited_ids, "source", "left_semi"
    )
    originals = originals.selectExpr(
        "source", "page_id AS source_page", "payload_bytes AS source_bytes"
    )
    resolved = MaterializedResult(originals, "revisited").join_to(
        pages, "source", "record_id", width=2
    )
    return resolved.selectExpr(
        "page_id",
        "if(record_type = 'revisit', source_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', source_page, NULL) AS refers_to",
        "target_uri AS url",
        "request_line",
    )
