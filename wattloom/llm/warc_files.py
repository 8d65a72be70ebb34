"""Read and write ``.warc.gz`` archives on any file system that Spark supports.

Both directions use Spark's text format. Writes therefore follow Spark's commit protocol, so retried tasks leave no
partial or duplicate files, and reads stream each archive instead of loading it into memory.
"""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.llm.batches import iter_text_slices
from wattloom.llm.tables import MaterializedResult
from wattloom.llm.warc_format import (
    BLANK_LINE,
    decode_records,
    encode_record,
    payload_digest,
)
from wattloom.operators.aggregates import aggregate
from wattloom.operators.columns import with_columns
from wattloom.parallel import run_concurrently
from wattloom.sources.files import Folder

RECORD_SCHEMA = """record_id string, record_type string, date string, target_uri string, concurrent_to array<string>,
    refers_to string, header string, http_header string, payload binary, payload_bytes bigint, payload_digest string,
    file string"""

_WARC_SUFFIX = ".warc.gz"
_BATCH_BYTES = 8 << 20

# The WARC standard's profile URI for a revisit with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _gzip(data: bytes) -> bytes:
    return zlib.compress(data, level=3, wbits=31)


def _build_capture_records(page: dict, date: str) -> Iterator[bytes]:
    """Yield the request, response (or revisit) and metadata records for one page."""

    def make_record_id(capture_id: str, role: str) -> str:
        digest = hashlib.sha1(f"{capture_id} {date} {role}".encode()).digest()
        return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>"

    def build_record(
        record_type: str,
        role: str,
        content_type: str,
        extra_fields: dict[str, str],
        block: bytes,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(page["capture"], role),
            "WARC-Date": date,
        }
        return encode_record(
            fields
            | {"WARC-Target-URI": uri, "Content-Type": content_type}
            | extra_fields,
            block,
        )

    uri = quote(page["url"] or "about:blank", safe=string.punctuation)
    payload = page["payload"]
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    concurrent_to = {"WARC-Concurrent-To": make_record_id(page["capture"], "response")}
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_record(
        "request",
        "request",
        "application/http; msgtype=request",
        concurrent_to,
        request,
    )

    record_type, extra_fields = "response", {
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if page["original"] not in (None, page["capture"]):
        record_type, payload = "revisit", b""
        extra_fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"], "response"),
        }
    yield build_record(
        record_type,
        "response",
        "application/http; msgtype=response",
        extra_fields,
        http_header.encode() + payload,
    )

    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    yield build_record(
        "metadata",
        "metadata",
        "application/warc-fields",
        concurrent_to,
        metadata.encode(),
    )


def _encode_capture_line(page: dict, date: str) -> bytes:
    """Encode a page's records as one gzip member each, omitting the final zero byte.

    The text writer restores that byte as its line separator. A gzip member ends with its uncompressed length, whose
    last byte is zero below 16 MB, and the short metadata record always comes last.
    """
    return b"".join(map(_gzip, _build_capture_records(page, date)))[:-1]


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    pages_per_file: int = 50_000,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder as request, response and metadata records.

    The payload is the UTF-8 encoded HTML, and the metadata holds the ``page-id``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` stores the payload, and the others
    become revisits of it. Null HTML is treated as empty, a null URL becomes ``about:blank`` and a null id sorts
    lowest. Duplicate rows produce records with the same ids, which count as one capture. Extra columns are ignored,
    and empty input produces a folder with no records. A payload is never split across records, whatever its length.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    captures = with_columns(captures, {"digest": "unhex(sha2(payload, 256))"})
    captures = with_columns(
        captures, {"capture": "md5(to_json(struct(page_id, url, digest)))"}
    )
    dedup_aggs = {
        "original": "max(struct(page_id, capture)).capture",
        "copies": "count(*)",
    }
    payload_groups = aggregate(
        captures.where(f"length(payload) >= {min_revisit_bytes:d}"),
        ["digest"],
        dedup_aggs,
    )
    originals = MaterializedResult(
        payload_groups.where("copies > 1").drop("copies"), "repeated-payloads"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["payload"]):
                yield pa.record_batch(
                    {
                        "line": [
                            _encode_capture_line(page, date)
                            for page in batch[row_slice].to_pylist()
                        ]
                    }
                )

    lines_df = (
        originals.join_to(captures, "digest", "capture", width=2)
        .drop("digest")
        .mapInArrow(encode_partition, "line binary")
    )
    writer = lines_df.selectExpr("string(line)").write.option(
        "maxRecordsPerFile", pages_per_file
    )
    output_dir = Folder(pages.sparkSession, folder)
    output_dir.create()
    writer.mode("append").text(folder, compression="none", lineSep="\0")
    run_concurrently(
        pages.sparkSession,
        output_dir.names("part-*.txt"),
        lambda name: output_dir.rename(name, name[:-4] + _WARC_SUFFIX),
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``.warc.gz`` file under ``folder`` as one row per record: the ``WarcRecord`` fields plus ``file``."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Gzip files are not splittable, so a single task reads all of a file's chunks in order.
        sub_batches = (
            batch[row_slice].to_pydict()
            for batch in batches
            for row_slice in iter_text_slices(batch["piece"])
        )
        chunks = (
            pair
            for sub_batch in sub_batches
            for pair in zip(sub_batch["file"], sub_batch["piece"], strict=True)
        )
        rows, buffered_bytes = [], 0
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            for record in decode_records(map(itemgetter(1), file_chunks)):
                rows.append((*record, file_path))
                if (
                    buffered_bytes := buffered_bytes
                    + len(record.header)
                    + record.payload_bytes
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    chunks_df = spark.read.text(
        folder,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter=f"*{_WARC_SUFFIX}",
        recursiveFileLookup=True,
    )
    return chunks_df.selectExpr(
        "_metadata.file_path AS file", "binary(value) AS piece"
    ).mapInArrow(decode_partition, RECORD_SCHEMA)
