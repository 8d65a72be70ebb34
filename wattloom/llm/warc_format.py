"""Encode and decode individual WARC records (ISO 28500)."""

import base64
import hashlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed WARC record. ``header`` is the full header text, including fields that have their own column.

    ``payload`` is the content block as stored, excluding any ``http_header``. ``payload_digest`` is its Base32-encoded
    SHA-1. A revisit has no payload of its own, so it uses the digest declared in its header.
    """

    record_id: str | None
    record_type: str | None
    date: str | None
    target_uri: str | None
    concurrent_to: list[str]
    refers_to: str | None
    header: str
    http_header: str | None
    payload: bytes
    payload_bytes: int
    payload_digest: str | None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a complete record. The header fields must not contain line breaks."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def _parse_header_fields(header: str) -> list[tuple[str, str]]:
    """Parse a header into (lowercase name, value) pairs, unfolding continuation lines that start with whitespace."""
    lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    return [
        (name.lower(), value.strip())
        for name, _, value in (line.partition(":") for line in lines[1:])
    ]


def _parse_record(
    header: str, fields: list[tuple[str, str]], block: bytes
) -> WarcRecord:
    fields_by_name, http_header = dict(fields), None
    if fields_by_name.get("content-type", "").startswith("application/http"):
        raw_http_header, _, block = block.partition(BLANK_LINE)
        http_header = raw_http_header.decode("latin-1")
    declared_digest = (
        fields_by_name.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return WarcRecord(
        record_id=fields_by_name.get("warc-record-id"),
        record_type=fields_by_name.get("warc-type"),
        date=fields_by_name.get("warc-date"),
        target_uri=fields_by_name.get("warc-target-uri", "").strip("<>") or None,
        concurrent_to=[value for name, value in fields if name == "warc-concurrent-to"],
        refers_to=fields_by_name.get("warc-refers-to"),
        header=header,
        http_header=http_header,
        payload=block,
        payload_bytes=len(block),
        payload_digest=(
            declared_digest
            if fields_by_name.get("warc-type") == "revisit"
            else payload_digest(block)
        ),
    )


def decode_records(chunks: Iterable[bytes]) -> Iterator[WarcRecord]:
    """Parse the records of one archive, given as consecutive chunks split on blank lines.

    A block is read by its ``Content-Length``, so it may contain arbitrary bytes. Truncated records and bytes that do
    not start a record are yielded with the type ``damaged``, and parsing continues after them.
    """
    chunk_iter = iter(chunks)
    for chunk in chunk_iter:
        if not (raw_header := chunk.lstrip(b"\r\n")):
            continue
        header = raw_header.decode(errors="replace")
        fields = _parse_header_fields(header)
        content_length = dict(fields).get("content-length", "")
        if not (header.startswith("WARC/") and content_length.isdecimal()):
            yield _parse_record("", [("warc-type", "damaged")], raw_header)
            continue
        block = bytearray()
        while (
            len(block) < int(content_length)
            and (next_chunk := next(chunk_iter, None)) is not None
        ):
            block += next_chunk
            block += BLANK_LINE
        if len(block) < int(content_length):
            fields.append(("warc-type", "damaged"))
        yield _parse_record(header, fields, bytes(block[: int(content_length)]))
