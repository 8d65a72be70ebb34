"""Detection and masking of personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds all anchors: at signs, URL schemes, digits and keywords. Small parsers then
scan outwards from each anchor and validate the match. Runtime is linear in the text length, with no shuffle.

Spans of the same kind never overlap: the leftmost takes precedence. Spans of different kinds may overlap. Offsets are
in code points, and end offsets are exclusive. Null and empty texts have no spans, texts are never truncated, and
duplicate rows are reported separately. Extra columns of any name are ignored by detection and preserved by masking.
Empty input returns no rows.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm import anchor_parsers as parsers
from wattloom.llm.batches import map_texts, apply_text_kernel


class PiiRule(NamedTuple):
    """Detection rule for one kind of PII: the anchors to search for and the parser to run at each match."""

    kind: str
    anchors: Iterable[str]
    parse: parsers.Parser


class PiiSpan(NamedTuple):
    """The kind and offsets of a PII match in a text."""

    kind: str
    start: int
    end: int


def _case_variants(*words: str) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.upper())
        }
    )


_KEY_NAMES = [
    f"{prefix}{separator}key"
    for prefix in ("api", "access", "secret", "private")
    for separator in "_-"
]

RULES = (
    PiiRule("email", ["@"], parsers.email),
    PiiRule("ip", [f".{digit}" for digit in string.digits], parsers.ip_address),
    PiiRule("card", string.digits, parsers.card_number),
    PiiRule(
        "phone", [f"+{digit}" for digit in string.digits], parsers.international_phone
    ),
    PiiRule(
        "disguised_email",
        _case_variants("[at]", "(at)", " [at] ", " (at) "),
        parsers.email,
    ),
    PiiRule(
        "local_phone",
        _case_variants("tel", "tel.", "telephone", "phone", "mobile", "fax"),
        parsers.local_phone,
    ),
    PiiRule(
        "ipv6", ["::", *(f":{digit}" for digit in string.digits)], parsers.ipv6_address
    ),
    PiiRule(
        "street",
        [" Street", " Avenue", " Road", " Lane", " Boulevard", " St.", " Ave."],
        parsers.street_address,
    ),
    PiiRule(
        "url",
        _case_variants("http://", "https://", "ftp://", "sftp://", "ssh://"),
        parsers.personal_url,
    ),
    PiiRule("handle", ["@"], parsers.handle),
    PiiRule(
        "iban",
        [
            letter + digit
            for letter in string.ascii_uppercase
            for digit in string.digits
        ],
        parsers.iban,
    ),
    PiiRule(
        "account",
        _case_variants("account", "acct", "customer", "passport", "ssn"),
        parsers.account_number,
    ),
    PiiRule(
        "user_name", _case_variants("username", "user_name", "login"), parsers.user_name
    ),
    PiiRule(
        "secret",
        _case_variants("password", "passwd", "secret", "token", "apikey", *_KEY_NAMES),
        parsers.secret,
    ),
    PiiRule(
        "authorization", _case_variants("bearer ", "basic "), parsers.authorization
    ),
    PiiRule("private_key", ["-----BEGIN "], parsers.private_key),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class PiiScanner:
    """Applies PII rules to individual texts. Each rule must have a distinct kind."""

    def __init__(self, rules: Iterable[PiiRule] = RULES) -> None:
        self._rules = tuple(rules)
        self._anchors = ahocorasick.Automaton()
        for rule_index, rule in enumerate(self._rules):
            for anchor in rule.anchors:
                self._anchors.add_word(
                    anchor, (*self._anchors.get(anchor, ()), (rule_index, len(anchor)))
                )
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[PiiSpan]:
        """Return all PII spans, sorted by rule order and then by start offset."""
        matches, min_starts = [], [0] * len(self._rules)
        for last_index, anchor_rules in self._anchors.iter(text):
            for rule_index, anchor_length in anchor_rules:
                start, min_start = (
                    last_index + 1 - anchor_length,
                    min_starts[rule_index],
                )
                if start >= min_start and (
                    parsed := self._rules[rule_index].parse(
                        text, start, last_index + 1, min_start
                    )
                ):
                    min_starts[rule_index] = parsed.end
                    if parsed.is_valid:
                        matches.append((rule_index, parsed.start, parsed.end))
        return [
            PiiSpan(self._rules[rule_index].kind, start, end)
            for rule_index, start, end in sorted(matches)
        ]

    def mask(self, text: str) -> str:
        """Replace each PII span with ``<KIND>``. Overlapping spans are merged and take the kind of the first."""
        parts, position = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= position:
                parts += [text[position:start], f"<{kind.upper()}>"]
            position = max(position, end)
        return "".join([*parts, text[position:]])


def find_personal_data(docs: DataFrame, rules: Iterable[PiiRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``) structs, for each input row."""
    scanner = PiiScanner(rules)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array([scanner.spans(text) for text in texts.to_pylist()], _SPANS_TYPE)
        ]

    return map_texts(
        docs.select("doc_id", "text"),
        scan_batch,
        "spans array<struct<kind: string, start: int, end: int>>",
    )


def mask_personal_data(docs: DataFrame, rules: Iterable[PiiRule] = RULES) -> DataFrame:
    """Replace PII in ``text`` with placeholders, preserving all rows and columns. Null texts become empty strings."""
    scanner = PiiScanner(rules)

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.mask(text) for text in texts.to_pylist()], pa.string())

    return docs.withColumn("text", apply_text_kernel(mask_batch, "string"))
