"""Parsers that expand an anchor match, such as "@" or the keyword "password", into a validated PII span.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the lower bound for backward scans.
It returns the parsed span, or ``None`` if there is no match at the anchor. A span that matches the format but fails
validation is returned as invalid, so that no part of it is parsed again.
"""

import ipaddress
import string
from collections.abc import Callable
from typing import NamedTuple

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_NAME_CHARS = _ALPHANUMERIC | {"_"}
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_IBAN_CHARS = frozenset(string.ascii_uppercase) | _DIGITS
_URL_CHARS = _ALPHANUMERIC | frozenset("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("-._~/+=!@#$%^*?")
_CREDENTIAL_CHARS = _ALPHANUMERIC | frozenset("-._~+/=")
_PEM_BODY_CHARS = _ALPHANUMERIC | frozenset("+/=\r\n")
_QUOTES_AND_BLANKS = frozenset("\"' \t")

_IBAN_DIGITS = str.maketrans(
    {character: str(int(character, 36)) for character in _IBAN_CHARS}
)
_PEM_DASHES = "-----"

_MAX_STREET_LENGTH = 80
_MAX_HEADER_NAME_LENGTH = 24
_MAX_PEM_LABEL_LENGTH = 48

# URL substrings that indicate a user identifier or a credential.
_PERSONAL_URL_PARTS = (
    "/~",
    "/@",
    "/user/",
    "/users/",
    "/profile/",
    "user=",
    "email=",
    "token=",
    "session=",
)

# Optional labels between a keyword and its value, as in "account no. 123456".
_NUMBER_WORDS = ("number", "no.", "no", "id", "#")


class ParseResult(NamedTuple):
    """A parsed span and whether it passed validation. ``end`` is exclusive."""

    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]


def _scan_right(text: str, position: int, charset: frozenset[str]) -> int:
    while position < len(text) and text[position] in charset:
        position += 1
    return position


def _scan_left(text: str, position: int, charset: frozenset[str], floor: int) -> int:
    while position > floor and text[position - 1] in charset:
        position -= 1
    return position


def _scan_groups(
    text: str, position: int, charset: frozenset[str], separators: str, most: int = -1
) -> tuple[int, int]:
    """Scan groups of ``charset`` characters delimited by single separators; return the end offset and group count."""
    end, count = position, 0
    while (
        count != most and (group_end := _scan_right(text, position, charset)) > position
    ):
        end = group_end
        count = count + 1
        position = group_end + 1
        if end == len(text) or text[end] not in separators:
            break
    return end, count


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _find_value_start(
    text: str, start: int, end: int, *, needs_sign: bool
) -> int | None:
    """Return the offset of a keyword's value, skipping quotes, blanks, a label such as "number", and ":" or "="."""
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return None
    position = _scan_right(text, end, _QUOTES_AND_BLANKS)
    label = next(
        (
            word
            for word in _NUMBER_WORDS
            if text[position : position + len(word)] in (word, word.title())
        ),
        "",
    )
    position = _scan_right(text, position + len(label), _QUOTES_AND_BLANKS)
    if text.startswith((":", "="), position):
        return _scan_right(text, position + 1, _QUOTES_AND_BLANKS)
    return None if needs_sign else position


def email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email address: a local part before the anchor and a domain of at least two labels after it."""
    span_start = _scan_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    span_end, label_count = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (
        ParseResult(span_start, span_end)
        if span_start < start and label_count >= 2
        else None
    )


def ip_address(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IPv4 address (four octets of at most 255), anchored at the first dot."""
    span_start = _scan_left(text, start, _DIGITS, floor)
    span_end, octet_count = _scan_groups(text, span_start, _DIGITS, ".", most=4)
    if octet_count < 4:
        return None
    octets = [
        octet.lstrip("0") or "0" for octet in text[span_start:span_end].split(".")
    ]
    return ParseResult(
        span_start,
        span_end,
        all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
    )


def ipv6_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a well-formed IPv6 address with at least three groups and word boundaries, anchored at a colon."""
    span_start = _scan_left(text, start, _IPV6_CHARS, floor)
    span_end = _scan_right(text, start, _IPV6_CHARS)
    groups = [group for group in text[span_start:span_end].split(":") if group]
    if (
        len(groups) < 3
        or text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    ):
        return ParseResult(span_start, span_end, False)
    try:
        return ParseResult(
            span_start,
            span_end,
            not ipaddress.IPv6Address(text[span_start:span_end]).is_unspecified,
        )
    except ipaddress.AddressValueError:
        return ParseResult(span_start, span_end, False)


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a house number and one to three capitalised words, anchored at the street suffix that follows them."""
    if text[end : end + 1].isalnum():
        return None
    words = text[max(floor, start - _MAX_STREET_LENGTH) : start].split(" ")[-4:]
    for word_count in range(2, len(words) + 1):
        first_word, *street = words[-word_count:]
        number = first_word[_scan_left(first_word, len(first_word), _ALPHANUMERIC, 0) :]
        if (
            number[:1].isdigit()
            and len(number) <= 5
            and all(word.isalpha() and word.istitle() for word in street)
        ):
            return ParseResult(start - len(" ".join([number, *street])), end)
    return None


def card_number(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number: 13 to 19 digits that pass the Luhn check, optionally grouped by single spaces or hyphens."""
    span_end, _ = _scan_groups(text, start, _DIGITS, " -")
    digits = _extract_digits(text[start:span_end])
    return ParseResult(
        start, span_end, 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _find_phone_end(text: str, position: int) -> int:
    return _scan_left(
        text,
        _scan_right(text, position, _PHONE_CHARS),
        _PHONE_CHARS - _DIGITS,
        position,
    )


def international_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number of 9 to 15 digits, anchored at the "+" and the first digit."""
    span_end = _find_phone_end(text, end)
    return ParseResult(
        start, span_end, 9 <= len(_extract_digits(text[start:span_end])) <= 15
    )


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a phone number of 7 to 15 digits, without a "+" prefix, that follows a keyword."""
    span_start = _find_value_start(text, start, end, needs_sign=False)
    if span_start is None or not text.startswith((*_DIGITS, "("), span_start):
        return None
    span_end = _find_phone_end(text, span_start)
    return ParseResult(
        span_start, span_end, 7 <= len(_extract_digits(text[span_start:span_end])) <= 15
    )


def handle(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an @handle of 3 to 30 characters at the start of a word, rejecting domains and function calls."""
    if start and not text[start - 1].isspace():
        return None
    span_end, group_count = _scan_groups(text, end, _NAME_CHARS, ".")
    is_valid_name = (
        group_count == 1 and 3 <= span_end - end <= 30 and text[end].isalpha()
    )
    return ParseResult(
        start, span_end, is_valid_name and not text.startswith("(", span_end)
    )


def personal_url(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a URL that contains credentials or identifies a user, anchored at its scheme."""
    span_end = _scan_left(
        text, _scan_right(text, end, _URL_CHARS), frozenset(".,;:!?"), end
    )
    url = text[end:span_end].lower()
    return ParseResult(
        start,
        span_end,
        "@" in url.partition("/")[0]
        or any(part in url for part in _PERSONAL_URL_PARTS),
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IBAN, anchored where its check digits begin. Match the longest run of groups that passes mod-97."""
    if (span_start := start - 1) < floor or text[span_start - 1 : span_start].isalnum():
        return None
    groups = text[
        span_start : _scan_groups(text, span_start, _IBAN_CHARS, " ", most=9)[0]
    ].split()
    while groups:
        candidate = "".join(groups)
        has_valid_format = (
            15 <= len(candidate) <= 34
            and candidate[:2].isalpha()
            and candidate[2:4].isdigit()
        )
        if (
            has_valid_format
            and int((candidate[4:] + candidate[:4]).translate(_IBAN_DIGITS)) % 97 == 1
        ):
            return ParseResult(span_start, span_start + len(" ".join(groups)))
        groups.pop()
    return None


def account_number(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an account identifier with at least six digits that follows a keyword."""
    if (span_start := _find_value_start(text, start, end, needs_sign=False)) is None:
        return None
    span_end, _ = _scan_groups(text, span_start, _ALPHANUMERIC, "-")
    return ParseResult(
        span_start,
        span_end,
        span_end - span_start <= 34
        and len(_extract_digits(text[span_start:span_end])) >= 6,
    )


def user_name(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a username of at least three characters that follows a keyword and ":" or "="."""
    if (span_start := _find_value_start(text, start, end, needs_sign=True)) is None:
        return None
    span_end, _ = _scan_groups(text, span_start, _NAME_CHARS, ".-")
    return ParseResult(span_start, span_end, span_end - span_start >= 3)


def secret(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a secret of at least six characters, not all letters, that follows a keyword and ":" or "="."""
    if (span_start := _find_value_start(text, start, end, needs_sign=True)) is None:
        return None
    span_end = _scan_left(
        text, _scan_right(text, span_start, _SECRET_CHARS), frozenset("."), span_start
    )
    return ParseResult(
        span_start,
        span_end,
        span_end - span_start >= 6 and not text[span_start:span_end].isalpha(),
    )


def authorization(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the credentials after an HTTP authentication scheme such as "Bearer".

    Requires at least 8 characters in an Authorization header, or at least 20 including a digit elsewhere.
    """
    if text[start - 1 : start].isalnum():
        return None
    span_end = _scan_left(
        text, _scan_right(text, end, _CREDENTIAL_CHARS), frozenset("."), end
    )
    in_header = (
        "authorization" in text[max(start - _MAX_HEADER_NAME_LENGTH, 0) : start].lower()
    )
    return ParseResult(
        end,
        span_end,
        (
            span_end - end >= 8
            if in_header
            else span_end - end >= 20 and bool(_extract_digits(text[end:span_end]))
        ),
    )


def private_key(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a PEM private key from header to footer. A truncated key ends at its last Base64 line."""
    label, dashes, _ = text[end : end + _MAX_PEM_LABEL_LENGTH].partition(_PEM_DASHES)
    if not (dashes and label.isupper() and "PRIVATE KEY" in label):
        return None
    body_start = end + len(label + dashes)
    footer = f"{dashes}END {label}{dashes}"
    if (footer_start := text.find(dashes, body_start)) >= 0 and text.startswith(
        footer, footer_start
    ):
        return ParseResult(start, footer_start + len(footer))
    return ParseResult(
        start,
        _scan_left(
            text,
            _scan_right(text, body_start, _PEM_BODY_CHARS),
            frozenset("\r\n"),
            body_start,
        ),
    )
