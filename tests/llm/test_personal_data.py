"""Test PII detection and masking. All names, addresses, numbers and credentials here are synthetic."""

import time
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows, run_sql
from wattloom.llm import queries
from wattloom.llm.personal_data import (
    PiiScanner,
    find_personal_data,
    mask_personal_data,
)

SCANNER = PiiScanner()
FRAGMENTS = [
    *"@.-+ ()%aé٣\n01",
    "x.org",
    "a@b.c",
    "256",
    "1.2",
    "10.0.0.1",
    "4111 1111",
    "4111111111111111",
    "+1 555",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_scanner_matches_reference_regexes(text):
    actual = [span for span in SCANNER.spans(text) if span.kind in brute_force.PATTERNS]
    assert actual == brute_force.find_pattern_spans(text)


@pytest.mark.parametrize(
    "text, masked",
    [
        ("Write to ann.lee+x@mail.example.org.", "Write to <EMAIL>."),
        (
            "ann [at] mail.example or bo(AT)mail.example",
            "<DISGUISED_EMAIL> or <DISGUISED_EMAIL>",
        ),
        ("From 10.0.0.255, not 10.0.0.256", "From <IP>, not 10.0.0.256"),
        ("4111-1111-1111-1111; 4111-1111-1111-1112", "<CARD>; 4111-1111-1111-1112"),
        (
            "Phone: +1 (555) 010-0199. Tel. 030 1234567.",
            "Phone: <PHONE>. Tel. <LOCAL_PHONE>.",
        ),
        (
            "See https://ann:pw@host.example/a, or http://host.example/~ann.",
            "See <URL>, or <URL>.",
        ),
        ("[2001:db8::1] and fe80:0:0:0:a:b:c:d", "[<IPV6>] and <IPV6>"),
        ("Home:\n12b Old Mill Road, or (7 Elm St.)", "Home:\n<STREET>, or (<STREET>)"),
        ("Thanks @ann_lee!", "Thanks <HANDLE>!"),
        ("IBAN: DE89 3704 0044 0532 0130 00 NOW", "IBAN: <IBAN> NOW"),
        (
            "Pay DE89370400440532013000, not XDE89370400440532013000",
            "Pay <IBAN>, not XDE89370400440532013000",
        ),
        (
            "aws_secret_access_key = made/up+0123456789",
            "aws_secret_access_key = <SECRET>",
        ),
        (
            "Authorization: Bearer made.up.token",
            "Authorization: Bearer <AUTHORIZATION>",
        ),
        (
            "a\n-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----\nb",
            "a\n<PRIVATE_KEY>\nb",
        ),
        ("-----BEGIN PRIVATE KEY-----\nbWFkZSB1\ncA\n[cut]", "<PRIVATE_KEY>\n[cut]"),
        (
            "Account no. 12-345678 and SSN 000-12-3456",
            "Account no. <ACCOUNT> and SSN <ACCOUNT>",
        ),
        (
            '{"username": "ann.lee", "db_token": "hunter2!"}',
            '{"username": "<USER_NAME>", "db_token": "<SECRET>"}',
        ),
    ],
)
def test_masks_each_pii_type_and_preserves_surrounding_text(text, masked):
    assert SCANNER.mask(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "Meet @ noon at the hotel 12345678, version 1.2.3, for 3+4 people.",
        "The secret: patience. By that account 12 people saw https://host.example/news.",
        "@cache(size) def token(): pass",
        "IBAN DE89 3704 0044 0532 0130 01",
        "password",
        "The bearer understands basic thermodynamics. -----BEGIN PUBLIC KEY----- A4 B52",
        "At 12:30:45 std::add::face ran down Elm Street and 2 more Road signs.",
    ],
)
def test_no_false_positives_on_benign_text(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "+1",
        "token=",
        "http://",
        "tel ",
        "iban A",
        ":1",
        " Road",
        "login:a.",
    ]
    + ["DE89 ", "A1", "bearer ", "-----BEGIN PRIVATE KEY-----"],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start = time.process_time()
    SCANNER.spans(unit * 30_000 + ".1.1.1")
    assert time.process_time() - start < 3


def test_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "🙂 a@b.co"),
        (3, "1.1.1.1"),
        (3, "1.1.1.1"),
        (4, "word " * 400_000 + "a@b.co"),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_rows(find_personal_data(docs)) == [
        (None, [("email", 2, 8)]),
        (1, []),
        (2, []),
        *[(3, [("ip", 0, 7)])] * 2,
        (4, [("email", 2_000_000, 2_000_006)]),
    ]
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    suffixes = [
        text
        for _, text in collect_sorted_rows(
            masked_df.selectExpr("doc_id", "right(text, 9)")
        )
    ]
    assert suffixes == ["🙂 <EMAIL>", "", "", "<IP>", "<IP>", "d <EMAIL>"]


def test_empty_input(spark):
    assert (
        find_personal_data(documents(spark, [])).isEmpty()
        and mask_personal_data(documents(spark, [])).isEmpty()
    )


def test_query_counts_and_digests_match_reference_regexes(spark, small_folder):
    expected = []
    for document in run_sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", small_folder
    ).to_pylist():
        spans = brute_force.find_pattern_spans(document["text"])
        counts, serialized_spans = Counter(kind for kind, _, _ in spans), ",".join(
            "{}:{}:{}".format(*span) for span in spans
        )
        digest = sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                document["doc_id"],
                *(counts[kind] for kind in brute_force.PATTERNS),
                digest,
            )
        )
    assert [
        row[:-1]
        for row in collect_sorted_rows(queries.personal_data_spans(spark, small_folder))
    ] == expected
