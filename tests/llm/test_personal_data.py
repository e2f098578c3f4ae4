"""Tests for PII detection and redaction. All addresses and numbers here are synthetic test data."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.personal_data import (
    RECOGNISERS,
    find_personal_data,
    redact_personal_data,
)
from shoplens.llm.spans import find_matches
from tests.llm.support import collect_annotations, documents

EXPECTED = {
    "😀é jo.e@mail.example.org.": [("email", "jo.e@mail.example.org")],
    "a@b.c_d@e.f and nobody@localhost": [("email", "a@b.c"), ("email", "_d@e.f")],
    "10.0.0.255, 10.0.0.256, 999.1.2.3.4, 0000001.2.3.4": [
        ("ip", "10.0.0.255"),
        ("ip", "0000001.2.3.4"),
    ],
    "4111 1111-1111 1111, 4111111111111112, 4111111111111111 2026": [
        ("card", "4111 1111-1111 1111")
    ],
    "+1 (202) 555-0143 or +12 345 on 1.2.3.4": [
        ("ip", "1.2.3.4"),
        ("phone", "+1 (202) 555-0143"),
    ],
    "DE89 3704 0044 0532 0130 00, GB82WEST12345698765431": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    "2001:db8::1 at 12:30:45": [("ipv6", "2001:db8::1")],
    "12345678Z or 12345678A": [("dni", "12345678Z")],
    "219-09-9999 or 666-09-9999": [("ssn", "219-09-9999")],
    "Invoice 219-09-9999": [],
    "Telefon: 030 1234 5678": [("local_phone", "030 1234 5678")],
    "In total 030 1234 5678": [],
    "a" * 300_000
    + "@ b@c.d "
    + "1" * 300_000
    + " 1.1.1.1": [("email", "b@c.d"), ("ip", "1.1.1.1")],
    "": [],
    None: [],
}


def test_detects_expected_spans(spark):
    results = collect_annotations(
        find_personal_data(documents(spark, *enumerate(EXPECTED))), "personal_data"
    )
    for (text, expected), spans in zip(EXPECTED.items(), results, strict=True):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_context_adjusts_score_without_suppressing_ip_address(spark):
    docs = documents(
        spark,
        (0, "version 1.2.3.4"),
        (1, "it is 1.2.3.4"),
        (2, "1.2.3.4 is the Server"),
    )
    assert [
        span.score
        for (span,) in collect_annotations(find_personal_data(docs), "personal_data")
    ] == [0.5, 0.7, 1.0]


def test_redaction_merges_overlapping_spans_and_keeps_nulls(spark):
    docs = documents(spark, (0, "é a@1.2.3.4, then b@c.d!"), (1, None), (2, "nothing"))
    assert collect_annotations(redact_personal_data(docs), "text") == [
        "é [REDACTED], then [REDACTED]!",
        None,
        "nothing",
    ]


@pytest.mark.parametrize(
    "recogniser", RECOGNISERS, ids=lambda recogniser: recogniser.kind
)
@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from(
            ["a@b.c", "1.", "2", "_", "@", ".", " ", "+", "é", "1.2.3.4", "-45"]
        )
    ).map("".join)
)
def test_linear_time_search_matches_re_finditer(recogniser, text):
    matches = find_matches(pa.array([text]), recogniser.pattern, recogniser.opening_run)
    assert [match.span() for _, match in matches] == [
        expected.span() for expected in re.finditer(recogniser.pattern, text, re.A)
    ]
