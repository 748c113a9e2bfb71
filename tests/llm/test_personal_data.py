"""Tests for anchor-based PII detection against full-text regexes. All PII values are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sliceload.llm import queries
from sliceload.llm.personal_data import (
    build_anchor_automaton,
    find_personal_data,
    find_spans,
    redact,
)
from tests.llm.support import EDGE_CASE_ROWS, create_empty_docs, create_edge_case_docs
from tests.support import to_multiset, query_duckdb

ANCHOR_AUTOMATON = build_anchor_automaton()
CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_digits = (
        d if i % 2 == 0 else 2 * d - 9 * (d > 4)
        for i, d in enumerate(extract_digits(match)[::-1])
    )
    return 16 <= len(extract_digits(match)) <= 19 and sum(luhn_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.+- ()\n01é😀٣_:",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "+1 (555",
    "555-01",
    CARD_NUMBER,
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_brute_force(text):
    assert [
        span for span in find_spans(text, ANCHOR_AUTOMATON) if span[0] in PATTERNS
    ] == brute_force_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é a.b@c.example, 192.0.2.1.", "é [EMAIL], [IP]."),
        (f"{CARD_NUMBER}; +1 555 010 0199.", "[CARD]; [PHONE]."),
        ("at 2001:db8::ff00:42, or ::ffff:192.0.2.1", "at [IPV6], or [IPV6]"),
        ("ftp://user:pw@host/x", "ftp://[LOGIN]@host/x"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 NOW", "IBAN: [IBAN] NOW"),
        (
            "Account no. 12-345678, SSN 000-12-3456",
            "Account no. [ACCOUNT], SSN [ACCOUNT]",
        ),
        (
            'db_password=made-up-1 token = "0123abcd"',
            'db_password=[SECRET] token = "[SECRET]"',
        ),
        ("key AKIA" + "X" * 16, "key [SECRET]"),
        ("to a.b [at] c [dot] example. Or", "to [SPELLED_EMAIL]. Or"),
        ("a(AT)c.d(Dot)example, b{at}c.example", "[SPELLED_EMAIL], [SPELLED_EMAIL]"),
        ("at 221B Made Up Street, or 9 West 42nd Ave.", "at [STREET], or [STREET]."),
        ("au 12, rue de l'Exemple et Calle del Ejemplo 7.", "au [STREET] et [STREET]."),
        ("in Beispielstraße 12a, Erfundene Strasse 3", "in [STREET], [STREET]"),
    ],
)
def test_redacts_each_pii_type_with_exact_boundaries(text, expected):
    assert redact(text, find_spans(text, ANCHOR_AUTOMATON)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "a@b, @c.d, version 1.2.3, 1.2.3.456, 4111 1111 1111 1112, +1 234",
        "at 12:30:45, std::add, http://host:80/a@, account for 2024, the secret: something",
        "IBAN GB82 WEST 1234 5698 7654 33",
        "[at] c.example, meet (at) noon, sold (at) 2.50",
        "Made Up Street, 3 long Road trips, 12 Big Streets, v1.2 Disk Drive, die Hauptstraße",
    ],
)
def test_near_misses_produce_no_false_positives(text):
    assert find_spans(text, ANCHOR_AUTOMATON) == []


@pytest.mark.parametrize(
    "piece", ["a", "9", "@", "a@", "+1", "1 ", ":a", "token", "ssn", "://"]
)
def test_scans_repeated_anchors_in_linear_time(piece):
    text = piece * 100_000
    assert find_spans(f"{text} a@b.c", ANCHOR_AUTOMATON) == [
        ("email", len(text) + 1, len(text) + 6)
    ]


@pytest.mark.parametrize("piece", ["a[at]", "Aa Street ", "Calle", "Aastraße"])
def test_scans_repeated_address_keywords_in_linear_time(piece):
    assert find_spans(piece * 20_000, ANCHOR_AUTOMATON) == []


def test_sample_report_matches_brute_force(spark, samples):
    sample_dir = str(samples / "sf0.01")
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.personal_data_report(spark, sample_dir).collect()
    }
    for doc_id, text in query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"):
        spans, row = brute_force_pii_spans(text), rows_by_doc_id.pop(doc_id)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized_spans)
    assert not rows_by_doc_id


def test_handles_edge_case_rows_and_empty_table(spark):
    actual = find_personal_data(create_edge_case_docs(spark), redacted=True)
    assert to_multiset(actual) == to_multiset(
        (row[0], [], row[1] or "") for row in EDGE_CASE_ROWS
    )
    assert find_personal_data(create_empty_docs(spark)).collect() == []
