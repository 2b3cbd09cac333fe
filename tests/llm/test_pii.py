"""Tests for PII detection: formats against reference detectors, and pattern bootstrapping. All data is synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm.pii import find_pii, mentions, redact_pii
from panelrank.llm.pii_formats import find_spans_by_format
from panelrank.operators.bounded import create_small_dataframe
from tests.helpers import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DETERMINISTIC_SETTINGS,
    documents,
    keeps_clashing_columns,
    rows_of,
    with_clashing_columns,
)


def digits(value):
    return re.findall("[0-9]", value)


def passes_luhn(value):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits(value)))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@.-+_ (é🙂٣",
    "0",
    "7.",
    "256",
    "@b.c",
    "1.2.3.4",
    "+44 20",
    "4111 1111 ",
    "11111111",
    "0000000",
]


@settings(DETERMINISTIC_SETTINGS, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_format_spans_match_reference_detectors(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert find_spans_by_format(text) == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "12 ", "+1", "a@", "@a.", "1.", "+1("]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    detected = mentions(unit * 50_000 + "x last@example.org")
    assert ("email", "last@example.org") in {
        (kind, value) for kind, _, _, value, _ in detected
    }


def test_bootstrapped_patterns_detect_more_pii_in_next_pass(spark):
    seeded = [f"Please ring me on +1 555 010 {n:04d} today" for n in range(60)]
    unseen = [f"Please ring me on 0555 020 {n:04d} today" for n in range(30)]
    other_context = [f"Fax: 0555 020 {n:04d}" for n in range(30)]
    mixed_context = [
        f"see {value}"
        for n in range(20)
        for value in (f"u{n}@example.org", f"10.0.0.{n}")
    ]
    duplicate_seeds = ["Office line +1 555 999 0000"] * 40
    test_texts = [
        "🙂 Fax: 555-0199-77.",
        "Order 20240117 has shipped",
        "see 1234567",
        "Office line 7654321",
    ]
    texts = [
        *test_texts,
        *unseen,
        *seeded,
        *other_context,
        *mixed_context,
        *duplicate_seeds,
    ]
    rows = rows_of(find_pii(documents(spark, texts)))

    def get_learned_matches(row):
        return [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["pii"]
            if span["learned"]
        ]

    assert [get_learned_matches(row) for row in rows[:5]] == [
        [("phone", "555-0199-77")],
        [],
        [],
        [],
        [("phone", "0555 020 0000")],
    ]
    assert 0.75 <= rows[0]["pii"][0]["confidence"] < rows[4]["pii"][0]["confidence"] < 1
    for row in rows:
        assert [
            tuple(span.values())[:3] for span in row["pii"] if not span["learned"]
        ] == find_spans_by_format(row["text"])


def test_redacts_with_custom_seeds_and_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("panelrank.llm.pii.MAX_BROADCAST_SPANS", 0)
    seeds_df = create_small_dataframe(
        spark,
        [("badge", f"ZX-{n:05d}") for n in range(15)],
        "kind string, value string",
    )
    overlapping = "é a@b.example, +4111 1111 1117 and 10.1.1.1"
    texts = [
        overlapping,
        "ZX-00019 left",
        *(f"Badge no. ZX-{n:05d}" for n in range(20)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, (None, overlapping), (None, overlapping)])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        redacted_df = redact_pii(docs_df, seeds=seeds_df)
        rows = rows_of(redacted_df)
    redacted_text = "é [EMAIL], [PHONE] and [IP]"
    expected = [
        redacted_text,
        "[BADGE] left",
        *["Badge no. [BADGE]"] * 20,
        *EDGE_CASE_TEXTS,
        redacted_text,
        redacted_text,
    ]
    assert [row["text"] for row in rows] == expected
    assert redacted_df.columns == docs_df.columns and keeps_clashing_columns(rows)
