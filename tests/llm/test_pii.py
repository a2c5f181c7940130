"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocklane.llm.pii.identifiers import KINDS, find_spans
from stocklane.llm.pii.redaction import find_personal_data, redact_personal_data
from stocklane.llm.pii.transducers import build_deobfuscators
from stocklane.llm.queries import personal_data
from tests.llm.corpus import documents, create_documents_df

TRANSDUCERS = build_deobfuscators()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.+- ()1é_\u200b",
    "b.c",
    "@x.y",
    "255",
    "256",
    "007",
    ".1.2",
    "4" + "1" * 15,
    "+49 30",
    " dot ",
    "one",
]


def find_pii_brute_force(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = re.sub("[^0-9]", "", candidate)
        luhn_sum = sum(
            int(digit)
            for i, d in enumerate(reversed(digits))
            for digit in str(int(d) * (1 + i % 2))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_plain_spans_match_reference_regexes(text):
    spans = find_spans(text, TRANSDUCERS)
    assert [span[:3] for span in spans if span.is_plain] == find_pii_brute_force(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert len({span[:3] for span in spans}) == len(spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane(AT)example.com"),
        ("email", "j\u0430ne@\u0435xample.c\u043em"),
        ("email", "jane\u200b@\u200bexample\u00ad.com"),
        ("email", "jane＠example．com"),
        ("email", "o\ufb03ce&#64;example.com"),
        ("email", "jane AT example.com"),
        ("email", "&#106;&#x61;ne&commat;&#1077;xample&#46;co&#109;"),
        ("email", "jane%40example.com"),
        ("email", "jane @ example . com"),
        ("email", "jane_at_example_dot_com"),
        ("email", "no.such.jane at gmail.example"),
        ("phone", "triple five, oh one oh, oh one double nine"),
        ("phone", "five five five, zero one zero, zero 1 9 nine"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "four one one one 1111 1111 111 one"),
        ("card", "４１１１ ١١١١ 1111 1111"),
        ("phone", "plus vier neun drei null eins zwei drei vier fünf sechs"),
        ("phone", "+1\u00a0555\u2011010\u20110199"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    text = f"😀 two \u200b cats [at] home; {disguise}; nine more"
    actual = [
        (span.kind, text[span.start : span.end], span.is_plain)
        for span in find_spans(text, TRANSDUCERS)
    ]
    assert actual == [(kind, disguise, False)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com for one or two. Meet at noon. Dot the i.",
        "un deux trois, v1.2.3",
        "ſix İX fİve trİple six",
        "She works at Yahoo. They met at noon . Net sales rose &#0; &#9999999; by 5%40.5",
        "Buy 5 @ 3.50, or double that. Oh oh oh oh oh oh oh oh oh oh oh!",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_spans(text, TRANSDUCERS) == []


def test_adjacent_phone_and_card_numbers_are_detected_separately():
    text = "+1 (555) 010-0199 4111111111111111"
    assert find_pii_brute_force(text) == []
    assert [
        text[span.start : span.end] for span in find_spans(text, TRANSDUCERS)
    ] == text.rsplit(" ", 1)[::-1]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "a@", "1.", " ", "one ", "+1", " at a", "\u200b", "&#49;", "_at_a"],
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = unit * 200_000 + "; x@example.com"
    assert ("email", len(text) - 13, len(text), True) in find_spans(text, TRANSDUCERS)


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "ask a@example.com or b at example dot org"),
        (3, "1.2.3.4@example.com!"),
    ]
    df = create_documents_df(spark, rows * 2).withColumn("pii", F.lit("mine"))
    assert [len(row.pii) for row in find_personal_data(df).collect()] == [
        0,
        0,
        2,
        2,
    ] * 2
    redacted_rows = [
        (None, None),
        (1, ""),
        (2, "ask [EMAIL] or [EMAIL]"),
        (3, "[EMAIL]!"),
    ]
    assert (
        list(map(tuple, redact_personal_data(df).collect()))
        == [(*row, "mine") for row in redacted_rows] * 2
    )
    assert (
        find_personal_data(documents(spark, [])).collect()
        == redact_personal_data(df.limit(0)).collect()
        == []
    )


def test_pii_report_matches_brute_force_on_sample_corpus(spark, sample_root):
    folder = sample_root / "sf0.001"
    texts = dict(
        spark.read.parquet(str(folder / "documents.parquet"))
        .select("doc_id", "text")
        .collect()
    )
    rows = personal_data(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in find_pii_brute_force(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.startswith(kind) for span in expected_spans) for kind in KINDS
        ]
        assert set(expected_spans) <= set(row.spans.split(","))
