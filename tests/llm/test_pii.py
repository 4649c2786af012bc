"""Tests for PII span detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re

import pytest

from swipewatch.llm.pii import CORE_RECOGNIZERS, detect_pii
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    make_document_rows,
    with_conflicting_columns,
)


def is_luhn_valid(digits):
    weighted = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda span, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span, digits: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span, digits: 10 <= len(digits) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_results(spark, texts, **options):
    docs_df = create_documents_df(spark, make_document_rows(texts))
    return detect_pii(docs_df, **options).orderBy("doc_id").collect()


def test_core_recognizers_match_reference_rules(spark, small_slices):
    fragments = [
        *"@._-+ (é😀\n",
        "a",
        "b.c",
        "0",
        "25",
        "256",
        "1.2",
        "4111 1111",
        "1111",
        "+1 555",
    ]
    fragments += ["4111111111111111", "10.0.0.1", "x@example.org", "010 0199"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(4000)]
    rows = collect_pii_results(spark, texts, recognizers=CORE_RECOGNIZERS)
    assert {span.kind for row in rows for span in row.spans} == set(REFERENCE_RULES)
    for row in rows:
        assert [span[:3] for span in row.spans] == find_reference_spans(
            row.text
        ), row.text


def test_redaction_respects_checksums_and_context(spark):
    cases = {
        "pay 4111 1111 1111 1111.": "pay [CARD].",
        "pay 4111 1111 1111 1112.": None,
        "to GB82 WEST 1234 5698 7654 32 now": "to [IBAN] now",
        "to GB83 WEST 1234 5698 7654 32 now": None,
        "BE68 5390 0754 7034 ASAP": "[IBAN] ASAP",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "SSN: 666-45-6789": None,
        "lot 123-45-6789": None,
        "Call (555) 010-0199": "Call [LOCAL_PHONE]",
        "Call about order 555-010-0199": None,
        "at 2001:db8::7 by 10:30:00": "at [IPV6] by 10:30:00",
        'token = "0000aaaa1111bbbb"': 'token = "[SECRET]"',
        "the secret: friendship": None,
        "é 10.0.0.1@example.org é": "é [EMAIL] é",
    }
    redacted = [row.redacted for row in collect_pii_results(spark, cases, redact=True)]
    assert redacted == [expected or text for text, expected in cases.items()]


def test_context_words_adjust_confidence_score(spark):
    rows = collect_pii_results(
        spark, [f"{word} 10.0.0.1" for word in ("server", "see", "version")]
    )
    assert [row.spans[0].score for row in rows] == pytest.approx([1, 0.75, 0.5])


def test_detects_pii_after_long_repeated_prefix(spark):
    prefixes = ["a", "1", "1.", "1 ", "+1", "a@", "a@b-", ":", "key="]
    for row in collect_pii_results(
        spark, [f"{prefix * 100_000} , x@example.org 1.2.3.4" for prefix in prefixes]
    ):
        assert [span.kind for span in row.spans[-2:]] == ["email", "ip"]


def test_detects_no_pii_in_edge_case_rows(awkward):
    rows = detect_pii(with_conflicting_columns(awkward, "spans"), redact=True).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all((row.spans, row.redacted) == ([], row.text or "") for row in rows)
