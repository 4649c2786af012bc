"""PII detection using regex matching, checksum validation and context-based scoring."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from swipewatch.llm.batches import Annotator, annotate

CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.25

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, score: double>>"
)

# Context words suggesting that a nearby number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = frozenset(
    "build example invoice isbn order part reference serial sku ticket tracking version".split()
)


def _extract_digits(span: str) -> list[int]:
    return [int(character) for character in span if "0" <= character <= "9"]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum."""
    compact = iban.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return len([group for group in span.split(":") if group]) >= 3


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII."""

    kind: str
    pattern: str
    trigger: str
    """Cheap prefilter pattern present in every match. Texts without it are skipped."""
    score: float
    """Base confidence score of a validated match, before context adjustments."""
    cues: str = ""
    """Space-separated context words that raise the score."""
    confirm: Callable[[str], bool] = bool
    may_overrun: bool = False
    """Whether the pattern can overmatch into following words. If so, shorter spans are also tried."""

    def find(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, score)`` for each validated match, from left to right."""
        for match in regex.finditer(self.pattern, text):
            span = match[0]
            while span and not self.confirm(span):
                span = span.rpartition(" ")[0] if self.may_overrun else ""
            if span:
                start = match.start()
                end = match.start() + len(span)
                yield start, end, self._score_in_context(text, start, end)

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
        words = set(regex.findall(r"\p{L}+", context.lower()))
        bonus = CONTEXT_BONUS * (not words.isdisjoint(self.cues.split()))
        penalty = CONTEXT_PENALTY * (not words.isdisjoint(NON_PII_CONTEXT_WORDS))
        return round(min(max(self.score + bonus - penalty, 0.0), 1.0), 6)


_PHONE_CONTEXT_WORDS = "call fax mobile phone tel telefon telephone teléfono téléphone"

# These four base scores meet the default threshold even after the context penalty. A match may start
# only at the beginning of a run of its leading characters, which keeps the search linear on long runs.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        score=0.9,
        cues="contact correo courriel email kontakt mail",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        score=0.75,
        cues="address client host ip login server",
        confirm=_is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        trigger=r"[0-9][0-9 -]{13}",
        score=0.8,
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        confirm=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        trigger=r"\+[0-9]",
        score=0.75,
        cues=_PHONE_CONTEXT_WORDS,
        confirm=lambda span: 10 <= len(_extract_digits(span)) <= 15,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        trigger="[A-Z]{2}[0-9]{2}",
        score=0.85,
        cues="account bank compte cuenta iban konto transfer",
        confirm=passes_mod_97,
        may_overrun=True,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        trigger=":[0-9A-Fa-f]*:",
        score=0.7,
        cues="address client host ip ipv login server",
        confirm=_is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="[0-9]-[0-9]{2}-[0-9]",
        score=0.4,
        cues="security social ssn taxpayer",
        confirm=_is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        trigger="[0-9]{3}[ .-][0-9]{4}",
        score=0.35,
        cues=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"""(?i)(?:key|passwd|password|secret|token)["']? {0,3}[:=] {0,3}["']?\K[\w+/=-]{8,}+""",
        trigger="""(?i)(key|passwd|password|secret|token)["']? *[:=]""",
        score=0.7,
        cues="access api auth bearer login password secret",
        confirm=lambda span: bool(_extract_digits(span)),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    redact: bool = False,
) -> DataFrame:
    """Add PII ``spans`` (``kind``, ``start``, ``end``, ``score``) scoring at least ``min_score``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then by
    recognizer order; spans of different kinds may overlap. A null or empty text has no spans. If
    ``redact`` is set, also add a ``redacted`` column with each span replaced by ``[KIND]``.
    """

    def scan_texts(texts: pa.Array) -> dict[str, list]:
        strings = texts.to_pylist()
        spans_by_row: list[list[tuple]] = [[] for _ in strings]
        for recognizer in recognizers:
            candidate_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, recognizer.trigger)
            )
            for row in candidate_rows.to_pylist():
                matches = recognizer.find(strings[row])
                spans_by_row[row] += [
                    (recognizer.kind, *match)
                    for match in matches
                    if match[2] >= min_score
                ]
        spans = [
            sorted(row_spans, key=lambda span: span[1]) for row_spans in spans_by_row
        ]
        return {
            "spans": spans,
            "redacted": list(map(_redact, strings, spans)) if redact else [],
        }

    schema = f"{SPANS_SCHEMA}, redacted string" if redact else SPANS_SCHEMA
    return annotate(docs, Annotator(schema, lambda: scan_texts))


def _redact(text: str, spans: Sequence[tuple]) -> str:
    """Replace spans with ``[KIND]`` placeholders, merging overlaps under the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
