"""Detect and redact personally identifiable information (PII) in documents.

Regexes and checksums detect well-formed email addresses, IP addresses, card numbers and
international phone numbers. A semi-Markov conditional random field (``semicrf``) predicts the
boundaries and types of all other entities from each span's shape and context: obfuscated addresses,
national phone numbers, mistyped card numbers, access keys, bank accounts and names with titles.

Both run row by row without a shuffle; the model has a fixed size and is broadcast.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ranktide.llm import semicrf
from ranktide.llm.batches import broadcast_model, with_computed_columns
from ranktide.llm.pii_examples import Example, generate_synthetic_examples
from ranktide.llm.pii_features import tokenize
from ranktide.llm.semicrf import Candidates, Segment, SemiCrf
from ranktide.llm.spans import merge_spans

KINDS = ("email", "ip", "card", "phone", "secret", "ssn", "iban", "name")

TRAINING_SENTENCES = 5000

# The capture group is optional so that partial matches are consumed rather than rescanned, which
# keeps the scan linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Luhn lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Finding(NamedTuple):
    """A PII span detected by a regex or the model, in code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def fit_tagger(examples: Iterable[Example]) -> SemiCrf:
    """Train a tagger on sentences labelled with token-aligned ``(kind, start, end)`` entities."""
    training_data = []
    for text, entities in examples:
        if tokens := tokenize(text):
            segments = [
                Segment(*tokens.starts.searchsorted([start, end]), KINDS.index(kind))
                for kind, start, end in entities
            ]
            training_data.append(
                (Candidates(*map(np.concatenate, zip(*tokens.candidates()))), segments)
            )
    return semicrf.fit(training_data, len(KINDS))


@cache
def default_tagger() -> SemiCrf:
    """Return a tagger trained on synthetic data. Training is deterministic and takes seconds."""
    return fit_tagger(generate_synthetic_examples(TRAINING_SENTENCES))


def with_findings(docs: DataFrame, tagger: SemiCrf | None = None) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with a ``findings`` array.

    Rows are processed independently, so duplicates are kept. Null or empty text has no findings.
    """
    broadcast_tagger = broadcast_model(docs, tagger or default_tagger())
    schema = "findings array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"

    def detect_pii(data: bytes) -> tuple[list[Finding]]:
        return (find(data.decode(errors="replace"), broadcast_tagger.value),)

    return with_computed_columns(docs, ["text"], schema, detect_pii, drop=["text"])


def redact(docs: DataFrame, tagger: SemiCrf | None = None) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping findings are merged and use the first one's kind. No rows are dropped. Text with no
    findings is unchanged, and null text becomes an empty string.
    """
    broadcast_tagger = broadcast_model(docs, tagger or default_tagger())

    def redact_text(data: bytes) -> tuple[str]:
        text = data.decode(errors="replace")
        parts, cursor = [], 0
        for kind, start, end, _ in find(text, broadcast_tagger.value):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return ("".join([*parts, text[cursor:]]),)

    return with_computed_columns(docs, ["text"], "text string", redact_text)


def find(text: str, tagger: SemiCrf) -> list[Finding]:
    """Return findings sorted by start and kind, omitting model spans covered by regex matches."""
    if not (tokens := tokenize(text)):
        return []
    findings = list(_find_pattern_matches(text))
    regex_spans = merge_spans((start, end) for _, start, end, _ in findings)
    scored_spans = [
        span for spans in tokens.candidates() for span in tagger.contenders(spans)
    ]
    for start_token, end_token, kind, _ in tagger.best_segmentation(scored_spans):
        start, end = tokens.starts.item(start_token), tokens.ends.item(end_token - 1)
        insertion_point = bisect_right(regex_spans, (start, len(text)))
        if not insertion_point or regex_spans[insertion_point - 1][1] < end:
            findings.append(Finding(KINDS[kind], start, end, False))
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    """Yield each kind's leftmost non-overlapping matches, skipping those that fail validation."""
    valid_matches = {
        "email": (
            match for match in _EMAIL.finditer(text if "@" in text else "") if match[1]
        ),
        "ip": (
            match
            for match in _IP.finditer(text)
            if match[1] and _has_valid_octets(match[0])
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    for kind, matches in valid_matches.items():
        yield from (Finding(kind, *match.span(), True) for match in matches)


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(digits: list[int]) -> bool:
    checksum = sum(digits[::-2]) + sum(_LUHN_DOUBLED[digit] for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and checksum % 10 == 0
