"""Candidate span generation and span-level feature extraction for PII detection.

An entity has at most ``MAX_TOKENS`` tokens, stays within one line and contains an *anchor*: a
digit, an at sign, or the capital letter after a title. Only spans around anchors need to be scored,
so plain prose costs a single scan.
"""

import re
from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from ranktide.llm.semicrf import FEATURE_BITS, Candidates
from ranktide.llm.spans import merge_spans

MAX_TOKENS = 16

# Number of context tokens on each side of a span used for its features.
CONTEXT = 3

# Number of span start positions per feature extraction batch.
STARTS_AT_ONCE = 2048

# The last character of each match is an anchor.
_MARKS = [
    re.compile(r"[0-9@][0-9]*"),
    re.compile(r"[\[(]at(?=[\])])"),
    re.compile(r"(?:Mrs?|Ms|Dr|Prof)\.? [A-ZÀ-Þ]"),
    re.compile(r"name is [A-ZÀ-Þ]"),
]
_TOKEN = re.compile(r"(\w+|\S)")
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_OPENERS = "+("

# Punctuation that commonly joins the parts of an entity.
_JOINERS = "+().-:@[]"

# Gap code for a line break before a token. The others are 0 (no gap) and 1 (other whitespace).
_LINE_BREAK = 2

# Random odd multipliers for combining hashes.
_MIXERS = np.array([xxh3_64_intdigest(bytes([n])) | 1 for n in range(64)], "u8")


class Tokens:
    """The word and single-symbol tokens of a text that contains anchors."""

    def __init__(self, text: str, anchors: list[int]) -> None:
        self._pieces = _TOKEN.split(text)
        offsets = np.cumsum(np.fromiter(map(len, self._pieces), np.int64))
        self.starts = offsets[:-1:2]
        self.ends = offsets[1::2]
        self._marked = np.unique(np.searchsorted(self.ends, anchors, side="right"))

    def candidates(self) -> Iterator[Candidates]:
        """Yield every candidate entity span exactly once, in batches of bounded size."""
        start_ranges = [
            (max(0, anchor - MAX_TOKENS + 1), anchor + 1)
            for anchor in self._marked.tolist()
        ]
        for range_start, range_end in merge_spans(start_ranges):
            for start in range(range_start, range_end, STARTS_AT_ONCE):
                yield self._spans_from(start, min(range_end, start + STARTS_AT_ONCE))

    def _spans_from(self, first: int, after: int) -> Candidates:
        positions = range(first - CONTEXT, after + MAX_TOKENS + CONTEXT)
        word, shape, kind, gap, digits, can_start, can_end, is_separator = np.array(
            [self._describe(position) for position in positions], "u8"
        ).T
        # One row per start position; column n represents the span of n + 1 tokens.
        grid = np.add.outer(np.arange(after - first) + CONTEXT, np.arange(MAX_TOKENS))
        inner_gaps = gap[grid] * (grid != grid[:, :1])
        anchor_slice = slice(*self._marked.searchsorted([first, positions.stop]))
        is_anchor = np.isin(positions, self._marked[anchor_slice])
        is_valid = (can_start[grid[:, :1]] & can_end[grid]).astype(bool) & (
            is_anchor[grid].cumsum(1) > 0
        )
        is_valid &= (inner_gaps == _LINE_BREAK).cumsum(1) == 0
        start = grid[is_valid.nonzero()[0], 0]
        last = grid[is_valid]

        def sum_per_span(values: np.ndarray) -> np.ndarray:
            return values.cumsum(1, dtype="u8")[is_valid]

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            return sum_per_span((values[grid] * 4 + inner_gaps) * _MIXERS[:MAX_TOKENS])

        kind_pattern = hash_sequence(kind)
        num_spaces = sum_per_span(inner_gaps > 0)
        num_at_signs = sum_per_span(word[grid] == _hash_text("@"))
        num_words = sum_per_span(kind[grid] == _hash_text("word"))
        # A coarse span class lets context features generalize across similar token patterns.
        span_class = _combine_hashes(
            num_at_signs,
            num_words.clip(0, 1),
            num_spaces.clip(0, 1),
            sum_per_span(digits[grid]) // 4,
        )
        cue_idx = start - 1
        for _ in range(CONTEXT - 1):
            cue_idx = np.where(can_end[cue_idx], cue_idx, cue_idx - 1)
        features = [
            # Span content.
            _combine_hashes(sum_per_span(is_separator[grid]) > 0),
            _combine_hashes(sum_per_span(is_separator[grid]).clip(0, 3), span_class),
            kind_pattern,
            hash_sequence(shape),
            span_class,
            _combine_hashes(
                num_words.clip(0, 4),
                num_spaces.clip(0, 3),
                sum_per_span(shape[grid] == _hash_text("letters")) > 0,
            ),
            _combine_hashes(
                sum_per_span(digits[grid]), num_words, shape[start], shape[last]
            ),
            _combine_hashes(
                num_at_signs,
                num_spaces.clip(0, 2),
                word[last - 1] * (last > start),
                kind[last],
            ),
            _combine_hashes(
                num_at_signs,
                sum_per_span(word[grid] == _hash_text("at")),
                sum_per_span(word[grid] == _hash_text("dot")),
            ),
            # Cue word preceding the span.
            _combine_hashes(word[cue_idx], span_class),
            _combine_hashes(word[cue_idx], hash_sequence(shape)),
            # Left and right boundary context.
            _combine_hashes(
                gap[start], kind[start - 1], gap[start - 1], kind[start - 2], span_class
            ),
            _combine_hashes(
                gap[last + 1], kind[last + 1], gap[last + 2], kind[last + 2], span_class
            ),
            _combine_hashes(gap[start], shape[start - 1], shape[start]),
            _combine_hashes(gap[last + 1], shape[last + 1], shape[last]),
            _combine_hashes(
                gap[start] == 0,
                gap[start - 1] == 0,
                can_end[start - 2],
                word[start - 1],
            ),
            _combine_hashes(gap[last + 1] == 0, gap[last + 2] == 0, can_end[last + 2]),
        ]
        multipliers = _MIXERS[-len(features) :]
        feature_ids = (np.column_stack(features) + multipliers) * multipliers >> (
            64 - FEATURE_BITS
        )
        return Candidates(
            start + positions.start,
            last + 1 + positions.start,
            feature_ids.astype(np.int32),
        )

    def _describe(self, at: int) -> tuple[int, ...]:
        """Return a token's word, shape and kind hashes, preceding gap code and digit count.

        Three flags follow: whether it can start a span, can end one, and usually separates spans.
        """
        if not 0 <= at < len(self.starts):
            return 0, 0, 0, _LINE_BREAK, 0, False, False, False
        whitespace, token = self._pieces[2 * at : 2 * at + 2]
        gap = (
            0 if not whitespace else _LINE_BREAK if "\n" in whitespace or at == 0 else 1
        )
        kind, shape = _kind_and_shape(token)
        can_end = kind != token or token.isalpha()
        is_separator = not can_end and token not in _JOINERS
        digits = len(token) if kind == "number" else 0
        hashes = _hash_text(token.lower()), _hash_text(shape), _hash_text(kind)
        return *hashes, gap, digits, can_end or token in _OPENERS, can_end, is_separator


def tokenize(text: str) -> Tokens | None:
    """Tokenize ``text``, or return ``None`` if it has no anchors and therefore no entities."""
    anchors = [
        match.end() - 1 for pattern in _MARKS for match in pattern.finditer(text)
    ]
    return Tokens(text, anchors) if anchors else None


def _kind_and_shape(token: str) -> tuple[str, str]:
    """Return a token's coarse kind and fine-grained shape. Punctuation maps to itself."""
    if token.isalpha():
        return "word", "title" if token.istitle() else "letters"
    if token.isdigit():
        return "number", f"digits {min(len(token), 20)}"
    if len(token) == 1:
        return token, token
    kind = "word" if max(map(len, token.split("_"))) < 16 else "code"
    alphabet = (
        "hex" if _HEX.fullmatch(token) else "upper" if token.isupper() else "mixed"
    )
    return kind, f"{alphabet} {kind} {len(token) == 4}"


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode())


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = sum(
        part * multiplier for part, multiplier in zip(parts, _MIXERS[MAX_TOKENS:])
    )
    return combined ^ combined >> 29
