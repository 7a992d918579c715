"""Utilities for text spans, represented as half-open ``(start, end)`` intervals."""

from collections.abc import Iterable

Span = tuple[int, int]

SPANS = "array<struct<start: long, end: long>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def without(data: bytes, spans: list[Span]) -> bytes:
    """Return ``data`` with ``spans`` removed. The spans must be sorted and non-overlapping."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(data)]
    return b"".join(data[start:end] for start, end in zip(starts, ends))
