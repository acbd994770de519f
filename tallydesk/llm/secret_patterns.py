"""Regex-based secret detection and span redaction."""

import re
from collections.abc import Iterable
from typing import NamedTuple

SECRET_KINDS = ("assign", "access", "hex", "tagged")
MIN_ASSIGNED_CHARS = 6

_ASSIGNMENT = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_STANDALONE_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}


class Span(NamedTuple):
    """A match as a half-open range of code point offsets. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find credential assignments, access key IDs and long hex strings. Spans of different kinds may overlap."""
    # One lowercase byte per character preserves offsets and is much faster to search than case-insensitive matching.
    lowered = text.encode("ascii", "replace").lower()
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(lowered)
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    )
    spans = [Span("assign", *match.span(), match.start(2)) for match in assignments]
    for kind, pattern in _STANDALONE_PATTERNS.items():
        spans += [
            Span(kind, *match.span(), match.start()) for match in pattern.finditer(text)
        ]
    return sort_spans(spans)


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))


def redact_spans(text: str, spans: Iterable[Span], marker: str) -> str:
    """Replace each secret with ``marker``, merging adjacent or overlapping secrets into one replacement."""
    pieces, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start > cursor or not pieces:
            pieces += [text[cursor : span.value_start], marker]
        cursor = max(cursor, span.end)
    return "".join(pieces) + text[cursor:]
