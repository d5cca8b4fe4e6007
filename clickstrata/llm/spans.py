"""Text spans and redaction helpers. Offsets are zero-based code point indices, and the end is exclusive."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

SPANS_TYPE = "array<struct<kind string, start long, end long>>"


class Span(NamedTuple):
    """A detected range of text, labelled with its kind."""

    kind: str
    start: int
    end: int

    @property
    def placeholder(self) -> str:
        """The string that replaces this span in redacted text."""
        return f"[{self.kind.upper()}]"


def rewrite(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) edits. Overlapping edits are merged and use the earliest one's replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its placeholder."""
    return rewrite(text, [(span.start, span.end, span.placeholder) for span in spans])
