"""Labelled text spans, as half-open ranges of code point offsets."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def by_start(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset. The sort is stable."""
    return sorted(spans, key=lambda span: span.start)


def build_span_array(spans: Sequence[Sequence[Span]]) -> pa.Array:
    """Build an Arrow array of `SPANS_TYPE` with one list of spans per text."""
    return pa.array(spans, _ARROW_TYPE)


def redact_text(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with `[KIND]`. Overlapping spans are merged and take the first's kind."""
    parts, cursor = [], 0
    for kind, start, end in by_start(spans):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
