"""Helpers for sorting, masking, filtering and formatting labeled text spans."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start and end are zero-based code point offsets; the end is exclusive.
Span = tuple[str, int, int]
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the position of their kind in ``kinds``."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each of the sorted spans with ``[KIND]``. Overlapping spans merge into the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
