"""Helpers for span arrays: ``kind``, ``start`` and exclusive ``end``, in zero-based code points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, transform

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
Span = tuple[str, int, int]


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with ``[kind]``, merging overlaps. Spans must be sorted by start."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
