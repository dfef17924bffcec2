"""Helpers for spans detected in a text: arrays of `kind`, `start` and exclusive `end`, measured in code points."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, isnotnull, transform, when

from tablewright.llm.documents import rowwise_arrow_udf, utf8_bytes

SPAN_FIELDS = "kind: string, start: int, end: int"


def sort_spans[Span: tuple](spans: list[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start, then by the index of their kind in `kinds`, then by end."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Keep only the spans of the given kinds."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def listed(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans share the first one's placeholder; null text stays null."""
    return when(
        isnotnull(text), rowwise_arrow_udf(_redact, "string")(utf8_bytes(text), spans)
    )


def _redact(raw: bytes, spans: list[dict]) -> str:
    text = raw.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
