"""Report and redact the text spans found by a scanner."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fairlease.llm.batches import apply_text_udf


class Span(NamedTuple):
    """A match from ``start`` (inclusive) to ``end`` (exclusive), with offsets in code points."""

    kind: str
    start: int
    end: int


Scanner = Callable[[str], Iterable[Span]]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def span_report(docs: DataFrame, scan: Scanner) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``) structs. Requires no shuffle."""
    spans = apply_text_udf(
        lambda text: list(scan(text.decode(errors="replace"))), _SPANS_TYPE
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame, scan: Scanner) -> DataFrame:
    """Return all documents with each span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def redact_text(encoded: bytes) -> str | None:
        text = encoded.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end in sorted(
            scan(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    return docs.withColumn(
        "text", coalesce(apply_text_udf(redact_text, pa.string()), "text")
    )
