"""Detect and redact PII in a DataFrame of documents, in one pass and without a shuffle."""

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from flagfall.llm.pii.patterns import PII_KINDS, Span, validate_span, pattern_spans
from flagfall.llm.pii.tagger import Tagger
from flagfall.llm.support.text import decoded
from flagfall.llm.support.workers import apply_text_udf

SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans``, each with its kind, start, exclusive end and ``by_pattern`` flag.

    Offsets are in code points. Spans are sorted by kind, in ``PII_KINDS`` order, then by position. All pattern
    matches are kept. Tagger spans are added unless pattern matches already cover them or they fail validation:
    cards must pass the Luhn check, and IPv4 octets must not exceed 255. Null and empty texts have no spans, long
    texts are never truncated, and duplicate rows are not deduplicated.
    """
    return docs.select(
        "doc_id",
        apply_text_udf(
            functools.partial(_detect_spans_as_arrow, tagger), SPANS_SQL_TYPE, "text"
        ).alias("spans"),
    )


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest. Texts
    without PII, including nulls, are unchanged.
    """
    redacted_text = apply_text_udf(
        functools.partial(_redact_texts, tagger), "string", "text"
    )
    return docs.withColumn("text", coalesce(redacted_text, "text"))


def _detect_spans(tagger: Tagger, texts: list[str]) -> list[dict[Span, bool]]:
    """Return one dict per text, mapping each detected span to whether it came from a pattern match."""
    results = []
    for text, predicted_spans in zip(texts, tagger.spans(texts), strict=True):
        matched_spans = pattern_spans(text)
        covered_offsets = {
            offset for span in matched_spans for offset in range(span.start, span.end)
        }
        valid_spans = (
            valid_span
            for span in predicted_spans
            for valid_span in validate_span(text, span)
        )
        new_spans = [
            span
            for span in valid_spans
            if not covered_offsets.issuperset(range(span.start, span.end))
        ]
        results.append(
            dict.fromkeys(matched_spans, True) | dict.fromkeys(new_spans, False)
        )
    return results


def _detect_spans_as_arrow(tagger: Tagger, texts: list[bytes]) -> pa.Array:
    span_lists = [
        [
            (*span, spans[span])
            for span in sorted(
                spans, key=lambda span: (PII_KINDS.index(span.kind), *span[1:])
            )
        ]
        for spans in _detect_spans(tagger, decoded(texts))
    ]
    return pa.array(span_lists, pa.list_(_SPAN_ARROW_TYPE))


def _redact_texts(tagger: Tagger, raw_texts: list[bytes]) -> pa.Array:
    """Redact each text, returning null for those without PII to avoid serializing them back to the JVM."""
    texts = decoded(raw_texts)
    pairs = zip(texts, _detect_spans(tagger, texts), strict=True)
    return pa.array(
        [_redact(text, list(spans)) if spans else None for text, spans in pairs],
        pa.string(),
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])
