"""PII detection and masking: regex patterns for fixed formats, and a conditional random field for free-form kinds."""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    length,
    split,
    when,
    xxhash64,
)

from telltale.llm.batches import map_texts
from telltale.llm.columns import with_generated_column
from telltale.llm.crf import SpanTagger
from telltale.llm.pii_examples import SPANS_TYPE
from telltale.llm.pii_patterns import Span, find_pattern_spans
from telltale.llm.training import sample_texts

DETECTED_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


def sample_negative_examples(
    docs: DataFrame, max_lines: int = 400, max_chars: int = 400
) -> DataFrame:
    """Sample short PII-free lines: those with no digit, no ``@``, and no capitalised word mid-sentence.

    Added to a labelled dataset, they teach the tagger this corpus's normal capitalisation and punctuation.
    Null ids, null or empty texts and empty input produce no lines. The result is deduplicated.
    """
    sample = sample_texts(docs, docs.select("doc_id").distinct(), max_lines)
    lines = sample.select(explode(split("text", "\n")).alias("text")).distinct()
    negatives = lines.where(
        length("text").between(1, max_chars)
        & ~col("text").rlike(r"[0-9@]|[^.!?] \p{Lu}")
    )
    return (
        negatives.orderBy(xxhash64("text"))
        .limit(max_lines)
        .withColumn("spans", array().cast(SPANS_TYPE))
    )


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII with regex patterns, plus a tagger that adds spans of its trained kinds where no pattern matched.

    ``span_cost`` is a log-odds penalty that corrects for PII being far rarer in a corpus than in the training data.
    """

    tagger: SpanTagger
    span_cost: float = 3.0

    @classmethod
    def fit(cls, labelled: DataFrame, max_rows: int = 20_000) -> "PiiDetector":
        """Train on a hash-based sample of at most ``max_rows`` sentences with ``text`` and ``spans`` (kind, start, end).

        Null texts and incomplete spans are skipped. With no examples, the detector only finds pattern matches.
        """
        valid_examples = labelled.where("text IS NOT NULL").selectExpr(
            "text",
            "filter(coalesce(spans, array()), s -> s.kind IS NOT NULL AND s.start < s.end) AS spans",
        )
        rows = (
            valid_examples.orderBy(xxhash64("text", "spans")).limit(max_rows).collect()
        )
        spans = [
            [Span(span.kind, span.start, span.end) for span in row.spans]
            for row in rows
        ]
        return cls(SpanTagger.fit([row.text for row in rows], spans))

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the PII ``spans`` found in each full ``text``: ``kind``, ``start``, exclusive ``end`` and ``by_pattern``.

        Offsets are in code points. Pattern spans come first, ordered by kind (email, ip, card, phone) and start,
        and may overlap across kinds; tagger spans follow, ordered by kind and start. Null or empty texts have no spans.
        Rows are processed independently, with no shuffle. Other columns pass through, and ``spans`` is overwritten.
        """
        return with_generated_column(
            docs, "spans", map_texts(col("text"), DETECTED_SPANS_TYPE, self._find)
        )

    def mask(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Overlaps are merged and nulls preserved."""
        masked = map_texts(
            col("text"),
            pa.string(),
            lambda texts: list(map(_mask_spans, texts, self._find(texts))),
        )
        return docs.withColumn("text", when(isnotnull("text"), masked))

    def _find(self, texts: list[str]) -> list[list[tuple]]:
        predictions = self.tagger.tag(texts, self.span_cost)
        return [
            _combined(find_pattern_spans(text), tagger_spans)
            for text, tagger_spans in zip(texts, predictions)
        ]


def _combined(pattern_spans: list[Span], tagger_spans: list[Span]) -> list[tuple]:
    by_start = sorted(pattern_spans, key=lambda span: span.start)
    starts = [span.start for span in by_start]
    running_max_end = [0, *accumulate((span.end for span in by_start), max)]
    non_overlapping = [
        span
        for span in tagger_spans
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    ]
    return [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in sorted(non_overlapping)
    ]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts.append(f"{text[cursor:start]}[{kind.upper()}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
