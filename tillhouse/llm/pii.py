"""Detect and redact personally identifiable information (PII).

Regexes with validation detect email and IP addresses, card numbers and international phone numbers.
A conditional random field (see ``span_tagger``) adds PII recognizable only by token shape and
context: names after a title, obfuscated addresses, local phone numbers and credentials. Both run in
a single pass over the documents, with no shuffle.
"""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import apply_text_kernel
from tillhouse.llm.span_tagger import Span, SpanTagger

MAX_EXAMPLES = 20_000

# Lookbehinds and possessive quantifiers keep the search linear on long runs; matches are unchanged.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)
# Viterbi takes one step per token of the longest line, so large batches decode more efficiently.
_SLICE_BYTES = 1 << 19


def train_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanTagger:
    """Fit a tagger to a small table of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_examples`` rows, sampled by hash, are collected to the driver. Null texts and
    spans with a null field are dropped. A tagger trained without any spans predicts none.
    """
    examples = labelled.select("text", "spans").filter("text IS NOT NULL")
    rows = examples.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    spans = [
        [Span(s.kind, s.start, s.end) for s in row.spans or () if s] for row in rows
    ]
    valid_spans = [
        [span for span in row_spans if None not in span] for row_spans in spans
    ]
    return SpanTagger.fit([row.text for row in rows], valid_spans)


def with_pii_spans(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``spans`` with ``kind``, ``start`` and ``end`` (in code points) and a ``learned`` flag.

    Spans are sorted by start, then in ``PATTERNS`` order. All validated regex matches are included,
    even where kinds overlap; a tagger span is included unless a match covers it. Null and empty
    texts have no spans, long texts are not truncated, and empty input produces an empty DataFrame.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_all_spans(texts, tagger), _ARROW_SPANS_TYPE)

    return docs.withColumn(
        "spans",
        apply_text_kernel(find_spans, _SPANS_TYPE, "text", slice_bytes=_SLICE_BYTES),
    )


def redact(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged and take the kind of the first span.
    """

    def redact_batch(texts: pa.Array, is_null: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts.to_pylist(), _find_all_spans(texts, tagger))
        redacted = [_redact_text(text, spans) for text, spans in texts_with_spans]
        return pa.array(redacted, pa.string(), mask=is_null)

    redacted = apply_text_kernel(
        redact_batch, "string", "text", F.isnull("text"), slice_bytes=_SLICE_BYTES
    )
    return docs.withColumn("text", redacted)


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping regex matches of each kind that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    ]


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "card":
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _find_all_spans(texts: pa.Array, tagger: SpanTagger) -> list[list[tuple]]:
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys([*PATTERNS, *tagger.kinds]))
    }
    prefilter_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    spans_per_text = []
    for text, can_match, predicted in zip(texts, prefilter_mask, tagger.spans(texts)):
        matched = find_pattern_spans(text.as_py()) if can_match else []
        candidates = [(*span, False) for span in matched] + [
            (*span, True) for span in predicted
        ]
        spans, max_end = [], 0
        for span in sorted(candidates, key=lambda span: span[1]):
            *_, end, is_learned = span
            if not is_learned or end > max_end:
                spans.append(span)
            max_end = max(max_end, end)
        spans_per_text.append(
            sorted(spans, key=lambda span: (span[1], kind_order[span[0]]))
        )
    return spans_per_text


def _redact_text(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
