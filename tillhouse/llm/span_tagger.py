"""Span tagging with a conditional random field (CRF) over word-shape features.

A token is either a run of letters and digits, optionally with joining punctuation inside it, or any
other non-whitespace character. Its shape maps uppercase letters to ``X``, other letters to ``x``
and digits to ``9``, then collapses repeats: ``Ann.Lee@mail7.org`` becomes ``Xx.Xx@x9.x``. Each line
is one sequence, and a span is a run of consecutive tokens with the same tag.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm import crf
from tillhouse.llm.arrays import code_points, splitmix64_mix, run_offsets, span_hashes

JOINING_PUNCTUATION = ".-_@+/%'"

# Token features: shape, shape with length, character classes with bucketed length, the word itself,
# and whether an adjacent token on the same line is the same word. Each feature is extracted at the
# relative token offsets below.
_SHAPE, _SIZED_SHAPE, _MAKEUP, _WORD, _ECHO = range(5)
_FEATURE_OFFSETS = {
    _SHAPE: (-2, -1, 0, 1, 2),
    _SIZED_SHAPE: (-1, 0, 1),
    _MAKEUP: (0,),
    _WORD: (-3, -2, -1, 0, 1),
    _ECHO: (0,),
}
_UNKNOWN, _BEYOND_LINE, _RESERVED = range(3)
_MAX_LENGTH = 20
_LENGTH_BUCKETS = (2, 4, 8, 12, 16, 20, 21, 32)
_CAPITAL, _LETTER, _DIGIT, _BLANK, _LINE_BREAK = map(ord, "Xx9 \n")


class Span(NamedTuple):
    """A labeled range of text in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


class _Tokens:
    """A tokenized batch: token offsets into the concatenated texts, and raw feature values."""

    def __init__(self, texts: pa.Array):
        chars, self.text_offsets = code_points(texts)
        classes = _classify_chars(chars)
        joins_prev = np.ones(len(chars) + 1, bool)
        joins_prev[self.text_offsets] = False

        in_word = (classes == _LETTER) | (classes == _CAPITAL) | (classes == _DIGIT)
        between_alnum = in_word[:-2] & in_word[2:] & joins_prev[1:-2] & joins_prev[2:-1]
        punct_idx = (
            np.flatnonzero(between_alnum & ~in_word[1:-1] & (classes[1:-1] != _BLANK))
            + 1
        )
        in_word[
            punct_idx[np.isin(chars[punct_idx], [*map(ord, JOINING_PUNCTUATION)])]
        ] = True
        joins_prev[1:-1] &= in_word[1:] & in_word[:-1]
        char_mask = classes != _BLANK
        is_start = char_mask & ~joins_prev[:-1]
        self.starts = np.flatnonzero(is_start)
        self.ends = np.flatnonzero(char_mask & ~joins_prev[1:]) + 1
        line_breaks = np.concatenate(
            [self.text_offsets, np.flatnonzero(chars == _LINE_BREAK)]
        )
        self.lines = np.unique(np.searchsorted(self.starts, line_breaks))

        char_mask[1:] &= is_start[1:] | (classes[1:] != classes[:-1])
        symbol_idx = np.flatnonzero(char_mask)
        symbols = classes[symbol_idx]
        shape_offsets = np.append(np.flatnonzero(is_start[symbol_idx]), len(symbol_idx))
        shapes = span_hashes(symbols, shape_offsets[:-1], shape_offsets[1:])
        class_bits = np.select(
            [symbols == char_class for char_class in (_CAPITAL, _LETTER, _DIGIT)],
            [1, 2, 4],
            8,
        )
        class_bits = np.bitwise_or.reduceat(class_bits, shape_offsets[:-1])
        # Length helps distinguish numbers and keys, but is only noise for ordinary words.
        lengths = np.where(
            (class_bits == 2) | (class_bits == 3), 0, self.ends - self.starts
        )
        composition = class_bits + 16 * np.digitize(lengths, _LENGTH_BUCKETS)
        words = span_hashes(chars | np.uint32(0x20), self.starts, self.ends)
        repeats = np.zeros(len(words) + 1, np.int64)
        repeats[1:-1], repeats[self.lines] = words[1:] == words[:-1], 0
        self.views = {
            _SHAPE: shapes,
            _SIZED_SHAPE: splitmix64_mix(
                shapes + np.minimum(lengths, _MAX_LENGTH).astype(np.uint64)
            ),
            _MAKEUP: composition,
            _WORD: words,
            _ECHO: repeats[1:] | repeats[:-1],
        }

    def features(self, vocabularies: dict[int, pd.Index]) -> np.ndarray:
        """Return the tokens' feature ids, with one row per feature and relative offset."""
        rows, base_id = [], 0
        for feature, offsets in _FEATURE_OFFSETS.items():
            vocab_idx = vocabularies[feature].get_indexer(self.views[feature])
            feature_ids = np.where(vocab_idx < 0, _UNKNOWN, vocab_idx + _RESERVED)
            for offset in offsets:
                row = np.roll(feature_ids, -offset)
                for step in range(abs(offset)):
                    pad_idx = (
                        self.lines[1:] - 1 - step
                        if offset > 0
                        else self.lines[:-1] + step
                    )
                    row[np.clip(pad_idx, self.lines[:-1], self.lines[1:] - 1)] = (
                        _BEYOND_LINE
                    )
                rows.append(row + base_id)
                base_id += len(vocabularies[feature]) + _RESERVED
        return np.stack(rows)


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF tagger. Tag 0 is outside any span, and tag k maps to ``kinds[k - 1]``."""

    kinds: tuple[str, ...]
    vocabularies: dict[int, pd.Index]
    field: crf.Crf

    @classmethod
    def fit(cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> "SpanTagger":
        """Train on texts and their labeled spans. Feature values seen once count as unknown."""
        tokens = _Tokens(pa.array(texts, pa.string()))
        kinds = tuple(
            sorted({span.kind for text_spans in spans for span in text_spans})
        )
        tags = np.zeros(len(tokens.starts), np.int64)
        for text_start, text_end, text_spans in zip(
            tokens.text_offsets, tokens.text_offsets[1:], spans
        ):
            for kind, *bounds in text_spans:
                start, end = np.clip(text_start + bounds, text_start, text_end)
                first_token = tokens.ends.searchsorted(start, "right")
                tags[first_token : tokens.starts.searchsorted(end)] = (
                    kinds.index(kind) + 1
                )

        value_counts = {
            feature: np.unique(values, return_counts=True)
            for feature, values in tokens.views.items()
        }
        vocabularies = {
            feature: pd.Index(values[counts > 1])
            for feature, (values, counts) in value_counts.items()
        }
        feature_count = sum(
            len(_FEATURE_OFFSETS[feature]) * (len(vocab) + _RESERVED)
            for feature, vocab in vocabularies.items()
        )
        model = crf.fit(
            tokens.features(vocabularies), feature_count, tags, tokens.lines
        )
        return cls(kinds, vocabularies, model)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the spans in each text, ordered by position."""
        tokens = _Tokens(texts)
        tags = self.field.viterbi(tokens.features(self.vocabularies), tokens.lines)
        runs = np.union1d(run_offsets(tags), tokens.lines)
        tagged_runs = np.flatnonzero(tags[runs[:-1]])
        predictions: list[list[Span]] = [[] for _ in range(len(texts))]
        for first, last in zip(runs[tagged_runs], runs[tagged_runs + 1] - 1):
            text_idx = (
                tokens.text_offsets.searchsorted(tokens.starts[first], "right") - 1
            )
            bounds = (
                np.array([tokens.starts[first], tokens.ends[last]])
                - tokens.text_offsets[text_idx]
            )
            predictions[text_idx].append(
                Span(self.kinds[tags[first] - 1], *bounds.tolist())
            )
        return predictions


def _classify_chars(chars: np.ndarray) -> np.ndarray:
    """Map each code point to its word-shape symbol, normalizing all whitespace to a space."""
    unique_chars = np.flatnonzero(np.bincount(chars))
    decoded = unique_chars.astype("<u4").view("<U1")
    predicates = (
        np.strings.isdigit,
        np.strings.isupper,
        np.strings.isalnum,
        np.strings.isspace,
    )
    lookup = np.zeros(unique_chars.max(initial=0) + 1, np.uint32)
    classes = (_DIGIT, _CAPITAL, _LETTER, _BLANK)
    lookup[unique_chars] = np.select(
        [predicate(decoded) for predicate in predicates], classes, unique_chars
    )
    return lookup[chars]
