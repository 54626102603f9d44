"""Test token length histogram statistics against per-document token counts."""

import math
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tillhouse.llm import queries, token_lengths
from tillhouse.llm.frames import get_tokenizer_path

REFERENCE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        generate_text(word_count, word_count)
        for word_count in (5, 5, 5, 9, 1500, 2500, 5000)
    ),
    *(
        "\n" * run_length + suffix
        for run_length in (999, 1000, 1001, 1002, 2001, 2002)
        for suffix in ("", "x")
    ),
]


@pytest.fixture(scope="module")
def encoding():
    return token_lengths.load_encoding(get_tokenizer_path(queries.BYTE_PAIR_RANKS))


@pytest.fixture(scope="module")
def lengths():
    reference_encoding = token_lengths.load_encoding(
        get_tokenizer_path(queries.BYTE_PAIR_RANKS), REFERENCE_PATTERN
    )
    return sorted(len(reference_encoding.encode_ordinary(text or "")) for text in TEXTS)


@pytest.fixture(scope="module")
def histogram(spark, encoding):
    docs = with_conflicting_columns(create_documents(spark, TEXTS, [None] * len(TEXTS)))
    return token_lengths.length_histogram(docs, encoding)


def test_histogram_has_suffix_sums_for_each_length(histogram, lengths):
    expected = [
        (
            length,
            lengths.count(length),
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length in set(lengths)
    ]
    assert_same_rows(histogram, expected)
    totals = (len(lengths), sum(lengths), max(lengths))
    assert collect_tuples(token_lengths.compute_corpus_totals(histogram)) == [totals]


def test_quantiles_are_exact(histogram, lengths):
    quantiles = [0, 0.1, 0.25, 0.5, 0.7, 0.99, 1]
    ranks = (
        max(1, math.ceil(Fraction(str(quantile)) * len(lengths)))
        for quantile in quantiles
    )
    expected = [
        (quantile, lengths[rank - 1]) for quantile, rank in zip(quantiles, ranks)
    ]
    assert_same_rows(token_lengths.length_quantiles(histogram, quantiles), expected)


def test_truncation_totals_for_arbitrary_context_limits(histogram, lengths):
    expected = [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
        )
        for limit in (0, 1, 7, 500, 501, 4096, 10**10)
    ]
    actual_df = token_lengths.compute_truncation_totals(
        histogram, [row[0] for row in expected]
    )
    assert_same_rows(actual_df, expected)


def test_counts_tokens_in_very_long_whitespace_run(spark, encoding):
    counts_df = token_lengths.with_token_counts(
        create_documents(spark, [" " * 1_200_000 + "x"]), encoding
    )
    assert counts_df.first().n_tokens == 1_200_000


def test_empty_table_has_empty_histogram_and_zero_totals(spark, encoding):
    histogram = token_lengths.length_histogram(create_documents(spark, []), encoding)
    assert (
        histogram.collect()
        == token_lengths.length_quantiles(histogram, [0.5]).collect()
        == []
    )
    assert collect_tuples(token_lengths.compute_corpus_totals(histogram)) == [(0, 0, 0)]


def test_query_counts_every_document(spark, sample_data):
    rows = queries.token_length_histogram(spark, str(sample_data / "sf0.001")).collect()
    assert sum(row.n_docs for row in rows) == rows[0].total_docs == 200
