"""Test mixture sampling rates against their targets and a NumPy projected gradient descent."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan
from tillhouse.errors import TillhouseError
from tillhouse.llm import queries
from tillhouse.llm.domains import train_domain_classifier
from tillhouse.llm.mixing import MixtureTargets, fit_mixture, temperature_weights
from tillhouse.operators.frames import create_local_df
from tillhouse.session import scoped_settings


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a mostly "north" corpus with some "south" and mixed texts, two thirds from one source."""
    rows = []
    for n in range(1200):
        north_words, south_words = {0: (0, 30), 1: (n % 7 + 10, 13)}.get(
            n % 5, (20 + n % 30, 0)
        )
        lang = (
            None if north_words and south_words else "north" if north_words else "south"
        )
        text = (
            f"{generate_text(n, north_words)} {generate_text(n, south_words, 'south')}"
        )
        rows.append((n, text, lang, "web" if n % 3 else "books", len(text)))
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def classifier(corpus):
    return train_domain_classifier(
        with_conflicting_columns(corpus.filter("doc_id < 600")), "lang"
    )


def sum_tokens_by_domain(rows, weight_col="rate"):
    return {
        domain: sum(
            row[weight_col] * row.n_tokens * row.posteriors[domain] for row in rows
        )
        for domain in rows[0].posteriors
    }


def test_posteriors_are_confident_on_held_out_texts_and_split_on_mixed_texts(
    corpus, classifier
):
    rows = (
        fit_mixture(corpus.filter("doc_id >= 600"), classifier, MixtureTargets())
        .rates()
        .collect()
    )
    assert all(
        sum(row.posteriors.values()) == pytest.approx(1) and row.rate == 1
        for row in rows
    )
    assert min(row.posteriors[row.lang] for row in rows if row.lang) > 0.99
    assert sum(0.1 < row.posteriors["north"] < 0.9 for row in rows if not row.lang) > 10


def test_meets_domain_and_source_targets_jointly(corpus, classifier):
    targets = MixtureTargets(
        {"north": 1, "south": 1, "absent": 5}, {"web": 1, "books": 3}, budget=2
    )
    mixture = fit_mixture(corpus, classifier, targets)
    rows = mixture.rates().collect()
    total_tokens = sum(row.n_tokens for row in rows)
    assert mixture.miss <= targets.tolerance
    assert sum_tokens_by_domain(rows) == pytest.approx(
        {"north": total_tokens, "south": total_tokens}, rel=0.002
    )
    assert sum_tokens_by_domain(rows, "copies") == pytest.approx(
        sum_tokens_by_domain(rows), rel=0.05
    )
    book_tokens = sum(row.rate * row.n_tokens for row in rows if row.source == "books")
    assert book_tokens == pytest.approx(1.5 * total_tokens, rel=0.002)
    assert all(0 <= row.rate and abs(row.copies - row.rate) < 1 for row in rows)

    assert_same_rows(
        mixture.sample(), [row[:5] for row in rows for _ in range(row.copies)]
    )
    plan = get_executed_plan(mixture.sample())
    assert not any(node in plan for node in ("Python", "Arrow", "ShuffleQueryStage"))


def test_gradient_descent_matches_numpy_when_rates_clip_to_zero(corpus, classifier):
    targets = MixtureTargets({"south": 1}, max_iterations=5)
    rows = fit_mixture(corpus.repartition(7), classifier, targets).rates().collect()
    token_counts = np.array([row.n_tokens for row in rows])
    posteriors = np.array(
        [[row.posteriors["north"], row.posteriors["south"]] for row in rows]
    )
    rates = np.ones(len(rows))
    for _ in range(5):
        residuals = ((rates * token_counts) @ posteriors - [0, token_counts.sum()]) / (
            token_counts @ posteriors
        )
        rates = np.maximum(rates - posteriors @ residuals, 0)
    assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-5)
    assert (rates == 0).mean() > 0.5


def test_edge_case_rows_get_rates_and_preserve_columns(spark, classifier):
    docs = with_conflicting_columns(
        create_documents(spark, EDGE_CASE_TEXTS * 2, [None, *range(10)] * 2)
    )
    mixture = fit_mixture(
        docs, classifier, MixtureTargets(temperature_weights(1), {"": 1}, budget=2)
    )
    rows = mixture.rates().collect()
    assert [row.rate for row in rows] == pytest.approx([2] * 2 * len(EDGE_CASE_TEXTS))
    assert {row.n_tokens for row in rows} >= {0, 1, 2, 70_000}
    assert_same_rows(mixture.sample(), docs.union(docs))


def test_applies_only_source_weights_without_labels(spark, corpus):
    untrained_classifier = train_domain_classifier(
        create_documents(spark, ["no language"]), "lang"
    )
    sampled_df = fit_mixture(
        corpus,
        untrained_classifier,
        MixtureTargets(temperature_weights(0), {"books": 1}),
    ).sample()
    assert {row.source for row in sampled_df.collect()} == {"books"}


def test_empty_input_returns_no_rows(spark, classifier):
    assert (
        fit_mixture(create_documents(spark, []), classifier, queries.TARGET_MIX)
        .rates()
        .collect()
        == []
    )


def test_rejects_high_cardinality_domain_column(corpus):
    with pytest.raises(TillhouseError, match="too many"):
        train_domain_classifier(corpus, "doc_id")


def test_high_cardinality_sources_meet_targets_with_skew_join(spark, classifier):
    rows = [
        (n, generate_text(n, 5 + n % 9), None, f"s{n}" if n % 3 else "hot", 0)
        for n in range(4500)
    ]
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with scoped_settings(spark, skew_join_conf):
        docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(6)
        rates_df = fit_mixture(
            docs, classifier, MixtureTargets(sources=temperature_weights(0))
        ).rates()
        assert "skew=true" in get_executed_plan(rates_df)
    tokens_by_source = Counter()
    for row in rates_df.collect():
        tokens_by_source[row.source] += row.rate * row.n_tokens
    expected_tokens = sum(len(text.split()) for _, text, *_ in rows) / 3001
    assert list(tokens_by_source.values()) == pytest.approx(
        [expected_tokens] * 3001, rel=1e-3
    )


def test_rejects_negative_weights(corpus, classifier):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(corpus, classifier, MixtureTargets(sources={"web": 2, "books": -1}))


def test_query_applies_temperature_sampling_to_languages(spark, sample_data):
    rows = queries.mixing_rates(spark, str(sample_data / "sf0.01")).collect()
    input_tokens = {
        d: sum(row.n_tokens * row.posteriors[d] for row in rows)
        for d in rows[0].posteriors
    }
    scale = sum(input_tokens.values()) / sum(
        tokens**0.5 for tokens in input_tokens.values()
    )
    assert len(rows) == 1000
    assert sum_tokens_by_domain(rows) == pytest.approx(
        {d: scale * input_tokens[d] ** 0.5 for d in input_tokens}, rel=0.005
    )
