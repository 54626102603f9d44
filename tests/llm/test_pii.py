"""Test PII regexes against reference patterns, Viterbi against brute force, and held-out tagging.

All names, addresses, numbers and credentials are synthetic.
"""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillhouse.llm import crf, pii, queries
from tillhouse.llm.pii_examples import SCHEMA, generate_synthetic_examples
from tillhouse.operators.frames import create_local_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_é@.-+ (0",
    "a@b.c",
    "1.2",
    "255.",
    "0256",
    "4111 1111 1111 1111",
    "+1 555",
    "٣",
]


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn_digits = "".join(
                str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
            )
            if {
                "email": lambda: True,
                "ip": lambda: max(map(int, match[0].split("."))) <= 255,
                "card": lambda: 12 <= len(digits) <= 19
                and sum(map(int, luhn_digits)) % 10 == 0,
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]():
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    return queries.train_default_tagger(spark)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert pii.find_pattern_spans(text) == list(reference_spans(text))


def test_long_runs_are_scanned_in_linear_time():
    runs = ["a" * 500_000, "1" * 500_000, "0" * 9000 + ".1.1.1", "a@b.c_d@e.f"]
    assert [span.kind for span in pii.find_pattern_spans("; ".join(runs))] == [
        "email",
        "email",
        "ip",
    ]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = crf.Crf(*(rng.normal(size=shape) for shape in ((9, 3), (3, 3), 3)))
    offsets = np.array([0, 2, 7, 8, 12])
    features = rng.integers(9, size=(2, 12))
    layout = crf._TimeMajorLayout(offsets)
    scores = model.token_scores(features)
    best_tags = []
    expected_marginals = []
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_scores = model.openings[paths[:, 0]] + scores[
            np.arange(start, end), paths
        ].sum(axis=1)
        path_weights = np.exp(
            path_scores + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_tags += paths[path_weights.argmax()].tolist()
        expected_marginals += [
            np.bincount(tags, path_weights) / path_weights.sum() for tags in paths.T
        ]
    assert model.viterbi(features, offsets).tolist() == best_tags
    marginals, transition_counts = crf._forward_backward(
        model, features[:, layout.tokens], layout
    )
    assert marginals == pytest.approx(np.array(expected_marginals)[layout.tokens])
    assert transition_counts.sum() == pytest.approx(8)


def test_exact_match_accuracy_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(spark, 1000, seed=1).collect()
    predictions = tagger.spans(pa.array([example.text for example in examples]))
    assert (
        np.mean(
            [spans == example.spans for example, spans in zip(examples, predictions)]
        )
        > 0.98
    )


def test_redacts_pii_missed_by_patterns(spark, tagger):
    cases = {
        "\U0001f9ec write to ann.9@example.com now": "\U0001f9ec write to [EMAIL] now",
        "ask Dr. Maria Voss about it\nor call 555-0142": "ask Dr. [NAME] about it\nor call [PHONE]",
        "it is kim [at] example [dot] org, thanks": "it is [EMAIL], thanks",
        "set password=9f8e7d6c5b4a39281706 first": "set password=[SECRET] first",
        "from 10.0.0.1@example.com paid 4111 1111 1111 1111": "from [EMAIL] paid [CARD]",
        "The Quick Brown Fox, Version 2.0, in 1999": "The Quick Brown Fox, Version 2.0, in 1999",
    }
    redacted_df = pii.redact(create_documents(spark, list(cases)), tagger)
    assert_same_rows(redacted_df["doc_id", "text"], enumerate(cases.values()))


@pytest.mark.parametrize("seed", [0, 2, 3])
def test_long_runs_of_same_word_shape_are_tagged_per_token(spark, seed):
    tagger = pii.train_tagger(generate_synthetic_examples(spark, seed=seed))
    runs = [
        generate_text(1, 900).title(),
        "Buffalo " * 900,
        "notes.txt " * 900,
        "Is " * 900,
        "12 " * 900,
    ]
    assert tagger.spans(pa.array(runs)) == [[]] * len(runs)
    assert tagger.spans(pa.array(["202-555-0142 " * 30])) == [[("phone", 0, 389)]]


def test_edge_case_texts_are_unchanged_and_long_texts_are_fully_scanned(spark, tagger):
    docs = with_conflicting_columns(
        create_documents(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS))
    )
    assert_same_rows(pii.redact(docs, tagger), docs)
    prefix_len = len(EDGE_CASE_TEXTS[-1])
    long_docs = with_conflicting_columns(
        create_documents(spark, [EDGE_CASE_TEXTS[-1] + " 1.2.3.4 Mr. Tom Weller"])
    )
    expected = [
        ("ip", prefix_len + 1, prefix_len + 8, False),
        ("name", prefix_len + 13, prefix_len + 23, True),
    ]
    assert pii.with_pii_spans(long_docs, tagger).first().spans == expected


@pytest.mark.parametrize("texts", [[], [None], [" "]])
def test_empty_or_blank_input_has_no_spans(spark, tagger, texts):
    rows = pii.with_pii_spans(create_documents(spark, texts), tagger).collect()
    assert [row.spans for row in rows] == [[]] * len(texts)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", None), ("a", [None, {"start": 0}])]]
)
def test_untrained_tagger_redacts_only_pattern_matches(spark, rows):
    untrained_tagger = pii.train_tagger(create_local_df(spark, rows, SCHEMA))
    docs = create_documents(spark, ["Mr. Tom Weller, tom@example.com"])
    assert pii.redact(docs, untrained_tagger).first().text == "Mr. Tom Weller, [EMAIL]"


def test_query_reports_all_pattern_matches_and_ignores_plain_prose(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    texts = dict(
        queries.read_table(spark, sf_dir, "documents")["doc_id", "text"].collect()
    )
    rows = queries.personal_data(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, checksum, spans in rows:
        expected_spans = sorted(
            reference_spans(texts[doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert (
            checksum == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not spans or re.search("[0-9]|AKIA", texts[doc_id])
