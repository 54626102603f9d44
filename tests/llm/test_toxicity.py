"""Test the toxicity model's held-out accuracy. The insults and group names are fictional."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan
from tillhouse.llm import queries, toxicity
from tillhouse.llm.factorization_machine import TrainingConfig, fit
from tillhouse.operators.frames import create_local_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["gribble", "snarf", "blorp"]
GROUPS = ["zorbs", "quillians", "wumps"]


def generate_interaction_examples(count, seed):
    """Generate features and labels where only texts with both an insult and a group are toxic."""
    rng, texts, labels = random.Random(seed), [], []
    for i in range(count):
        pair = rng.sample(INSULTS + GROUPS, 2) if i % 3 else []
        texts.append(" ".join([generate_text(rng.random(), 20), *pair]))
        labels.append(sum(word in INSULTS for word in pair) == 1)
    return toxicity.hashed_terms(pa.array(texts)), np.array(labels, int)


@pytest.fixture(scope="module")
def machine(spark):
    texts = [generate_text(n, 30) + " Gribble!" * (n % 5 == 0) for n in range(300)]
    rows = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (None, 1),
        (1, None),
        (999, 1),
        (5, 1),
    ]
    docs = with_conflicting_columns(create_documents(spark, [*texts, None]))
    return toxicity.train_toxicity(
        docs, create_local_df(spark, [*rows, (300, 0)], LABELS_SCHEMA), 150
    )


def test_learns_pairwise_interactions_that_linear_model_cannot():
    train_data, (test_features, test_labels) = generate_interaction_examples(
        1500, 0
    ), generate_interaction_examples(500, 1)

    def evaluate_accuracy(rank):
        model = fit(*train_data, TrainingConfig(rank=rank))
        return ((model.probabilities(test_features) >= 0.5) == test_labels).mean()

    assert evaluate_accuracy(rank=4) > 0.98
    assert evaluate_accuracy(rank=0) < 0.85


def test_score_matches_explicit_pairwise_sum(machine):
    features = toxicity.hashed_terms(
        pa.array([generate_text(1, 12) + " gribble unheard"])
    )
    indices = [
        index for index in machine.vocabulary.get_indexer(features.terms) if index >= 0
    ]
    scaled = [
        machine.table[:, i] * (machine.salience[i] + len(indices) ** -0.5)
        for i in indices
    ]
    interaction_sum = sum(
        a[1:] @ b[1:] for i, a in enumerate(scaled) for b in scaled[:i]
    )
    logit = machine.bias + sum(column[0] for column in scaled) + interaction_sum
    assert machine.probabilities(features)[0] == pytest.approx(
        1 / (1 + np.exp(-logit)), rel=1e-5
    )


def test_hashed_terms_ignore_case_punctuation_duplicates_and_adjacent_texts():
    single = toxicity.hashed_terms(pa.array(["éa gribbles"]))
    batched = toxicity.hashed_terms(pa.array(["x", "", "“GRIBBLES”, Éa-éa", "y"])).take(
        np.array([2])
    )
    assert len(single.terms) == 3
    assert single.terms.tolist() == batched.terms.tolist()


def test_edge_cases_are_non_toxic_and_insult_at_end_of_long_text_is_detected(
    spark, machine
):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " gribble", "gribbles"]
    docs = with_conflicting_columns(create_documents(spark, texts))
    rows = toxicity.with_toxicity(docs, machine).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert all(0 <= row.score <= 1 for row in rows)
    assert_same_rows(
        toxicity.drop_toxic(docs, machine),
        docs.filter(f"doc_id < {len(EDGE_CASE_TEXTS)}"),
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_trains_with_at_most_one_label(spark, labels, predicted):
    docs = create_documents(spark, ["one text"])
    model = toxicity.train_toxicity(docs, create_local_df(spark, labels, LABELS_SCHEMA))
    assert toxicity.with_toxicity(docs, model).first().predicted == predicted
    assert toxicity.drop_toxic(create_documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_split(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir)
    true_labels = dict(
        queries.read_table(spark, data_dir, "labels")["doc_id", "toxic"].collect()
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.01 and recall > 0.8
    assert "Exchange" not in get_executed_plan(scored_df)


def test_held_out_labels_do_not_affect_scores(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.001")
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_table(spark, data_dir, "documents").repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        *(queries.toxicity_scores(spark, str(path)) for path in (data_dir, tmp_path))
    )
