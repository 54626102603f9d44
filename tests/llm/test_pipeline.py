"""End-to-end pipeline tests on injected cases. The toxic term and email address are synthetic."""

import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries, toxicity
from tillhouse.llm.pieces import decode_documents
from tillhouse.operators.frames import create_local_df
from tillhouse.scratch import materialize

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_dataset(spark, output_dir, docs, labels):
    with_conflicting_columns(
        create_local_df(spark, docs, DOCUMENTS_SCHEMA)
    ).write.parquet(str(output_dir / "documents.parquet"))
    create_local_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    docs = []
    for n in range(300):
        lang = "south" if n % 9 == 1 else "north"
        text = generate_text(n, 40, lang) + " gribble" * (n % 10 == 0)
        docs.append((n, text, lang, "web" if n % 3 else "books", len(text)))
    injected_texts = [
        generate_text(1, 3000),
        generate_text(1, 3000) + " ka",
        docs[2][1],
        "mail ann@example.com today",
    ]
    docs += [
        (1000 + n, text, None, None, None)
        for n, text in enumerate(injected_texts + EDGE_CASE_TEXTS[:-1])
    ]
    docs += [docs[3], (None, generate_text(7, 9), None, None, None)]
    labels = [*((n, 1, int(n % 10 == 0)) for n in range(200)), (201, None, None)]
    sf_dir = write_dataset(spark, tmp_path_factory.mktemp("corpus"), docs, labels)

    results = {"input": (docs := queries.read_table(spark, sf_dir, "documents"))}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        results[name] = docs = materialize(stage(spark, docs, sf_dir))
    return results


def collect_doc_ids(docs):
    return [row.doc_id for row in docs.collect()]


def test_all_stages_except_last_preserve_schema(stages):
    assert all(
        docs.dtypes == stages["input"].dtypes for docs in list(stages.values())[:-1]
    )


def test_toxicity_stage_drops_only_toxic_documents_including_unlabeled(stages):
    assert set(collect_doc_ids(stages["input"])) - set(
        collect_doc_ids(stages["toxicity"])
    ) == set(range(0, 300, 10))


def test_dedup_stage_keeps_first_occurrence(stages):
    retained_ids = collect_doc_ids(stages["simhash_near_dedup"])
    near_dups = {1001}
    exact_dups = {1002}
    blank_dups = {1005, 1006}
    whitespace_dups = {1012}
    assert (
        set(collect_doc_ids(stages["toxicity"])) - set(retained_ids)
        == near_dups | exact_dups | blank_dups | whitespace_dups
    )
    assert len(retained_ids) == len(set(retained_ids))


def test_redaction_stage_changes_only_pii(stages):
    before = dict(stages["simhash_near_dedup"]["doc_id", "text"].collect())
    after = stages["pii"].collect()
    assert {row.doc_id: row.text for row in after} == before | {
        1003: "mail [EMAIL] today"
    }
    assert all(row.n_chars == (row.text and len(row.text)) for row in after)


def test_mixing_stage_upsamples_minority_and_downsamples_majority_language(stages):
    before, after = (
        dict(stages[s].groupBy("lang").count().collect()) for s in ("pii", "mixing")
    )
    assert after["south"] > 2 * before["south"]
    assert after["north"] < before["north"]


def test_tokens_decode_to_mixing_stage_output(stages):
    decoded = decode_documents(
        stages["sentencepiece"], queries.load_piece_model()
    ).collect()
    expected = [row.text or "" for row in stages["mixing"].collect()]
    assert sorted(row.text for row in decoded) == sorted(expected)


@pytest.mark.parametrize(
    "docs", [[], [(1, EDGE_CASE_TEXTS[-1], None, None, None)]], ids=["none", "long"]
)
def test_pipeline_runs_without_labels(spark, tmp_path, docs):
    encoded = corpus_pipeline.run(
        spark, write_dataset(spark, tmp_path, docs, [])
    ).collect()
    assert [(row.doc_id, row.lossless) for row in encoded] == [(1, True)] * len(docs)


def test_pickled_kernels_run_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        (toxicity.hashed_terms, pa.array(["a b"]), queries.load_piece_model())
    )
    script = "import pickle, sys; f, x, _ = pickle.load(sys.stdin.buffer); print(len(f(x).terms))"
    command = [sys.executable, "-I", "-c", script]
    assert subprocess.check_output(command, input=payload, cwd=tmp_path).strip() == b"2"
