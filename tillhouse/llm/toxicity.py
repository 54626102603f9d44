"""Toxicity scoring with a factorization machine over hashed terms.

Terms are lowercased words plus their five-character prefixes, which act as stems for inflected
forms. The model learns a weight per term as well as pairwise interactions, such as an insult
co-occurring with the name of a group. It is trained on a bounded sample and then scores the corpus
in a single map stage, without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    code_points,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    span_hashes,
    find_true_runs,
)
from tillhouse.llm.factorization_machine import (
    MODEL_SCHEMA,
    FactorizationMachine,
    TermSets,
    TrainingConfig,
    fit,
)
from tillhouse.llm.frames import apply_text_kernel
from tillhouse.operators.merge import first_per_key

HASH_BITS = 31
STEM_LENGTH = 5
EXAMPLES_PER_LABEL = 12_000
THRESHOLD = 0.5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a model on the documents labeled in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``examples_per_label`` rows per class by a hash of the id. Training runs on the
    hashed terms in a single task, and only the model is collected to the driver. Rows with a null
    id or a label other than 0 or 1 are ignored. With no training examples, the model classifies
    every text as non-toxic.
    """
    matched_labels = labels.select("doc_id", "toxic").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    id_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    clean, toxic = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(id_hash, "doc_id")
        .limit(examples_per_label)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    terms = apply_text_kernel(_extract_terms, "array<int>", "text")
    hashed = sample.select("doc_id", "toxic", terms.alias("terms"))
    # Deduplicate by id so that duplicate rows cannot push the sample over its size limit.
    examples = first_per_key(hashed, ["doc_id"], ["toxic", "terms"])

    def fit_sample(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        term_lists = table["terms"].combine_chunks()
        term_sets = TermSets(
            term_lists.flatten().to_numpy(),
            lengths_to_offsets(term_lists.value_lengths().to_numpy()),
        )
        return fit(term_sets, table["toxic"].to_numpy(), config).to_row()

    model_df = examples.groupBy().applyInArrow(fit_sample, MODEL_SCHEMA)
    return FactorizationMachine.from_row(model_df.toArrow())


def with_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 when the score is at least 0.5.

    The score depends only on the full text, so identical texts get identical scores. Null and
    empty texts are scored as having no known terms. Empty input returns no rows.
    """
    scored = docs.withColumn("score", _build_score_column(model))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return the rows that ``with_toxicity`` classifies as non-toxic, with columns unchanged."""
    return docs.filter(_build_score_column(model) < THRESHOLD)


def hashed_terms(texts: pa.Array) -> TermSets:
    """Return the distinct word and stem hashes of each text."""
    chars, offsets = code_points(pc.utf8_lower(texts))
    starts, ends = find_true_runs(np.strings.isalnum(chars.view("<U1")), offsets)
    doc_indices = offsets_to_row_indices(np.searchsorted(starts, offsets))
    long_words = np.flatnonzero(ends - starts > STEM_LENGTH)
    doc_indices = np.concatenate([doc_indices, doc_indices[long_words]])
    ends = np.concatenate([ends, starts[long_words] + STEM_LENGTH])
    hashes = span_hashes(chars, np.concatenate([starts, starts[long_words]]), ends)
    keys = np.sort(
        (doc_indices << HASH_BITS) | (hashes >> (64 - HASH_BITS)).view(np.int64)
    )
    keys = keys[run_offsets(keys)[:-1]]
    term_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << HASH_BITS)
    return TermSets((keys & ((1 << HASH_BITS) - 1)).astype(np.int32), term_offsets)


def _extract_terms(texts: pa.Array) -> pa.Array:
    term_sets = hashed_terms(texts)
    return list_array(term_sets.offsets, term_sets.terms)


def _build_score_column(model: FactorizationMachine) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(hashed_terms(texts)), pa.float64())

    return apply_text_kernel(score_texts, "double", "text")
