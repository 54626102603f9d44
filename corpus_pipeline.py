"""Preprocess raw documents into training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes the SparkSession, the previous stage's output, and the data directory (see
``tillhouse.llm.queries``). All stages except the last preserve the document schema. ``run``
materializes every stage to shared storage, so losing an executor recomputes at most part of one
stage. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import mixing, pieces, pii, queries, simhash, toxicity
from tillhouse.scratch import materialize
from tillhouse.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags.

    Null and empty texts are scored as having no known terms. Duplicate rows get the same prediction.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    model = toxicity.train_toxicity(
        queries.read_table(spark, sf_dir, "documents"), labels
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, Hamming distance <= 2).

    Null and empty texts form one cluster. Duplicate rows are kept once, and rows with a null ID
    are always kept.
    """
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped.

    A null text stays null, with a null ``n_chars``.
    """
    return pii.redact(docs, queries.train_default_tagger(spark)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target language and source weights.

    A null source is treated as a separate source. Language is predicted for every document,
    including those with a null language.
    """
    classifier = queries.train_language_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return mixing.fit_mixture(docs, classifier, queries.TARGET_MIX).sample()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token IDs using BPE dropout. Null and empty texts yield no tokens."""
    return pieces.encode_documents(docs, queries.load_piece_model()).drop("text")


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_targets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
