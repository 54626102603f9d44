"""Run the corpus operators with production parameters on the full tables in a data directory.

documents     doc_id, text, lang, source, n_chars
labels        doc_id, quality, toxic: annotations for a subset of the documents
embeddings    vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    mixing,
    pieces,
    pii,
    repeats,
    simhash,
    token_lengths,
    top_k,
    toxicity,
)
from tillhouse.llm.domains import DomainClassifier, train_domain_classifier
from tillhouse.llm.frames import get_tokenizer_path
from tillhouse.llm.pii_examples import generate_synthetic_examples
from tillhouse.llm.span_tagger import SpanTagger

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
LANGUAGE_EXAMPLES = 20_000
# Square-root weights upsample small languages and sources without making the mix uniform.
TARGET_MIX = mixing.MixtureTargets(
    domains=mixing.temperature_weights(0.5), sources=mixing.temperature_weights(0.5)
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> pieces.PieceModel:
    return pieces.PieceModel(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def train_default_tagger(spark: SparkSession) -> SpanTagger:
    return pii.train_tagger(generate_synthetic_examples(spark))


def train_language_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = LANGUAGE_EXAMPLES
) -> DomainClassifier:
    """Train a ``lang`` classifier on at most ``max_examples`` documents labelled high quality."""
    high_quality_ids = labels.filter("quality = 1").select("doc_id")
    sample = high_quality_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return train_domain_classifier(
        docs.join(F.broadcast(sample), "doc_id", "semi"), "lang"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copies for the target mix."""
    docs = read_table(spark, data_dir, "documents")
    classifier = train_language_classifier(docs, read_table(spark, data_dir, "labels"))
    return mixing.fit_mixture(
        docs, classifier, TARGET_MIX, keep=("doc_id", "source")
    ).rates()


def dropout_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with BPE dropout and flag whether it round-trips losslessly."""
    model = load_piece_model(tokenizer_dir)
    encoded = pieces.encode_documents(read_table(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", "token_ids", "n_tokens", "lossless")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to 1/64 and find the top 20 others by inner product for every 20th id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 64).alias("vector")
    )
    return top_k.top_k_by_inner_product(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a checksum of the rest."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document count, quantile and tokens retained by truncation at each length."""
    encoding = token_lengths.load_encoding(
        get_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    return token_lengths.length_histogram(
        read_table(spark, data_dir, "documents"), encoding
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a checksum of regex matches."""
    tagged = pii.with_pii_spans(
        read_table(spark, data_dir, "documents"), train_default_tagger(spark)
    )
    tagged = tagged.withColumn("matched", F.filter("spans", lambda span: ~span.learned))
    counts = (
        F.expr(
            f"bigint(size(filter(matched, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in pii.PATTERNS
    )
    checksum = F.sha2(pii.format_spans("matched"), 256).alias("base_sha256")
    return tagged.select(
        "doc_id", *counts, checksum, pii.format_spans("spans").alias("spans")
    )
