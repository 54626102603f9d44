"""Exact token counts for a corpus, stored as a histogram of document lengths.

The corpus is tokenized once. A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths,
so the histogram stays small. Its suffix sums give exact totals, quantiles and truncation
statistics without rescanning the text.
"""

import base64
from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import apply_text_kernel
from tillhouse.scratch import materialize

# GPT-2-style pre-tokenization pattern for byte-level BPE. Consuming whitespace in chunks of 1000
# gives the same matches, but prevents a regex stack overflow on very long runs.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:(?>\s{1000})(?=\s\s))*+\s+(?!\S)|\s+"
)

# Suffix sums are computed in two levels: within blocks of this size, then across block totals.
_LENGTHS_PER_BLOCK = 64


def load_encoding(
    rank_file: str, split_pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer from a file with one base64 token and its rank per line."""
    with open(rank_file, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        rank_file, pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )


def with_token_counts(docs: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text (0 for null or empty text)."""
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def count_tokens(texts: pa.Array) -> pa.Array:
        encode = broadcast_encoding.value.encode_to_numpy
        return pa.array([len(encode(text)) for text in texts.to_pylist()], pa.int64())

    return docs.withColumn(
        "n_tokens", apply_text_kernel(count_tokens, "bigint", "text")
    )


def length_histogram(docs: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with these columns:

    - ``n_docs``: number of documents of this length;
    - ``docs_at_least``, ``tokens_at_least``: document and token counts at or above this length;
    - ``total_docs``, ``total_tokens``: corpus totals;
    - ``quantile``: fraction of documents that fit in a context window of this length;
    - ``truncated_total``: tokens remaining if every document is truncated to this length.

    Duplicate rows are counted, and null or empty text has length 0. Only ``text`` is read. Empty
    input returns no rows.
    """
    lengths = with_token_counts(docs.select("text"), encoding)
    counts = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    counts = counts.selectExpr(
        "*",
        "n_tokens * n_docs AS tokens",
        f"n_tokens DIV {_LENGTHS_PER_BLOCK} AS block",
    )
    block_totals = counts.groupBy("block").agg(
        F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    suffix_window = Window.orderBy(F.desc("block"))
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.select(
        "block",
        (F.sum("docs").over(suffix_window) - F.col("docs")).alias("later_docs"),
        (F.sum("tokens").over(suffix_window) - F.col("tokens")).alias("later_tokens"),
        F.sum("docs").over(full_window).alias("total_docs"),
        F.sum("tokens").over(full_window).alias("total_tokens"),
    )
    block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    suffix_sums = counts.join(block_offsets, "block").select(
        "n_tokens",
        "n_docs",
        (F.col("later_docs") + F.sum("n_docs").over(block_window)).alias(
            "docs_at_least"
        ),
        (F.col("later_tokens") + F.sum("tokens").over(block_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_total",
    )


def compute_corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row of ``total_docs``, ``total_tokens`` and ``longest`` length; zeros if empty."""
    return histogram.selectExpr(
        "nvl(max(docs_at_least), 0) AS total_docs",
        "nvl(max(tokens_at_least), 0) AS total_tokens",
        "nvl(max(n_tokens), 0) AS longest",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share lies between 0 and 1")
    decimal_probabilities = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    exploded = histogram.withColumn("share", F.explode(decimal_probabilities))
    candidates = exploded.filter(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    by_share = candidates.groupBy(F.col("share").cast("double").alias("share"))
    return by_share.agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_docs``, ``kept_tokens`` and ``lost_tokens`` per ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit is not negative")
    limit = F.explode(F.lit(list(limits)).cast("array<bigint>"))
    # Suffix sums decrease with length, so max() picks the sum at the first length above the limit.
    over_limit = (
        histogram.withColumn("context_limit", limit)
        .groupBy("context_limit")
        .agg(
            F.expr(
                "max(if(n_tokens > context_limit, docs_at_least, 0)) AS truncated_docs"
            ),
            F.expr(
                "max(if(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"
            ),
            F.max("total_tokens").alias("total_tokens"),
        )
    )
    lost_tokens_expr = "(their_tokens - context_limit * truncated_docs)"
    return over_limit.selectExpr(
        "context_limit",
        "truncated_docs",
        f"total_tokens - {lost_tokens_expr} AS kept_tokens",
        f"{lost_tokens_expr} AS lost_tokens",
    )
