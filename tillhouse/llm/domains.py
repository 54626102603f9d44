"""Soft domain classification: naive Bayes over hashed words, in pure Spark SQL."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import TillhouseError
from tillhouse.scratch import materialize

NUM_BUCKETS = 1 << 13
MAX_DOMAINS = 64
# Naive Bayes treats words as independent evidence, which makes it overconfident. Capping the
# effective word count lets a mixed-domain text keep some probability in each of its domains.
EVIDENCE_WORDS = 6

_SMOOTHING = 0.1


def split_words(text: Column | str) -> Column:
    """Split text on whitespace, returning an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def number_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles from one string literal instead of a literal per value."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model with an unnormalized log prior and bucket log likelihoods per domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: tuple[list[float], ...]

    def membership(self, text: Column | str) -> Column:
        """Return a struct of ``n_tokens`` (word count) and the ``posterior`` over ``domains``."""
        buckets = F.transform(split_words(text), _hash_bucket)
        # Bind the expression via a one-element array so that it is evaluated only once.
        return F.transform(F.array(buckets), self._membership_of_buckets)[0]

    def _membership_of_buckets(self, buckets: Column) -> Column:
        weight = EVIDENCE_WORDS / F.greatest(F.size(buckets), F.lit(EVIDENCE_WORDS))

        def score_domain(log_prior: float, log_likelihoods: list[float]) -> Column:
            lookup = number_array(log_likelihoods)
            return log_prior + weight * F.aggregate(
                buckets, F.lit(0.0), lambda acc, b: acc + lookup[b]
            )

        scores = F.array(
            *map(score_domain, self.log_priors, self.log_likelihoods)
        ).cast("array<double>")
        posterior = F.transform(F.array(scores), _softmax)[0].alias("posterior")
        return F.struct(F.size(buckets).cast("bigint").alias("n_tokens"), posterior)


def train_domain_classifier(
    labelled_df: DataFrame, domain_col: str
) -> DomainClassifier:
    """Train a classifier on the hashed word counts of ``text``, labelled by ``domain_col``.

    Only the counts are shuffled, and at most ``MAX_DOMAINS`` times ``NUM_BUCKETS`` are collected;
    more domains raise ``TillhouseError``. Rows with a null domain or no words are ignored. If no
    rows remain, the classifier has no domains and returns empty posteriors.
    """
    words_df = labelled_df.filter(F.isnotnull(domain_col)).select(
        F.col(domain_col).cast("string").alias("domain"),
        F.posexplode(split_words("text")),
    )
    counts_df = words_df.groupBy(
        "domain", _hash_bucket(F.col("col")).alias("bucket")
    ).agg(F.count("*").alias("words"), F.count_if(F.col("pos") == 0).alias("texts"))
    domain_stats_df = (
        materialize(counts_df)
        .groupBy("domain")
        .agg(
            F.log(F.sum("texts")).alias("log_prior"),
            F.log(F.sum("words") / _SMOOTHING + NUM_BUCKETS).alias("log_total"),
            F.collect_list(
                F.struct("bucket", F.log1p(F.col("words") / _SMOOTHING))
            ).alias("seen"),
        )
    )
    rows = domain_stats_df.orderBy("domain").limit(MAX_DOMAINS + 1).collect()
    if len(rows) > MAX_DOMAINS:
        raise TillhouseError(
            f"{domain_col} has more than {MAX_DOMAINS} values, too many for domains"
        )
    log_likelihoods = (
        [
            round(log_counts.get(bucket, 0) - row.log_total, 3)
            for bucket in range(NUM_BUCKETS)
        ]
        for row, log_counts in ((row, dict(row.seen)) for row in rows)
    )
    return DomainClassifier(
        tuple(row.domain for row in rows),
        tuple(row.log_prior for row in rows),
        tuple(log_likelihoods),
    )


def _hash_bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(NUM_BUCKETS - 1)


def _softmax(scores: Column) -> Column:
    def to_probability(score: Column) -> Column:
        return 1 / F.aggregate(
            scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - score)
        )

    return F.transform(scores, to_probability)
