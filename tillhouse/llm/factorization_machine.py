"""A factorization machine over sets of hashed terms (Rendle, "Factorization machines", 2010).

    logit = bias + sum of x[t] weight[t] + sum over s < t of x[s] x[t] <factors[s], factors[t]>

Pairwise interactions let two terms contribute more, or less, together than separately. They are
computed in linear time, as half the difference between the factors' squared sum and sum of squares.

In a set of n terms, ``x[t] = salience[t] + 1 / sqrt(n)``. Salience grows with the evidence that a
term is associated with the labels and is zero for most terms. Every term contributes, but thousands
of neutral ones in a long text neither outweigh nor dilute the few informative ones.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.arrays import list_array, lengths_to_offsets, concat_ranges

MODEL_SCHEMA = (
    "terms array<int>, salience array<float>, table array<float>, bias double"
)

# Salience is certainty times strength. Certainty ramps from 0 to 1 between these z-scores;
# strength is half the absolute log odds ratio, clipped to this range.
_CERTAINTY_RAMP = (2.5, 4.5)
_STRENGTH_RANGE = (0.7, 1.6)
# A nonzero initial accumulator keeps updates small for rare terms with tiny gradients.
_ADAGRAD_INITIAL_ACCUMULATOR = 1e-3


@dataclass(frozen=True)
class TermSets:
    """The distinct hashed terms of each document, stored as a ragged array."""

    terms: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "TermSets":
        sizes = np.diff(self.offsets)[indices]
        return TermSets(
            self.terms[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def renumbered(self, vocabulary: pd.Index) -> "TermSets":
        """Map each term to its vocabulary index, dropping out-of-vocabulary terms."""
        indices = vocabulary.get_indexer(self.terms).astype(np.int32)
        oov_offsets = np.searchsorted(np.flatnonzero(indices < 0), self.offsets)
        return TermSets(indices[indices >= 0], self.offsets - oov_offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum each row of ``values`` by document. ``values`` has one column per term."""
        totals = np.zeros((len(values), len(self.offsets) - 1), values.dtype)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        totals[:, non_empty] = np.add.reduceat(values, self.offsets[non_empty], axis=1)
        return totals


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch AdaGrad on the logistic loss, with weight decay.

    Rank 0 disables pairwise interactions. ``min_documents`` is the minimum document frequency.
    """

    rank: int = 4
    steps: int = 400
    batch_size: int = 128
    min_documents: int = 3
    weight_rate: float = 1.0
    factor_rate: float = 0.3
    weight_decay: float = 1e-4
    factor_decay: float = 3e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with a salience and a column of weight and factors per vocabulary term."""

    vocabulary: pd.Index
    salience: np.ndarray
    table: np.ndarray
    bias: float

    def probabilities(self, term_sets: TermSets) -> np.ndarray:
        encoded = term_sets.renumbered(self.vocabulary)
        scaled_params = self.table.take(
            encoded.terms, axis=1
        ) * _compute_feature_values(encoded, self.salience)
        return _sigmoid(
            self.bias + _forward(encoded, scaled_params)[0].astype(np.float64)
        )

    def to_row(self) -> pa.Table:
        """Serialize the model as a single row of ``MODEL_SCHEMA``."""
        arrays = {
            "terms": self.vocabulary.values,
            "salience": self.salience,
            "table": self.table,
        }
        list_columns = {
            name: list_array([0, array.size], array.ravel())
            for name, array in arrays.items()
        }
        return pa.table(list_columns | {"bias": [self.bias]})

    @classmethod
    def from_row(cls, row: pa.Table) -> "FactorizationMachine":
        """Deserialize ``to_row`` output. An empty table gives a model that always predicts 0."""
        *list_columns, bias = (column.combine_chunks() for column in row.columns)
        terms, salience, params = (
            values.flatten().to_numpy() for values in list_columns
        )
        params = params.reshape(-1 if len(terms) else 1, len(terms))
        return cls(
            pd.Index(terms), salience, params, bias[0].as_py() if len(bias) else -np.inf
        )


def fit(
    term_sets: TermSets, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a factorization machine to one or more term sets, each labelled 0 or 1."""
    terms, doc_freqs = np.unique(term_sets.terms, return_counts=True)
    is_frequent = doc_freqs >= config.min_documents
    vocabulary = pd.Index(terms[is_frequent])
    term_sets = term_sets.renumbered(vocabulary)
    doc_freqs = doc_freqs[is_frequent]
    rng = np.random.default_rng(config.seed)
    params = rng.normal(0, 0.02, (1 + config.rank, len(doc_freqs))).astype(np.float32)
    params[0] = 0

    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    salience = _compute_salience(term_sets, labels, doc_freqs, prior)
    decay = np.array([config.weight_decay] + [config.factor_decay] * config.rank)[
        :, None
    ]
    learning_rate = np.array([config.weight_rate] + [config.factor_rate] * config.rank)[
        :, None
    ]
    bias = np.log(prior / (1 - prior))
    accumulators = np.full_like(params, _ADAGRAD_INITIAL_ACCUMULATOR)
    bias_accumulator = _ADAGRAD_INITIAL_ACCUMULATOR
    for _ in range(config.steps):
        batch_indices = rng.integers(len(labels), size=config.batch_size)
        batch = term_sets.take(batch_indices)
        feature_values = _compute_feature_values(batch, salience)
        scaled_params = params.take(batch.terms, axis=1) * feature_values
        logits, factor_sums = _forward(batch, scaled_params)
        errors = (_sigmoid(bias + logits) - labels[batch_indices]) / len(batch_indices)

        sizes = np.diff(batch.offsets)
        weight_grads = np.repeat(errors, sizes) * feature_values
        term_grads = [
            weight_grads,
            *(
                (np.repeat(factor_sums, sizes, axis=1) - scaled_params[1:])
                * weight_grads
            ),
        ]
        active_terms = np.flatnonzero(np.bincount(batch.terms))
        gradient = np.array(
            [np.bincount(batch.terms, grad)[active_terms] for grad in term_grads]
        )
        gradient = gradient + decay * params[:, active_terms]
        accumulators[:, active_terms] += gradient**2
        params[:, active_terms] -= (
            learning_rate * gradient / np.sqrt(accumulators[:, active_terms])
        )
        bias_accumulator += errors.sum() ** 2
        bias -= config.weight_rate * errors.sum() / np.sqrt(bias_accumulator)
    return FactorizationMachine(vocabulary, salience, params, float(bias))


def _compute_feature_values(term_sets: TermSets, salience: np.ndarray) -> np.ndarray:
    sizes = np.diff(term_sets.offsets)
    return salience[term_sets.terms] + np.repeat(
        np.maximum(sizes, 1).astype(np.float32) ** -0.5, sizes
    )


def _forward(
    term_sets: TermSets, scaled_params: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's logit, excluding the bias, and the sum of its scaled factors."""
    sums = term_sets.sums(scaled_params)
    interactions = (sums[1:] ** 2 - term_sets.sums(scaled_params[1:] ** 2)).sum(
        axis=0
    ) / 2
    return sums[0] + interactions, sums[1:]


def _compute_salience(
    term_sets: TermSets, labels: np.ndarray, doc_freqs: np.ndarray, prior: float
) -> np.ndarray:
    """Score each term's association with the labels by G-test significance and effect size."""
    positives = np.bincount(
        term_sets.take(np.flatnonzero(labels)).terms, minlength=len(doc_freqs)
    )
    g_statistic = sum(
        2 * observed * np.log(np.maximum(observed, 1) / (class_prior * doc_freqs))
        for observed, class_prior in (
            (positives, prior),
            (doc_freqs - positives, 1 - prior),
        )
    )
    certainty = np.interp(np.sqrt(np.maximum(g_statistic, 0)), _CERTAINTY_RAMP, (0, 1))
    odds_ratio = (
        (positives + prior) / (doc_freqs - positives + 1 - prior) * (1 - prior) / prior
    )
    strength = np.clip(np.abs(np.log(odds_ratio)) / 2, *_STRENGTH_RANGE)
    return (certainty * strength).astype(np.float32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
