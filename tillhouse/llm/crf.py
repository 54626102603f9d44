"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) on NumPy batches.

Sequences are concatenated. Each recurrence is vectorized across sequences, one time step at a time.
Sorting by descending length keeps the active sequences in a prefix, so no padding is needed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges


class _TimeMajorLayout:
    """Token indices in time-major order: all first tokens, then all second tokens, and so on."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sequence_ids = longest_first[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self.tokens = offsets[sequence_ids] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        self.first = slice(0, step_offsets[1])
        # For each later time step: the (previous, current) token slices of the active sequences.
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(
                step_offsets, pairwise(step_offsets[1:])
            )
        ]


@dataclass(frozen=True)
class Crf:
    """CRF weights: emission (feature, tag), transition (tag, next tag) and start-tag scores."""

    emissions: np.ndarray
    transitions: np.ndarray
    openings: np.ndarray

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the most likely tags. ``features`` has one column of feature IDs per token."""
        tags = np.zeros(features.shape[1], np.int64)
        if not len(tags):
            return tags
        layout = _TimeMajorLayout(offsets)
        scores = np.ascontiguousarray(
            self.token_scores(features).take(layout.tokens, axis=0).T
        )
        scores[:, layout.first] += self.openings[:, None]
        for prev, curr in layout.steps:
            best_incoming = (scores[:, None, prev] + self.transitions[:, :, None]).max(
                axis=0
            )
            # Only score differences matter; a running total would lose precision on long sequences.
            scores[:, curr] += best_incoming - best_incoming[0]
        for prev, curr in reversed(layout.steps):
            scores[:, prev] += self.transitions[:, scores[:, curr].argmax(axis=0)]
        tags[layout.tokens] = scores.argmax(axis=0)
        return tags

    def token_scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emissions.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.emissions.take(row, axis=0)
        return scores


def fit(
    features: np.ndarray,
    num_features: int,
    tags: np.ndarray,
    offsets: np.ndarray,
    iterations: int = 90,
    learning_rate: float = 0.4,
    l2_penalty: float = 0.03,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood of tagged sequences.

    Uses RMSProp with momentum. The learning rate decays linearly to zero so the weights converge.
    """
    num_tags = tags.max(initial=0) + 1
    weights = [
        np.zeros((num_features, num_tags)),
        np.zeros((num_tags, num_tags)),
        np.zeros(num_tags),
    ]
    if num_tags == 1:
        return Crf(*weights)
    layout = _TimeMajorLayout(offsets)
    features = features.take(layout.tokens, axis=1)
    targets = np.eye(num_tags)[tags[layout.tokens]]
    observed_transitions = sum(
        targets[prev].T @ targets[curr] for prev, curr in layout.steps
    )
    accumulators = [np.ones_like(param) for param in weights]
    velocities = [np.zeros_like(param) for param in weights]
    for step_size in np.linspace(learning_rate, 0, iterations, endpoint=False):
        marginals, expected_transitions = _forward_backward(
            Crf(*weights), features, layout
        )
        residuals = marginals - targets
        # Most tokens are soon predicted confidently and add almost nothing to the gradient.
        hard_tokens = np.flatnonzero(np.abs(residuals).max(axis=1) > 1e-4)
        flat_indices = features[:, hard_tokens, None] * num_tags + np.arange(num_tags)
        token_grads = np.broadcast_to(residuals[hard_tokens], flat_indices.shape)
        emission_grad = np.bincount(
            flat_indices.ravel(), token_grads.ravel(), weights[0].size
        ).reshape(-1, num_tags)
        grads = (
            emission_grad,
            expected_transitions - observed_transitions,
            residuals[layout.first].sum(axis=0),
        )
        for param, grad, accumulator, velocity in zip(
            weights, grads, accumulators, velocities
        ):
            grad = grad + l2_penalty * param
            accumulator *= 0.7
            accumulator += grad**2 + 0.1
            velocity *= 0.7
            velocity += grad / np.sqrt(accumulator)
            param -= step_size * velocity
    return Crf(*(param.astype(np.float32) for param in weights))


def _forward_backward(
    crf: Crf, features: np.ndarray, layout: _TimeMajorLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with forward-backward."""
    scores = crf.token_scores(features)
    scores[layout.first] += crf.openings
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(crf.transitions)
    forward = _normalize_rows(exp_scores)
    backward = np.ones_like(exp_scores)
    for prev, curr in layout.steps:
        forward[curr] = _normalize_rows(
            (forward[prev] @ exp_transitions) * exp_scores[curr]
        )
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(layout.steps):
        message = exp_scores[curr] * backward[curr]
        message /= ((forward[prev] @ exp_transitions) * message).sum(
            axis=1, keepdims=True
        )
        pair_sums += forward[prev].T @ message
        backward[prev] = message @ exp_transitions.T
    return _normalize_rows(forward * backward), pair_sums * exp_transitions


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
