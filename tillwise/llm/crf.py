"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized across sequences.

The tokens of all sequences are concatenated. Features are a matrix of feature ids with one row per
template and one column per token. Each sequence is implicitly padded with label 0 at both ends.
"""

from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets
from tillwise.llm.texts import lag_values
from tillwise.llm.training import minimise


def _timestep_indices(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep, ordered by descending sequence length."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature-by-label emission weights and label-to-label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and label."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        scores = self.emissions(features)
        steps = _timestep_indices(*self._undecided(scores, lengths))
        labels = np.zeros(len(scores), np.int8)
        if not steps:
            return labels

        scores[steps[0]] += self.transitions[0]
        for tokens in steps[1:]:
            scores[tokens] += (scores[tokens - 1, :, None] + self.transitions).max(
                axis=1
            )
        next_labels = np.zeros(len(steps[0]), np.int64)
        for tokens in reversed(steps):
            transition_scores = self.transitions.T[next_labels[: len(tokens)]]
            labels[tokens] = next_labels[: len(tokens)] = (
                scores[tokens] + transition_scores
            ).argmax(axis=1)
        return labels

    def _undecided(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the starts and lengths of the spans that could have nonzero labels.

        A run of nonzero labels must outscore all zeros. If no run through a token does, even with
        the best transitions, its label is 0 and the sequence can be split there. This prunes most
        tokens before decoding.
        """
        relative = self.transitions - self.transitions[0, 0]
        max_entry = relative.max(axis=0)
        max_exit = relative[1:, 0].max()
        label_scores = (
            emissions[:, label] + max_entry[label] for label in range(1, len(max_entry))
        )
        gains = np.append(
            0.0, reduce(np.maximum, label_scores) - emissions[:, 0]
        ).cumsum()
        max_run_gain = np.maximum.accumulate(gains[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(gains[:-1])
        is_candidate = max_run_gain + max_exit > 0
        is_start = is_candidate & ~lag_values(is_candidate, lengths)
        return np.flatnonzero(is_start), np.diff(
            np.flatnonzero(np.append(is_start[is_candidate], True))
        )

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, token marginals and expected transition counts."""
        emissions = self.emissions(features)
        offsets = lengths_to_offsets(lengths)
        first_tokens = offsets[:-1]
        last_tokens = offsets[1:] - 1
        steps = _timestep_indices(offsets[:-1], lengths)
        max_emissions = emissions.max(axis=1, keepdims=True)
        potentials = np.exp(emissions - max_emissions)
        exp_transitions = np.exp(self.transitions)
        potentials[first_tokens] *= exp_transitions[0]
        potentials[last_tokens] *= exp_transitions[:, 0]

        forward = potentials.copy()
        scales = np.ones((len(potentials), 1))
        for step, tokens in enumerate(steps):
            unnormalized = potentials[tokens] * (
                forward[tokens - 1] @ exp_transitions if step else 1
            )
            scales[tokens] = unnormalized.sum(axis=1, keepdims=True)
            forward[tokens] = unnormalized / scales[tokens]
        backward = np.ones_like(potentials)
        expected = np.zeros_like(exp_transitions)
        for tokens in reversed(steps[1:]):
            message = potentials[tokens] * backward[tokens] / scales[tokens]
            backward[tokens - 1] = message @ exp_transitions.T
            expected += forward[tokens - 1].T @ message * exp_transitions

        marginals = forward * backward
        expected[0] += marginals[first_tokens].sum(axis=0)
        expected[:, 0] += marginals[last_tokens].sum(axis=0)
        return np.log(scales).sum() + max_emissions.sum(), marginals, expected


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float,
    iterations: int,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularized maximum likelihood. ``shape`` is ``(n_features, n_labels)``."""
    n_labels, lengths = shape[1], lengths[lengths > 0]
    seen_features, feature_indices = np.unique(features, return_inverse=True)
    feature_indices, one_hot_labels = (
        feature_indices.reshape(features.shape),
        np.eye(n_labels)[labels],
    )

    def count_features(per_token: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        tiled = (np.tile(column, len(feature_indices)) for column in per_token.T)
        per_label = [
            np.bincount(feature_indices.ravel(), column, len(seen_features))
            for column in tiled
        ]
        return np.vstack([np.column_stack(per_label), transitions]).ravel()

    transition_counts = np.zeros((n_labels, n_labels))
    for transition in pairwise(np.insert(labels, lengths_to_offsets(lengths), 0)):
        transition_counts[transition] += 1
    observed = count_features(one_hot_labels, transition_counts)

    def unpack(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            *np.split(parameters.reshape(-1, n_labels), [len(seen_features)])
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, *expected = unpack(parameters).expectations(
            feature_indices, lengths
        )
        loss = log_partition - parameters @ (observed - l2_penalty / 2 * parameters)
        return loss, count_features(*expected) - observed + l2_penalty * parameters

    fitted = unpack(minimise(objective, np.zeros_like(observed), iterations))
    weights = np.zeros(shape, np.float32)
    weights[seen_features] = fitted.weights
    return LinearChainCRF(weights, fitted.transitions.astype(np.float32))
