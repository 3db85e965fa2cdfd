"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import fsum

import numpy as np

from newsloom.llm.arrays import sizes_to_offsets, segment_ids

Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF whose score sums the feature ``weights`` at positive positions and ``transitions[prev][next]``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: Features) -> list[bool]:
        """Return the best label sequence by Viterbi decoding. Unknown features are ignored; ties resolve to False."""
        (out_to_out, out_to_in), (in_to_out, in_to_in) = self.transitions
        out_score = in_score = 0.0
        backpointers = []
        for position, features in enumerate(sequence):
            if position:
                backpointers.append(
                    (
                        in_score + in_to_out > out_score + out_to_out,
                        in_score + in_to_in > out_score + out_to_in,
                    )
                )
                out_score, in_score = max(
                    out_score + out_to_out, in_score + in_to_out
                ), max(out_score + out_to_in, in_score + in_to_in)
            in_score += fsum(self.weights.get(feature, 0.0) for feature in features)
        labels = [in_score > out_score] if sequence else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on concatenated sequences, vectorized across sequences.

    Return each position's marginal probability of a positive label, and the expected count of each transition.
    """
    offsets = sizes_to_offsets(lengths)
    exp_transitions = np.exp(transitions)
    emissions = np.exp(
        np.column_stack((np.zeros_like(scores), scores))
        - np.maximum(scores, 0)[:, None]
    )
    steps = [
        offsets[:-1][lengths > position] + position
        for position in range(1, lengths.max())
    ]
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    counts = np.zeros((2, 2))
    for indices in steps:
        unnormalized = forward[indices - 1] @ exp_transitions * emissions[indices]
        forward[indices] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
    for indices in reversed(steps):
        weighted_backward = emissions[indices] * backward[indices]
        unnormalized = weighted_backward @ exp_transitions.T
        backward[indices - 1] = unnormalized / unnormalized.sum(axis=1, keepdims=True)
        prev_forward = forward[indices - 1]
        counts += (
            (prev_forward / (prev_forward * unnormalized).sum(axis=1, keepdims=True)).T
            @ weighted_backward
            * exp_transitions
        )
    joint = forward * backward
    return joint[:, 1] / joint.sum(axis=1), counts


def fit_crf(
    sequences: Sequence[Features],
    labels: Sequence[Sequence[bool]],
    l2: float = 0.2,
    n_steps: int = 100,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with Adam. Sequences must be non-empty."""
    # Deduplicate feature sets so that each is scored only once.
    feature_sets: dict[tuple[str, ...], int] = {}
    set_ids = np.array(
        [
            feature_sets.setdefault(tuple(sorted(features)), len(feature_sets))
            for seq in sequences
            for features in seq
        ]
    )
    feature_names = sorted(
        {feature for features in feature_sets for feature in features}
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    columns = np.array(
        [feature_index[feature] for features in feature_sets for feature in features],
        np.int64,
    )
    rows = segment_ids([len(features) for features in feature_sets])
    lengths = np.array([len(s) for s in sequences])
    y_true = np.concatenate(labels).astype(np.int64)
    non_start_indices = np.delete(
        np.arange(len(y_true)), sizes_to_offsets(lengths)[:-1]
    )
    observed_transitions = np.bincount(
        2 * y_true[non_start_indices - 1] + y_true[non_start_indices], minlength=4
    )

    parameters, first_moment, second_moment = np.zeros((3, len(feature_names) + 4))
    for step in range(1, n_steps + 1):
        scores = np.bincount(rows, parameters[columns], len(feature_sets))[set_ids]
        marginals, expected_transitions = forward_backward(
            scores, parameters[-4:].reshape(2, 2), lengths
        )
        errors = np.bincount(set_ids, marginals - y_true)
        gradient = np.append(
            np.bincount(columns, errors[rows], len(feature_names)),
            expected_transitions.ravel() - observed_transitions,
        )
        gradient += l2 * parameters
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = 0.4 * (1 - (step - 1) / n_steps)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
    return LinearChainCRF(
        dict(zip(feature_names, parameters[:-4].tolist())),
        parameters[-4:].reshape(2, 2).tolist(),
    )
