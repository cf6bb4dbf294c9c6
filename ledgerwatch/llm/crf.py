"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

A label sequence's score is the sum of the feature weights at positions labelled true, plus a
transition weight per pair of adjacent labels. Its probability is proportional to ``exp(score)``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class LinearChainCrf:
    """Binary CRF, where ``transitions[a][b]`` is the weight of label ``b`` following ``a``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: Features) -> list[bool]:
        """Return the most probable labels using Viterbi decoding. Ties resolve to false."""
        scores, backpointers = [0.0, 0.0], []
        for position, feature_names in enumerate(sequence):
            transitions = self.transitions if position else [[0.0, 0.0], [0.0, 0.0]]
            prev_labels = [
                scores[1] + transitions[1][label] > scores[0] + transitions[0][label]
                for label in (0, 1)
            ]
            scores = [
                scores[prev] + transitions[prev][label]
                for label, prev in enumerate(prev_labels)
            ]
            scores[1] += sum(self.weights.get(name, 0.0) for name in feature_names)
            backpointers.append(prev_labels)
        label, labels = scores[1] > scores[0], []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[Features, Sequence[bool]]],
    steps: int = 80,
    l2_penalty: float = 0.5,
) -> LinearChainCrf:
    """Fit a CRF to labelled sequences by maximising the L2-regularised log-likelihood with Adam."""
    examples = [(sequence, labels) for sequence, labels in examples if labels]
    if not examples:
        raise ValueError("There is nothing to learn from")
    lengths = np.array([len(labels) for _, labels in examples])
    mask = np.arange(lengths.max()) < lengths[:, None]
    targets = np.zeros(mask.shape, int)
    targets[mask] = np.concatenate([labels for _, labels in examples])
    observed_transitions = np.bincount(
        (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
    )

    vocab: dict[str, int] = {}
    features = [sorted(names) for sequence, _ in examples for names in sequence]
    feature_ids = np.array(
        [vocab.setdefault(n, len(vocab)) for names in features for n in names]
    )
    position_ids = np.repeat(np.arange(len(features)), list(map(len, features)))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        scores = np.zeros(mask.shape)
        scores[mask] = np.bincount(
            position_ids, parameters[4:][feature_ids], len(features)
        )
        marginals, expected_transitions = forward_backward(
            scores, mask, parameters[:4].reshape(2, 2)
        )
        errors = (marginals - targets)[mask]
        feature_gradient = np.bincount(feature_ids, errors[position_ids], len(vocab))
        return (
            np.concatenate(
                [expected_transitions.ravel() - observed_transitions, feature_gradient]
            )
            + l2_penalty * parameters
        )

    parameters, first_moment, second_moment = np.zeros((3, 4 + len(vocab)))
    for step in range(1, steps + 1):
        gradient = compute_gradient(parameters)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= (
            0.3
            * (1 - step / (steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    weights = dict(zip(vocab, parameters[4:].tolist()))
    return LinearChainCrf(weights, parameters[:4].reshape(2, 2).tolist())


def forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal probability of true, and the expected transition counts.

    ``scores`` has one row per sequence, padded where ``mask`` is false.
    """
    positive_probs = 1 / (1 + np.exp(-scores.T.clip(-30, 30)))
    # Shape: (position, label, sequence).
    emissions = np.ascontiguousarray(
        np.stack([1 - positive_probs, positive_probs], axis=1)
    )
    potentials = np.exp(transitions)
    expected_transitions = np.zeros((2, 2))
    beliefs = emissions.copy()
    for position in range(1, len(emissions)):
        forward = potentials.T @ beliefs[position - 1] * emissions[position]
        beliefs[position] = forward / forward.sum(axis=0)
    for position in reversed(range(1, len(emissions))):
        prev_forward = beliefs[position - 1]
        is_valid = mask[:, position]
        posterior_ratio = beliefs[position] / (potentials.T @ prev_forward) * is_valid
        expected_transitions += potentials * (prev_forward @ posterior_ratio.T)
        beliefs[position - 1] = np.where(
            is_valid, prev_forward * (potentials @ posterior_ratio), prev_forward
        )
    return beliefs[:, 1].T, expected_transitions
