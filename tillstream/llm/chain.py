"""A linear-chain conditional random field with two labels: 0 for boilerplate and 1 for content."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """A CRF that scores ``weights . features`` per line labeled 1, plus ``moves[a, b]`` per transition from a to b."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences using Viterbi decoding. Ties favor content."""
        emissions = (features @ self.weights).tolist()
        labels = []
        start = 0
        (trans_00, trans_01), (trans_10, trans_11) = self.moves.tolist()
        for length in filter(None, lengths.tolist()):
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : start + length]:
                candidates_0 = (score_0 + trans_00, score_1 + trans_10)
                candidates_1 = (score_0 + trans_01, score_1 + trans_11)
                backpointers.append(
                    (
                        candidates_0[1] >= candidates_0[0],
                        candidates_1[1] >= candidates_1[0],
                    )
                )
                score_0 = max(candidates_0)
                score_1 = max(candidates_1) + emission
            path = [score_1 >= score_0]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels += reversed(path)
            start += length
        return np.array(labels, bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's probability of label 1 and the expected transition counts.

        Runs the forward-backward algorithm on ``features``, indexed as ``[sequence, line, feature]``.
        """
        half_scores = np.clip(features @ self.weights, -60, 60) / 2
        emissions = np.exp(np.stack([-half_scores, half_scores], -1))
        transitions = np.exp(self.moves)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for line in range(1, emissions.shape[1]):
            forward[:, line] *= _normalize(forward[:, line - 1] @ transitions)
            backward[:, -line - 1] = _normalize(
                (emissions[:, -line] * backward[:, -line]) @ transitions.T
            )
        pairwise = (
            forward[:, :-1, :, None]
            * transitions
            * (emissions * backward)[:, 1:, None, :]
        )
        return _normalize(forward * backward)[..., 1], (
            pairwise / pairwise.sum((2, 3), keepdims=True)
        ).sum((0, 1))


def _normalize(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(-1, keepdims=True)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    l2_penalty: float = 1.0,
    num_iterations: int = 150,
) -> LinearChainCRF:
    """Maximize the conditional likelihood of ``labels[sequence, line]`` under a Gaussian prior centered on ``prior``.

    ``l2_penalty`` is the prior's precision. Uses resilient propagation (Rprop), which needs no feature scaling.
    """
    observed_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    prior_mean = np.concatenate([prior.weights, prior.moves.ravel()])
    params = prior_mean.copy()
    step_sizes = np.full(len(prior_mean), 0.1)
    prev_direction = np.zeros(len(prior_mean))
    for _ in range(num_iterations):
        content_probs, expected_counts = LinearChainCRF(
            params[:-4], params[-4:].reshape(2, 2)
        ).marginals(features)
        gradient = np.concatenate(
            [
                np.tensordot(labels - content_probs, features),
                observed_counts - expected_counts.ravel(),
            ]
        )
        direction = np.sign(gradient - l2_penalty * (params - prior_mean))
        sign_changed = direction * prev_direction < 0
        step_sizes = np.minimum(
            step_sizes
            * np.where(sign_changed, 0.5, 1 + 0.2 * direction * prev_direction),
            1.0,
        )
        prev_direction = direction * ~sign_changed
        params += step_sizes * prev_direction
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
