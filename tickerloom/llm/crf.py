"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one feature matrix: sequence ``i`` spans the rows
``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF that scores label 1 by ``features @ weights`` and label pairs by ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi decoding; ties go to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        emissions = (features * self.weights).sum(axis=1).tolist()
        labels = []
        for start, end in pairwise(bounds.tolist()):
            if start == end:
                continue
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                to_0 = (score_0 + trans_00, score_1 + trans_10)
                to_1 = (score_0 + trans_01, score_1 + trans_11)
                backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
                score_0, score_1 = max(to_0), max(to_1) + emission
            path = [score_1 > score_0]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of labelled, non-empty sequences, and its gradient.

        The forward and backward passes are vectorised across sequences, one position at a time.
        """
        lengths = np.diff(bounds)
        emissions = np.outer(features @ self.weights, [0, 1])
        positions = [
            bounds[:-1][lengths > offset] + offset for offset in range(1, lengths.max())
        ]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in positions:
            path_scores = forward[rows - 1, :, None] + self.transitions
            forward[rows] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for rows in reversed(positions):
            path_scores = self.transitions + (emissions[rows] + backward[rows])[:, None]
            backward[rows - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
        log_z = np.logaddexp(*forward[bounds[1:] - 1].T)
        backward -= np.repeat(log_z, lengths)[:, None]

        next_rows = np.delete(np.arange(len(labels)), bounds[:-1])
        transition_counts = np.bincount(
            2 * labels[next_rows - 1] + labels[next_rows], minlength=4
        )
        path_scores = (
            forward[next_rows - 1, :, None]
            + self.transitions
            + (emissions + backward)[next_rows, None]
        )
        marginals = np.exp((forward + backward)[:, 1])
        expected_counts = np.exp(path_scores).sum(axis=0)
        loss = (
            log_z.sum()
            - emissions[:, 1] @ labels
            - self.transitions.ravel() @ transition_counts
        )
        return loss, np.append(
            (marginals - labels) @ features, expected_counts.ravel() - transition_counts
        )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, ridge: float = 1.0
) -> ChainModel:
    """Fit a CRF by maximising the likelihood under a Gaussian prior. Empty input gives zero weights."""

    def build_model(parameters: np.ndarray) -> ChainModel:
        return ChainModel(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(parameters).loss(
            features, labels.astype(np.int64), bounds
        )
        return loss + ridge * parameters @ parameters / 2, gradient + ridge * parameters

    n_parameters = features.shape[1] + 4
    if not len(labels):
        return build_model(np.zeros(n_parameters))
    approx_hessian = np.eye(n_parameters) * len(labels) / 4
    approx_hessian[:-4, :-4] = features.T @ features / 4
    return build_model(
        _minimize_bfgs(
            objective, np.linalg.inv(approx_hessian + ridge * np.eye(n_parameters))
        )
    )


def _minimize_bfgs(objective: Callable, inv_hessian: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex function by BFGS, starting at 0 with an estimated inverse Hessian."""
    point = np.zeros(len(inv_hessian))
    value, gradient = objective(point)
    for _ in range(_MAX_ITERATIONS):
        step = -inv_hessian @ gradient
        if -step @ gradient <= _TOLERANCE * max(value, 1):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * step @ gradient:
            step /= 2
        grad_delta = trial[1] - gradient
        update = np.eye(len(point)) - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = update @ inv_hessian @ update.T + np.outer(step, step) / (
            step @ grad_delta
        )
        point, (value, gradient) = point + step, trial
    return point
