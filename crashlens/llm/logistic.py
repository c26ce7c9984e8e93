"""Logistic regression on sparse binary features, for samples that fit in memory."""

from __future__ import annotations

import numpy as np


class SparseRows:
    """Rows of feature numbers end to end: row i has ``columns[first[i]:first[i + 1]]``."""

    def __init__(self, rows: list[np.ndarray]):
        self.first = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)])
        self.columns = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)

    def __len__(self) -> int:
        return len(self.first) - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Each row's sum of its features' weights."""
        total = np.concatenate([[0.0], np.cumsum(weights[self.columns])])
        return total[self.first[1:]] - total[self.first[:-1]]

    def take(self, chosen: np.ndarray) -> SparseRows:
        return SparseRows([self.columns[self.first[i] : self.first[i + 1]] for i in np.flatnonzero(chosen)])


def chances(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit_logistic(rows: SparseRows, labels: np.ndarray, features: int, extra: np.ndarray | None = None, l2: float = 1.0, steps: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of the features, of the dense columns ``extra``, and the bias.

    Minimises the mean log loss plus an L2 penalty by gradient steps with
    momentum and a step size for each weight.  Without both labels among the
    rows, the weights are 0 and the bias gives the one label seen.
    """
    extra = np.zeros((len(rows), 0)) if extra is None else extra
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4)
    w = np.zeros(features + extra.shape[1] + 1)
    w[-1] = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        return w[:features], w[features:-1], float(w[-1])
    lengths, mean, square = np.diff(rows.first), np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = chances(rows.sums(w[:features]) + extra @ w[features:-1] + w[-1]) - labels
        gradient = np.concatenate([np.bincount(rows.columns, np.repeat(error, lengths), features), error @ extra, [error.sum()]])
        gradient[:-1] += l2 * w[:-1]
        gradient /= len(rows)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.1 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:features], w[features:-1], float(w[-1])
