"""Cumulative-logit (ordinal) regression on a bounded sample with sparse binary features.

P(grade > k) = sigmoid(score - thresholds[k]), where a row's score is the sum of its feature
weights (McCullagh, 1980). With two grades this reduces to logistic regression.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import tanh

_TOLERANCE = 1e-3
_MAX_STEPS = 100_000


class CumulativeLogit(NamedTuple):
    """A fitted model: per-feature weights and increasing thresholds between consecutive grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def sigmoid(value: Column) -> Column:
    return (1 + tanh(value / 2)) / 2


def fit_cumulative_logit(
    features: pa.ListArray, grades: np.ndarray, l1: np.ndarray, l2: float
) -> CumulativeLogit:
    """Maximise the log-likelihood penalised by per-feature `l1 * |w|` and by `l2 * w**2 / 2`.

    `features` holds each row's feature indices. `grades` must include every integer from 0 to its
    maximum. Runs accelerated proximal gradient descent with restarts until the gradient is within
    tolerance of zero.
    """
    likelihood = _Likelihood(features, grades, len(l1), l2)
    grade_cdf = np.bincount(grades).cumsum()[:-1] / len(grades)
    params = lookahead = np.concatenate(
        [np.zeros(len(l1)), np.log(grade_cdf / (1 - grade_cdf))]
    )
    penalties = np.pad(l1, (0, len(grade_cdf)))
    # Diagonal preconditioner: a parameter's curvature is at most proportional to its row count.
    scale = 1 / np.concatenate(
        [likelihood.support + l2, np.full(len(grade_cdf), len(grades))]
    )
    step_size, momentum_steps = 1.0, 0
    for _ in range(_MAX_STEPS):
        loss, gradient = likelihood.at(lookahead)
        if not np.isfinite(loss):
            lookahead, momentum_steps = params, 0
            continue
        step_size *= 1.1
        while True:
            prox_input = lookahead - step_size * scale * gradient
            candidate = np.sign(prox_input) * np.maximum(
                np.abs(prox_input) - step_size * scale * penalties, 0
            )
            step = candidate - lookahead
            direction = step / (step_size * scale)
            if (
                likelihood.at(candidate)[0]
                <= loss + step @ (gradient + direction / 2) + 1e-9
            ):
                break
            step_size /= 2
        if np.abs(direction * np.sqrt(scale)).max(initial=0) < _TOLERANCE:
            return CumulativeLogit(*np.split(candidate, [len(l1)]))
        momentum_steps = (
            momentum_steps + 1 if direction @ (candidate - params) > 0 else 0
        )
        params, lookahead = candidate, candidate + momentum_steps / (
            momentum_steps + 3
        ) * (candidate - params)
    raise RuntimeError(f"the fit has not converged in {_MAX_STEPS:,} steps")


class _Likelihood:
    def __init__(
        self, features: pa.ListArray, grades: np.ndarray, num_features: int, l2: float
    ):
        self._rows = pc.list_parent_indices(features).to_numpy()
        self._features = features.flatten().to_numpy().astype(np.intp)
        self._grades, self._l2 = grades, l2
        self.support = np.bincount(self._features, minlength=num_features)

    def at(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the L2-penalised negative log-likelihood and its gradient."""
        weights, thresholds = np.split(params, [len(self.support)])
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        grades = self._grades
        if (np.diff(cutpoints) <= 0).any():
            return np.inf, params
        scores = np.bincount(self._rows, weights[self._features], len(grades))
        # Factor P(grade) as sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)) to avoid
        # catastrophic cancellation.
        upper_loss = np.logaddexp(0, scores - cutpoints[grades + 1])
        lower_loss = np.logaddexp(0, cutpoints[grades] - scores)
        gap_factor = -np.expm1(-np.diff(cutpoints))[grades]
        loss = (
            upper_loss + lower_loss - np.log(gap_factor)
        ).sum() + self._l2 * weights @ weights / 2
        p_above = -np.expm1(-upper_loss)
        p_below = -np.expm1(-lower_loss)
        gap_grad = 1 / gap_factor - 1
        weight_grad = np.bincount(
            self._features, (p_above - p_below)[self._rows], len(weights)
        )
        cutpoint_grad = np.bincount(grades, p_below + gap_grad, len(cutpoints))
        cutpoint_grad -= np.bincount(grades + 1, p_above + gap_grad, len(cutpoints))
        return loss, np.concatenate(
            [weight_grad + self._l2 * weights, cutpoint_grad[1:-1]]
        )
