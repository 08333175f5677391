"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each position has a fixed number of features, encoded as 64-bit keys. A labelling's score is the sum
of the feature weights at positions labelled 1, minus a cost for each label switch. With two labels,
this single cost is as expressive as a full transition matrix, given the feature weights.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from starwright.llm.chains import MAX_LOG_ODDS, forward_backward

MAX_ITERATIONS = 120
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-4

_SLOT_MULTIPLIER = 0xD6E8FEB86659FD93
_BOUNDARY_FEATURE = 2**64 - 1


@dataclass(frozen=True)
class CrfModel:
    """Fitted CRF parameters. Features missing from `keys` have zero weight."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    switch_cost: float

    def marginals(self, features: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Return P(label 1) per position, given one row per feature and a sequence-end mask."""
        log_odds = np.full(len(is_last), self.bias)
        weights = np.append(self.weights, 0.0)
        for keys in _to_feature_keys(features):
            log_odds += weights[self._index.get_indexer(keys)]
        return forward_backward(log_odds, is_last, self.switch_cost).marginals

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


def get_neighbour_features(features: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    """Return the features of the previous and next positions within the same sequence."""
    boundary = np.uint64(_BOUNDARY_FEATURE)
    prev_features = np.where(
        np.roll(is_last, 1), boundary, np.roll(features, 1, axis=1)
    )
    return np.vstack(
        [prev_features, np.where(is_last, boundary, np.roll(features, -1, axis=1))]
    )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    is_last: np.ndarray,
    *,
    importance: np.ndarray | float = 1.0,
    shrinkage: float = 1.0,
    prior_bias: float = 0.0,
) -> CrfModel:
    """Maximise the conditional likelihood of `labels`, with an L2 penalty of `shrinkage`.

    `importance` is the sample weight of each position and must be constant within a sequence.
    Features seen only once are dropped. The bias is regularised toward `prior_bias`; with no
    training data, the model reduces to that prior.
    """
    codes, keys = pd.factorize(_to_feature_keys(features).ravel())
    is_repeated = np.bincount(codes, minlength=len(keys)) > 1
    num_features = np.count_nonzero(is_repeated)
    codes = np.where(is_repeated, np.cumsum(is_repeated) - 1, num_features)[
        codes
    ].reshape(features.shape)
    switches = (labels != np.roll(labels, -1)) & ~is_last

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, switch_cost = params[-2:]
        weights = np.append(params[:-2], 0.0)
        log_odds = sum(weights[row] for row in codes) + prior_bias + bias
        log_odds = np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)
        posterior = forward_backward(log_odds, is_last, switch_cost)
        neg_log_likelihood = (
            posterior.log_partition - labels * log_odds + switches * switch_cost
        )
        residuals = importance * (posterior.marginals - labels)
        gradient = np.append(
            sum(
                np.bincount(row, residuals, num_features + 1)[:num_features]
                for row in codes
            ),
            [residuals.sum(), np.sum(importance * (switches - posterior.switches))],
        )
        loss = (
            np.sum(importance * neg_log_likelihood)
            + shrinkage * _deterministic_dot(params, params) / 2
        )
        return loss, gradient + shrinkage * params

    params = _minimise_lbfgs(loss_and_gradient, np.zeros(num_features + 2))
    return CrfModel(keys[is_repeated], params[:-2], prior_bias + params[-2], params[-1])


def _to_feature_keys(features: np.ndarray) -> np.ndarray:
    """Salt values by row index, so that equal values in different rows get distinct keys."""
    return (
        features + np.arange(len(features), dtype=np.uint64)[:, None] * _SLOT_MULTIPLIER
    )


def _deterministic_dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product whose summation order, unlike BLAS, is independent of core count."""
    return np.sum(a * b)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        if np.abs(gradient).max() < TOLERANCE:
            break
        step = -_lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * _deterministic_dot(gradient, step):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement < TOLERANCE * loss:
            break
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / np.sqrt(_deterministic_dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(
            _deterministic_dot(step, direction) / _deterministic_dot(step, grad_diff)
        )
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _deterministic_dot(step, grad_diff) / _deterministic_dot(
        grad_diff, grad_diff
    )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha
            - _deterministic_dot(grad_diff, direction)
            / _deterministic_dot(step, grad_diff)
        )
    return direction
