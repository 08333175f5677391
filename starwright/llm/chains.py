"""Vectorised Viterbi and forward-backward algorithms for long sequences.

Both are sequential recurrences. To vectorise them in numpy, the sequence is split into chunks that
are scanned in parallel from a guessed initial state. Any chunk whose guess turns out to be wrong is
recomputed. The result is identical to a single left-to-right pass and usually converges in two or
three iterations, because the influence of the initial state decays quickly.

Sequences from multiple texts are concatenated; `is_last` marks the final position of each.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

SCAN_CHUNK_LENGTH = 96

# Probabilities saturate beyond this value, and products of larger odds could overflow.
MAX_LOG_ODDS = 150.0


def viterbi(scores: np.ndarray, is_last: np.ndarray, penalty: int) -> np.ndarray:
    """Return the label at each position of the path that maximises the sum of integer `scores`.

    `scores` has one row per position and one column per label. Each label switch costs `penalty`.
    Ties prefer the path without the switch, then the lower label.
    """

    def step(
        relative_score: np.ndarray, score: np.ndarray, cost: np.ndarray
    ) -> np.ndarray:
        total = relative_score + score
        return np.maximum(total - total.max(axis=1, keepdims=True), -cost)

    costs = np.where(is_last, 0, penalty).astype(scores.dtype)[:, None]
    totals = (
        _exclusive_scan(step, np.zeros(scores.shape[1], scores.dtype), scores, costs)
        + scores
    )
    best_labels = totals.argmax(axis=1)
    positions = np.arange(len(scores), dtype=np.int32)
    # Backtrack: a path keeps its label until a position where switching to the best one is cheaper.
    is_switch = (totals < totals[positions, best_labels][:, None] - penalty) | is_last[
        :, None
    ]
    prev_switch = np.maximum.accumulate(
        np.where(is_switch, positions[:, None], -1), axis=0
    )
    is_span_end = is_last.copy()
    ends = np.flatnonzero(is_last)
    while len(ends := ends[ends > 0]):
        ends = prev_switch[ends - 1, best_labels[ends]]
        ends = ends[~is_span_end[ends]]
        is_span_end[ends] = True
    ends = np.flatnonzero(is_span_end)
    return np.repeat(best_labels[ends], np.diff(ends, prepend=-1))


class Posterior(NamedTuple):
    """Per-position results for a binary chain: P(label 1), P(next label differs), log Z term."""

    marginals: np.ndarray
    switches: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    log_odds: np.ndarray, is_last: np.ndarray, switch_cost: float
) -> Posterior:
    """Marginalise over all labellings, scoring `log_odds` per 1 and `-switch_cost` per switch."""

    def step(
        message: np.ndarray, odds: np.ndarray, switch_weight: np.ndarray
    ) -> np.ndarray:
        belief = message * odds
        return (switch_weight + belief) / (1 + switch_weight * belief)

    odds = np.exp(np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    # Switching costs nothing at sequence boundaries, which makes the sequences independent.
    switch_weight = np.where(
        is_last, 1.0, np.exp(-np.clip(switch_cost, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    )
    forward = odds * _exclusive_scan(step, np.float64(1), odds, switch_weight)
    backward = _exclusive_scan(
        step, np.float64(1), odds[::-1], np.roll(switch_weight, 1)[::-1]
    )[::-1]
    next_belief = np.roll(odds * backward, -1)
    switch_mass = switch_weight * (forward + next_belief)
    return Posterior(
        marginals=forward * backward / (1 + forward * backward),
        switches=np.where(
            is_last, 0.0, switch_mass / (1 + forward * next_belief + switch_mass)
        ),
        log_partition=np.log1p(switch_weight * forward),
    )


def _exclusive_scan(
    step: Callable[..., np.ndarray], initial: np.ndarray, *inputs: np.ndarray
) -> np.ndarray:
    """Return the state before each position, where `step(state, *step_inputs)` gives the next."""
    length = len(inputs[0])
    num_chunks = length // SCAN_CHUNK_LENGTH + 1
    chunked_inputs = [
        np.resize(values, (num_chunks, SCAN_CHUNK_LENGTH, *values.shape[1:])).swapaxes(
            0, 1
        )
        for values in inputs
    ]
    states = np.full((SCAN_CHUNK_LENGTH + 1, num_chunks, *initial.shape), initial)
    stale = np.arange(num_chunks)
    for _ in range(num_chunks):
        new_states = [states[0, stale]]
        for step_inputs in zip(
            *(np.ascontiguousarray(values[:, stale]) for values in chunked_inputs)
        ):
            new_states.append(step(new_states[-1], *step_inputs))
        states[:, stale] = new_states
        stale = np.unique(np.nonzero(states[-1, :-1] != states[0, 1:])[0]) + 1
        if not len(stale):
            break
        states[0, stale] = states[-1, stale - 1]
    return states[:-1].swapaxes(0, 1).reshape(-1, *initial.shape)[:length]
