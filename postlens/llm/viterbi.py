"""Viterbi decoding of long sequences with a penalty for each label transition."""

from collections.abc import Callable
from itertools import count

import numpy as np

_LANE_STEPS = 256


def viterbi_decode(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the Viterbi path through integer `scores[step, label]`; switching label at a step costs its penalty.

    The first penalty must be 0, and any other 0 starts a new sequence. Ties resolve to the lower label.

    Steps are split into vectorised lanes, each initialised with an estimate of the previous lane's final
    state. Paths quickly become independent of their initial state, so a second sweep from the actual final
    states usually converges within a few steps. Sweeps repeat until convergence, so the result is exact.
    """
    num_steps = len(scores)
    num_lanes = -(-len(scores) // _LANE_STEPS)

    def split_into_lanes(values: np.ndarray) -> np.ndarray:
        padded = np.zeros((num_lanes * _LANE_STEPS, *values.shape[1:]), np.int32)
        padded[: len(values)] = values
        return np.ascontiguousarray(
            np.moveaxis(
                padded.reshape(num_lanes, _LANE_STEPS, *values.shape[1:]), 0, -1
            )
        )

    def forward(step: int, prev_margins: np.ndarray) -> np.ndarray:
        totals = np.maximum(prev_margins, switch_scores[step]) + emission_scores[step]
        return totals - totals.max(axis=0)

    def backward(step: int, labels: np.ndarray) -> np.ndarray:
        keeps_label = (
            np.take_along_axis(margins[step], labels[None], axis=0)[0]
            > next_switch_scores[step]
        )
        switching_lanes = np.flatnonzero(~keeps_label)
        labels = labels.copy()
        labels[switching_lanes] = margins[step][:, switching_lanes].argmax(axis=0)
        return labels

    emission_scores = split_into_lanes(scores)
    switch_scores = split_into_lanes(-penalties)
    margins = _propagate_states(forward, np.zeros_like(emission_scores))[::-1, :, ::-1]
    next_switch_scores = split_into_lanes(-penalties[1:])[::-1, ::-1]
    return _propagate_states(backward, np.zeros_like(switch_scores))[
        ::-1, ::-1
    ].T.ravel()[:num_steps]


def _propagate_states(
    step_fn: Callable[[int, np.ndarray], np.ndarray], states: np.ndarray
) -> np.ndarray:
    """Fill `states[step, ..., lane]` by applying `step_fn` across lane boundaries until the states converge."""
    for sweep in count():
        state = np.roll(states[-1], 1, axis=-1)
        for step in range(len(states)):
            state = step_fn(step, state)
            if sweep and np.array_equal(state, states[step]):
                return states
            states[step] = state
