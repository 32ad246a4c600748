"""Weighted MinHash signatures of multisets (BagMinHash).

The chance that two signatures agree in a component is the weighted Jaccard
similarity of the multisets. Weights are whole numbers; an element of weight
w owns the levels 0 to w. Levels are grouped into ranges [0, 1), [1, 2),
[2, 4), [4, 8) and so on, each with a Poisson process of its own, seeded by
element and range. A point of the process falls on a random component and a
random level, and counts if the level is below the weight. A component's
value is its earliest point over all elements. The processes run only until
every component has a point, so a text costs about m log m points however
long it is.
"""

from __future__ import annotations

import numpy as np

from shoplens.llm.hashing import mixed

_UNIT = 2.0 ** -53


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """One row of ``size`` 64-bit components for each set.

    ``elements`` are hashes, distinct within a set, ``weights`` their counts,
    ``owner`` the set of each. An empty set gets the largest value throughout.
    """
    total = np.bincount(owner, weights, n_sets)
    earliest = np.full((n_sets, size), np.inf)
    until = size * (np.log(size) + 4.0) / np.maximum(total, 1)
    open_ = total > 0
    while open_.any():
        mine = open_[owner]
        _run(elements[mine], weights[mine], owner[mine], until, earliest)
        # A component is final once its point lies within the time that all processes were followed.
        open_ &= (earliest > until[:, None]).any(axis=1)
        until[open_] *= 2
    return earliest.view(np.uint64)


def _run(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, until: np.ndarray, earliest: np.ndarray) -> None:
    """Follows all processes of the sets to their ``until`` and keeps each component's earliest point."""
    size, flat = earliest.shape[1], earliest.reshape(-1)
    low = 0
    while len(elements):
        high = max(1, 2 * low)
        _one_range(mixed(elements + np.uint64(high)), weights, owner, low, high, until, size, flat)
        more = weights > high
        elements, weights, owner = elements[more], weights[more], owner[more]
        low = high


def _one_range(seed: np.ndarray, weights: np.ndarray, owner: np.ndarray, low: int, high: int,
               until: np.ndarray, size: int, flat: np.ndarray) -> None:
    time, limit = np.zeros(len(seed)), until[owner]
    while len(seed):
        seed = mixed(seed)
        time = time - np.log(_uniform(seed)) / (high - low)
        alive = time <= limit
        seed, time, limit, weights, owner = seed[alive], time[alive], limit[alive], weights[alive], owner[alive]
        spot = mixed(~seed)
        place = owner * size + (spot % np.uint64(size)).astype(np.int64)
        if high - low > 1:
            level = low + (mixed(spot) % np.uint64(high - low)).astype(np.int64)
            counts = level < weights
            np.minimum.at(flat, place[counts], time[counts])
        else:
            np.minimum.at(flat, place, time)
