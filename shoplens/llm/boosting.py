"""Small gradient-boosted decision trees for log odds, on NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of equal depth, each stored level by level: a feature and a threshold per inner node, a value per leaf."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, shares: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3,
            ridge: float = 2.0) -> BoostedTrees:
        """``shares`` are chances from 0 to 1; a row may be certain or in between."""
        cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts.T, rows.T, strict=True)])
        mean = np.clip(shares.mean(), 1e-6, 1 - 1e-6)
        start = float(np.log(mean / (1 - mean)))
        odds = np.full(len(rows), start)
        features, thresholds, leaves = [], [], []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = shares - chance, chance * (1 - chance)
            node, chosen, limits = np.zeros(len(rows), np.int64), [], []
            for level in range(depth):
                width = 1 << level
                gain = np.full((len(binned), width, BINS), -1.0)
                for f, bins in enumerate(binned):
                    place = node * BINS + bins
                    g = np.bincount(place, slope, width * BINS).reshape(width, BINS)
                    h = np.bincount(place, curve, width * BINS).reshape(width, BINS)
                    left, all_g, weight, all_h = g.cumsum(1), g.sum(1, keepdims=True), h.cumsum(1), h.sum(1, keepdims=True)
                    gain[f] = left ** 2 / (weight + ridge) + (all_g - left) ** 2 / (all_h - weight + ridge)
                gain[:, :, -1] = -1
                best = gain.transpose(1, 0, 2).reshape(width, -1).argmax(1)
                feature, cut = best // BINS, best % BINS
                chosen.append(feature)
                limits.append(cuts[cut, feature])
                node = 2 * node + (binned[feature[node], np.arange(len(rows))] > cut[node])
            value = rate * np.bincount(node, slope, 1 << depth) / (np.bincount(node, curve, 1 << depth) + ridge)
            odds += value[node]
            features.append(np.concatenate(chosen))
            thresholds.append(np.concatenate(limits))
            leaves.append(value)
        return cls(start, np.array(features), np.array(thresholds), np.array(leaves))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out, every = np.full(len(rows), self.start), np.arange(len(rows))
        depth = self.leaves.shape[1].bit_length() - 1
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for level in range(depth):
                at = node + (1 << level) - 1
                node = 2 * node + (rows[every, features[at]] > thresholds[at])
            out += leaves[node]
        return out
