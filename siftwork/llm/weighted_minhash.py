"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), and exact weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from siftwork.llm.batches import ragged_indices, splitmix64

_TABLE_ROWS = 1 << 11
_SHINGLES_PER_BATCH = 512


class WeightedMinHashSampler:
    """Computes MinHash samples whose collision probability for two sets equals their weighted Jaccard similarity.

    A shingle's random values come from lookup tables indexed by its hash bits, which is far cheaper than drawing them.
    """

    def __init__(self, n_samples: int, seed: int = 0):
        rng = np.random.RandomState(seed)
        shape = (_TABLE_ROWS, n_samples)
        self._steps = rng.gamma(2, size=shape).astype(np.float32)
        self._phases = rng.uniform(size=shape).astype(np.float32)
        self._log_scales = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self._columns = np.arange(n_samples)
        self._salts = splitmix64(np.arange(1, n_samples + 1, dtype=np.uint64))

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of its index, the selected shingle and its quantised weight."""
        min_keys = np.full(len(self._columns), np.inf, np.float32)
        signature = np.zeros(len(self._columns), np.int64)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = shingles[start : start + _SHINGLES_PER_BATCH].view(np.int64)
            steps = self._steps.take(batch & (_TABLE_ROWS - 1), axis=0)
            phases = self._phases.take((batch >> 16) & (_TABLE_ROWS - 1), axis=0)
            keys = self._log_scales.take((batch >> 32) & (_TABLE_ROWS - 1), axis=0)
            levels = np.floor(
                log_weights[start : start + _SHINGLES_PER_BATCH] / steps + phases
            )
            keys -= steps * (levels - phases + 1)
            argmin = keys.argmin(axis=0), self._columns
            signature = np.where(
                keys[argmin] < min_keys,
                batch[argmin[0]] + levels[argmin].astype(np.int64),
                signature,
            )
            min_keys = np.minimum(min_keys, keys[argmin])
        return splitmix64(signature.view(np.uint64) ^ self._salts)

    def bands(
        self, shingles: np.ndarray, weights: np.ndarray, n_bands: int
    ) -> np.ndarray:
        """Return the LSH bucket for each band of the signature. An empty set has no buckets."""
        if not len(shingles):
            return np.empty(0, np.int64)
        return (
            self.samples(shingles, weights)
            .reshape(n_bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )


class WeightedSets:
    """Non-empty weighted sets, stored in flat arrays for one-to-many comparisons."""

    def __init__(self, sets: Sequence[tuple[np.ndarray, np.ndarray]]):
        shingles, weights = zip(*sets)
        unique_shingles, self._members = np.unique(
            np.concatenate(shingles), return_inverse=True
        )
        self._weights = np.concatenate(weights)
        self._sizes = np.array([len(shingle_set) for shingle_set in shingles])
        self._starts = self._sizes.cumsum() - self._sizes
        self._totals = np.add.reduceat(self._weights, self._starts)
        self._spread = np.zeros(len(unique_shingles))

    def jaccard(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity, sum(min) / sum(max), between the query set and each candidate."""
        query_slice = slice(
            self._starts[query], self._starts[query] + self._sizes[query]
        )
        sizes = self._sizes[candidates]
        candidate_positions = ragged_indices(self._starts[candidates], sizes)
        self._spread[self._members[query_slice]] = self._weights[query_slice]
        min_weights = np.minimum(
            self._spread[self._members[candidate_positions]],
            self._weights[candidate_positions],
        )
        self._spread[self._members[query_slice]] = 0
        intersection = np.add.reduceat(min_weights, sizes.cumsum() - sizes)
        return intersection / (
            self._totals[query] + self._totals[candidates] - intersection
        )
