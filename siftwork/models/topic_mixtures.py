"""The topic mixtures of many texts at once: the arithmetic inside the tasks of the topic model.

Texts are lists of row numbers of ``likelihoods``, which has a row per feature and a column per topic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A text's mixture is settled once a step changes its weights by no more than this on average.
_TOLERANCE = 1e-3
_TERMS_PER_TILE = 1 << 16
_TEXTS_PER_TILE = 1 << 13
_EPSILON = 1e-100
_DIGAMMA_SERIES = (-1 / 12, 691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12)


def _digamma_offset(x: np.ndarray) -> np.ndarray:
    """``digamma(x) - log(x + 6)``: six steps of the recurrence, taken in pairs, and the asymptotic series."""
    pair, inverse = x * (x + 5), 1 / (x + 6)
    square = inverse * inverse
    series = square * _DIGAMMA_SERIES[0]
    for coefficient in _DIGAMMA_SERIES[1:]:
        series += coefficient
        series *= square
    return (
        series
        - inverse * 0.5
        - (x * 2 + 5) * (1 / pair + 1 / (pair + 4) + 1 / (pair + 6))
    )


def dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """The expected logarithms of the shares under the Dirichlet distribution of each column."""
    totals = weights.sum(axis=0)
    return (
        np.log((weights + 6) / (totals + 6))
        + _digamma_offset(weights)
        - _digamma_offset(totals)
    )


def _build_padded_tiles(
    terms: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts with terms, in groups of like length: their numbers, and a column of terms each, padded with -1."""
    starts = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        longest = int(lengths[remaining[0]])
        texts = remaining[: min(_TERMS_PER_TILE // longest + 1, _TEXTS_PER_TILE)]
        texts = texts[lengths[texts] > longest // 2]
        remaining = remaining[len(texts) :]
        places = np.arange(longest)[:, None]
        yield texts, np.where(
            places < lengths[texts], terms.take(starts[texts] + places, mode="clip"), -1
        )


def _assignment(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A factor per topic and one per term of each text. Times the likelihood, they divide a term among the topics."""
    by_topic = np.exp(_digamma_offset(weights)) * (weights + 6)
    return by_topic, 1 / (np.einsum("kln,kn->ln", likelihoods, by_topic) + _EPSILON)


class VariationalInference(NamedTuple):
    """Variational inference under fixed topics, with the ``prior`` and the ``start`` of every text's weights."""

    likelihoods: np.ndarray
    prior: np.ndarray
    start: np.ndarray

    def mixtures(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A row of topic shares per text, all zeros if it has no terms."""
        shares = np.zeros((len(lengths), len(self.prior)))
        for texts, tile in _build_padded_tiles(terms, lengths):
            weights = self._settled(self._likelihoods_of(tile))
            shares[texts] = (weights / weights.sum(axis=0)).T
        return shares

    def totals(
        self, terms: np.ndarray, lengths: np.ndarray, copies: np.ndarray
    ) -> np.ndarray:
        """Per topic: each feature's expected count, then the summed expected log share, then the number of texts."""
        totals = np.zeros((len(self.likelihoods) + 2, len(self.prior)))
        for texts, tile in _build_padded_tiles(terms, lengths):
            likelihoods = self._likelihoods_of(tile)
            weights = self._settled(likelihoods)
            by_topic, by_term = _assignment(likelihoods, weights)
            features = tile.ravel().clip(0)
            for topic, factor in enumerate(by_topic * copies[texts]):
                totals[:, topic] += np.bincount(
                    features,
                    (likelihoods[topic] * by_term * factor).ravel(),
                    len(totals),
                )
            totals[-2] += (dirichlet_expectation(weights) * copies[texts]).sum(axis=1)
            totals[-1] += copies[texts].sum()
        return totals

    def _likelihoods_of(self, tile: np.ndarray) -> np.ndarray:
        return self.likelihoods.T.take(tile, axis=1) * (tile >= 0)

    def _settled(self, likelihoods: np.ndarray) -> np.ndarray:
        """A column of topic weights per text. Each takes its own number of steps, whatever texts are beside it."""
        texts = np.arange(likelihoods.shape[2])
        weights = np.repeat(self.start[:, None], len(texts), axis=1)
        settled = np.empty_like(weights)
        is_open = np.ones(len(texts), bool)
        while len(texts):
            by_topic, by_term = _assignment(likelihoods, weights)
            previous = weights
            weights = (
                np.einsum("kln,ln->kn", likelihoods, by_term) * by_topic
                + self.prior[:, None]
            )
            is_moving = np.abs(weights - previous).mean(axis=0) > _TOLERANCE
            arrived = np.flatnonzero(is_open & ~is_moving)
            settled[:, texts[arrived]] = weights[:, arrived]
            is_open &= is_moving
            # Copying the open texts together pays only once a good part is settled.
            if np.count_nonzero(is_open) < 0.8 * len(texts):
                kept = np.flatnonzero(is_open)
                texts, is_open = texts[kept], is_open[kept]
                likelihoods = likelihoods.take(kept, axis=2)
                weights = weights.take(kept, axis=1)
        return settled
