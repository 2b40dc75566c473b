"""Count, means and covariances of a few numeric columns, computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop

from siftwork.functions.numbers import is_finite


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true for rows in which all the columns are finite numbers."""
    return reduce(and_, (is_finite(col(name).cast("double")) for name in columns))


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance. The covariance is exactly 0 for a constant column."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(self.covariance.diagonal())

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with zeros in every entry that involves a constant column."""
        scale = np.where(self.deviations > 0, self.deviations, 1.0)
        return self.covariance / np.outer(scale, scale)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments over the complete rows, returning all zeros if there are none."""
    column_pairs = combinations_with_replacement(columns, 2)
    count, means, pair_covariances, has_variance = (
        df.filter(is_complete(columns))
        .agg(
            F.count("*"),
            array(*map(avg, columns)),
            array(*(covar_pop(first, second) for first, second in column_pairs)),
            array(*(F.min(name) < F.max(name) for name in columns)),
        )
        .first()
    )
    covariance = np.zeros((len(columns), len(columns)))
    if not count:
        return Moments(0, np.zeros(len(columns)), covariance)
    upper_indices = np.triu_indices(len(columns))
    covariance[upper_indices] = covariance.T[upper_indices] = pair_covariances
    return Moments(
        count, np.array(means), covariance * np.outer(has_variance, has_variance)
    )
