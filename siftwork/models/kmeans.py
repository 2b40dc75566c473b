"""Deterministic k-means segmentation, independent of how the input is partitioned.

MLlib initialises its centroids by sampling each partition, so its clusters change with the partitioning. Here
the initial centroids are evenly spaced along the first principal component.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, get, lit, when

from siftwork.models.moments import is_complete, compute_moments
from siftwork.sources.storage import persisted

# Squared distance tolerance for floating-point error between a point and the mean of its duplicates.
_DISTANCE_EPSILON = 1e-18


def _squared_distances(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return an array column of the squared distances to each centroid."""
    distance_exprs = (
        " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(feature_cols, centroid)
        )
        for centroid in centroids.tolist()
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _find_nearest_centroid(
    feature_cols: Sequence[str], centroids: np.ndarray
) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _update_centroids(
    points_df: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one iteration and return the cluster sizes, the cluster means and the number of reassigned points."""
    feature_cols = points_df.columns
    assignments_df = points_df.select(
        "*",
        _find_nearest_centroid(feature_cols, prev_centroids).alias("was"),
        _find_nearest_centroid(feature_cols, centroids).alias("now"),
    )
    sums_sql = ", ".join(
        f"sum(if(now = {i}, {expr}, 0D))"
        for i in range(len(centroids))
        for expr in ["1D", *feature_cols]
    )
    n_reassigned, flat_totals = assignments_df.selectExpr(
        "count_if(was <> now)", f"array({sums_sql})"
    ).first()
    totals = np.reshape(flat_totals, (len(centroids), -1))
    return totals[:, 0], totals[:, 1:] / np.maximum(totals[:, :1], 1), n_reassigned


def _run_lloyd(
    points_df: DataFrame, centroids: np.ndarray, max_reassigned: float, max_passes: int
) -> tuple[np.ndarray, ...]:
    """Run Lloyd's algorithm to convergence and return the centroids and means of the non-empty clusters."""
    prev_centroids, n_clusters = None, len(centroids)
    for _ in range(max_passes):
        sizes, means, n_reassigned = _update_centroids(
            points_df,
            centroids if prev_centroids is None else prev_centroids,
            centroids,
        )
        if prev_centroids is not None and n_reassigned <= max_reassigned:
            return prev_centroids, centroids
        prev_centroids = centroids if sizes.all() else None
        centroids = means[sizes > 0]
        # Reinitialise each empty cluster at the farthest point, unless every point is already a centroid.
        while len(centroids) < n_clusters:
            nearest_distance = array_min(
                _squared_distances(points_df.columns, centroids)
            )
            distance, *farthest_point = points_df.agg(
                F.max(array(nearest_distance, *points_df.columns))
            ).first()[0]
            if distance > _DISTANCE_EPSILON:
                centroids = np.vstack([centroids, farthest_point])
            else:
                n_clusters = len(centroids)
    raise RuntimeError(f"The segments did not settle in {max_passes} passes")


def with_segment(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_segments: int,
    ordered_by: str,
    max_reassigned_fraction: float = 0.002,
    max_passes: int = 300,
) -> DataFrame:
    """Add ``segment``, numbered from 0 by ascending mean of the ``ordered_by`` feature; null for incomplete rows.

    Features are scaled to unit variance. At most ``max_reassigned_fraction`` of the rows end up closer to another
    segment's mean than to their own. Fewer than ``n_segments`` are produced only if there are fewer distinct points.
    """
    moments = compute_moments(df, feature_cols)
    if not moments.count:
        return df.withColumn("segment", lit(None).cast("int"))
    scaled_exprs = {
        f"_axis{i}": (col(name) - float(mean)) / float(stddev or math.inf)
        for i, (name, mean, stddev) in enumerate(
            zip(feature_cols, moments.means, moments.deviations)
        )
    }
    scaled_cols = list(scaled_exprs)
    scaled_df = df.withColumns(scaled_exprs)

    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    ordering_axis = list(feature_cols).index(ordered_by)
    principal_axis = eigenvectors[:, -1] * math.copysign(
        math.sqrt(eigenvalues[-1]), eigenvectors[ordering_axis, -1]
    )
    with persisted(
        scaled_df.filter(is_complete(feature_cols)).select(*scaled_cols)
    ) as points_df:
        initial_centroids = np.outer(np.linspace(-1, 1, n_segments), principal_axis)
        centroids, means = _run_lloyd(
            points_df,
            initial_centroids,
            max_reassigned_fraction * moments.count,
            max_passes,
        )

    segment_ids = means[:, ordering_axis].argsort(kind="stable").argsort().tolist()
    segment = when(
        is_complete(feature_cols),
        get(lit(segment_ids), _find_nearest_centroid(scaled_cols, centroids)),
    )
    return scaled_df.withColumn("segment", segment).drop(*scaled_cols)
