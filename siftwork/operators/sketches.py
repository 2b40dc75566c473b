"""Approximate aggregations using fixed-size sketches, for cardinalities too high to count exactly.

Each task builds a sketch of its rows. The sketches are merged in two stages, so that no single task has to
merge the output of all the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

_NUM_MERGE_BUCKETS = 128
# 2**14 hashes give a standard error of 0.8%, and exact counts below that many values.
_LOG_DISTINCT_ENTRIES = 14
# Keeps the rank error of an approximate quantile within 0.2% of the row count.
_QUANTILE_POINTS = 1_000
# A frequent-items sketch with m slots has a count error of at most 3.5 / m of all occurrences.
_COUNT_ERROR_FACTOR = 3.5


def merge_bucket_id() -> Column:
    """Return a grouping column that assigns each partition to one of a fixed number of merge buckets."""
    return (spark_partition_id() % _NUM_MERGE_BUCKETS).alias("_branch")


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a Theta sketch. Duplicates and row order do not affect it."""
    return theta_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), _LOG_DISTINCT_ENTRIES
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Aggregate Theta sketches into their union and estimate its distinct count."""
    return theta_sketch_estimate(theta_union_agg(sketch, _LOG_DISTINCT_ENTRIES))


def quantile_sketch(value: Column) -> Column:
    """Aggregate values into an array of quantile points that each represent an equal fraction of the rows.

    To merge sketches, take percentiles of their points, weighted by each sketch's row count. No step is
    random, so a rerun gives the same estimates.
    """
    fractions = ", ".join(
        f"{(index + 0.5) / _QUANTILE_POINTS}D" for index in range(_QUANTILE_POINTS)
    )
    return percentile_approx(value, expr(f"array({fractions})"), _QUANTILE_POINTS)


def frequent_terms(
    occurrences: DataFrame, group_cols: Sequence[str], min_support: float = 0.001
) -> DataFrame:
    """Return each group's frequent ``term`` values, with ``approx_count`` and the group's exact ``n_total``.

    Every term with a relative frequency of at least ``min_support`` is returned, and none below half of that.
    The count error is at most ``min_support / 4`` of the total.
    """
    capacity = math.ceil(_COUNT_ERROR_FACTOR / (min_support / 4))
    threshold = 0.75 * min_support
    buckets = occurrences.select(*group_cols, "term", merge_bucket_id()).groupBy(
        *group_cols, "_branch"
    )
    sketches = buckets.agg(
        expr(f"approx_top_k_accumulate(term, {capacity})").alias("summary"),
        count("term").alias("n_total"),
    )
    merged = sketches.groupBy(*group_cols).agg(
        expr(f"approx_top_k_combine(summary, {capacity})").alias("summary"),
        F.sum("n_total").alias("n_total"),
    )
    top_k = inline(
        expr(f"approx_top_k_estimate(summary, {math.ceil(2 / min_support)})")
    )
    estimates = merged.select(
        *group_cols, top_k.alias("term", "approx_count"), "n_total"
    )
    return estimates.filter(
        isnotnull("term") & (col("approx_count") >= threshold * col("n_total"))
    )
