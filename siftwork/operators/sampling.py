"""Deterministic uniform sampling with an exact sample size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from siftwork.operators.bounded import broadcast_if_small
from siftwork.sources.storage import checkpoint

_OVERSAMPLING_MARGIN = 12
_MAX_ATTEMPTS = 8


def _exponential_variate(*hash_cols: Column | str) -> Column:
    """Return a standard exponential variate that depends only on ``hash_cols``."""
    return -log((shiftrightunsigned(xxhash64(*hash_cols), 12) + 0.5) / float(1 << 52))


def _generate_sample_candidates(
    items: DataFrame,
    key_cols: Sequence[str],
    count_col: str,
    size: int,
    seed: int,
    oversampling: float,
) -> DataFrame:
    """Return a row for each of an item's first ``size`` copies whose arrival ``_time`` is before ``_deadline``.

    Candidates are capped at a generous multiple of the expected count. ``_is_cut`` flags the last copy of a
    truncated sequence, where later copies might also qualify.
    """

    def interarrival_time(copy_no: Column) -> Column:
        return _exponential_variate(lit(seed), *key_cols, copy_no.cast("bigint")) / (
            col(count_col) - copy_no
        )

    max_draws = least(count_col, lit(size))
    limit = ceil(
        least(
            max_draws,
            (col(count_col) * col("_deadline") * 2 + _OVERSAMPLING_MARGIN)
            * oversampling,
        )
    )
    cumulative_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_copy")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        items.filter(interarrival_time(lit(0)) < col("_deadline"))
        .repartition(items.sparkSession.sparkContext.defaultParallelism, *key_cols)
        .withColumn("_copy", explode(sequence(lit(0), limit - 1)))
        .withColumn(
            "_time", F.sum(interarrival_time(col("_copy"))).over(cumulative_window)
        )
        .filter(col("_time") < col("_deadline"))
        .select(
            *key_cols,
            "_time",
            ((col("_copy") == limit - 1) & (limit < max_draws)).alias("_is_cut"),
        )
    )


def sample_from_counts(
    items: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    size: int,
    seed: int,
    totals: DataFrame | None = None,
    oversampling: float | None = None,
) -> DataFrame:
    """Sample exactly ``size`` copies per group (or all, if fewer) uniformly and without replacement.

    ``items`` has one row per distinct item, with its number of copies in ``count_col``. The result has the other
    columns and one row per sampled copy. It depends only on the seed and the values, not on order or partitioning.
    ``totals`` can be any DataFrame that is cheaper to compute and has the same sum of ``count_col`` per group.

    Each copy gets a pseudo-random exponential arrival time, and the earliest ``size`` are sampled. An item's
    times are generated in ascending order from their interarrival times (Renyi, 1953), so the cost scales with
    the copies sampled, even if the item has billions. Only copies that arrive before a cutoff are shuffled;
    ``oversampling * size`` are expected to. If too few do, sampling is retried with ``oversampling`` doubled.
    The factor does not affect which copies are sampled.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    key_cols = [name for name in items.columns if name != count_col]
    group_key = struct(*group_cols)
    group_totals = (
        (items if totals is None else totals)
        .groupBy(*group_cols)
        .agg(F.sum(count_col).alias("_total"))
    )
    group_totals = broadcast_if_small(
        group_totals.select(group_key.alias("_group"), "_total")
    )
    with_total = items.filter(col(count_col) > 0).join(
        group_totals, group_key == col("_group")
    )
    quotas = group_totals.select("_group", least("_total", lit(size)).alias("_owed"))

    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy("_time", *key_cols)
    )
    oversampling = oversampling or 1 + (6 * math.sqrt(size) + 18) / size
    for _ in range(_MAX_ATTEMPTS):
        fraction = lit(oversampling * size) / col("_total")
        with_cutoff = with_total.withColumn(
            "_deadline", when(fraction < 1, -log1p(-fraction)).otherwise(math.inf)
        )
        candidates = _generate_sample_candidates(
            with_cutoff, key_cols, count_col, size, seed, oversampling
        )
        sampled = checkpoint(
            candidates.withColumn("_place", rank).filter(col("_place") <= size)
        )
        decrements = sampled.filter(~col("_is_cut")).select(group_key, lit(-1))
        if (
            quotas.union(decrements)
            .groupBy("_group")
            .agg(F.sum("_owed").alias("_left"))
            .filter("_left > 0")
            .isEmpty()
        ):
            return sampled.select(*key_cols)
        oversampling *= 2
    raise ValueError(
        "The sample stays short; do the totals count copies that the items lack?"
    )
