"""Exact quantiles for columns that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exists,
    floor,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from siftwork.operators.bounded import broadcast_if_small
from siftwork.sources.storage import checkpoint

_BUCKETS_PER_LOG_UNIT = 100


def _range_bucket_id(value_col: str) -> Column:
    """Return a bucket ID that is non-decreasing in ``value_col``, given data range-partitioned by that column.

    The ID changes at every partition boundary, which bounds the bucket size, and at roughly every 1% change in
    the value, which usually makes buckets much smaller.
    """
    log_bucket = floor(
        signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    return spark_partition_id() + log_bucket


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column per named quantile, using linear interpolation.

    Spark's ``percentile`` collects all distinct values of a group in one task. This function instead counts
    them and splits them into range buckets. Cumulative bucket sizes identify the buckets that contain the
    target ranks, and only those are searched. Values must be finite.
    """
    counts = (
        df.select(group_col, col(value_col).alias("_value"))
        .dropna()
        .groupBy(group_col, "_value")
        .count()
    )
    bucketed = checkpoint(
        counts.repartitionByRange(group_col, "_value").withColumn(
            "_slice", _range_bucket_id("_value")
        )
    )

    bucket_sizes = bucketed.groupBy(group_col, "_slice").agg(
        F.sum("count").alias("_size")
    )
    buckets = bucket_sizes.withColumns(
        {
            "_before": F.sum("_size").over(
                Window.partitionBy(group_col).orderBy("_slice")
            )
            - col("_size"),
            "_last_rank": F.sum("_size").over(Window.partitionBy(group_col)) - 1,
        }
    )
    ranks = [col("_last_rank") * fraction for fraction in quantiles.values()]
    has_target_rank = exists(
        array(*ranks),
        lambda rank: rank.between(col("_before") - 1, col("_before") + col("_size")),
    )

    bucket_window = Window.partitionBy(group_col, "_slice").orderBy("_value")
    ranked = bucketed.join(
        broadcast_if_small(buckets.filter(has_target_rank)), [group_col, "_slice"]
    ).withColumn("_through", col("_before") + F.sum("count").over(bucket_window))

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col("_value")))

    def interpolate(rank: Column) -> Column:
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked.groupBy(group_col).agg(
        *(interpolate(rank).alias(name) for name, rank in zip(quantiles, ranks))
    )
