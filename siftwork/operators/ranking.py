"""Deduplication, top-N and row numbering that avoid shuffling a whole table or skewed group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from siftwork.sources.storage import checkpoint

Order = Sequence[Column | str]

_NUM_SALT_BUCKETS = 256
# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_cols), struct(*order)).alias("_chosen")
    return (
        df.groupBy(*keys)
        .agg(selected_row)
        .select(*keys, "_chosen.*")
        .select(*df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Duplicates are reduced map-side, before the shuffle."""
    return _select_row_per_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return _select_row_per_key(df, keys, order, max_by)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    n: int,
    position_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, optionally with a zero-based rank in ``position_col``.

    Below the window group limit threshold, Spark applies the limit within each task before the shuffle. For a
    larger ``n``, salting the groups and limiting each salt bucket first has the same effect.
    """

    def take_top_n(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("_rank", rank).filter(col("_rank") <= n)

    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df, [*group_cols, pmod(xxhash64("*"), lit(_NUM_SALT_BUCKETS))]
        ).drop("_rank")
    top_rows = take_top_n(df, group_cols)
    return (
        top_rows.withColumn(position_col, col("_rank") - 1)
        if position_col
        else top_rows
    ).drop("_rank")


def with_position(
    df: DataFrame, order: Order, position_col: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based global row number, sorted by ``order``.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the preceding
    partitions. Range bounds come from sampling, so the sorted data is checkpointed to ensure that the sizes
    and the result use the same partitions, even after an executor is lost.
    """
    numbered = checkpoint(
        df.orderBy(*order).withColumn(position_col, monotonically_increasing_id())
    )
    partition_id = shiftright(position_col, _ROW_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    starts = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offsets = ", ".join(
        f"{start - (index << _ROW_BITS)}L" for index, start in enumerate(starts)
    )
    return numbered.withColumn(
        position_col, col(position_col) + get(expr(f"array({offsets})"), partition_id)
    )


def head_and_tail(df: DataFrame, sort_key: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by ``sort_key``, with their ``side`` and ``position`` within it."""
    head = df.orderBy(asc(sort_key)).limit(n).withColumn("side", lit("head"))
    tail = df.orderBy(desc(sort_key)).limit(n).withColumn("side", lit("tail"))
    position = row_number().over(Window.partitionBy("side").orderBy(sort_key)) - 1
    return head.union(tail).select("side", position.alias("position"), *df.columns)
