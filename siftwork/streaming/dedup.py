"""Deduplicate a stream, keeping the earliest row per key no matter how late its duplicates arrive.

``dropDuplicates`` keeps an arbitrary row within a batch and shuffles all rows for a key to one task. A streaming
aggregation avoids both problems: it picks the earliest row and partially aggregates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, current_timestamp, first, lit, min_by, struct

from siftwork.streaming.feeds import BatchHandler, run_stream_to_completion


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], arrival: str | None = None
) -> DataFrame:
    """Emit the row with the lowest ``arrival`` per key, only in the micro-batch where the key first appears.

    All columns are kept in the state store, so rows should be narrow. Key-only streams can omit ``arrival``.
    """
    value_aggs = [
        min_by(name, arrival).alias(name)
        for name in stream_df.columns
        if name not in keys
    ]
    # In a stream, current_timestamp() is the batch start time, which is restored from the checkpoint on replay.
    timestamped_df = stream_df.withColumn("_batch", current_timestamp())
    state_df = timestamped_df.groupBy(*keys).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new"), *value_aggs
    )
    return state_df.filter("_is_new").select(*stream_df.columns)


def deduplicate_wide_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    arrival: str,
    folder: str,
    handle: BatchHandler,
) -> None:
    """Run ``deduplicate_stream`` for wide rows, keeping only ``keys`` and ``arrival`` in the state store.

    Full rows bypass the state store and are matched to the deduplicated keys on ``arrival``, which must be unique
    except for redelivered rows.
    """
    new_keys_df = deduplicate_stream(stream_df.select(*keys, arrival), keys, arrival)
    combined_df = stream_df.select(arrival, struct("*").alias("row")).unionByName(
        new_keys_df.select(arrival, lit(True).alias("is_first")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.groupBy(arrival).agg(
            first("row", ignorenulls=True).alias("row"),
            bool_or("is_first").alias("is_first"),
        )
        handle(flagged_df.filter("is_first").select("row.*"), batch_id)

    run_stream_to_completion(combined_df, folder, process_batch)
