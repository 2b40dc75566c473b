"""Streaming jobs on the raw review feed.

Reviews arrive in relevance order rather than date order, so the jobs use no watermark and never drop late data.
Each job stores its checkpoint and table in one folder, processes the data added since its last run, and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    least,
    lit,
    map_from_arrays,
    when,
)

from siftwork.operators.admission import Quota
from siftwork.plans.reviews.collection import (
    DEFAULT_RULES,
    QUOTA_KEYS,
    CollectionRules,
    QuotaState,
)
from siftwork.plans.reviews.fields import (
    BLOCK_ARRIVAL_COLUMNS,
    FEED_KEYS,
    DEDUP_KEYS,
    parse_block_reviews,
    sentiment_counts,
    with_content_key,
    filter_to_periods,
)
from siftwork.sources.outputs import run_concurrently
from siftwork.sources.storage import checkpoint
from siftwork.sources.stored_table import VersionedTable, running_totals_table
from siftwork.streaming.dedup import deduplicate_stream, deduplicate_wide_stream
from siftwork.streaming.feeds import run_stream_to_completion


def unique_reviews_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of ``deduplicate``."""
    schema = "seq bigint, app_id string, device string, review_date date, rating double, content string"
    return VersionedTable(spark, f"{folder}/reviews", schema, compact_every=None)


def deduplicate(block_stream: DataFrame, folder: str) -> None:
    """Deduplicate reviews within each feed and append the first occurrence of each to the output table."""
    table = unique_reviews_table(block_stream.sparkSession, folder)
    deduplicate_wide_stream(
        with_content_key(parse_block_reviews(block_stream)),
        keys=[*FEED_KEYS, *DEDUP_KEYS],
        arrival="seq",
        folder=folder,
        handle=lambda batch_df, batch_id: table.append(
            batch_df.drop("content_key"), batch_id
        ),
    )


def daily_sentiment_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the running totals table maintained by ``count_daily_sentiment``."""
    count_columns = ["n_reviews", "n_positive", "n_negative"]
    return running_totals_table(
        spark, f"{folder}/days", "app_id string, review_date date", count_columns
    )


def count_daily_sentiment(block_stream: DataFrame, folder: str) -> None:
    """Update sentiment counts by app and review date, deduplicating per feed and using the first rating seen."""
    table = daily_sentiment_table(block_stream.sparkSession, folder)
    keys = [*FEED_KEYS, *DEDUP_KEYS]
    ratings = with_content_key(parse_block_reviews(block_stream)).select(
        *keys, "seq", "rating"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            batch_df.groupBy("app_id", "review_date").agg(*sentiment_counts()), batch_id
        )

    run_stream_to_completion(
        deduplicate_stream(ratings, keys, "seq"), folder, write_batch
    )


def track_progress(
    block_stream: DataFrame, folder: str, rules: CollectionRules = DEFAULT_RULES
) -> None:
    """Update the counts read by ``quota_progress``. A period's state stops growing once it reaches its quota."""
    state = QuotaState(block_stream.sparkSession, folder, rules)
    quota = Quota(rules.quota, QUOTA_KEYS, DEDUP_KEYS, BLOCK_ARRIVAL_COLUMNS)

    def write_batch(blocks: DataFrame, batch_id: int) -> None:
        state.keys.require_not_past(batch_id)
        candidate_blocks, previously_admitted = state.still_open(blocks, batch_id)
        reviews = with_content_key(
            filter_to_periods(parse_block_reviews(candidate_blocks), rules.periods)
        )
        admitted = checkpoint(
            quota.top_up(
                reviews.select(*QUOTA_KEYS, *DEDUP_KEYS, *BLOCK_ARRIVAL_COLUMNS),
                previously_admitted,
            )
        )
        run_concurrently(state.spark, *state.entries(admitted, batch_id, seen=blocks))

    run_stream_to_completion(block_stream, folder, write_batch)


def quota_progress(
    spark: SparkSession, folder: str, rules: CollectionRules = DEFAULT_RULES
) -> DataFrame:
    """Return quota usage per feed and period as of the last batch, flagging feeds that have met every quota."""
    labels = list(dict.fromkeys(period.label for period in rules.periods))
    period_counts = (
        F.sum(when(col("period") == label, col("n_admitted")).otherwise(0))
        for label in labels
    )
    capped_counts = array(
        *(least(count, lit(rules.quota)) for count in period_counts)
    ).alias("admitted")
    feed_counts = (
        QuotaState(spark, folder, rules)
        .progress.read()
        .groupBy(*FEED_KEYS)
        .agg(capped_counts)
    )
    return feed_counts.select(
        *FEED_KEYS,
        explode(map_from_arrays(lit(labels), "admitted")).alias("period", "n_admitted"),
        (array_min("admitted") == rules.quota).alias("feed_done"),
    ).select(
        *QUOTA_KEYS,
        "n_admitted",
        (col("n_admitted") == rules.quota).alias("is_full"),
        "feed_done",
    )
