"""Running term counts per day and sentiment over a stream of tweets.

Counts are additive, so the stream is stateless: each micro-batch appends its counts to the table under its
batch ID. Late-arriving tweets always count toward their event date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftwork.functions.dates import post_date
from siftwork.operators.terms import COUNT
from siftwork.plans.tweets.terms import sentiment_term_counts
from siftwork.sources.stored_table import VersionedTable, running_totals_table
from siftwork.streaming.feeds import run_stream_to_completion


def daily_term_counts_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table maintained by ``count_daily_terms``. Unparseable dates share a null ``tweet_date``."""
    return running_totals_table(
        spark,
        f"{output_dir}/counts",
        "tweet_date date, sentiment string, term string",
        [COUNT],
    )


def count_daily_terms(
    tweet_stream: DataFrame, stop_words: DataFrame, output_dir: str
) -> None:
    """Count terms in the tweets that have arrived since the last run, then stop the stream."""
    table = daily_term_counts_table(tweet_stream.sparkSession, output_dir)

    def write_batch(tweets: DataFrame, batch_id: int) -> None:
        table.append(
            sentiment_term_counts(tweets, stop_words, by=["tweet_date"]), batch_id
        )

    dated_tweets = tweet_stream.select(
        post_date(col("date_text")).alias("tweet_date"), "target", "text"
    )
    run_stream_to_completion(dated_tweets, output_dir, write_batch)
