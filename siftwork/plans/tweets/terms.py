"""Sentiment labels and term statistics for tweets. Terms are cleaned tokens with stop words removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)

from siftwork.functions.text import post_tokens
from siftwork.operators.bounded import MAX_NARROW_ROWS
from siftwork.operators.lexicon import remove_stop_words
from siftwork.operators.sampling import sample_from_counts
from siftwork.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_bucket_id,
)
from siftwork.operators.terms import term_counts, top_terms, without_stop_words
from siftwork.sources.storage import checkpoint

# Label values in the ``target`` column.
NEGATIVE, POSITIVE = 0, 4

TOP_TERMS = 40
SAMPLE_SIZE = 20_000
SEED = 42


def filter_labelled_tweets(tweets: DataFrame) -> DataFrame:
    """Filter to negative and positive tweets and add a ``sentiment`` column."""
    sentiment = when(col("target") == POSITIVE, "positive").otherwise("negative")
    return tweets.filter(col("target").isin(NEGATIVE, POSITIVE)).withColumn(
        "sentiment", sentiment
    )


def with_terms(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    return remove_stop_words(tweets, post_tokens("text"), stop_words, "terms")


def sentiment_term_counts(
    tweets: DataFrame, stop_words: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each term, grouped by sentiment and any additional ``by`` columns."""
    return without_stop_words(
        term_counts(
            filter_labelled_tweets(tweets), [*by, "sentiment"], post_tokens("text")
        ),
        stop_words,
    )


def top_terms_by_sentiment(counts: DataFrame, size: int = TOP_TERMS) -> DataFrame:
    return top_terms(counts, ["sentiment"], size, position="position")


def sample_occurrences(
    tweets: DataFrame, stop_words: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of term occurrences per sentiment, with their tweet ID and term position.

    Duplicate tweets are aggregated into a count rather than numbered, so each duplicate can still be sampled
    while only one row is shuffled. Positions are sampled using only the number of terms per tweet; the terms
    are then recomputed for the sampled tweets only.
    """
    key_cols = ["sentiment", "tweet_id", "text_hash"]
    keyed_tweets = filter_labelled_tweets(tweets).select(
        "sentiment", "tweet_id", xxhash64("text").alias("text_hash"), "text"
    )
    tweet_lengths = checkpoint(
        with_terms(keyed_tweets, stop_words)
        .groupBy(*key_cols, F.size("terms").alias("n_terms"))
        .count()
    )
    positions = explode(sequence(lit(0), col("n_terms") - 1)).alias("term_no")
    occurrences = tweet_lengths.filter("n_terms > 0").select(
        *key_cols, positions, "count"
    )
    totals = tweet_lengths.select(
        "sentiment", (col("n_terms") * col("count")).alias("count")
    )
    sample = sample_from_counts(occurrences, ["sentiment"], "count", size, seed, totals)
    if 2 * size <= MAX_NARROW_ROWS:
        sample = broadcast(sample)
    sampled_tweets = with_terms(
        keyed_tweets.join(sample, key_cols, "left_semi").distinct(), stop_words
    )
    term = get("terms", "term_no").alias("term")
    return sampled_tweets.join(sample, key_cols).select(
        "sentiment", "tweet_id", "term_no", term
    )


def estimate_vocabulary(tweets: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count tweets and estimate distinct authors and terms, per sentiment and for "all", in a single pass."""
    exploded_terms = with_terms(filter_labelled_tweets(tweets), stop_words).select(
        "sentiment",
        "user_name",
        merge_bucket_id(),
        posexplode_outer("terms").alias("term_no", "term"),
    )
    is_first_row = coalesce("term_no", lit(0)) == 0
    sketches = exploded_terms.groupBy("sentiment", "_branch").agg(
        count_if(is_first_row).alias("n_tweets"),
        distinct_sketch(when(is_first_row, col("user_name"))).alias("authors"),
        distinct_sketch(col("term")).alias("terms"),
    )
    default_total = tweets.sparkSession.range(0, 1, numPartitions=1).select(
        lit("all").alias("sentiment"), lit(0).alias("n_tweets")
    )
    return (
        sketches.withColumn("sentiment", explode(array("sentiment", lit("all"))))
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("sentiment")
        .agg(
            F.sum("n_tweets").alias("n_tweets"),
            distinct_estimate("authors").alias("approx_authors"),
            distinct_estimate("terms").alias("approx_terms"),
        )
    )
