"""End-to-end tweet job: label distribution, most frequent terms, and a word cloud per sentiment.

The job overwrites ``label_counts``, ``top_terms`` and ``cloud_weights`` under its output folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from siftwork.operators.profiling import value_counts
from siftwork.operators.sampling import sample_from_counts
from siftwork.operators.terms import COUNT, cloud_weights
from siftwork.plans.tweets.terms import (
    SAMPLE_SIZE,
    SEED,
    top_terms_by_sentiment,
    sentiment_term_counts,
)
from siftwork.progress import phase
from siftwork.sources.outputs import run_concurrently, write_report
from siftwork.sources.storage import checkpoint

TERMS_PER_CLOUD = 200


@dataclass(frozen=True)
class CloudResults:
    """The outputs written by ``run_clouds``."""

    label_counts: DataFrame
    top_terms: DataFrame
    cloud_weights: DataFrame


def label_counts(tweets: DataFrame) -> DataFrame:
    return value_counts(tweets, "target", "n_tweets")


def sampled_clouds(
    counts: DataFrame, sample_size: int, seed: int, cloud_size: int
) -> DataFrame:
    """Compute word cloud weights from a uniform sample of each sentiment's term occurrences.

    Occurrences of a term are interchangeable, so this samples the aggregated counts instead of the tweets.
    """
    sample = sample_from_counts(
        counts.withColumn("total_count", col(COUNT)),
        ["sentiment"],
        COUNT,
        sample_size,
        seed,
    )
    sample_counts = sample.groupBy("sentiment", "term", "total_count").agg(
        count("*").alias("sample_count")
    )
    return cloud_weights(sample_counts, ["sentiment"], cloud_size, by="sample_count")


def run_clouds(
    tweets: DataFrame,
    stop_words: DataFrame,
    folder: str,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    cloud_size: int = TERMS_PER_CLOUD,
) -> CloudResults:
    """Run the job on a tweet table or dump. ``stop_words`` must have a ``form`` column."""
    with phase("Count terms"):
        counts = checkpoint(sentiment_term_counts(tweets, stop_words))
    with phase("Report"):
        reports = run_concurrently(
            tweets.sparkSession,
            lambda: write_report(label_counts(tweets), f"{folder}/label_counts"),
            lambda: write_report(top_terms_by_sentiment(counts), f"{folder}/top_terms"),
            lambda: write_report(
                sampled_clouds(counts, sample_size, seed, cloud_size),
                f"{folder}/cloud_weights",
            ),
        )
        return CloudResults(*reports)
