"""Tweet queries over the ``tweets`` and ``lexicon`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode

from siftwork.functions.text import post_tokens
from siftwork.operators import sketches
from siftwork.operators import terms as statistics
from siftwork.operators.columns import with_columns_evaluated_once
from siftwork.operators.lexicon import (
    ENGLISH_STOP_TAG,
    filter_forms_by_tag,
    remove_stop_words,
)
from siftwork.plans.tweets import clouds, sentiment, terms
from siftwork.sources.storage import scratch_folder
from siftwork.sources.tables import read_table, repartition_small_input

DISTINCTIVE_TERMS = 100


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the tweets and the English stop words."""
    stop_words = filter_forms_by_tag(
        read_table(spark, data_dir, "lexicon"), ENGLISH_STOP_TAG
    )
    return repartition_small_input(read_table(spark, data_dir, "tweets")), stop_words


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per label, including unexpected labels, to check class balance."""
    return clouds.label_counts(read_table(spark, data_dir, "tweets"))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's cleaned text and tokens, before and after stop word removal."""
    tweets, stop_words = _read_inputs(spark, data_dir)
    tokenised = with_columns_evaluated_once(tweets, tokens=post_tokens("text"))
    return remove_stop_words(tokenised, col("tokens"), stop_words, "terms").select(
        "tweet_id",
        "target",
        array_join("tokens", " ").alias("clean_text"),
        "tokens",
        "terms",
        array_join("terms", " ").alias("terms_text"),
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms per sentiment."""
    return terms.top_terms_by_sentiment(
        terms.sentiment_term_counts(*_read_inputs(spark, data_dir))
    )


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentiment's most distinctive terms by log-odds, since the most frequent terms largely overlap."""
    scores = statistics.log_odds(
        terms.sentiment_term_counts(*_read_inputs(spark, data_dir)), ["sentiment"]
    )
    return statistics.top_terms(scores, ["sentiment"], DISTINCTIVE_TERMS, by="z")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigram collocations per sentiment."""
    tweets, stop_words = _read_inputs(spark, data_dir)
    tokenised = with_columns_evaluated_once(
        terms.filter_labelled_tweets(tweets), tokens=post_tokens("text")
    )
    return statistics.collocations(tokenised, ["sentiment"], "tokens", stop_words)


def token_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of term occurrences, with the same sample size per sentiment."""
    return terms.sample_occurrences(*_read_inputs(spark, data_dir))


def term_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end tweet job and return the weights of both word clouds."""
    return clouds.run_clouds(
        *_read_inputs(spark, data_dir), scratch_folder(spark, "tweet-clouds")
    ).cloud_weights


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentiment's frequent terms with approximate counts, without shuffling the vocabulary."""
    tweets, stop_words = _read_inputs(spark, data_dir)
    tokenised = terms.with_terms(terms.filter_labelled_tweets(tweets), stop_words)
    return sketches.frequent_terms(
        tokenised.select("sentiment", explode("terms").alias("term")), ["sentiment"]
    )


def vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of authors and terms, per sentiment and overall."""
    return terms.estimate_vocabulary(*_read_inputs(spark, data_dir))


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sentiment classifier on a training split and return its predictions for all tweets."""
    output_dir = scratch_folder(spark, "tweet-classifier")
    return sentiment.train_classifier(
        *_read_inputs(spark, data_dir), output_dir
    ).predictions


def sentiment_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a linear SVM sentiment classifier and return its accuracy per fold."""
    return sentiment.cross_validate(*_read_inputs(spark, data_dir))
