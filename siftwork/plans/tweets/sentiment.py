"""Tweet sentiment classification using terms as features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siftwork.models import svm
from siftwork.models.labelling import (
    LabellingResults,
    label_with_saved_model,
    train_and_label,
)
from siftwork.plans.tweets.terms import (
    NEGATIVE,
    POSITIVE,
    filter_labelled_tweets,
    with_terms,
)

NUM_FOLDS = 15


def train_classifier(
    tweets: DataFrame, stop_words: DataFrame, output_dir: str
) -> LabellingResults:
    """Train and save a model, evaluate it on held-out tweets, and label every tweet."""
    examples = with_terms(tweets, stop_words).select("tweet_id", "target", "terms")
    return train_and_label(
        examples, "terms", "target", (NEGATIVE, POSITIVE), "tweet_id", output_dir
    )


def label_tweets(tweets: DataFrame, stop_words: DataFrame, model_dir: str) -> DataFrame:
    """Add ``score`` and ``predicted`` columns to new tweets using the model saved by ``train_classifier``."""
    return label_with_saved_model(
        with_terms(tweets, stop_words), "terms", (NEGATIVE, POSITIVE), model_dir
    ).drop("terms")


def cross_validate(
    tweets: DataFrame, stop_words: DataFrame, n_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return the accuracy of a linear SVM per fold. Duplicate tweets are assigned to the same fold."""
    examples = with_terms(filter_labelled_tweets(tweets), stop_words)
    return svm.cross_validate(
        examples, "terms", col("target") == POSITIVE, "tweet_id", n_folds
    )
