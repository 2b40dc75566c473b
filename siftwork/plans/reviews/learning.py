"""Sentiment prediction for unrated reviews, and topic modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lag,
    lit,
    posexplode_outer,
    size,
)

from siftwork.models.labelling import LabellingResults, train_and_label
from siftwork.models.topics import fit_topics
from siftwork.operators.admission import Period
from siftwork.plans.reviews.fields import (
    PERIODS,
    rating,
    sentiment,
    with_content_key,
    filter_to_periods,
    deduplicate_reviews,
)
from siftwork.plans.reviews.nouns import with_morphemes, with_terms
from siftwork.sources.storage import checkpoint
from siftwork.sources.tables import create_small_dataframe

_TOPIC_SCHEMA = (
    "topic int, top_terms string, period string, sentiment string, n_reviews bigint, share double, "
    "share_change double"
)
_TERMS_PER_TOPIC = 10


def train_and_predict_sentiment(
    blocks: DataFrame, lexicon: DataFrame, folder: str
) -> LabellingResults:
    """Train a classifier on positive and negative reviews, then predict sentiment for all reviews with content.

    All known morphemes are used as features, because adjectives predict sentiment better than nouns do.
    """
    reviews = blocks.filter(isnotnull("content")).select("seq", rating(), "content")
    examples = with_morphemes(
        reviews.withColumn("sentiment", sentiment()), lexicon
    ).drop("content")
    return train_and_label(
        examples, "morphemes", "sentiment", ("negative", "positive"), "seq", folder
    )


def topic_shares(
    reviews: DataFrame,
    lexicon: DataFrame,
    n_topics: int = 8,
    seed: int = 42,
    periods: Sequence[Period] = PERIODS,
) -> DataFrame:
    """Compute each topic's mean ``share`` per period and sentiment, over deduplicated reviews that contain terms.

    Reviews that are neither positive nor negative count as "neutral". ``share_change`` is the difference from
    the previous period with reviews of the same sentiment, or null if there is no such period.
    """
    spark = reviews.sparkSession
    tokenized_reviews = with_terms(
        with_content_key(filter_to_periods(reviews, periods)), lexicon
    ).filter(size("terms") > 0)
    sentiment_col = coalesce(sentiment(), lit("neutral")).alias("sentiment")
    corpus = checkpoint(
        deduplicate_reviews(tokenized_reviews.drop("content")).select(
            "seq", "period", sentiment_col, "terms"
        )
    )
    if corpus.isEmpty():
        return create_small_dataframe(spark, [], _TOPIC_SCHEMA)

    model = fit_topics(corpus, "seq", "terms", n_topics, seed)
    shares = (
        model.with_mixture(corpus)
        .select(
            "period", "sentiment", posexplode_outer("mixture").alias("topic", "share")
        )
        .groupBy("topic", "period", "sentiment")
        .agg(count("*").alias("n_reviews"), avg("share").alias("share"))
    )
    topic_labels = lit(
        [" ".join(terms) for terms in model.leading_terms(_TERMS_PER_TOPIC)]
    )
    period_index = array_position(
        lit([period.label for period in periods]), col("period")
    )
    previous_share = lag("share").over(
        Window.partitionBy("topic", "sentiment").orderBy(period_index)
    )
    return shares.select(
        "topic",
        get(topic_labels, "topic").alias("top_terms"),
        "period",
        "sentiment",
        "n_reviews",
        "share",
        (col("share") - previous_share).alias("share_change"),
    )
