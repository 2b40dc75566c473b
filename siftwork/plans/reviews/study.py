"""Review study pipeline: collect reviews, merge them across devices, and score terms by period and sentiment.

Within its output folder, a study appends to ``reviews`` and overwrites ``merged``, ``review_counts`` and ``terms``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, count, isnotnull

from siftwork.operators.terms import COUNT, cloud_weights, log_odds
from siftwork.plans.reviews.collection import (
    DEFAULT_RULES,
    CollectionRules,
    ReviewFiles,
    collect_reviews,
)
from siftwork.plans.reviews.fields import sentiment
from siftwork.plans.reviews.nouns import count_noun_terms, with_nouns
from siftwork.progress import phase
from siftwork.sources.csv_files import read_csv, spreadsheet_writer
from siftwork.sources.outputs import run_concurrently, write_report
from siftwork.sources.storage import checkpoint, escape_glob_path, prepare_output_path
from siftwork.sources.tables import repartition_small_input

TERMS_PER_CLOUD = 100
_GROUP_KEYS = ["app_id", "period", "sentiment"]


@dataclass(frozen=True)
class StudyResults:
    """The outputs written by a study run. ``terms`` is None if term scoring was skipped."""

    merged: DataFrame
    review_counts: DataFrame
    terms: DataFrame | None = None


def label_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``sentiment`` and ``nouns``, keeping only positive and negative reviews."""
    return with_nouns(
        reviews.withColumn("sentiment", sentiment()).filter(isnotnull("sentiment")),
        lexicon,
    )


def review_counts(labelled_reviews: DataFrame) -> DataFrame:
    return labelled_reviews.groupBy(*_GROUP_KEYS).agg(count("*").alias("n_reviews"))


def distinctive_terms(
    labelled_reviews: DataFrame, lexicon: DataFrame, top_n: int = TERMS_PER_CLOUD
) -> DataFrame:
    """Return the top terms per period and sentiment by log-odds z-score within each app, with word cloud weights."""
    scores = log_odds(
        count_noun_terms(labelled_reviews, _GROUP_KEYS, lexicon),
        ["period", "sentiment"],
        within=["app_id"],
    )
    weighted_terms = cloud_weights(scores, _GROUP_KEYS, top_n, by="z").join(
        review_counts(labelled_reviews), _GROUP_KEYS
    )
    return weighted_terms.select(
        *_GROUP_KEYS, "term", COUNT, "z", "weight", "n_reviews"
    )


def frequent_terms(
    labelled_reviews: DataFrame, lexicon: DataFrame, top_n: int = TERMS_PER_CLOUD
) -> DataFrame:
    """Return the most frequent terms per app, period and sentiment, with word cloud weights."""
    return cloud_weights(
        count_noun_terms(labelled_reviews, _GROUP_KEYS, lexicon), _GROUP_KEYS, top_n
    )


def _write_merged(labelled_reviews: DataFrame, path: str) -> DataFrame:
    flattened = labelled_reviews.withColumn("nouns", array_join("nouns", " "))
    spreadsheet_writer(flattened).save(
        prepare_output_path(labelled_reviews.sparkSession, path)
    )
    return read_csv(
        labelled_reviews.sparkSession, escape_glob_path(path), flattened.schema
    ).fillna("")


def run_study(
    reviews: DataFrame,
    arrival_columns: Sequence[str],
    lexicon: DataFrame,
    folder: str,
    rules: CollectionRules = DEFAULT_RULES,
    reuse_devices: Collection[str] = (),
    score_terms: bool = True,
) -> StudyResults:
    """Run the study on parsed reviews whose arrival order is defined by ``arrival_columns``.

    Collection is skipped for the devices in ``reuse_devices``; their existing files are merged unchanged.
    Reruns add no duplicates, even if the previous run did not finish.
    """
    spark = reviews.sparkSession
    review_files = ReviewFiles(spark, f"{folder}/reviews", arrival_columns)
    with phase("Collect"):
        collect_reviews(reviews, review_files, rules, skip_devices=reuse_devices)
    with phase("Merge"):
        labelled_reviews = checkpoint(
            label_reviews(
                repartition_small_input(review_files.read().drop("run_no")), lexicon
            )
        )
    with phase("Report"):
        write_tasks = [
            lambda: _write_merged(labelled_reviews, f"{folder}/merged"),
            lambda: write_report(
                review_counts(labelled_reviews), f"{folder}/review_counts"
            ),
        ]
        if score_terms:
            write_tasks.append(
                lambda: write_report(
                    distinctive_terms(labelled_reviews, lexicon), f"{folder}/terms"
                )
            )
        return StudyResults(*run_concurrently(spark, *write_tasks))
