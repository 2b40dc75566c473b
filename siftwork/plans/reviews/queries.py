"""Review queries over the tables ``review_blocks``, ``review_pages`` and ``lexicon``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from siftwork.operators.bounded import collect_rows_if_small
from siftwork.operators.centrality import build_cooccurrence_links, text_rank
from siftwork.operators.terms import (
    log_odds,
    term_and_row_counts,
    term_counts,
    top_terms,
)
from siftwork.plans.reviews import fields, learning
from siftwork.plans.reviews.collection import admit_reviews
from siftwork.plans.reviews.nouns import (
    count_adjacent_nouns,
    with_analysed_nouns,
    with_nouns,
    with_terms,
)
from siftwork.plans.reviews.study import (
    TERMS_PER_CLOUD,
    frequent_terms,
    label_reviews,
    run_study,
)
from siftwork.sources.storage import scratch_folder
from siftwork.sources.tables import read_table, repartition_small_input

# Number of bits in a bigint, excluding the sign bit.
_MAX_DEVICE_BITS = 63


def _read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "review_blocks"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all blocks with non-null content, without deduplicating or filtering by date or rating."""
    return _read_blocks(spark, data_dir).filter(isnotnull("content"))


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.parse_block_reviews(_read_blocks(spark, data_dir))


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def _select_noun_lists(reviews: DataFrame) -> DataFrame:
    return reviews.select("seq", "nouns", array_join("nouns", " ").alias("nouns_text"))


def _device_count(reviews: DataFrame) -> Column:
    """Build an aggregate expression that counts the distinct devices in a group of ``reviews``.

    ``count_distinct`` shuffles each group twice, and ``collect_set`` sorts all rows and spills sooner. Instead, a
    first pass collects the distinct devices, and if they fit in a bitmask, the count needs only one shuffle.
    """
    devices = collect_rows_if_small(
        reviews.select("device").dropna().distinct(), _MAX_DEVICE_BITS
    )
    if not devices:
        return count_distinct("device")
    device_masks = map_from_arrays(
        lit([name for (name,) in devices]), lit([1 << n for n in range(len(devices))])
    )
    return coalesce(bit_count(bit_or(device_masks[col("device")])), lit(0))


def page_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date, rating and content of every well-formed review block on the stored pages."""
    return fields.parse_page_reviews(
        repartition_small_input(read_table(spark, data_dir, "review_pages"))
    )


def parse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's date, rating, period and sentiment, plus its rejection reason, if any."""
    return fields.validate_blocks(_read_blocks(spark, data_dir))


def quota_admit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the collection in one batch, keeping the first distinct reviews per feed and period up to the quota."""
    return admit_reviews(_read_reviews(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by app and period over all distinct reviews, with no quota applied."""
    keys_and_ratings = fields.with_content_key(
        fields.filter_to_periods(_read_reviews(spark, data_dir))
    ).drop("content")
    return (
        fields.deduplicate_reviews(keys_and_ratings)
        .groupBy("app_id", "period")
        .agg(
            *fields.sentiment_counts(),
            count_if(isnull("rating")).alias("n_unrated"),
            avg("rating").alias("avg_rating"),
        )
    )


def device_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure review duplication per app, both within a feed and across devices, where merging double-counts."""
    reviews = fields.with_content_key(_read_reviews(spark, data_dir))
    return (
        reviews.groupBy("app_id", *fields.DEDUP_KEYS)
        .agg(count("*").alias("n_rows"), _device_count(reviews).alias("n_devices"))
        .groupBy("app_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_devices").alias("n_device_reviews"),
            count("*").alias("n_reviews"),
            count_if(col("n_devices") > 1).alias("n_shared"),
        )
    )


def nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's nouns by longest match against the lexicon."""
    return _select_noun_lists(
        with_nouns(_texts(spark, data_dir), _read_lexicon(spark, data_dir))
    )


def morphology_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's nouns by morphological analysis, including out-of-vocabulary nouns."""
    return _select_noun_lists(
        with_analysed_nouns(_texts(spark, data_dir), _read_lexicon(spark, data_dir))
    )


def noun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequency and document frequency (number of reviews) per app and term."""
    reviews = with_terms(_texts(spark, data_dir), _read_lexicon(spark, data_dir))
    return term_and_row_counts(reviews, ["app_id"], "terms", "n_reviews")


def app_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's most distinctive terms, ranked by log-odds z-score against all other apps."""
    counts = term_counts(
        with_terms(_texts(spark, data_dir), _read_lexicon(spark, data_dir)),
        ["app_id"],
        "terms",
    )
    return top_terms(log_odds(counts, ["app_id"]), ["app_id"], TERMS_PER_CLOUD, by="z")


def compound_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count noun pairs written as one word, as candidates for the user word list."""
    return count_adjacent_nouns(_texts(spark, data_dir), _read_lexicon(spark, data_dir))


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each app's terms by TextRank centrality in the co-occurrence graph rather than by frequency."""
    reviews = with_terms(_texts(spark, data_dir), _read_lexicon(spark, data_dir))
    return text_rank(build_cooccurrence_links(reviews, "app_id", "terms"), "app_id")


def frequency_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency-based word clouds of the collected reviews, as a baseline for the distinctive-term clouds."""
    lexicon = _read_lexicon(spark, data_dir)
    return frequent_terms(label_reviews(quota_admit(spark, data_dir), lexicon), lexicon)


def merge_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect from the raw feed and return the merged CSV of labelled reviews with their nouns."""
    reviews = _read_reviews(spark, data_dir)
    folder = scratch_folder(spark, "review-merge")
    return run_study(
        reviews,
        fields.BLOCK_ARRIVAL_COLUMNS,
        _read_lexicon(spark, data_dir),
        folder,
        score_terms=False,
    ).merged


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on the raw feed and return the distinctive terms per app, period and sentiment."""
    reviews = _read_reviews(spark, data_dir)
    folder = scratch_folder(spark, "review-study")
    return run_study(
        reviews, fields.BLOCK_ARRIVAL_COLUMNS, _read_lexicon(spark, data_dir), folder
    ).terms


def pages_to_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on the stored pages and return the distinctive terms per app, period and sentiment."""
    reviews = page_blocks(spark, data_dir)
    folder = scratch_folder(spark, "review-page-study")
    return run_study(
        reviews, fields.PAGE_ARRIVAL_COLUMNS, _read_lexicon(spark, data_dir), folder
    ).terms


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict sentiment from the content of every review, including neutral and unrated ones."""
    folder = scratch_folder(spark, "review-sentiment")
    return learning.train_and_predict_sentiment(
        _read_blocks(spark, data_dir), _read_lexicon(spark, data_dir), folder
    ).predictions


def topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review topics and each topic's share by period and sentiment."""
    return learning.topic_shares(
        _read_reviews(spark, data_dir), _read_lexicon(spark, data_dir)
    )
