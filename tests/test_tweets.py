import csv
import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from siftwork.operators.lexicon import ENGLISH_STOP_TAG, filter_forms_by_tag
from siftwork.plans.tweets import (
    clouds,
    daily,
    equivalent_sql,
    queries,
    sentiment,
    terms,
)
from siftwork.plans.tweets.dump import ingest_dump, read_dump
from siftwork.sources.tables import read_table
from siftwork.streaming.feeds import read_table_stream
from tests.awkward_rows import EDGE_CASE_ROWS, FREE_TEXTS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_feed_files,
    duckdb_query,
    fails_after_writing,
    records,
)


def read_inputs(spark, data_dir):
    stop_words = filter_forms_by_tag(
        read_table(spark, data_dir, "lexicon"), ENGLISH_STOP_TAG
    )
    return read_table(spark, data_dir, "tweets"), stop_words


def compute_exact_counts(data_dir):
    """Return exact occurrence counts per (sentiment, term) and totals per sentiment."""
    counts, totals = Counter(), Counter()
    for label, term, n in duckdb_query(data_dir, equivalent_sql.TERM_COUNTS).fetchall():
        counts[label, term] = n
        totals[label] += n
    return counts, totals


def test_token_sample_has_exact_size_and_is_uniform(spark, data_dir):
    counts, totals = compute_exact_counts(data_dir)
    sample = list(map(tuple, queries.token_sample(spark, data_dir).collect()))
    sql = f"SELECT * EXCLUDE (date_text) FROM ({equivalent_sql.TERM_OCCURRENCES})"

    assert Counter(sample) <= Counter(duckdb_query(data_dir, sql).fetchall())
    assert Counter(row[0] for row in sample) == {
        label: min(n, 20_000) for label, n in totals.items()
    }
    sample_counts = Counter((row[0], row[3]) for row in sample)
    for key, n in counts.items():
        expected = n * min(1, 20_000 / totals[key[0]])
        assert abs(sample_counts[key] - expected) <= 6 * math.sqrt(expected) + 6


def test_token_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    tweets_df, stop_words = read_inputs(spark, awkward_dir)
    baseline_sample = terms.sample_occurrences(tweets_df, stop_words, size=50).collect()
    assert_rows(
        terms.sample_occurrences(tweets_df.repartition(7), stop_words, size=50),
        baseline_sample,
    )
    assert sorted(
        terms.sample_occurrences(tweets_df, stop_words, size=50, seed=1).collect()
    ) != sorted(baseline_sample)


def test_cloud_weights_reflect_term_counts(spark, data_dir):
    counts, totals = compute_exact_counts(data_dir)
    rows = queries.term_clouds(spark, data_dir).collect()
    assert {row.sentiment for row in rows} == set(totals)
    for label, total in totals.items():
        rows_by_term = {row.term: row for row in rows if row.sentiment == label}
        sample_counts = [row.sample_count for row in rows_by_term.values()]
        term_counts = {
            term: n for (term_label, term), n in counts.items() if term_label == label
        }
        assert len(rows_by_term) == min(200, len(term_counts))
        for term, n in term_counts.items():
            expected = n * min(1, 20_000 / total)
            tolerance = 6 * math.sqrt(expected) + 3 if total > 20_000 else 0
            if row := rows_by_term.get(term):
                assert (
                    row.total_count == n >= row.sample_count
                    and abs(row.sample_count - expected) <= tolerance
                )
                assert row.weight == row.sample_count / max(sample_counts)
            else:
                assert expected - tolerance <= min(sample_counts)


def test_frequent_terms_are_within_error_bounds(spark, data_dir):
    counts, totals = compute_exact_counts(data_dir)
    rows = queries.frequent_terms_approx(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        key for key, n in counts.items() if n >= 0.001 * totals[key[0]]
    }
    for label, term, estimate, total in rows:
        assert total == totals[label] and counts[label, term] >= 0.0005 * total
        assert abs(estimate - counts[label, term]) <= 0.00025 * total


def test_vocabulary_estimates_are_within_error_bounds(spark, data_dir):
    counts, _ = compute_exact_counts(data_dir)
    expected = {}
    for group, targets in {"negative": [0], "positive": [4], "all": [0, 4]}.items():
        authors = [
            tweet.user_name
            for tweet in records(data_dir, "tweets")
            if tweet.target in targets
        ]
        distinct_counts = [
            len(set(authors) - {None}),
            len({term for label, term in counts if group in (label, "all")}),
        ]
        if authors or group == "all":
            expected[group] = (
                len(authors),
                *(pytest.approx(n, rel=0.05) for n in distinct_counts),
            )
    assert {
        row[0]: row[1:] for row in queries.vocabulary_approx(spark, data_dir).collect()
    } == expected


def test_vocabulary_estimates_ignore_duplicates(spark, sample_dir):
    tweets_df, stop_words = read_inputs(spark, sample_dir)
    estimates_df = terms.estimate_vocabulary(
        tweets_df.union(tweets_df).repartition(5), stop_words
    )
    assert_rows(
        estimates_df.drop("n_tweets"),
        terms.estimate_vocabulary(tweets_df, stop_words).drop("n_tweets").collect(),
    )


def test_classifier_is_accurate_and_reusable_without_test_label_leakage(
    spark, sample_dir, tmp_path
):
    tweets_df, stop_words = read_inputs(spark, sample_dir)
    results = sentiment.train_classifier(tweets_df, stop_words, str(tmp_path / "a"))
    test_pdf = results.predictions.where("role = 'test'").toPandas()
    assert (
        results.accuracy.first().accuracy
        == (test_pdf.target == test_pdf.predicted).mean()
        >= 0.73
    )

    scores_df = results.predictions.select("tweet_id", "score", "predicted")
    flipped_target = when(col("tweet_id") % 5 == 0, 4 - col("target")).otherwise(
        col("target")
    )
    retrained_results = sentiment.train_classifier(
        tweets_df.withColumn("target", flipped_target), stop_words, str(tmp_path / "b")
    )
    assert_rows(
        retrained_results.predictions.select(scores_df.columns), scores_df.collect()
    )
    rescored_df = sentiment.label_tweets(
        tweets_df.drop("target"), stop_words, str(tmp_path / "a")
    )
    assert_rows(rescored_df.select(scores_df.columns), scores_df.collect())


def test_classifier_labels_every_row(spark, data_dir):
    predictions_df = queries.sentiment_classifier(spark, data_dir)
    expected = [
        (
            tweet_id,
            target,
            (
                "unlabelled"
                if target not in (0, 4)
                else "train" if tweet_id % 5 else "test"
            ),
        )
        for tweet_id, target in (
            (tweet.tweet_id, tweet.target) for tweet in records(data_dir, "tweets")
        )
    ]
    assert_rows(predictions_df.select("tweet_id", "target", "role"), expected)
    assert all(
        math.isfinite(row.score) and row.predicted == 4 * (row.score > 0)
        for row in predictions_df.collect()
    )


def test_cross_validation_covers_every_labelled_row(spark, data_dir):
    fold_sizes = Counter(
        tweet.tweet_id % 15
        for tweet in records(data_dir, "tweets")
        if tweet.target in (0, 4)
    )
    rows = queries.sentiment_cross_validation(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (fold, fold_sizes.total() - n, n) for fold, n in fold_sizes.items()
    )
    assert all(row.accuracy == row.n_correct / row.n_test for row in rows)
    if fold_sizes.total() >= 5_000:
        assert sum(row.n_correct for row in rows) / fold_sizes.total() >= 0.73


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_dump_ingestion_preserves_text(spark, awkward_dir, tmp_path, quoting):
    latin1_texts = [
        text
        for text in FREE_TEXTS
        if text is None or all(ord(char) < 256 for char in text)
    ]
    with open(tmp_path / "dump.csv", "w", encoding="latin-1", newline="") as file:
        rows = ((4, n, "day", "", "user", text) for n, text in enumerate(latin1_texts))
        csv.writer(file, quoting=quoting, lineterminator="\n").writerows(rows)
    ingest_dump(spark, str(tmp_path / "dump.csv"), str(tmp_path))
    expected = [
        (n, 4, "day", None, "user", text or None) for n, text in enumerate(latin1_texts)
    ]
    assert_rows(read_table(spark, str(tmp_path), "tweets"), expected)

    dump_df = read_dump(spark, str(tmp_path / "dump.csv"))
    results = clouds.run_clouds(
        dump_df,
        read_inputs(spark, awkward_dir)[1],
        str(tmp_path / "job"),
        sample_size=5,
    )
    assert_rows(results.label_counts, [(4, len(latin1_texts), 1.0, 0)])
    assert results.cloud_weights.agg(F.sum("sample_count")).first()[0] == 5
    assert results.top_terms.where("term = 'caf'").count() == 1


def test_malformed_dump_raises_error(spark, tmp_path):
    (tmp_path / "dump.csv").write_text("4,not a number,day,,user,text\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_dump(spark, str(tmp_path / "dump.csv")).collect()


def test_daily_counts_are_correct_after_crash_recovery(spark, awkward_dir, tmp_path):
    tweets = EDGE_CASE_ROWS["tweets"]
    stop_words = read_inputs(spark, awkward_dir)[1]
    output_dir = str(tmp_path / "job")
    feed_dir = write_feed_files(
        tmp_path / "feed", "tweets", tweets[::3], tweets[1::3], tweets[2::3]
    )
    with fails_after_writing(version=1):
        daily.count_daily_terms(
            read_table_stream(spark, feed_dir, "tweets", 1), stop_words, output_dir
        )
    daily.count_daily_terms(
        read_table_stream(spark, feed_dir, "tweets", 1), stop_words, output_dir
    )

    daily_counts_df = daily.daily_term_counts_table(spark, output_dir).read()
    totals_df = daily_counts_df.groupBy("sentiment", "term").agg(
        F.sum("n_occurrences").alias("n_occurrences")
    )
    assert_matches_sql(totals_df, awkward_dir, equivalent_sql.TERM_COUNTS)
    term_dates_df = daily_counts_df.where(
        col("term").isin("lovely", "awful", "loving")
    ).select("term", "tweet_date")
    assert_rows(
        term_dates_df,
        [("lovely", date(2025, 4, 1)), ("awful", date(2023, 12, 31)), ("loving", None)],
    )
