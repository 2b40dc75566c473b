import codecs
import csv
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from siftwork.operators.admission import Period
from siftwork.plans.reviews import equivalent_sql, monitors, queries
from siftwork.plans.reviews.collection import (
    CollectionRules,
    QuotaState,
    PageCollector,
    ReviewFiles,
    admit_reviews,
    collect_reviews,
)
from siftwork.plans.reviews.fields import (
    BLOCK_ARRIVAL_COLUMNS,
    PAGE_ARRIVAL_COLUMNS,
    parse_block_reviews,
    parse_page_reviews,
)
from siftwork.plans.reviews.study import run_study
from siftwork.sources.tables import SCHEMAS, create_small_dataframe, read_table
from siftwork.streaming.feeds import read_table_stream
from tests import brute_force
from tests.awkward_rows import (
    EDGE_CASE_ROWS,
    REVIEW_DATE_TEXT,
    build_review_block_html,
    stars,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_feed_files,
    duckdb_query,
    fails_after_writing,
    get_query_plan,
)

BLOCKS = sorted(EDGE_CASE_ROWS["review_blocks"])


def create_reviews_df(spark, *rows):
    """Create a reviews DataFrame for one app from (device, date_text, rating, content) tuples in arrival order."""
    blocks = [
        (seq, "app", device, date_text, stars(rating), content)
        for seq, (device, date_text, rating, content) in enumerate(rows)
    ]
    return parse_block_reviews(
        create_small_dataframe(spark, blocks, SCHEMAS["review_blocks"])
    )


def run_with_crash(spark, tmp_path, job):
    """Run a streaming job on the edge-case blocks, simulating a crash, a restart and duplicate delivery."""
    feed_dir = write_feed_files(
        tmp_path / "feed", "review_blocks", BLOCKS[:41], BLOCKS[41:300]
    )
    job_dir = str(tmp_path / "job")
    with fails_after_writing(version=1):
        job(read_table_stream(spark, feed_dir, "review_blocks", 1), job_dir)
    write_feed_files(tmp_path / "feed", "review_blocks", BLOCKS[20:] + BLOCKS[-30:])
    job(read_table_stream(spark, feed_dir, "review_blocks", 1), job_dir)
    return job_dir


def test_page_blocks(spark, data_dir):
    assert_rows(
        queries.page_blocks(spark, data_dir), brute_force.page_reviews(data_dir)
    )


def test_study_from_pages(spark, data_dir):
    admitted_reviews = brute_force.collected(brute_force.page_reviews(data_dir))
    assert_rows(
        queries.pages_to_terms(spark, data_dir),
        brute_force.compute_study_terms(data_dir, admitted_reviews),
    )


def test_quota_counts_neutral_reviews_but_not_duplicates(spark):
    rows = [
        ("phone", REVIEW_DATE_TEXT, 3, "a"),
        ("phone", REVIEW_DATE_TEXT, 1, "a"),
        ("phone", REVIEW_DATE_TEXT, 5, "b"),
        ("phone", REVIEW_DATE_TEXT, 1, "c"),
    ]
    admitted_reviews = admit_reviews(
        create_reviews_df(spark, *rows, ("tablet", REVIEW_DATE_TEXT, 2, "a")),
        rules=CollectionRules(quota=2),
    )
    assert_rows(
        admitted_reviews.select("seq", "rating"), [(0, 3.0), (2, 5.0), (4, 2.0)]
    )


def test_overlapping_periods_use_first_match(spark):
    rules = CollectionRules(
        [
            Period("day", date(2025, 9, 3), date(2025, 9, 3)),
            Period("since", date(2025, 9, 2)),
        ]
    )
    reviews = create_reviews_df(
        spark, *(("phone", f"2025년 9월 {day}일", 5, "a") for day in (1, 2, 3, 4))
    )
    assert_rows(
        admit_reviews(reviews, rules=rules).select("seq", "period"),
        [(1, "since"), (2, "day"), (3, "since")],
    )


def test_collection_resumes_from_output_files_only(spark, awkward_dir, tmp_path):
    reviews = parse_block_reviews(read_table(spark, awkward_dir, "review_blocks"))
    files = ReviewFiles(spark, str(tmp_path))
    assert files.read().isEmpty()
    collect_reviews(reviews.filter(col("seq") < 300), files)
    first_run_files = {file: file.read_bytes() for file in tmp_path.rglob("*.csv")}
    collect_reviews(reviews, files)
    collect_reviews(reviews, files)

    assert_matches_sql(
        files.read().drop("run_no"), awkward_dir, equivalent_sql.ADMITTED_REVIEWS
    )
    assert_rows(
        files.read().select(col("seq") < 300, "run_no").distinct(),
        [(True, 1), (False, 2)],
    )
    for file, content in first_run_files.items():
        assert file.read_bytes() == content and content.startswith(
            codecs.BOM_UTF8 + b"seq,app_id,"
        )


def test_reviews_with_null_device_are_deduplicated(spark, tmp_path):
    files = ReviewFiles(spark, str(tmp_path))
    for _ in range(2):
        collect_reviews(
            create_reviews_df(spark, (None, REVIEW_DATE_TEXT, 5, "a")), files
        )
    assert files.read().count() == 1


def test_reading_files_with_mismatched_schema_raises(spark, tmp_path):
    collect_reviews(
        create_reviews_df(spark, ("phone", REVIEW_DATE_TEXT, 5, "a")),
        ReviewFiles(spark, str(tmp_path)),
    )
    with pytest.raises(Exception, match="header"):
        ReviewFiles(spark, str(tmp_path), PAGE_ARRIVAL_COLUMNS).read().collect()


def test_study_reuses_existing_files_for_skipped_device(spark, awkward_dir, tmp_path):
    lexicon = read_table(spark, awkward_dir, "lexicon")
    job_dir = str(tmp_path)
    initial_rows = [
        ("phone", REVIEW_DATE_TEXT, 5, "광고"),
        ("tablet", REVIEW_DATE_TEXT, 1, "화면,\n어플"),
    ]
    run_study(
        create_reviews_df(spark, *initial_rows),
        BLOCK_ARRIVAL_COLUMNS,
        lexicon,
        job_dir,
        score_terms=False,
    )
    all_reviews = create_reviews_df(
        spark,
        *initial_rows,
        ("phone", REVIEW_DATE_TEXT, 5, "오픈채팅이 오픈"),
        ("tablet", REVIEW_DATE_TEXT, 5, "채팅"),
    )
    results = run_study(
        all_reviews, BLOCK_ARRIVAL_COLUMNS, lexicon, job_dir, reuse_devices=["tablet"]
    )

    nouns_by_seq = {}
    for path in tmp_path.glob("merged/*.csv"):
        with path.open(encoding="utf-8-sig", newline="") as file:
            nouns_by_seq |= {row["seq"]: row["nouns"] for row in csv.DictReader(file)}
    assert nouns_by_seq == {"0": "광고", "1": "화면", "2": "오픈채팅 오픈"}
    assert_rows(
        results.review_counts.select("sentiment", "n_reviews"),
        [("positive", 2), ("negative", 1)],
    )


@pytest.mark.parametrize(
    ("quota", "max_feeds"), [(500, 100), (3, 100), (1, 100), (1, 0)]
)
def test_page_collector_handles_crash_and_duplicate_delivery(
    spark, awkward_dir, tmp_path, monkeypatch, quota, max_feeds
):
    monkeypatch.setattr(
        "siftwork.plans.reviews.collection._MAX_BROADCAST_FEEDS", max_feeds
    )
    pages = EDGE_CASE_ROWS["review_pages"]
    collector = PageCollector(
        spark, str(tmp_path / "job"), CollectionRules(quota=quota)
    )
    feed_dir = write_feed_files(
        tmp_path / "feed", "review_pages", pages[:2], pages[2:4]
    )
    with fails_after_writing(version=1):
        collector.run(read_table_stream(spark, feed_dir, "review_pages", 1))
    write_feed_files(tmp_path / "feed", "review_pages", pages[1:] + pages[-5:])
    collector.run(read_table_stream(spark, feed_dir, "review_pages", 1))

    expected = brute_force.collected(brute_force.page_reviews(awkward_dir), quota)
    assert_rows(collector.files.read().drop("run_no"), expected)
    counts = Counter((row[2], row[3], row[6]) for row in expected)
    assert_rows(collector.progress.read(), [(*group, n) for group, n in counts.items()])


def test_completed_feed_reopens_for_new_period(spark, tmp_path):
    days = [date(2025, 9, day_of_month) for day_of_month in (1, 2)]
    html = "".join(
        build_review_block_html(f"2025년 9월 {day.day}일", "text") for day in days
    )
    periods = [Period(str(day), day, day) for day in days]
    page_ids_by_run = []
    for page_id, n_periods in enumerate((1, 1, 2)):
        feed_dir = write_feed_files(
            tmp_path / "feed",
            "review_pages",
            [(page_id, "app", "phone", datetime(2026, 1, 1), html)],
        )
        collector = PageCollector(
            spark, str(tmp_path / "job"), CollectionRules(periods[:n_periods], quota=1)
        )
        collector.run(read_table_stream(spark, feed_dir, "review_pages"))
        page_ids_by_run.append(
            sorted(row.page_id for row in collector.files.read().collect())
        )
    assert page_ids_by_run == [[0], [0], [0, 2]]


def test_page_collector_rejects_existing_files_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    collector = PageCollector(spark, str(tmp_path / "job"))
    collect_reviews(
        parse_page_reviews(read_table(spark, awkward_dir, "review_pages")),
        collector.files,
    )
    with pytest.raises(ValueError, match="no checkpoint"):
        collector.run(
            read_table_stream(
                spark,
                write_feed_files(tmp_path / "feed", "review_pages", []),
                "review_pages",
            )
        )


def test_stream_rejects_existing_counts_without_checkpoint(spark, tmp_path):
    table = monitors.daily_sentiment_table(spark, str(tmp_path / "job"))
    table.append(
        create_small_dataframe(spark, [("a", date(2025, 1, 1), 5, 5, 0)], table.schema)
    )
    stream = read_table_stream(
        spark,
        write_feed_files(tmp_path / "feed", "review_blocks", BLOCKS),
        "review_blocks",
    )
    with pytest.raises(ValueError, match="no checkpoint"):
        monitors.count_daily_sentiment(stream, str(tmp_path / "job"))


def test_stream_deduplication_keeps_first_occurrence(spark, awkward_dir, tmp_path):
    unique_reviews = monitors.unique_reviews_table(
        spark, run_with_crash(spark, tmp_path, monitors.deduplicate)
    ).read()
    sql = f"SELECT {', '.join(unique_reviews.columns)} FROM ({equivalent_sql.DEDUPLICATED_REVIEWS})"
    assert_matches_sql(unique_reviews, awkward_dir, sql)


def test_daily_sentiment_stream_counts_each_review_exactly_once(
    spark, awkward_dir, tmp_path
):
    job_dir = run_with_crash(spark, tmp_path, monitors.count_daily_sentiment)
    sql = f"""SELECT app_id, review_date, count(*), count(*) FILTER (rating >= 4), count(*) FILTER (rating <= 2)
              FROM ({equivalent_sql.DEDUPLICATED_REVIEWS}) GROUP BY ALL"""
    assert_rows(
        monitors.daily_sentiment_table(spark, job_dir).read(),
        duckdb_query(awkward_dir, sql).fetchall(),
    )


def test_stream_tracks_quota_progress(spark, tmp_path):
    rules = CollectionRules(quota=2)
    job_dir = run_with_crash(
        spark,
        tmp_path,
        lambda stream, path: monitors.track_progress(stream, path, rules),
    )
    progress_by_feed = monitors.quota_progress(spark, job_dir, rules).groupBy(
        "app_id", "device", "feed_done"
    )
    expected = [
        ("a", "phone", True, 3, 6, 3),
        ("dead", "watch", False, 3, 0, 0),
        *(
            (*feed, False, 3, 2, 1)
            for feed in [
                ("a", "tablet"),
                ("a", "태블릿/1"),
                ("", ""),
                ("full", "phone"),
            ]
        ),
    ]
    assert_rows(
        progress_by_feed.agg(count("*"), F.sum("n_admitted"), count_if("is_full")),
        expected,
    )


def test_state_stops_growing_once_period_quota_is_reached(spark, tmp_path):
    rules = CollectionRules(quota=5)
    job_dir = str(tmp_path / "job")
    for batch in range(3):
        blocks = [
            (
                100 * batch + n,
                "app",
                "phone",
                REVIEW_DATE_TEXT,
                None,
                f"review {batch} {n}",
            )
            for n in range(50)
        ]
        feed_dir = write_feed_files(tmp_path / "feed", "review_blocks", blocks)
        monitors.track_progress(
            read_table_stream(spark, feed_dir, "review_blocks"), job_dir, rules
        )
        assert QuotaState(spark, job_dir, rules).keys.read().count() == 5
    assert not list(tmp_path.glob("job/checkpoint/state/*"))


def test_quota_state_reads_only_buckets_of_open_feeds(spark, tmp_path):
    blocks = [
        (n, f"app{n}", "phone", REVIEW_DATE_TEXT, None, "text") for n in range(40)
    ]
    feed_dir = write_feed_files(tmp_path / "feed", "review_blocks", blocks)
    job_dir = str(tmp_path / "job")
    monitors.track_progress(
        read_table_stream(spark, feed_dir, "review_blocks"), job_dir
    )
    _, existing_keys = QuotaState(spark, job_dir).still_open(
        create_small_dataframe(spark, blocks[:2], SCHEMAS["review_blocks"]), 1
    )
    assert "In(bucket" in get_query_plan(existing_keys) and existing_keys.count() == 2


def test_quota_admit_matches_sql_above_broadcast_limit(spark, data_dir, monkeypatch):
    monkeypatch.setattr("siftwork.operators.admission.MAX_NARROW_ROWS", 0)
    assert_matches_sql(
        queries.quota_admit(spark, data_dir), data_dir, equivalent_sql.ADMITTED_REVIEWS
    )
