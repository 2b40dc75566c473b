"""Test that long, pathological inputs are processed in full. A quadratic-time implementation would take hours.

The malformed markup and texts are synthetic test data.
"""

from datetime import datetime

from pyspark.sql.functions import col

from siftwork.operators.lexicon import with_longest_matches
from siftwork.plans.gdp import queries as gdp
from siftwork.plans.reviews import queries as reviews
from siftwork.plans.tweets import queries as tweets
from siftwork.sources.tables import create_small_dataframe
from tests.awkward_rows import (
    EDGE_CASE_ROWS,
    REVIEW_DATE_TEXT,
    HEADER,
    gdp_table,
    build_review_block_html,
    stars,
)
from tests.support import assert_rows, write_tables

LONG_INPUT_SIZE = 300_000
FIXED_TIMESTAMP = datetime(2026, 1, 1)


def test_parses_long_malformed_gdp_page(spark, tmp_path):
    entities = f"&#{'0' * LONG_INPUT_SIZE}76;ast&#{'9' * LONG_INPUT_SIZE};"
    html = "<table><caption>x" * LONG_INPUT_SIZE + gdp_table(
        HEADER, "Broken|" + "(" * LONG_INPUT_SIZE, f"{entities}|5"
    )
    data_dir = write_tables(
        tmp_path, {"gdp_pages": [(1, "u", FIXED_TIMESTAMP, 200, html)]}
    )
    estimates = gdp.source_columns(spark, data_dir).select("country", "imf")
    assert_rows(estimates, [("Broken", None), ("Last\ufffd", 5.0)])


def test_parses_long_malformed_review_page(spark, tmp_path):
    html = (
        "<p>" * LONG_INPUT_SIZE
        + "</b>" * LONG_INPUT_SIZE
        + "< " * LONG_INPUT_SIZE
        + build_review_block_html(
            REVIEW_DATE_TEXT, "last", "1" * LONG_INPUT_SIZE + stars(2)
        )
    )
    data_dir = write_tables(
        tmp_path, {"review_pages": [(1, "app", "phone", FIXED_TIMESTAMP, html)]}
    )
    assert_rows(
        reviews.page_blocks(spark, data_dir).select("rating", "content"),
        [(2.0, "last")],
    )


def test_unclosed_review_blocks_are_parsed_separately(spark, tmp_path):
    html = (
        build_review_block_html(REVIEW_DATE_TEXT, "same", label=None).replace(
            "</div>", ""
        )
        * 20_000
    )
    data_dir = write_tables(
        tmp_path, {"review_pages": [(1, "app", "phone", FIXED_TIMESTAMP, html)]}
    )
    assert_rows(
        reviews.page_blocks(spark, data_dir).groupBy("content").count(),
        [("same", 20_000)],
    )


def test_matches_long_review_using_lexicon_join(spark):
    text_df = create_small_dataframe(
        spark, [("화면" * LONG_INPUT_SIZE,)], "text string"
    )
    lexicon_df = create_small_dataframe(
        spark, [("화면", True), ("면화", False)], "form string, is_wanted boolean"
    )
    matches_df = with_longest_matches(
        text_df, col("text"), lexicon_df, "found", inline_limit=0
    )
    assert matches_df.first().found == ["화면"] * LONG_INPUT_SIZE


def test_counts_compound_candidates_in_long_review(spark, tmp_path):
    blocks = [
        (1, "app", "phone", REVIEW_DATE_TEXT, None, "화면" * LONG_INPUT_SIZE + "광고")
    ]
    data_dir = write_tables(
        tmp_path, {"review_blocks": blocks, "lexicon": EDGE_CASE_ROWS["lexicon"]}
    )
    assert_rows(
        reviews.compound_candidates(spark, data_dir),
        [("화면", "화면", LONG_INPUT_SIZE - 1), ("화면", "광고", 1)],
    )


def test_counts_terms_in_long_tweet(spark, tmp_path):
    posts = [
        (
            1,
            4,
            None,
            None,
            None,
            "@" + "a" * LONG_INPUT_SIZE + " spam" * LONG_INPUT_SIZE + " last",
        )
    ]
    data_dir = write_tables(
        tmp_path, {"tweets": posts, "lexicon": EDGE_CASE_ROWS["lexicon"]}
    )
    assert_rows(
        tweets.top_terms(spark, data_dir).select("term", "n_occurrences"),
        [("spam", LONG_INPUT_SIZE), ("last", 1)],
    )
