"""Parse raw blocks, stored pages and spreadsheet exports into typed reviews.

A review is identified by its app, date and exact content. A feed is an (app, device) pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from siftwork.functions.dates import iso_date, parse_korean_date
from siftwork.functions.numbers import extract_number, finite_or_null
from siftwork.functions.text import fingerprint, strip
from siftwork.operators.admission import Period, get_period_label
from siftwork.operators.columns import with_columns_evaluated_once
from siftwork.operators.ranking import first_per_key
from siftwork.sources.csv_files import read_csv, detect_line_ending
from siftwork.sources.html_blocks import Field, extract_blocks
from siftwork.sources.markup import Selector

# Study periods: before an app redesign, during the backlash that followed, and after the rollback.
PERIODS = (
    Period("개편_이전", date(2023, 1, 1), date(2025, 9, 22)),
    Period("개편_직후_반발", date(2025, 9, 23), date(2025, 12, 31)),
    Period("원복_완료_후", date(2026, 1, 1)),
)

# HTML selectors for the app store's review list, and the regex for its star rating labels.
BLOCK_SELECTOR = Selector("div", "class", "~=", "RHo1pe")
BLOCK_FIELDS = {
    "date_text": Field((Selector("span", "class", "~=", "bp9Aid"),)),
    "content": Field((Selector("div", "class", "~=", "h3YV2d"),)),
    "rating_label": Field(
        (
            Selector(None, "aria-label", "*=", "별표"),
            Selector("div", "role", "=", "img"),
        ),
        "aria-label",
    ),
}
RATING_PATTERN = r"([0-9]+(?:\.[0-9]+)?)개를?\s*받았습니다"

LOWEST_POSITIVE, HIGHEST_NEGATIVE = 4, 2

FEED_KEYS = ("app_id", "device")
DEDUP_KEYS = ("review_date", "content_key")
BLOCK_ARRIVAL_COLUMNS = ("seq",)
PAGE_ARRIVAL_COLUMNS = ("page_id", "block_no")


def rating() -> Column:
    """Extract the star rating from ``rating_label``, or null if there is none."""
    return extract_number("rating_label", RATING_PATTERN).alias("rating")


def sentiment() -> Column:
    """Map ``rating`` to "positive", "negative", or null for neutral and unrated reviews."""
    rating_col = col("rating")
    label = when(rating_col >= LOWEST_POSITIVE, "positive").when(
        rating_col <= HIGHEST_NEGATIVE, "negative"
    )
    return label.alias("sentiment")


def sentiment_counts() -> list[Column]:
    """Return aggregate expressions for ``n_reviews``, ``n_positive`` and ``n_negative``."""
    return [
        count("*").alias("n_reviews"),
        count_if(col("rating") >= LOWEST_POSITIVE).alias("n_positive"),
        count_if(col("rating") <= HIGHEST_NEGATIVE).alias("n_negative"),
    ]


def with_review_date(blocks: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        blocks, review_date=parse_korean_date(col("date_text"))
    )


def with_content_key(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("content_key", fingerprint("content"))


def with_period(reviews: DataFrame, periods: Sequence[Period] = PERIODS) -> DataFrame:
    return reviews.withColumn("period", get_period_label(col("review_date"), periods))


def filter_to_periods(
    reviews: DataFrame, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Add the ``period`` label and drop reviews outside all periods."""
    return with_period(reviews, periods).filter(isnotnull("period"))


def deduplicate_reviews(
    reviews: DataFrame, arrival_columns: Sequence[str] = BLOCK_ARRIVAL_COLUMNS
) -> DataFrame:
    """Keep the first occurrence of each review per feed. Requires the ``content_key`` column."""
    return first_per_key(reviews, [*FEED_KEYS, *DEDUP_KEYS], arrival_columns)


def validate_blocks(
    blocks: DataFrame, periods: Sequence[Period] = PERIODS
) -> DataFrame:
    """Parse every raw block and set ``status`` to "ok" or the first validation failure."""
    status = (
        when(isnull("review_date"), "bad_date")
        .when(isnull("content"), "no_content")
        .when(isnull("period"), "too_early")
        .otherwise("ok")
    )
    parsed_blocks = with_period(with_review_date(blocks), periods).withColumn(
        "rating", rating()
    )
    iso_date_col = iso_date(col("review_date")).alias("iso_date")
    return parsed_blocks.select(
        "seq",
        "review_date",
        iso_date_col,
        "rating",
        "period",
        sentiment(),
        status.alias("status"),
    )


def parse_block_reviews(
    blocks: DataFrame, arrival_columns: Sequence[str] = BLOCK_ARRIVAL_COLUMNS
) -> DataFrame:
    """Parse raw blocks into typed reviews, keeping those with a valid date and non-null (possibly empty) content."""
    valid_blocks = with_review_date(blocks.filter(isnotnull("content"))).filter(
        isnotnull("review_date")
    )
    return valid_blocks.select(
        *arrival_columns, *FEED_KEYS, "review_date", rating(), "content"
    )


def parse_page_reviews(pages: DataFrame) -> DataFrame:
    """Parse stored pages into typed reviews. ``block_no`` is 0-based per page and also counts malformed blocks."""
    exploded_blocks = posexplode(
        extract_blocks(col("html"), BLOCK_SELECTOR, BLOCK_FIELDS)
    ).alias("block_no", "block")
    fields = (strip(f"block.{name}").alias(name) for name in BLOCK_FIELDS)
    return parse_block_reviews(
        pages.select("page_id", *FEED_KEYS, exploded_blocks).select(
            *PAGE_ARRIVAL_COLUMNS, *FEED_KEYS, *fields
        ),
        PAGE_ARRIVAL_COLUMNS,
    )


def read_exported_reviews(
    spark: SparkSession,
    app_id: str,
    paths_by_device: Mapping[str, str],
    line_end: str | None = None,
) -> DataFrame:
    """Read an app's typed reviews from one CSV file per device, with ``seq`` increasing in each file's row order.

    The files have a header and the fields date, rating, period and content. Periods are recomputed downstream.
    ``line_end`` is the record separator; by default it is detected from the header line.
    """
    schema = "date date, rating double, period string, content string"
    device_dfs = (
        read_csv(
            spark,
            path,
            schema,
            line_end=line_end or detect_line_ending(spark, path),
            strict=False,
        ).withColumn("device", lit(device))
        for device, path in paths_by_device.items()
    )
    indexed_df = reduce(DataFrame.unionByName, device_dfs).withColumn(
        "seq", monotonically_increasing_id()
    )
    valid_df = indexed_df.filter(isnotnull("date")).withColumns(
        {"app_id": lit(app_id), "review_date": col("date")}
    )
    return valid_df.select(
        *BLOCK_ARRIVAL_COLUMNS,
        *FEED_KEYS,
        "review_date",
        finite_or_null("rating").alias("rating"),
        "content",
    ).fillna("")
