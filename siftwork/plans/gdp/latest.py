"""Incrementally updated tables of the latest GDP figures and reports.

The latest row is chosen by fetch time, not arrival time. Merges are therefore idempotent, and the result does
not depend on how the pages are ordered or batched.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, struct

from siftwork.operators.ranking import last_per_key
from siftwork.plans.gdp.extract import (
    DEFAULT_LAYOUT,
    TableLayout,
    economies,
    extract_gdp_figures,
)
from siftwork.plans.gdp.reports import TOP_AVERAGE_COLUMN, region_top_five
from siftwork.sources.stored_table import VersionedTable
from siftwork.streaming.feeds import run_stream_to_completion

_RECENCY_COLUMNS = ["fetched_at", "page_id"]


def _figures_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark,
        path,
        "url string, country string, region string, gdp_usd_billion double, page_id bigint, "
        "fetched_at timestamp_ntz",
        combine=partial(
            last_per_key,
            keys=["url", "country"],
            order=[*_RECENCY_COLUMNS, "gdp_usd_billion"],
        ),
    )


def merge_latest_figures(
    pages: DataFrame,
    country_regions: DataFrame,
    path: str,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> None:
    """Upsert a batch of pages into the table of latest figures, keyed by URL and country."""
    figures = economies(extract_gdp_figures(pages, layout), country_regions)
    _figures_table(pages.sparkSession, path).append(figures.drop("position"))


def read_latest_figures(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest figure per URL and country. Countries missing from newer pages keep their last known figure."""
    return _figures_table(spark, path).read()


def _reports_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the reports table. Each page's report is a single row, so a newer page replaces it entirely."""
    return VersionedTable(
        spark,
        f"{folder}/reports",
        "url string, fetched_at timestamp_ntz, page_id bigint, "
        f"regions array<struct<region: string, {TOP_AVERAGE_COLUMN}: double>>",
        combine=partial(last_per_key, keys=["url"], order=_RECENCY_COLUMNS),
    )


def refresh_reports(
    page_stream: DataFrame,
    country_regions: DataFrame,
    folder: str,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> None:
    """Update each URL's regional report with the pages that have arrived since the last run."""
    table = _reports_table(page_stream.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped_by_page = region_top_five(batch_df, ["url", "fetched_at"]).groupBy(
            "url", *_RECENCY_COLUMNS
        )
        table.append(
            grouped_by_page.agg(
                collect_list(struct("region", TOP_AVERAGE_COLUMN)).alias("regions")
            ),
            batch_id,
        )

    economies_stream = economies(
        extract_gdp_figures(page_stream, layout), country_regions
    )
    run_stream_to_completion(economies_stream, folder, write_batch)


def read_current_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the regional report for each URL's latest page with at least one valid row."""
    reports = (
        _reports_table(spark, folder).read().select("url", "page_id", inline("regions"))
    )
    return reports.select("url", "region", "page_id", TOP_AVERAGE_COLUMN)
