"""End-to-end GDP ETL job: validate stored pages, load the cleaned rows, and build reports from the loaded data.

The job overwrites ``rejected_pages``, ``economies``, ``large_economies`` and ``region_top_five`` in its
output folder, so a rerun leaves no stale or duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siftwork.plans.gdp.extract import (
    DEFAULT_LAYOUT,
    STATUS_OK,
    TableLayout,
    economies,
    extract_gdp_figures,
)
from siftwork.plans.gdp.reports import (
    TOP_AVERAGE_COLUMN,
    large_economies,
    region_top_five,
    economies_without_region,
)
from siftwork.progress import phase
from siftwork.sources.json_files import (
    read_json_arrays,
    read_json_lines,
    write_json_arrays,
    write_json_lines,
)
from siftwork.sources.outputs import (
    replace_table,
    run_concurrently,
    write_report,
    write_reports,
)
from siftwork.sources.storage import checkpoint, escape_glob_path

ECONOMY_SCHEMA = "page_id bigint, position int, country string, region string, gdp_usd_billion double"
DEFAULT_TABLE = "countries_by_gdp"


class UnusablePageError(ValueError):
    """Raised when a page fails validation in strict mode."""


@dataclass(frozen=True)
class GdpResults:
    """The stored outputs of an ETL run."""

    rejected_pages: DataFrame
    economies: DataFrame
    large_economies: DataFrame
    region_top_five: DataFrame


def _build_economy_rows(
    figures: DataFrame, country_regions: DataFrame, keep_unknown: bool = True
) -> DataFrame:
    return economies(figures, country_regions, keep_unknown).drop("url", "fetched_at")


def _run_etl(
    pages: DataFrame,
    country_regions: DataFrame,
    folder: str,
    layout: TableLayout,
    strict: bool,
    keep_unknown: bool,
    loader: Callable[[DataFrame, str], DataFrame],
) -> list[DataFrame]:
    """Run the ETL phases and return the stored rejected pages and cleaned rows."""
    with phase("Extract"):
        figures = checkpoint(extract_gdp_figures(pages, layout))
        rejected_pages = figures.filter(col("status") != STATUS_OK).drop("figures")
        if strict and (page := rejected_pages.orderBy("page_id").first()):
            raise UnusablePageError(
                f"Page {page.page_id} of {page.url} is unusable: {page.status}"
            )
    with phase("Transform"):
        economies_df = _build_economy_rows(figures, country_regions, keep_unknown)
    with phase("Load"):
        return run_concurrently(
            pages.sparkSession,
            lambda: write_report(rejected_pages, f"{folder}/rejected_pages"),
            lambda: loader(economies_df, f"{folder}/economies"),
        )


def _write_gdp_reports(
    rejected_pages: DataFrame, loaded_df: DataFrame, folder: str
) -> GdpResults:
    with phase("Report"):
        reports = {
            "large_economies": large_economies(loaded_df),
            "region_top_five": region_top_five(loaded_df),
        }
        return GdpResults(
            rejected_pages,
            loaded_df,
            **write_reports(loaded_df.sparkSession, reports, folder),
        )


def _make_table_loader(table: str) -> Callable[[DataFrame, str], DataFrame]:
    return lambda df, path: replace_table(df, table, ECONOMY_SCHEMA, path)


def run_json_etl(
    pages: DataFrame,
    country_regions: DataFrame,
    folder: str,
    layout: TableLayout = DEFAULT_LAYOUT,
    strict: bool = False,
    keep_unknown: bool = True,
) -> GdpResults:
    """Run the job with a JSON Lines sink. In ``strict`` mode, an invalid page fails the run before any write.

    Countries missing from the lookup use their own name as the region, or null if ``keep_unknown`` is false.
    """

    def load_to_json(df: DataFrame, path: str) -> DataFrame:
        write_json_lines(df, path)
        return read_json_lines(df.sparkSession, escape_glob_path(path), ECONOMY_SCHEMA)

    with phase("GDP job"):
        return _write_gdp_reports(
            *_run_etl(
                pages,
                country_regions,
                folder,
                layout,
                strict,
                keep_unknown,
                load_to_json,
            ),
            folder,
        )


def run_table_etl(
    pages: DataFrame,
    country_regions: DataFrame,
    folder: str,
    table: str = DEFAULT_TABLE,
    layout: TableLayout = DEFAULT_LAYOUT,
    strict: bool = False,
    keep_unknown: bool = True,
) -> GdpResults:
    """Run the job, loading the cleaned rows into the catalog table ``table`` so they can be queried with SQL."""
    loader = _make_table_loader(table)
    with phase("GDP job"):
        return _write_gdp_reports(
            *_run_etl(
                pages, country_regions, folder, layout, strict, keep_unknown, loader
            ),
            folder,
        )


def run_continent_reports(
    pages: DataFrame,
    country_regions: DataFrame,
    folder: str,
    table: str = DEFAULT_TABLE,
    layout: TableLayout = DEFAULT_LAYOUT,
    keep_unknown: bool = False,
    max_display_rows: int = 20,
) -> DataFrame:
    """Load the catalog table, then write and print three reports from it, each sorted by page and rank.

    The reports are ``large`` (large economies), ``unplaced`` (economies with no known continent) and ``regions``
    (regional averages, excluding the ``unplaced`` economies). Print up to ``max_display_rows`` rows of each and
    return their union, with the report name in the ``report`` column.
    """
    sort_columns = ["page_id", "position"]
    written_reports = []
    with phase("GDP job"):
        _, loaded_df = _run_etl(
            pages,
            country_regions,
            folder,
            layout,
            False,
            keep_unknown,
            _make_table_loader(table),
        )
        region_columns = {
            "country": lit(None).cast("string"),
            "gdp_usd_billion": col(TOP_AVERAGE_COLUMN),
        }
        regions = (
            region_top_five(loaded_df)
            .withColumns(region_columns)
            .select(*loaded_df.columns)
        )
        reports = {
            "large": large_economies(loaded_df),
            "unplaced": economies_without_region(loaded_df),
            "regions": regions,
        }
        for name, report in reports.items():
            with phase(f"Report {name}"):
                written_df = write_report(
                    report.orderBy(*sort_columns), f"{folder}/{name}"
                )
                written_reports.append(
                    written_df.select(
                        "page_id", lit(name).alias("report"), *written_df.columns[1:]
                    )
                )
                written_reports[-1].orderBy(*sort_columns).show(
                    max_display_rows, truncate=False
                )
    return reduce(DataFrame.union, written_reports)


def export_economies(
    pages: DataFrame,
    country_regions: DataFrame,
    path: str,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> None:
    """Write the cleaned rows as one JSON array per file, for tools that parse a whole file at once."""
    write_json_arrays(
        _build_economy_rows(extract_gdp_figures(pages, layout), country_regions), path
    )


def read_exported_economies(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``export_economies``, which is enough to build either report without the source pages."""
    return read_json_arrays(spark, escape_glob_path(path), ECONOMY_SCHEMA)
