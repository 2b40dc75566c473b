"""Extract the GDP table from stored pages and clean its rows.

Each page is parsed, cleaned and ranked within a single row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from siftwork.functions.dates import format_long_timestamp
from siftwork.functions.numbers import parse_amount, round_half_even
from siftwork.operators.columns import with_columns_evaluated_once
from siftwork.operators.lookup import with_lookup_value
from siftwork.session import apply_missing_settings
from siftwork.sources.html_tables import (
    extract_table_by_caption,
    get_cell_by_header,
    find_header_by_prefix,
)

STATUS_OK = "ok"
_MIN_HTTP_ERROR_STATUS = 400
_MILLIONS_PER_BILLION = 1000
# Spark's default Arrow batch size suits small rows; it would send each Python worker thousands of pages at once.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


@dataclass(frozen=True)
class TableLayout:
    """Rules for identifying the target table and its columns. Amount headers include a year, so match by prefix."""

    caption_phrase: str = "GDP forecast"
    caption_phrase_any_case: str = "by country"
    amount_prefix: str = "IMF"
    country_header: str = "Country/Territory"
    total_row: str = "World"

    def is_wanted(self, caption: str) -> bool:
        return (
            self.caption_phrase in caption
            and self.caption_phrase_any_case.lower() in caption.lower()
        )


DEFAULT_LAYOUT = TableLayout()


def parse_pages(pages: DataFrame, layout: TableLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse each page's ``html`` into its table's ``caption``, ``header``, ``records`` and ``amount_header``.

    ``status`` is "ok" or the first validation failure. Invalid pages never fail the job.
    As a side effect, this limits the session's Arrow batches to about 4 MB unless a limit is already set.
    """
    apply_missing_settings(pages.sparkSession, _ARROW_BATCH_SETTINGS)
    is_http_error = col("http_status") >= _MIN_HTTP_ERROR_STATUS
    table = extract_table_by_caption(
        when(~is_http_error, col("html")), layout.is_wanted
    )
    status = (
        when(is_http_error, "http_error")
        .when(isnull("caption"), "no_table")
        .when(isnull("header"), "no_rows")
        .when(isnull("amount_header"), "no_imf_column")
        .when(~array_contains("header", layout.country_header), "no_country_column")
        .otherwise(STATUS_OK)
    )
    return (
        with_columns_evaluated_once(pages, table=table)
        .select("page_id", "url", "fetched_at", "http_status", "table.*")
        .withColumn(
            "amount_header", find_header_by_prefix(col("header"), layout.amount_prefix)
        )
        .withColumn("status", status)
    )


def page_report(parsed_pages: DataFrame) -> DataFrame:
    """Summarize each page's parse results and validation status."""
    return parsed_pages.select(
        "page_id",
        format_long_timestamp(col("fetched_at")).alias("fetched_stamp"),
        "status",
        "caption",
        col("amount_header").alias("imf_header"),
        array_size("records").alias("n_records"),
    )


def table_rows(parsed_pages: DataFrame) -> DataFrame:
    """Explode to one row per record: ``page_id``, 1-based ``row_no``, the page's ``header`` and the ``cells``."""
    records = parsed_pages.select(
        "page_id", "header", posexplode("records").alias("row_no", "cells")
    )
    return records.withColumn("row_no", col("row_no") + 1)


def source_estimates(
    parsed_pages: DataFrame,
    sources: Mapping[str, str],
    layout: TableLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return each record's ``country`` and one amount per source. ``sources`` maps column names to header prefixes."""
    header, cells = col("header"), col("cells")
    country = get_cell_by_header(header, cells, lit(layout.country_header))
    records_with_headers = table_rows(parsed_pages).withColumns(
        {
            name: find_header_by_prefix(header, prefix)
            for name, prefix in sources.items()
        }
    )
    amounts = (
        parse_amount(get_cell_by_header(header, cells, col(name))).alias(name)
        for name in sources
    )
    return records_with_headers.select(
        "page_id", "row_no", country.alias("country"), *amounts
    )


def with_region(
    countries: DataFrame, country_regions: DataFrame, keep_unknown: bool = True
) -> DataFrame:
    """Add ``matched_by``, ``known_region`` and ``region`` for each ``country``.

    With ``keep_unknown``, unmatched countries use their own name as the region so they still appear in reports.
    """
    lookup = country_regions.select("country_alias", "name_pattern", "region").toDF(
        "alias", "pattern", "value"
    )
    region = (
        coalesce("known_region", "country") if keep_unknown else col("known_region")
    )
    return with_lookup_value(countries, "country", lookup, "known_region").withColumn(
        "region", region
    )


def extract_gdp_figures(
    pages: DataFrame, layout: TableLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each page's ``status`` and ``figures``, an array of countries sorted by descending GDP.

    Ties keep their table order. The total row and records with a missing country or unparseable amount are
    dropped. Invalid pages have no figures.
    """
    header = col("header")

    def to_raw_record(cells: Column) -> Column:
        return struct(
            get_cell_by_header(header, cells, lit(layout.country_header)).alias(
                "country"
            ),
            get_cell_by_header(header, cells, col("amount_header")).alias("amount"),
        )

    def to_sortable_figure(record: Column, row_no: Column) -> Column:
        gdp_billions = round_half_even(
            parse_amount(record.amount) / _MILLIONS_PER_BILLION, 2
        )
        return struct(
            gdp_billions.alias("gdp"),
            (-row_no).alias("earliness"),
            record.country.alias("country"),
        )

    figures = F.filter(
        transform(transform("records", to_raw_record), to_sortable_figure),
        lambda figure: figure.gdp.isNotNull() & (figure.country != layout.total_row),
    )
    sorted_figures = sort_array(figures, asc=False).alias("figures")
    return parse_pages(pages, layout).select(
        "page_id", "url", "fetched_at", "status", sorted_figures
    )


def economies(
    figures: DataFrame, country_regions: DataFrame, keep_unknown: bool = True
) -> DataFrame:
    """Explode ``extract_gdp_figures`` output to one row per figure, adding ``region`` and 0-based page ``position``."""
    # A non-outer explode would evaluate the figures a second time to check for empty arrays.
    exploded_df = figures.select(
        "page_id",
        "url",
        "fetched_at",
        posexplode_outer("figures").alias("position", "figure"),
    )
    flattened_df = exploded_df.filter(isnotnull("position")).withColumns(
        {"country": col("figure.country"), "gdp_usd_billion": col("figure.gdp")}
    )
    return with_region(
        flattened_df.drop("figure"), country_regions, keep_unknown
    ).select(
        "page_id",
        "url",
        "fetched_at",
        "position",
        "country",
        "region",
        "gdp_usd_billion",
    )
