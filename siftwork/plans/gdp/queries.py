"""GDP queries over the tables ``gdp_pages`` and ``country_regions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from siftwork.plans.gdp import etl, extract
from siftwork.plans.gdp.reports import large_economies
from siftwork.sources.html_tables import record_to_map
from siftwork.sources.storage import scratch_folder
from siftwork.sources.tables import read_table, repartition_small_input

# Maps each publisher's output column name to the prefix of its table header.
SOURCES = {
    "imf": "IMF",
    "trade_bank": "Trade Bank",
    "statistics_union": "Statistics Union",
}


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "gdp_pages"))


def _read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_regions")


def page_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored page is valid, and why not, to help detect changes in the source."""
    return extract.page_report(extract.parse_pages(_read_pages(spark, data_dir)))


def table_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw cell of each page's table with its column header."""
    records = extract.table_rows(extract.parse_pages(_read_pages(spark, data_dir)))
    cells = explode(record_to_map(col("header"), col("cells"))).alias("header", "cell")
    return records.select("page_id", "row_no", cells)


def source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one estimate column per publisher, in millions, regardless of header order and year."""
    return extract.source_estimates(
        extract.parse_pages(_read_pages(spark, data_dir)), SOURCES
    )


def region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and region for each country spelling, to reveal gaps in the lookup table."""
    records = extract.source_estimates(
        extract.parse_pages(_read_pages(spark, data_dir)), sources={}
    )
    country_counts = (
        records.groupBy("country").agg(count("*").alias("n_records")).dropna()
    )
    return extract.with_region(country_counts, _read_regions(spark, data_dir))


def etl_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job with JSON output and return the cleaned rows it wrote."""
    folder = scratch_folder(spark, "gdp-json")
    return etl.run_json_etl(
        _read_pages(spark, data_dir), _read_regions(spark, data_dir), folder
    ).economies


def etl_region_top_five(
    spark: SparkSession, data_dir: str, table: str = etl.DEFAULT_TABLE
) -> DataFrame:
    """Overwrite a catalog table with the cleaned rows and return the mean GDP of each region's top five economies."""
    folder = scratch_folder(spark, "gdp-table")
    return etl.run_table_etl(
        _read_pages(spark, data_dir), _read_regions(spark, data_dir), folder, table
    ).region_top_five


def continent_reports(
    spark: SparkSession, data_dir: str, table: str = etl.DEFAULT_TABLE
) -> DataFrame:
    """Report large economies, countries with no known continent, and a regional ranking that excludes the latter."""
    folder = scratch_folder(spark, "gdp-continents")
    return etl.run_continent_reports(
        _read_pages(spark, data_dir), _read_regions(spark, data_dir), folder, table
    )


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned rows as JSON arrays and report the large economies using only the exported files."""
    path = scratch_folder(spark, "gdp-export")
    etl.export_economies(
        _read_pages(spark, data_dir), _read_regions(spark, data_dir), path
    )
    return large_economies(etl.read_exported_economies(spark, path))
