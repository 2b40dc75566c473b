"""Reports on the cleaned GDP rows, computed separately for each page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, row_number

from siftwork.functions.numbers import rounded_mean
from siftwork.operators.ranking import top_per_group

LARGE_ECONOMY_BILLIONS = 100
TOP_AVERAGE_COLUMN = "top_five_avg_gdp_usd_billion"
_TOP_ECONOMIES = 5


def large_economies(
    df: DataFrame, min_gdp_billions: float = LARGE_ECONOMY_BILLIONS
) -> DataFrame:
    """Filter to rows with a GDP of at least ``min_gdp_billions``. These rank highest, so positions stay contiguous."""
    return df.filter(col("gdp_usd_billion") >= min_gdp_billions)


def economies_without_region(df: DataFrame) -> DataFrame:
    """Filter to rows with a null region and renumber ``position`` within each page."""
    position = row_number().over(Window.partitionBy("page_id").orderBy("position")) - 1
    return df.filter(isnull("region")).withColumn("position", position)


def region_top_five(df: DataFrame, extra_page_columns: Sequence[str] = ()) -> DataFrame:
    """Return the mean GDP of each region's five largest economies, ranked within each page as ``position``.

    ``extra_page_columns`` are additional page-level columns to keep. All three steps share one shuffle by page.
    """
    group_keys = ["page_id", *extra_page_columns, "region"]
    partitioned_df = df.filter(isnotnull("region")).repartition("page_id")
    region_means = (
        top_per_group(
            partitioned_df, group_keys, [desc("gdp_usd_billion")], _TOP_ECONOMIES
        )
        .groupBy(*group_keys)
        .agg(
            count("*").cast("int").alias("n_countries"),
            rounded_mean("gdp_usd_billion", 2).alias(TOP_AVERAGE_COLUMN),
        )
    )
    rank_window = Window.partitionBy("page_id").orderBy(
        desc(TOP_AVERAGE_COLUMN), "region"
    )
    return region_means.withColumn("position", row_number().over(rank_window) - 1)
