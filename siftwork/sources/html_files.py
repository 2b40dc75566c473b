"""Reader that loads saved HTML files into a DataFrame of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

_HTTP_OK = 200


def read_html_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file as one row with HTTP status 200, its path as ``url`` and the path hash as ``page_id``."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("page_id"),
        col("_metadata.file_path").alias("url"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        lit(_HTTP_OK).alias("http_status"),
        col("value").alias("html"),
    )
