"""Input table schemas and readers, and a helper for building small DataFrames from literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwork.sources.storage import input_sizes

SCHEMAS = {
    "cars": (
        "car_id bigint, model string, mpg double, cyl int, disp double, hp int, drat double, wt double, "
        "qsec double, vs int, am int, gear int, carb int, wheels int, co2 double"
    ),
    "country_regions": "country_alias string, name_pattern string, region string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "gdp_pages": "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
    "lexicon": "form string, tag string",
    "review_blocks": (
        "seq bigint, app_id string, device string, date_text string, rating_label string, content string"
    ),
    "review_pages": "page_id bigint, app_id string, device string, fetched_at timestamp_ntz, html string",
    "shop_customers": (
        "customer_id bigint, customer_name string, contact_name string, address string, city string, "
        "postal_code string, country string"
    ),
    "shop_order_details": "order_id bigint, product_id bigint, quantity int",
    "shop_orders": (
        "order_id bigint, customer_id bigint, employee_id bigint, order_date date, shipper_id bigint"
    ),
    "shop_products": (
        "product_id bigint, product_name string, supplier_id bigint, category_id bigint, price double"
    ),
    "shop_suppliers": (
        "supplier_id bigint, supplier_name string, contact_name string, city string, country string"
    ),
    "tweets": "tweet_id bigint, target int, date_text string, flag string, user_name string, text string",
}

# Repartition only within this per-core size range: less data is not worth a task, and Spark splits larger inputs.
_MIN_BYTES_PER_CORE = 128 << 10
_MAX_BYTES_PER_CORE = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across cores before expensive per-row work, such as parsing text.

    An input with enough files or bytes to use all cores is returned unchanged, avoiding a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = input_sizes(df, max_files=parallelism - 1)
    if file_sizes is None or sum(file_sizes) >= parallelism * _MAX_BYTES_PER_CORE:
        return df
    num_partitions = min(parallelism, sum(file_sizes) // _MIN_BYTES_PER_CORE)
    return df.repartition(num_partitions) if num_partitions > len(file_sizes) else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so that the planner knows its exact size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
