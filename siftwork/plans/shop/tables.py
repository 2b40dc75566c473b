"""Readers for the shop tables. Foreign keys may be null or orphaned, and string comparisons are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwork.functions.numbers import finite_or_null
from siftwork.sources.tables import read_table

TABLE_NAMES = (
    "shop_customers",
    "shop_suppliers",
    "shop_products",
    "shop_orders",
    "shop_order_details",
)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_customers")


def read_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_suppliers")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products, replacing NaN and infinite prices with null."""
    return read_table(spark, data_dir, "shop_products").withColumn(
        "price", finite_or_null("price")
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_order_details")
