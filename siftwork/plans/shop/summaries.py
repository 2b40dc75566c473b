"""Counts, totals and rankings. Rows are aggregated before joins wherever that does not change the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
    when,
)

from siftwork.operators.joins import with_parent
from siftwork.operators.ranking import top_per_group, with_position
from siftwork.plans.shop.tables import (
    customers,
    read_order_lines,
    read_orders,
    read_products,
    read_suppliers,
)
from siftwork.sources.storage import checkpoint


def _price_aggregates() -> list[Column]:
    return [
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("avg_price"),
    ]


def _line_value() -> Column:
    return col("quantity") * col("price")


def _read_priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines and left join the product ``price``, which is null if unknown."""
    prices = read_products(spark, data_dir).select("product_id", "price")
    return with_parent(read_order_lines(spark, data_dir), prices, "product_id", "left")


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the product table in one row: counts, distinct prices, and min, max and average price."""
    return read_products(spark, data_dir).agg(
        count("*").alias("n_products"),
        count("product_name").alias("n_named"),
        count_if(col("price") > 20).alias("n_over_20"),
        count_distinct("price").alias("n_prices"),
        *_price_aggregates(),
    )


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and price statistics per category."""
    return (
        read_products(spark, data_dir)
        .groupBy("category_id")
        .agg(count("*").alias("n_products"), *_price_aggregates())
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line count, quantity and revenue per product, including products with no sales."""
    lines_by_product = read_order_lines(spark, data_dir).groupBy("product_id")
    totals = lines_by_product.agg(
        count("*").alias("n_lines"), F.sum("quantity").alias("quantity")
    )
    return totals.join(read_products(spark, data_dir), "product_id", "right").select(
        "product_id",
        "product_name",
        coalesce("n_lines", lit(0)).alias("n_lines"),
        col("quantity").alias("total_quantity"),
        _line_value().alias("revenue"),
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, quantity and revenue per order, plus a grand total. Sums over no values are null."""
    per_order = (
        _read_priced_order_lines(spark, data_dir)
        .groupBy("order_id")
        .agg(
            count("*").alias("n_lines"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(_line_value()).alias("revenue"),
        )
    )
    grand_total = per_order.agg(
        coalesce(F.sum("n_lines"), lit(0)), F.sum("total_quantity"), F.sum("revenue")
    )
    return per_order.select(lit("order").alias("scope"), "*").union(
        grand_total.select(lit("shop"), lit(None), "*")
    )


def sales_summary(
    spark: SparkSession, data_dir: str, min_bulk_quantity: int = 100
) -> DataFrame:
    """Summarise all order lines in one row: the order date range and the total, bulk and average quantities."""
    quantity = col("quantity")
    per_order = (
        read_order_lines(spark, data_dir)
        .groupBy("order_id")
        .agg(
            count(quantity).alias("n"),
            F.sum(quantity).alias("quantity"),
            F.sum(when(quantity >= min_bulk_quantity, quantity)).alias("bulk_quantity"),
        )
    )
    return per_order.join(read_orders(spark, data_dir), "order_id", "left").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(quantity).alias("total_quantity"),
        F.sum("bulk_quantity").alias("bulk_quantity"),
        try_divide(F.sum(quantity), F.sum("n")).alias("avg_quantity"),
    )


def employee_orders(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("Germany", "UK"),
    threshold: int = 10,
) -> DataFrame:
    """Return the employees with more than ``threshold`` orders from customers in ``countries``."""
    assigned_orders = read_orders(spark, data_dir).filter(isnotnull("employee_id"))
    filtered_customers = customers(spark, data_dir).filter(
        col("country").isin(*countries)
    )
    per_customer = (
        assigned_orders.groupBy("employee_id", "customer_id")
        .count()
        .join(filtered_customers, "customer_id")
    )
    counts = per_customer.groupBy("employee_id").agg(F.sum("count").alias("n_orders"))
    return counts.filter(col("n_orders") > threshold)


def lines_per_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per supplier name. Lines with no matching product or supplier are grouped under null."""
    total_lines = F.sum("n_lines").alias("n_lines")
    per_product = (
        read_order_lines(spark, data_dir)
        .groupBy("product_id")
        .agg(count("*").alias("n_lines"))
    )
    per_supplier = per_product.join(
        read_products(spark, data_dir), "product_id", "left"
    ).groupBy("supplier_id")
    supplier_counts = per_supplier.agg(total_lines).join(
        read_suppliers(spark, data_dir), "supplier_id", "left"
    )
    return supplier_counts.groupBy("supplier_name").agg(total_lines)


def customers_per_country(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Return the countries with more than ``threshold`` customers, ranked by customer count."""
    counts = (
        customers(spark, data_dir)
        .groupBy("country")
        .agg(count("*").alias("n_customers"))
    )
    filtered_counts = counts.filter(col("n_customers") > threshold)
    ranked = with_position(
        filtered_counts, [desc("n_customers"), asc_nulls_first("country")]
    )
    return ranked.withColumn("position", col("position").cast("int"))


def frequent_buyers(
    spark: SparkSession, data_dir: str, threshold: int = 10
) -> DataFrame:
    """Return the customer names with more than ``threshold`` orders, and their first and last order dates."""
    per_customer = (
        read_orders(spark, data_dir)
        .groupBy("customer_id")
        .agg(
            count("*").alias("n"),
            F.min("order_date").alias("earliest"),
            F.max("order_date").alias("latest"),
        )
    )
    return (
        per_customer.join(
            customers(spark, data_dir).filter(isnotnull("customer_name")), "customer_id"
        )
        .groupBy("customer_name")
        .agg(
            F.sum("n").alias("n_orders"),
            F.min("earliest").alias("first_order_date"),
            F.max("latest").alias("last_order_date"),
        )
        .filter(col("n_orders") > threshold)
    )


def country_best_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's buyer count and the average spend of its top five buyers."""
    total_spend = F.sum("spend").alias("spend")
    order_lines = _read_priced_order_lines(spark, data_dir)
    per_order = (
        order_lines.select("order_id", _line_value().alias("spend"))
        .dropna()
        .groupBy("order_id")
        .agg(total_spend)
    )
    per_customer = (
        per_order.join(read_orders(spark, data_dir), "order_id")
        .groupBy("customer_id")
        .agg(total_spend)
    )
    customers_with_country = customers(spark, data_dir).filter(isnotnull("country"))
    buyers = checkpoint(
        per_customer.join(customers_with_country, "customer_id").select(
            "country", "spend"
        )
    )

    top_buyers = top_per_group(buyers, ["country"], [desc("spend")], 5)
    averages = top_buyers.groupBy("country").agg(
        avg("spend").alias("top_five_avg_spend")
    )
    return (
        buyers.groupBy("country")
        .agg(count("*").alias("n_buyers"))
        .join(averages, "country")
    )
