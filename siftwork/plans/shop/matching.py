"""Join queries over the shop tables, where join keys may be skewed toward one customer, supplier or product."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from siftwork.operators import joins
from siftwork.plans.shop.selections import JULY_1996
from siftwork.plans.shop.tables import (
    customers,
    read_order_lines,
    read_orders,
    read_products,
    read_suppliers,
)
from siftwork.sources.tables import read_table


def _read_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers(spark, data_dir).select("customer_id", "customer_name")


def _read_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_suppliers(spark, data_dir).select("supplier_id", "supplier_name")


def _read_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_products(spark, data_dir).select("product_id", "product_name")


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to customers to add the customer name."""
    orders = read_orders(spark, data_dir).select(
        "order_id", "customer_id", "order_date"
    )
    joined = joins.with_parent(
        orders, _read_customer_names(spark, data_dir), "customer_id"
    )
    return joined.select("order_id", "customer_id", "customer_name", "order_date")


def supplier_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join suppliers to products. A supplier with no products gets one row with null product columns."""
    products = read_products(spark, data_dir).select(
        "supplier_id", "product_id", "product_name"
    )
    catalog = joins.outer_join_children(
        _read_supplier_names(spark, data_dir), products, "supplier_id"
    )
    return catalog.select("supplier_id", "supplier_name", "product_id", "product_name")


def customer_order_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join customers and orders, labelling each row with its ``match_status``."""
    customer_names = _read_customer_names(spark, data_dir).withColumn(
        "is_customer", lit(True)
    )
    orders = read_orders(spark, data_dir).select("customer_id", "order_id")
    status = (
        when(isnull("order_id"), "customer_only")
        .when(col("is_customer"), "matched")
        .otherwise("order_only")
    )
    joined = joins.outer_join_children(
        customer_names, orders, "customer_id", keep_orphans=True
    )
    return joined.select(
        "customer_id", "order_id", "customer_name", status.alias("match_status")
    )


def city_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer who shares a city, return the number of other customers there and one such neighbour.

    The neighbour is the customer with the city's lowest id, who is in turn paired with the highest id. A self-join
    listing all pairs would grow quadratically with the size of the largest city.
    """
    customers_df = customers(spark, data_dir).select(
        "city", "customer_id", "customer_name"
    )
    customer_struct = struct("customer_id", "customer_name")
    city_stats = customers_df.groupBy("city").agg(
        (count("*") - 1).alias("n_neighbours"),
        F.min(customer_struct).alias("oldest"),
        F.max(customer_struct).alias("newest"),
    )
    has_lowest_id = col("customer_id") == col("oldest.customer_id")
    neighbour = when(has_lowest_id, col("newest")).otherwise(col("oldest"))
    return joins.with_parent(
        customers_df, city_stats.filter(col("n_neighbours") > 0), "city"
    ).select(
        "customer_id",
        "customer_name",
        "city",
        "n_neighbours",
        neighbour.customer_id.alias("neighbour_id"),
        neighbour.customer_name.alias("neighbour_name"),
    )


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who have never placed an order."""
    unmatched_customers = joins.anti_join_children(
        customers(spark, data_dir), read_orders(spark, data_dir), "customer_id"
    )
    return unmatched_customers.select("customer_id", "customer_name", "country")


def customer_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate SQL ``IN`` / ``NOT IN`` for each customer against all orders and against July 1996 orders.

    A guest order has a null customer id, which makes non-matches against its list unknown; those rows are dropped.
    """
    order_filters = {
        "all": lit(True),
        JULY_1996.label: JULY_1996.contains(col("order_date")),
    }
    membership = joins.evaluate_membership(
        customers(spark, data_dir),
        read_orders(spark, data_dir),
        "customer_id",
        order_filters,
    )
    verdict = when(col("is_member"), "in").otherwise("not_in").alias("verdict")
    return membership.filter(isnotnull("is_member")).select(
        "list_name", "customer_id", verdict
    )


def suppliers_with_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each price rule, return the suppliers with at least one matching product."""
    suppliers = _read_supplier_names(spark, data_dir)
    price = col("price")
    # Filter on the raw price to allow predicate pushdown. Both predicates exclude NaN and infinite values.
    rules = {"below_10": (price < 10) & (price > -math.inf), "exactly_22": price == 22}
    return joins.filter_exists(
        suppliers, read_table(spark, data_dir, "shop_products"), "supplier_id", rules
    )


def products_any_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quantity rule, return the products with at least one matching order line."""
    products = _read_product_names(spark, data_dir)
    quantity = col("quantity")
    rules = {
        "exactly_10": quantity == 10,
        "over_99": quantity > 99,
        "over_1000": quantity > 1000,
    }
    return joins.filter_exists(
        products, read_order_lines(spark, data_dir), "product_id", rules
    )


def products_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quantity rule, return any product on every matching order line, or all products if no line matches."""
    products = _read_product_names(spark, data_dir)
    quantity = col("quantity")
    rules = {
        "not_10": quantity != 10,
        "exactly_10": quantity == 10,
        "over_1000": quantity > 1000,
        "negative": quantity < 0,
    }
    return joins.filter_equal_to_all(
        products, read_order_lines(spark, data_dir), "product_id", rules
    )
