"""Single-table queries that filter, label, union or sort rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    isnull,
    lit,
    when,
)

from siftwork.functions.patterns import glob, like_ascii
from siftwork.functions.text import join_fields
from siftwork.operators.admission import Period
from siftwork.operators.columns import explode_matching_rules
from siftwork.operators.ranking import with_position
from siftwork.plans.shop.tables import (
    customers,
    read_orders,
    read_products,
    read_suppliers,
)

JULY_1996 = Period("july_1996", date(1996, 7, 1), date(1996, 7, 31))


def customer_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in each marketing segment. A null satisfies neither a predicate nor its negation."""
    country, city = col("country"), col("city")
    starts_with_g, starts_with_r = (
        like_ascii(col("customer_name"), pattern) for pattern in ("G%", "R%")
    )
    in_spain = country == "Spain"
    in_core_market = country.isin("Germany", "France", "UK")
    segments = {
        "mexico": country == "Mexico",
        "rio": (country == "Brazil") & (city == "Rio de Janeiro"),
        "germany_or_spain": (country == "Germany") | in_spain,
        "any_of_three": (city == "Berlin") | starts_with_g | (country == "Norway"),
        "grouped": in_spain & (starts_with_g | starts_with_r),
        "ungrouped": (in_spain & starts_with_g) | starts_with_r,
        "not_spain": ~in_spain,
        "in_list": in_core_market,
        "not_in_list": ~in_core_market,
        "other_city": ~city.isin("Paris", "London"),
    }
    return explode_matching_rules(customers(spark, data_dir), segments).select(
        "rule", "customer_id"
    )


def customer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers matching each wildcard pattern on name, city or country."""
    name = col("customer_name")
    name_patterns = ("a%", "ä%", "La%", "%a", "b%s", "%or%", "a__%", "_r%")
    rules = {
        **{pattern: like_ascii(name, pattern) for pattern in name_patterns},
        "not A%": ~like_ascii(name, "A%"),
        **{pattern: like_ascii(col("city"), pattern) for pattern in ("%on%", "l_nd__")},
        "Spain": like_ascii(col("country"), "Spain"),
        **{
            pattern: glob(name, pattern)
            for pattern in ("[bspBSP]*", "[a-fA-F]*", "[a-f]*")
        },
    }
    return explode_matching_rules(customers(spark, data_dir), rules).select(
        "rule", "customer_id"
    )


def product_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products inside and outside a price range and a name range. Bounds are inclusive."""
    in_price_range = col("price").between(10, 20)
    in_name_range = col("product_name").between("Geitost", "Louisiana Hot Spiced Okra")
    rules = {
        "price_in": in_price_range,
        "price_out": ~in_price_range,
        "price_out_category": ~in_price_range & col("category_id").isin(1, 2, 3),
        "name_in": in_name_range,
        "name_out": ~in_name_range,
    }
    return explode_matching_rules(read_products(spark, data_dir), rules).select(
        "rule", "product_id", "product_name", "price"
    )


def orders_in_month(
    spark: SparkSession, data_dir: str, period: Period = JULY_1996
) -> DataFrame:
    """Return the orders whose order date falls within ``period``."""
    return read_orders(spark, data_dir).filter(period.contains(col("order_date")))


def mailing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mailing list with one-line addresses, a fallback addressee and a flag for incomplete records."""
    address_cols = ("address", "postal_code", "city", "country")
    return customers(spark, data_dir).select(
        col("customer_id").alias("id"),
        col("customer_name").alias("customer"),
        join_fields(", ", *address_cols).alias("mailing_address"),
        coalesce("contact_name", "customer_name").alias("addressee"),
        greatest(*map(isnull, address_cols)).alias("has_gaps"),
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as low, medium or high cost. A null price is classified as high cost."""
    price = col("price")
    band = (
        when(price < 20, "Low Cost")
        .when(price <= 50, "Medium Cost")
        .otherwise("High Cost")
    )
    return read_products(spark, data_dir).select(
        "product_id", "product_name", price, band.alias("price_category")
    )


def products_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products priced above the average."""
    products = read_products(spark, data_dir).select(
        "product_id", "product_name", "price"
    )
    # Clamp to the minimum: when all prices are equal, rounding error can put the mean just below them.
    avg_price = products.agg(greatest(avg("price"), F.min("price"))).scalar()
    return products.withColumn("average_price", avg_price).filter(
        col("price") > col("average_price")
    )


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of customer and supplier contacts, tagged by partner type."""

    def select_contacts(partners: DataFrame, partner_type: str) -> DataFrame:
        return partners.select(
            lit(partner_type).alias("partner_type"), "contact_name", "city", "country"
        )

    supplier_contacts = select_contacts(read_suppliers(spark, data_dir), "Supplier")
    return (
        select_contacts(customers(spark, data_dir), "Customer")
        .union(supplier_contacts)
        .distinct()
    )


def _read_partner_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    location_cols = ("city", "country")
    return (
        customers(spark, data_dir)
        .select(*location_cols)
        .union(read_suppliers(spark, data_dir).select(*location_cols))
    )


def partner_places(
    spark: SparkSession, data_dir: str, country: str = "Germany"
) -> DataFrame:
    """Return the location of every customer and supplier in ``country``, including duplicates."""
    return _read_partner_locations(spark, data_dir).filter(col("country") == country)


def partner_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer and supplier countries with their sort position, nulls first."""
    return with_position(
        _read_partner_locations(spark, data_dir).select("country").distinct(),
        ["country"],
    )


def products_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by price descending, nulls last."""
    products = read_products(spark, data_dir).select(
        "product_id", "product_name", "price"
    )
    return with_position(products, [desc_nulls_last("price"), "product_id"])


def customers_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by country ascending, then name descending."""
    customers_df = customers(spark, data_dir).select(
        "customer_id", "country", "customer_name"
    )
    return with_position(
        customers_df,
        [asc_nulls_first("country"), desc_nulls_last("customer_name"), "customer_id"],
    )
