"""Maintenance jobs for the shop tables. Source tables are read-only; changes are applied to a stored copy."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from siftwork.operators.change_scripts import StatementResult, run_change_script
from siftwork.operators.changes import create_table_as_select, insert_with_keys
from siftwork.plans.shop.tables import TABLE_NAMES, customers, read_suppliers
from siftwork.progress import phase
from siftwork.sources.storage import scratch_folder
from siftwork.sources.stored_table import VersionedTable
from siftwork.sources.tables import read_table


def import_suppliers(
    customer_table: VersionedTable, suppliers: DataFrame, backup_path: str
) -> VersionedTable:
    """Back up the customer table, then insert the suppliers with new keys assigned in ``supplier_id`` order.

    Returns the backup table.
    """
    with phase("Backup"):
        backup = create_table_as_select(customer_table.read(), backup_path)
    with phase("Import"):
        columns = [col("supplier_name").alias("customer_name"), "city", "country"]
        insert_with_keys(
            customer_table, suppliers, columns, key="customer_id", order=["supplier_id"]
        )
    return backup


def backup_and_import(
    spark: SparkSession, data_dir: str, country: str = "Germany"
) -> DataFrame:
    """Import one country's suppliers into a copy of the customer table, and return the backup and the result."""
    folder = scratch_folder(spark, "shop-import")
    customer_table = create_table_as_select(
        customers(spark, data_dir), f"{folder}/customers"
    )
    suppliers = read_suppliers(spark, data_dir).filter(col("country") == country)
    backup = import_suppliers(customer_table, suppliers, f"{folder}/backup")
    return (
        backup.read()
        .select(lit("backup").alias("table_name"), "*")
        .union(customer_table.read().select(lit("customers"), "*"))
    )


def run_changes(
    spark: SparkSession, data_dir: str, folder: str, script: str | None = None
) -> list[StatementResult]:
    """Run a change script on copies of the shop tables. The default script archives old order lines."""
    script = script or files(__package__).joinpath("archive_lines.toml").read_text(
        encoding="utf-8"
    )
    return run_change_script(
        spark,
        script,
        {name: read_table(spark, data_dir, name) for name in TABLE_NAMES},
        folder,
    )


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old order lines and return each statement's affected and resulting row counts and total quantity."""
    totals = (
        result.rows.select(
            lit(statement_no).alias("statement_no"),
            lit(result.n_affected).cast("bigint").alias("n_affected"),
            count("*").alias("n_rows"),
            F.sum("quantity").alias("total_quantity"),
        )
        for statement_no, result in enumerate(
            run_changes(spark, data_dir, scratch_folder(spark, "shop-script")), start=1
        )
    )
    return reduce(DataFrame.union, totals)
