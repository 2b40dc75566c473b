"""Load the shop tables with referential integrity: every foreign key is null or references a loaded row.

Within its output folder, the job overwrites ``loaded`` (same layout as the input), ``set_aside`` and ``counts``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from siftwork.operators.joins import with_parent
from siftwork.plans.shop.tables import TABLE_NAMES
from siftwork.progress import phase
from siftwork.sources.outputs import run_concurrently, write_reports
from siftwork.sources.storage import checkpoint, scratch_folder
from siftwork.sources.tables import read_table


@dataclass(frozen=True)
class LoadResults:
    """The outputs written by a load: each table's full rejected rows with their ``reason``, and its row counts."""

    set_aside: dict[str, DataFrame]
    counts: DataFrame


def _with_rejection_reason(child_df: DataFrame, **parents: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for valid rows. A missing parent takes precedence over a rejected one.

    Each parent's keyword sets its join key, such as ``order`` for ``order_id``. Parents need their own ``reason``.
    """
    joined = child_df
    for entity, parent_df in parents.items():
        parent_status = parent_df.select(
            f"{entity}_id", isnull("reason").alias(f"{entity}_loads")
        )
        joined = with_parent(joined, parent_status, f"{entity}_id", "left")
    unknown_reasons = (
        when(isnotnull(f"{entity}_id") & isnull(f"{entity}_loads"), f"unknown_{entity}")
        for entity in parents
    )
    rejected_reasons = (
        when(~col(f"{entity}_loads"), f"rejected_{entity}") for entity in parents
    )
    return checkpoint(
        joined.select(
            *child_df.columns,
            coalesce(*unknown_reasons, *rejected_reasons).alias("reason"),
        )
    )


def run_load(spark: SparkSession, data_dir: str, folder: str) -> LoadResults:
    """Load the five tables, rejecting orphan rows and any rows that depend on them."""
    customers, suppliers, products, orders, order_lines = (
        read_table(spark, data_dir, name) for name in TABLE_NAMES
    )
    customers, suppliers = (
        df.withColumn("reason", lit(None).cast("string"))
        for df in (customers, suppliers)
    )
    with phase("Check references"):
        products, orders = run_concurrently(
            spark,
            lambda: _with_rejection_reason(products, supplier=suppliers),
            lambda: _with_rejection_reason(orders, customer=customers),
        )
        order_lines = _with_rejection_reason(
            order_lines, order=orders, product=products
        )

    checked_tables = dict(
        zip(TABLE_NAMES, (customers, suppliers, products, orders, order_lines))
    )
    count_exprs = count_if(isnull("reason")).alias("n_loaded"), count("reason").alias(
        "n_set_aside"
    )
    counts = (
        df.select(lit(name).alias("table_name"), *count_exprs)
        for name, df in checked_tables.items()
    )
    valid_outputs = {
        f"loaded/{name}.parquet": df.filter("reason IS NULL").drop("reason")
        for name, df in checked_tables.items()
    }
    rejected_outputs = {
        f"set_aside/{name}": checked_tables[name].dropna(subset="reason")
        for name in TABLE_NAMES[2:]
    }
    with phase("Load"):
        written = write_reports(
            spark,
            {
                **valid_outputs,
                **rejected_outputs,
                "counts": reduce(DataFrame.union, counts),
            },
            folder,
        )
    return LoadResults(
        {name: written[f"set_aside/{name}"] for name in TABLE_NAMES[2:]},
        written["counts"],
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and count the rejected rows by table, order, product and reason."""
    rejected_by_table = run_load(
        spark, data_dir, scratch_folder(spark, "shop-load")
    ).set_aside
    tagged_dfs = (
        df.withColumn("table_name", lit(name)) for name, df in rejected_by_table.items()
    )
    rejected_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return rejected_df.groupBy("table_name", "order_id", "product_id", "reason").agg(
        count("*").alias("n_rows")
    )
