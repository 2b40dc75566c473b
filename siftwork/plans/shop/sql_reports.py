"""Shop queries and reports written in Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from siftwork.plans.shop.tables import TABLE_NAMES, customers
from siftwork.progress import phase
from siftwork.sources.sql_scripts import run_script
from siftwork.sources.storage import scratch_folder
from siftwork.sources.tables import read_table

CUSTOMER_BY_NAME = "SELECT * FROM {customers} WHERE customer_name = ?"

# A plain name, a name with a quote, and a SQL injection payload that would match every row if interpolated.
LOOKUP_NAMES = ("Alder Pantry", "O'Varn & Sons", "x' OR '1'='1")


def look_up_customers(
    spark: SparkSession, data_dir: str, names: Sequence[str] = LOOKUP_NAMES
) -> DataFrame:
    """Look up customers by exact name. Names are bound as query parameters to prevent SQL injection."""
    customers_df = customers(spark, data_dir)
    matches = (
        spark.sql(CUSTOMER_BY_NAME, args=[name], customers=customers_df)
        for name in dict.fromkeys(names)
    )
    return reduce(DataFrame.union, matches, customers_df.limit(0))


def run_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    script: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write each report in ``script`` (default: the bundled reports.sql) under ``folder`` and return their sizes."""
    script = script or files(__package__).joinpath("reports.sql").read_text(
        encoding="utf-8"
    )
    tables = {name: read_table(spark, data_dir, name) for name in TABLE_NAMES}
    with phase("SQL reports"):
        return run_script(
            spark,
            script,
            tables,
            folder or scratch_folder(spark, "shop-reports"),
            parameters,
        )
