"""Write job results as Parquet reports and catalog tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftwork.sources.storage import escape_glob_path, prepare_output_path

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the report as Parquet, and return a DataFrame that reads the written files."""
    report.write.parquet(prepare_output_path(report.sparkSession, path))
    return report.sparkSession.read.schema(report.schema).parquet(
        escape_glob_path(path)
    )


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each report to ``<output_dir>/<name>``, and return DataFrames that read the written files."""
    writes = (
        partial(write_report, report, f"{output_dir}/{name}")
        for name, report in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, *writes)))


def replace_table(df: DataFrame, name: str, schema: str, path: str) -> DataFrame:
    """Create or replace the catalog table ``name`` at ``path`` with the given schema, and return it."""
    typed_df = df.to(StructType.fromDDL(schema))
    typed_df.write.saveAsTable(
        name,
        format="parquet",
        mode="overwrite",
        path=prepare_output_path(df.sparkSession, path),
    )
    return df.sparkSession.table(name)
