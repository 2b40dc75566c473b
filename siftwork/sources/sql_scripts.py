"""Run scripts of named SQL reports against temporary views."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from siftwork.progress import phase
from siftwork.sources.outputs import run_concurrently, write_report

_REPORT_HEADER_PATTERN = re.compile(r"^-- report: (\w+)[ \t\r]*$", re.MULTILINE)


def parse_named_statements(script: str) -> dict[str, str]:
    """Split a script into statements keyed by name. Each must follow a line like ``-- report: idle_customers``."""
    _, *parts = _REPORT_HEADER_PATTERN.split(script)
    names, statements = parts[::2], parts[1::2]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            "A script needs a '-- report: name' line before each statement, each name once"
        )
    return dict(zip(names, statements))


def run_script(
    spark: SparkSession,
    script: str,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``tables`` as views, write each report to ``<output_dir>/<name>`` and return per-report row counts.

    ``parameters`` are bound to markers like ``:country`` and are never interpreted as SQL. All statements are
    analyzed before any report is written, and each is logged.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    statements = parse_named_statements(script)
    reports = {
        name: spark.sql(statement, parameters) for name, statement in statements.items()
    }

    def run_report(name: str) -> DataFrame:
        with phase(f"Report {name}", statements[name]):
            written_df = write_report(reports[name], f"{output_dir}/{name}")
        return written_df.select(lit(name).alias("report"), count("*").alias("n_rows"))

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(run_report, name) for name in reports)),
    )
