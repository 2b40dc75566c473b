"""Run scripts that modify stored tables and write reports.

A script is TOML, and its queries, conditions and values are Spark SQL::

    [aliases]
    lines = "shop_order_details"

    [[statement]]
    update = "lines"
    set = { quantity = "quantity - 1" }
    where = "quantity > 99"

``create`` and ``report`` take a ``query``; ``insert`` takes a ``query`` and optionally its ``columns``; ``update``
takes ``set`` and optionally ``where``; ``delete`` optionally takes ``where``.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siftwork.operators import changes
from siftwork.progress import phase
from siftwork.sources.outputs import write_report
from siftwork.sources.stored_table import VersionedTable

# Required and optional clauses for each action.
_STATEMENT_CLAUSES = {
    "create": ({"query"}, set()),
    "report": ({"query"}, set()),
    "insert": ({"query"}, {"columns"}),
    "update": ({"set"}, {"where"}),
    "delete": (set(), {"where"}),
}


class StatementResult(NamedTuple):
    """A statement's affected row count and a snapshot of its table or report right after execution."""

    action: str
    name: str
    n_affected: int
    rows: DataFrame


def _parse_action(statement: Mapping) -> str:
    """Return the statement's action. Unknown clauses are rejected so a misspelt ``where`` is not silently ignored."""
    for action, (required, optional) in _STATEMENT_CLAUSES.items():
        if {action, *required} == set(statement) - optional and re.fullmatch(
            r"\w+", statement[action]
        ):
            return action
    raise ValueError(f"This is no valid statement: {statement}")


def _execute_statement(
    action: str, name: str, statement: Mapping, table: VersionedTable
) -> int:
    before_df = table.read()
    if action == "insert":
        changes.insert(
            table,
            table.spark.sql(statement["query"]).toDF(
                *statement.get("columns", before_df.columns)
            ),
        )
        return table.read().count() - before_df.count()
    where = expr(statement.get("where", "true"))
    if action == "delete":
        changes.delete(table, where, name)
        return before_df.count() - table.read().count()
    n_matching = before_df.alias(name).filter(where).count()
    changes.update(
        table,
        {column: expr(value) for column, value in statement["set"].items()},
        where,
        name,
    )
    return n_matching


def run_change_script(
    spark: SparkSession, script: str, sources: Mapping[str, DataFrame], output_dir: str
) -> list[StatementResult]:
    """Run the statements in order, logging and committing each before the next begins.

    A source is copied to ``<output_dir>/tables`` on first write, so the originals are never modified and a rerun
    starts from the same data. Reports are written to ``<output_dir>/reports``. A failed statement changes nothing
    and aborts the script; earlier statements remain committed.
    """
    parsed = tomllib.loads(script)
    statements = [
        (_parse_action(statement), statement)
        for statement in parsed.get("statement", [])
    ]
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    for alias, name in parsed.get("aliases", {}).items():
        spark.table(name).createOrReplaceTempView(alias)

    tables, results = {}, []
    for number, (action, statement) in enumerate(statements, start=1):
        name = statement[action].lower()
        with phase(
            f"Statement {number}",
            " ".join(f"{clause} {value}" for clause, value in statement.items()),
        ):
            if action == "report":
                df = write_report(
                    spark.sql(statement["query"]), f"{output_dir}/reports/{name}"
                )
                results.append(StatementResult(action, name, df.count(), df))
                continue
            if action == "create" or name not in tables:
                source_df = (
                    spark.sql(statement["query"])
                    if action == "create"
                    else spark.table(name)
                )
                tables[name] = changes.create_table_as_select(
                    source_df, f"{output_dir}/tables/{name}"
                )
            table = tables[name]
            n_affected = (
                table.read().count()
                if action == "create"
                else _execute_statement(action, name, statement, table)
            )
            results.append(StatementResult(action, name, n_affected, table.read()))
            results[-1].rows.createOrReplaceTempView(name)
    return results
