"""INSERT, UPDATE and DELETE on a stored table. Each change is committed atomically."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from siftwork.operators.ranking import Order, with_position
from siftwork.sources.stored_table import VersionedTable
from siftwork.sources.tables import create_small_dataframe


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"The table has no columns named {missing}")


def create_table_as_select(df: DataFrame, path: str) -> VersionedTable:
    """Create a stored table at ``path`` with the columns and data of ``df`` (CREATE TABLE AS SELECT)."""
    table = VersionedTable(df.sparkSession, path, df.schema.toNullable().toDDL())
    table.replace(df)
    return table


def insert(table: VersionedTable, df: DataFrame) -> None:
    """Append rows by column name; omitted columns become null."""
    target_df = table.read()
    _require_columns(target_df, df.columns)
    table.append(target_df.limit(0).unionByName(df, allowMissingColumns=True))


def insert_with_keys(
    table: VersionedTable,
    df: DataFrame,
    columns: Sequence[Column | str],
    key: str,
    order: Order,
) -> None:
    """Append ``columns`` of ``df`` with sequential keys assigned in ``order``, starting at ``max(key) + 1``."""
    max_key = table.read().agg(F.max(key)).first()[0] or 0
    new_key = (col("_place") + lit(max_key + 1)).alias(key)
    insert(table, with_position(df, order, "_place").select(new_key, *columns))


def insert_values(
    table: VersionedTable, columns: Sequence[str], values: Sequence[Sequence], key: str
) -> None:
    """Append literal rows with sequential keys assigned in input order, starting at ``max(key) + 1``."""
    target_df = table.read()
    _require_columns(target_df, columns)
    max_key = target_df.agg(F.max(key)).first()[0] or 0
    keyed_rows = [
        (new_key, *row) for new_key, row in enumerate(values, start=max_key + 1)
    ]
    insert(
        table,
        create_small_dataframe(
            table.spark, keyed_rows, target_df.select(key, *columns).schema.toDDL()
        ).coalesce(1),
    )


def update(
    table: VersionedTable,
    assignments: Mapping[str, Column],
    where: Column,
    alias: str = "target",
) -> None:
    """Update rows matching ``where``. All expressions see pre-update values and may qualify columns with ``alias``."""
    target_df = table.read().alias(alias)
    _require_columns(target_df, list(assignments))
    updated_columns = {
        name: when(where, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    table.replace(target_df.withColumns(updated_columns))


def delete(table: VersionedTable, where: Column, alias: str = "target") -> None:
    """Delete rows matching ``where``. Rows for which it evaluates to null are kept."""
    table.replace(table.read().alias(alias).filter(~where.eqNullSafe(True)))
