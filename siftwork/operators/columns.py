"""Row-wise column transformations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnan,
    isnotnull,
    struct,
    when,
)


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def nan_as_null(df: DataFrame) -> DataFrame:
    float_columns = [
        name for name, type_name in df.dtypes if type_name in ("float", "double")
    ]
    return df.withColumns(
        {name: when(~isnan(column(name)), column(name)) for name in float_columns}
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumns``, Spark inlines a column's expression into every filter that references it. The
    output of a single-row generator is not inlined.
    """
    row = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(row)))


def explode_matching_rules(
    df: DataFrame, rules: Mapping[str, Column], label_col: str = "rule"
) -> DataFrame:
    """Emit each row once per matching rule in a single scan, with the rule name as the first column."""
    rule_names = array(*(when(condition, name) for name, condition in rules.items()))
    return df.select(explode(rule_names).alias(label_col), "*").filter(
        isnotnull(label_col)
    )
