"""Joins and subquery predicates between a parent table with a unique key and a child table with skewed keys.

Skew is handled either by salting the child table's hot keys or by reducing it to its distinct keys
before any shuffle.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    collect_set,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from siftwork.operators.columns import explode_matching_rules
from siftwork.session import shuffle_partitions
from siftwork.sources.storage import input_sizes

_HOT_KEY_FRACTION = 0.005


def _is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's input files fit within Spark's auto-broadcast threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    sizes = input_sizes(df, max_files=64)
    return sizes is not None and sum(sizes) <= int(number) * 1024 ** " kmgtp".index(
        unit or " "
    )


def salt_skewed_keys(child_df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return ``child_df`` with ``_salt`` as an extra join key, and the matching ``_salt`` expression for the parents.

    One pass over the key column finds hot keys that may account for over 0.5% of the child rows. Hot and null keys
    are salted, and only their parent rows are replicated. Select the required columns first, since the salt
    hashes every column.
    """
    n_salts = shuffle_partitions(child_df.sparkSession)
    is_hot = isnull(key) | col(key).isin(
        child_df.select(key).dropna().freqItems([key], _HOT_KEY_FRACTION).first()[0]
    )
    # The partition ID spreads out duplicate rows and, unlike a random number, is stable across task retries.
    child_salt = pmod(F.hash("*", spark_partition_id()), lit(n_salts))
    parent_salt = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    return (
        child_df.withColumn("_salt", when(is_hot, child_salt).otherwise(0)),
        parent_salt,
    )


def with_parent(
    child_df: DataFrame, parent_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join child rows to their parents without sending all rows of a hot key to one task.

    Hot keys are salted with ``salt_skewed_keys``, and adaptive query execution handles any remaining skew.
    """
    if _is_auto_broadcastable(parent_df):
        return child_df.join(parent_df, key, how)
    child_df, parent_salt = salt_skewed_keys(child_df, key)
    return child_df.join(
        parent_df.withColumn("_salt", parent_salt), [key, "_salt"], how
    ).drop("_salt")


def anti_join_children(
    parent_df: DataFrame, child_df: DataFrame, key: str
) -> DataFrame:
    """Return parent rows with no matching child (NOT EXISTS, or a left anti join)."""
    return parent_df.join(child_df.select(key).distinct(), key, "left_anti")


def outer_join_children(
    parent_df: DataFrame, child_df: DataFrame, key: str, keep_orphans: bool = False
) -> DataFrame:
    """Run a skew-aware LEFT JOIN of parents to children, or a FULL JOIN with ``keep_orphans``."""
    joined_df = with_parent(
        child_df, parent_df, key, "left" if keep_orphans else "inner"
    )
    return joined_df.unionByName(
        anti_join_children(parent_df, child_df, key), allowMissingColumns=True
    )


def filter_exists(
    parent_df: DataFrame, child_df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Evaluate EXISTS or ``= ANY`` for each rule, returning one row per ``rule`` and parent with a matching child."""
    # Unlike the per-rule conditions, this combined predicate is pushed down to the scan.
    child_df = child_df.filter(reduce(operator.or_, rules.values()))
    matched_keys_df = (
        explode_matching_rules(child_df, rules).select("rule", key).distinct()
    )
    return matched_keys_df.join(parent_df, key).select("rule", *parent_df.columns)


def filter_equal_to_all(
    parent_df: DataFrame, child_df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Evaluate ``= ALL``, returning one row per ``rule`` and parent whose key equals every child key the rule selects.

    Null keys are ignored, so a rule that selects no keys keeps every parent. The child rows are aggregated to
    a min and max key per rule, which avoids a cross join.
    """
    rule_keys = [when(condition, col(key)) for condition in rules.values()]
    key_bounds = child_df.agg(
        *(array(F.min(keys), F.max(keys)) for keys in rule_keys)
    ).first()
    predicates = {
        rule: (
            lit(True)
            if min_key is None
            else (col(key) == min_key) & (col(key) == max_key)
        )
        for rule, (min_key, max_key) in zip(rules, key_bounds)
    }
    return explode_matching_rules(parent_df, predicates)


def evaluate_membership(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    list_filters: Mapping[str, Column],
) -> DataFrame:
    """Evaluate SQL ``key IN (list)`` for several lists of child keys, adding ``list_name`` and ``is_member``.

    ``is_member`` follows three-valued logic: it is null if the key is absent from a list containing a null, or if
    the key is null and the list is non-empty. Spark's native NOT IN would broadcast the list regardless of size.
    """
    members_df = explode_matching_rules(child_df, list_filters, "list_name")
    null_flags_df = members_df.groupBy("list_name").agg(bool_or(isnull(key)))
    has_null_by_list = dict(null_flags_df.collect())
    lists_by_key_df = members_df.groupBy(key).agg(
        collect_set("list_name").alias("_lists")
    )

    def build_membership_struct(name: str) -> Column:
        is_unknown = lit(name in has_null_by_list) & (
            isnull(key) | lit(has_null_by_list.get(name, False))
        )
        is_member = when(array_contains("_lists", name), True).when(~is_unknown, False)
        return struct(lit(name).alias("list_name"), is_member.alias("is_member"))

    memberships = inline(array(*map(build_membership_struct, list_filters)))
    result_df = parent_df.join(lists_by_key_df, key, "left").select(
        memberships, *parent_df.columns
    )
    return result_df.select("list_name", *parent_df.columns, "is_member")
