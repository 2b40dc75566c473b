"""Match free-form names against a lookup table of aliases and regex patterns."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_like,
    try_reflect,
    when,
)

from siftwork.functions.text import strip
from siftwork.operators.bounded import collect_rows_if_small
from siftwork.operators.columns import with_columns_evaluated_once
from siftwork.sources.storage import checkpoint

PATTERNS_PER_PASS = 2_000

# Patterns in this regex subset are always valid and can be safely combined into one alternation.
_PLAIN_PATTERN = re.compile(r"(?:[^\\()\[\]{}*+?|^$][*+?]?|[|^$])*")


def _is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Return whether the pattern compiles as a Java regex, the dialect used by the executors."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def _min_matching_value(
    spark: SparkSession, name: Column, patterns: Iterable[tuple[str, str]]
) -> Column:
    """Return the minimum value among the (pattern, value) pairs whose pattern is valid and matches within the name."""
    plain_by_value = defaultdict(list)
    regexes_by_value = defaultdict(list)
    for pattern, value in sorted(set(patterns)):
        if _PLAIN_PATTERN.fullmatch(pattern):
            plain_by_value[value].append(pattern)
        elif _is_valid_regex(spark, pattern):
            regexes_by_value[value].append(pattern)
    for value, alternatives in plain_by_value.items():
        regexes_by_value[value].append("|".join(alternatives))
    match_exprs = [
        when(name.rlike(f"(?iu){regex}"), value)
        for value in sorted(regexes_by_value)
        for regex in regexes_by_value[value]
    ]
    return coalesce(*match_exprs, lit(None).cast("string"))


def _match_by_join(
    names_df: DataFrame, patterns_df: DataFrame, patterns_per_partition: int
) -> DataFrame:
    """Return the minimum value per distinct name matching a valid pattern. Each task tests one pattern partition."""
    compiled = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), col("_pattern")
    )
    case_insensitive_df = patterns_df.select(
        concat(lit("(?iu)"), "pattern").alias("_pattern"), col("value").alias("_value")
    )
    valid_df = case_insensitive_df.distinct().filter(isnotnull(compiled))
    partitioned_df = checkpoint(
        valid_df.repartition(patterns_df.count() // patterns_per_partition + 1)
    ).hint("shuffle_replicate_nl")
    name_col = names_df.columns[0]
    matches_df = checkpoint(names_df).join(
        partitioned_df, regexp_like(name_col, "_pattern")
    )
    return matches_df.groupBy(name_col).agg(F.min("_value").alias("_by_pattern"))


def with_lookup_value(
    df: DataFrame,
    name_col: str,
    lookup_df: DataFrame,
    output_col: str,
    patterns_per_pass: int = PATTERNS_PER_PASS,
) -> DataFrame:
    """Add ``output_col`` by looking up each row's name in a table of ``alias``, ``pattern`` and ``value``.

    A name resolves to the minimum value whose stripped alias equals it, falling back to the minimum value whose
    pattern matches within it; both checks are case-insensitive. ``matched_by`` is "alias", "pattern" or "none",
    and ``output_col`` is null for "none". Duplicate or conflicting lookup rows never cause join fan-out. An empty
    pattern matches every name, so use null for rows without a pattern.

    Aliases use an equi-join. Patterns apply only to unmatched names: inline if there are few patterns, and
    otherwise joined to the distinct unmatched names, in partitions of about ``patterns_per_pass`` patterns.
    """
    valid_lookup_df = lookup_df.filter(isnotnull("value"))
    aliases_df = valid_lookup_df.groupBy(lower(strip("alias")).alias("_alias")).agg(
        F.min("value").alias("_by_alias")
    )
    joined_df = df.join(aliases_df, lower(name_col) == col("_alias"), "left")
    is_unmatched = isnull("_by_alias")

    patterns_df = valid_lookup_df.filter(isnotnull("pattern")).select(
        "pattern", "value"
    )
    collected = collect_rows_if_small(patterns_df, patterns_per_pass)
    if collected is None:
        unmatched_df = joined_df.filter(is_unmatched).select(name_col).distinct()
        joined_df = joined_df.join(
            _match_by_join(unmatched_df, patterns_df, patterns_per_pass),
            name_col,
            "left",
        )
    else:
        pattern_value = _min_matching_value(df.sparkSession, col(name_col), collected)
        joined_df = with_columns_evaluated_once(
            joined_df, _by_pattern=when(is_unmatched, pattern_value)
        )

    matched_by = (
        when(~is_unmatched, "alias")
        .when(isnotnull("_by_pattern"), "pattern")
        .otherwise("none")
    )
    value = coalesce("_by_alias", "_by_pattern")
    return joined_df.select(
        *df.columns, matched_by.alias("matched_by"), value.alias(output_col)
    )
