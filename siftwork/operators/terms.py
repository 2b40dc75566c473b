"""Term statistics for groups of texts: counts, word cloud weights, distinctive terms and collocations.

Texts are aggregated to a long table of group columns, ``term`` and ``n_occurrences`` before any join or
ranking, so the skew from a hot group or term is limited to its rows in that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    posexplode,
    regexp_replace,
    sqrt,
    try_divide,
    when,
)

from siftwork.functions.text import tokenize_prose
from siftwork.operators.bounded import broadcast_if_small, collect_rows_if_small
from siftwork.operators.columns import with_columns_evaluated_once
from siftwork.operators.lexicon import MAX_LITERAL_WORDS
from siftwork.operators.ranking import top_per_group
from siftwork.sources.storage import checkpoint

COUNT = "n_occurrences"

_MAX_FREQUENT_TERMS = 100_000
# Prune a bigram only if its maximum possible score misses the threshold by this much, to allow for rounding error.
_SCORE_MARGIN = 1.0


def term_counts(
    df: DataFrame, group_cols: Sequence[str], terms: Column | str
) -> DataFrame:
    """Count the occurrences of each term in the array column ``terms``, per group."""
    occurrences = df.select(*group_cols, explode(terms).alias("term"))
    return occurrences.groupBy(*group_cols, "term").agg(count("*").alias(COUNT))


def term_and_row_counts(
    df: DataFrame, group_cols: Sequence[str], terms: str, rows: str
) -> DataFrame:
    """Return ``term_counts`` plus the document frequency (rows containing the term) in the column ``rows``."""
    all_terms = F.col(terms)
    distinct_terms = array_distinct(terms)
    exploded = df.select(
        *group_cols,
        F.size(all_terms).alias("_size"),
        posexplode(concat(all_terms, distinct_terms)).alias("_place", "term"),
    )
    is_occurrence = F.col("_place") < F.col("_size")
    return exploded.groupBy(*group_cols, "term").agg(
        count_if(is_occurrence).alias(COUNT), count_if(~is_occurrence).alias(rows)
    )


def without_stop_words(
    df: DataFrame, stop_words: DataFrame, term_col: str = "term"
) -> DataFrame:
    """Drop rows whose term appears in the ``form`` column of ``stop_words``."""
    return df.join(
        stop_words.select(F.col("form").alias("_stop")),
        F.col(term_col) == F.col("_stop"),
        "left_anti",
    )


def merge_plurals(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each term ending in "s" but not "ss" into its singular, if the group contains the singular.

    Both forms are grouped by the singular, and the shortest form present becomes the merged term. Duplicate
    rows for a term are also summed.
    """
    singular = regexp_replace("term", r"(?<!s)s\z", "").alias("_singular")
    merged = counts.groupBy(*group_cols, singular).agg(
        F.min("term").alias("term"), F.sum(COUNT).alias(COUNT)
    )
    return merged.drop("_singular")


def cloud_term_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    text: str,
    stop_words: DataFrame,
    min_length: int = 2,
) -> DataFrame:
    """Count lower-cased terms in raw text, stripping possessives and dropping numbers, short words and stop words.

    Raw tokens are counted first, so normalisation runs once per distinct token instead of once per occurrence.
    """
    term = regexp_replace(F.lower("term"), r"'s\z", "")
    raw_counts = term_counts(df, group_cols, tokenize_prose(text))
    counts = with_columns_evaluated_once(raw_counts, _term=term).select(
        *group_cols, F.col("_term").alias("term"), COUNT
    )
    is_word = (length("term") >= min_length) & ~F.col("term").rlike(r"\A\p{N}++\z")
    return merge_plurals(
        without_stop_words(counts.filter(is_word), stop_words), group_cols
    )


def top_terms(
    scores: DataFrame,
    group_cols: Sequence[str],
    size: int,
    by: str = COUNT,
    position: str | None = None,
) -> DataFrame:
    """Return each group's top ``size`` terms by the ``by`` column, breaking ties in code point order."""
    return top_per_group(scores, group_cols, [desc(by), "term"], size, position)


def cloud_weights(
    scores: DataFrame, group_cols: Sequence[str], size: int, by: str = COUNT
) -> DataFrame:
    """Return each group's word cloud terms, with ``weight`` normalised so that the maximum is 1."""
    max_score = F.max(by).over(Window.partitionBy(*group_cols))
    return top_terms(scores, group_cols, size, by).withColumn(
        "weight", F.col(by) / max_score
    )


def _totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum(COUNT).alias(COUNT))


def _join_totals(
    df: DataFrame,
    totals: DataFrame,
    name: str,
    on: Sequence[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add the matching count from ``totals`` as the column ``name``, using a null-safe join.

    ``on`` lists the join keys in ``df`` when their names differ from those in ``totals``.
    """
    keys = on or totals.columns[:-1]
    if not keys:
        return df.withColumn(name, totals.scalar())
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys)
    )
    return df.join(
        totals.toDF(*(f"_{key}" for key in keys), name), join_condition, how
    ).select(*df.columns, name)


def log_odds(
    counts: DataFrame,
    group_cols: Sequence[str],
    within: Sequence[str] = (),
    prior: float = 200.0,
    min_z: float = 1.96,
) -> DataFrame:
    """Return the terms overrepresented in each group relative to the others, with a z-score above ``min_z``.

    ``z`` is the standardised log-odds ratio under a Dirichlet prior that is proportional to the pooled counts
    and has total weight ``prior`` (Monroe, Colaresi and Quinn, 2008). Groups are compared only if they have the
    same values in the ``within`` columns. A term absent from a group cannot score above 0 there, so only
    observed (group, term) pairs are scored. Counts for the other groups are the total minus the group's own.
    """
    if min_z < 0:
        raise ValueError("min_z must not be negative")
    counts = checkpoint(counts)
    group_totals = broadcast_if_small(_totals(counts, [*within, *group_cols]))
    totals = _join_totals(counts, _totals(counts, [*within, "term"]), "_term_total")
    totals = _join_totals(totals, group_totals, "_group_total")
    totals = _join_totals(totals, _totals(group_totals, within), "_total")
    term_total = F.col("_term_total")
    group_total = F.col("_group_total")
    total = F.col("_total")

    pseudo_count = term_total * float(prior) / total
    group_count = F.col(COUNT) + pseudo_count
    rest_count = term_total - F.col(COUNT) + pseudo_count
    group_odds = group_count / (group_total + prior - group_count)
    rest_odds = rest_count / (total - group_total + prior - rest_count)
    z = (log(group_odds) - log(rest_odds)) / sqrt(1 / group_count + 1 / rest_count)
    is_comparable = (group_total < total) & (term_total < total)
    return (
        with_columns_evaluated_once(totals.filter(is_comparable), z=z)
        .filter(F.col("z") > min_z)
        .select(*counts.columns, "z")
    )


def _likelihood_ratio(
    joint_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Compute Dunning's G statistic for a 2x2 contingency table with these marginals, over its positive cells."""
    not_first = total - first_count
    not_second = total - second_count
    cells = [
        (joint_count, first_count, second_count),
        (first_count - joint_count, first_count, not_second),
        (second_count - joint_count, not_first, second_count),
        (not_first - second_count + joint_count, not_first, not_second),
    ]
    return 2 * reduce(
        add,
        (
            when(
                observed > 0,
                observed * log(try_divide(observed, row.cast("double") * col / total)),
            ).otherwise(0.0)
            for observed, row, col in cells
        ),
    )


def _term_and_pair_counts(
    df: DataFrame, group_cols: Sequence[str], tokens: str, stop_words: DataFrame
) -> DataFrame:
    """Count (``first_term``, ``second_term``) bigrams, along with unigrams, whose ``second_term`` is null.

    Bigrams ending in a stop word are dropped before the shuffle, unless the stop list is too large for a literal.
    """
    stop_word_rows = (
        collect_rows_if_small(stop_words.select("form").dropna(), MAX_LITERAL_WORDS)
        or []
    )
    next_token = get(tokens, F.col("_place") + 1)
    starts_bigram = next_token.isNotNull() & ~next_token.isin(
        [form for (form,) in stop_word_rows]
    )
    unigram_only = array(lit(None))
    unigram_and_bigram = array(lit(None), next_token)
    counts = (
        df.select(*group_cols, tokens, posexplode(tokens).alias("_place", "first_term"))
        .withColumn(
            "second_term",
            explode(when(starts_bigram, unigram_and_bigram).otherwise(unigram_only)),
        )
        .groupBy(*group_cols, "first_term", "second_term")
        .agg(count("*").alias(COUNT))
    )
    return without_stop_words(counts, stop_words, "first_term")


def _filter_candidate_bigrams(
    bigrams: DataFrame, unigrams: DataFrame, group_cols: Sequence[str], min_score: float
) -> DataFrame:
    """Prune bigrams that cannot score above ``min_score``, without shuffling them.

    Counts are broadcast for terms above a fixed fraction of all occurrences, so there are always fewer than
    ``_MAX_FREQUENT_TERMS`` of them. Any other term's count lies between the bigram count and that threshold.
    The score grows as the two counts deviate from independence, so it peaks when both are at their lower or both
    at their upper bounds. This requires non-negative contingency cells, so a bigram is kept if any may be negative.
    """
    max_rare_count = (_totals(unigrams, []).first()[0] or 0) // _MAX_FREQUENT_TERMS
    frequent_unigrams = broadcast(unigrams.filter(F.col(COUNT) > max_rare_count))
    joined = _join_totals(bigrams, frequent_unigrams, "_first", how="left")
    joined = _join_totals(
        joined, frequent_unigrams, "_second", [*group_cols, "second_term"], how="left"
    )

    joint_count, total = F.col(COUNT), F.col("_total")
    lower = [coalesce(count_col, joint_count) for count_col in ("_first", "_second")]
    upper = [
        coalesce(count_col, lit(max_rare_count)) for count_col in ("_first", "_second")
    ]
    max_score = greatest(
        _likelihood_ratio(joint_count, *lower, total),
        _likelihood_ratio(joint_count, *upper, total),
    )
    may_have_negative_cell = add(*upper) > total
    return joined.filter(
        may_have_negative_cell | (max_score > min_score - _SCORE_MARGIN)
    ).select(*bigrams.columns)


def collocations(
    df: DataFrame,
    group_cols: Sequence[str],
    tokens: str,
    stop_words: DataFrame,
    min_score: float = 30.0,
) -> DataFrame:
    """Find each group's collocations: bigrams in ``tokens`` that occur far more or less often than by chance.

    Neither term may be a stop word, and terms separated by a stop word are not adjacent. Unigrams and bigrams
    are counted in a single pass over the texts. Only the bigrams that remain after pruning are shuffled again
    to join with their unigram counts.
    """
    counts = checkpoint(_term_and_pair_counts(df, group_cols, tokens, stop_words))
    unigrams = checkpoint(counts.filter(isnull("second_term")).drop("second_term"))

    bigrams = counts.filter(isnotnull("second_term"))
    bigrams = _join_totals(
        bigrams, broadcast_if_small(_totals(unigrams, group_cols)), "_total"
    )
    bigrams = _filter_candidate_bigrams(bigrams, unigrams, group_cols, min_score)
    bigrams = _join_totals(bigrams, unigrams, "_second", [*group_cols, "second_term"])
    bigrams = _join_totals(bigrams, unigrams, "_first")
    score = _likelihood_ratio(
        F.col(COUNT), F.col("_first"), F.col("_second"), F.col("_total")
    )
    scored = with_columns_evaluated_once(
        bigrams.filter(F.col("_first") < F.col("_total")), score=score
    )
    phrases = scored.filter(F.col("score") > min_score)
    return phrases.select(
        *group_cols, "first_term", "second_term", F.col(COUNT).alias("n_pairs"), "score"
    )
