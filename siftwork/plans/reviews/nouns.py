"""Noun and term extraction from reviews using a tagged lexicon.

Longest-match tokenisation approximates morphological analysis: it separates nouns from their particles
and prefers compounds over their components, but it does not model grammar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    get,
    length,
    lit,
    posexplode,
    sort_array,
    when,
)

from siftwork.operators.lexicon import (
    ENGLISH_STOP_TAG,
    MAX_INDEXED_FORMS,
    filter_forms_by_tag,
    with_longest_matches,
    remove_stop_words,
)
from siftwork.operators.morphology import (
    COMMON_NOUN,
    AnalyserFactory,
    with_analyser_forms,
    with_lexicon_forms,
)
from siftwork.operators.terms import COUNT, term_counts, without_stop_words

# Lexicon tags: common and proper nouns, user-defined compounds, nouns that are never extracted, and
# stop words that are extracted but not counted.
NOUN_TAGS = ("NNG", "NNP")
USER_TAG = "USER"
EXCLUDED_TAG = "EXCLUDED"
STOP_TAG = "STOP_KO"

MIN_TERM_LENGTH = 2


def _has_tag(*tags: str) -> Column:
    return bool_or(col("tag").isin(*tags))


def _is_noun() -> Column:
    return _has_tag(*NOUN_TAGS, USER_TAG) & ~_has_tag(EXCLUDED_TAG)


def _flag_lexicon_forms(lexicon: DataFrame, should_extract: Column) -> DataFrame:
    return (
        lexicon.filter(col("tag") != ENGLISH_STOP_TAG)
        .groupBy("form")
        .agg(should_extract.alias("is_wanted"))
    )


def with_nouns(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``nouns``: the non-excluded nouns and user words in ``content``, preserving order and duplicates."""
    return with_longest_matches(
        reviews, col("content"), _flag_lexicon_forms(lexicon, _is_noun()), "nouns"
    )


def with_terms(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``terms``: the nouns in ``content``, excluding stop words and those shorter than ``MIN_TERM_LENGTH``."""
    is_term = _is_noun() & ~_has_tag(STOP_TAG) & (length("form") >= MIN_TERM_LENGTH)
    return with_longest_matches(
        reviews, col("content"), _flag_lexicon_forms(lexicon, is_term), "terms"
    )


def with_morphemes(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``morphemes``: every lexicon form matched in ``content``, regardless of part of speech."""
    return with_longest_matches(
        reviews, col("content"), _flag_lexicon_forms(lexicon, lit(True)), "morphemes"
    )


def count_noun_terms(
    reviews: DataFrame, group_keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Count terms per group from the existing ``nouns`` column, excluding short terms and stop words."""
    counts = term_counts(reviews, group_keys, "nouns").filter(
        length("term") >= MIN_TERM_LENGTH
    )
    return without_stop_words(counts, filter_forms_by_tag(lexicon, STOP_TAG))


def count_adjacent_nouns(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count noun bigrams written without a separator, which may be compounds missing from the lexicon."""
    tokenised = with_longest_matches(
        reviews,
        col("content"),
        _flag_lexicon_forms(lexicon, _is_noun()),
        "pieces",
        mark_gaps=True,
    )
    bigrams = tokenised.select(
        "pieces", posexplode("pieces").alias("place", "first_noun")
    ).select("first_noun", get("pieces", col("place") + 1).alias("second_noun"))
    return (
        bigrams.dropna()
        .groupBy("first_noun", "second_noun")
        .agg(count("*").alias(COUNT))
    )


def with_analysed_nouns(
    reviews: DataFrame,
    lexicon: DataFrame,
    analyser_factory: AnalyserFactory | None = None,
    max_forms: int = MAX_INDEXED_FORMS,
) -> DataFrame:
    """Add ``nouns`` using morphological analysis, dropping nouns tagged as excluded.

    ``analyser_factory`` is called in each task with the user words; if omitted, the analysis is lexicon-based.
    Word lists longer than ``max_forms`` are joined instead of sent to the tasks, with the same result.
    """
    text = col("content")
    if analyser_factory:
        user_words = filter_forms_by_tag(lexicon, USER_TAG)
        analysed = with_analyser_forms(
            reviews, text, analyser_factory, user_words, NOUN_TAGS, "_found", max_forms
        )
    else:
        part_of_speech = when(
            col("tag").isin(USER_TAG, EXCLUDED_TAG), COMMON_NOUN
        ).otherwise(col("tag"))
        tagged_entries = lexicon.filter(
            ~col("tag").isin(STOP_TAG, ENGLISH_STOP_TAG, "")
        )
        forms = tagged_entries.groupBy("form").agg(
            sort_array(collect_set(part_of_speech), False).alias("tags")
        )
        analysed = with_lexicon_forms(
            reviews, text, forms, NOUN_TAGS, "_found", max_forms
        )
    return remove_stop_words(
        analysed, col("_found"), filter_forms_by_tag(lexicon, EXCLUDED_TAG), "nouns"
    ).drop("_found")
