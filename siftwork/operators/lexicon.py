"""Lexicon-based matching, replacement and filtering for text columns.

A word list within the size limit is sent to the tasks, which avoids a shuffle. A larger list falls back to a join,
with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
)

from siftwork.operators.bounded import collect_table_if_small
from siftwork.operators.columns import with_columns_evaluated_once
from siftwork.operators.form_index import FormIndex
from siftwork.operators.joins import with_parent

ENGLISH_STOP_TAG = "STOP_EN"

MAX_LITERAL_WORDS = 5_000
MAX_INDEXED_FORMS = 1_000_000


def filter_forms_by_tag(lexicon: DataFrame, *tags: str) -> DataFrame:
    """Return the ``form`` column of the lexicon rows that have one of the tags."""
    return lexicon.filter(col("tag").isin(*tags)).select("form")


def map_distinct_values(
    df: DataFrame,
    value: Column,
    output_col: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to distinct (``_key``, ``_value``) pairs and join its ``_words`` back (empty if missing)."""
    keyed_df = with_columns_evaluated_once(df, _value=value).withColumn(
        "_key", sha2(to_json(array("_value")), 256)
    )
    mapped_df = transform(keyed_df.select("_key", "_value").distinct())
    words = coalesce("_words", array().cast("array<string>"))
    return with_parent(keyed_df.drop("_value"), mapped_df, "_key", "left").select(
        *df.columns, words.alias(output_col)
    )


def _replace_by_join(
    df: DataFrame, tokens: Column, table: DataFrame, output_col: str
) -> DataFrame:
    def replace_tokens(values_df: DataFrame) -> DataFrame:
        exploded_df = values_df.select(
            "_key", posexplode("_value").alias("place", "form")
        )
        words = coalesce("words", array("form")).alias("words")
        ordered_words = flatten(sort_array(collect_list(struct("place", words))).words)
        return (
            with_parent(exploded_df, table, "form", "left")
            .groupBy("_key")
            .agg(ordered_words.alias("_words"))
        )

    return map_distinct_values(df, tokens, output_col, replace_tokens)


def with_replacements(
    df: DataFrame,
    tokens: Column,
    table: DataFrame,
    output_col: str,
    inline_limit: int = MAX_INDEXED_FORMS,
) -> DataFrame:
    """Add ``output_col`` with the tokens in order, replacing each ``form`` in ``table`` with its list of ``words``."""
    collected = collect_table_if_small(table, inline_limit)
    if collected is None:
        return _replace_by_join(df, tokens, table, output_col)
    broadcast_replacements = df.sparkSession.sparkContext.broadcast(
        dict(zip(collected["form"].to_pylist(), collected["words"].to_pylist()))
    )

    @arrow_udf("array<string>")
    def replace_tokens(token_lists: pa.Array) -> pa.Array:
        get_replacement = broadcast_replacements.value.get
        words = [
            [
                word
                for token in row_tokens or ()
                for word in get_replacement(token, [token])
            ]
            for row_tokens in token_lists.to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    return with_columns_evaluated_once(df, **{output_col: replace_tokens(tokens)})


def remove_stop_words(
    df: DataFrame,
    tokens: Column,
    stop_words: DataFrame,
    output_col: str,
    inline_limit: int = MAX_LITERAL_WORDS,
) -> DataFrame:
    """Add ``output_col`` with the tokens that match no ``form`` in ``stop_words``, preserving order and duplicates."""
    stop_words = stop_words.select("form").dropna()
    collected = collect_table_if_small(stop_words, inline_limit)
    if collected is None:
        collected = collect_table_if_small(
            stop_words := stop_words.distinct(), inline_limit
        )
    if collected is None:
        empty_array = array().cast("array<string>")
        return _replace_by_join(
            df, tokens, stop_words.withColumn("words", empty_array), output_col
        )
    stop_list = sorted(set(collected["form"].to_pylist()))
    return with_columns_evaluated_once(
        df, **{output_col: F.filter(tokens, lambda token: ~token.isin(stop_list))}
    )


def with_longest_matches(
    df: DataFrame,
    text: Column,
    forms_df: DataFrame,
    output_col: str,
    mark_gaps: bool = False,
    inline_limit: int = MAX_INDEXED_FORMS,
) -> DataFrame:
    """Add ``output_col`` with the ``is_wanted`` forms found in the text by leftmost-longest matching.

    ``forms_df`` has one row per ``form`` with an ``is_wanted`` flag. A match consumes its characters regardless
    of the flag, and characters at which no form starts are skipped. Matching is exact and ignores word
    boundaries. Null text has no matches. With ``mark_gaps``, matches that are not adjacent in the text are
    separated by at least one null.

    Matching runs on Arrow batches because the per-row cost of a single regex would grow with the number of forms.
    """
    forms_df = forms_df.filter(col("form") != "").select("form", "is_wanted")
    text = coalesce(text, lit(""))
    collected = collect_table_if_small(forms_df, inline_limit)
    if collected is None:
        with_gaps_df = map_distinct_values(
            df,
            text,
            output_col,
            lambda texts_df: _find_longest_matches_by_join(texts_df, forms_df),
        )
        return (
            with_gaps_df
            if mark_gaps
            else with_gaps_df.withColumn(output_col, array_compact(output_col))
        )

    # Unlike task closures, broadcasts do not serialise class definitions, so broadcast the index as a plain tuple.
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        tuple(FormIndex.of(*collected.to_pydict().values()))
    )

    @arrow_udf("array<string>")
    def find_longest_matches(texts: pa.Array) -> pa.Array:
        return FormIndex(*broadcast_index.value).wanted_forms(
            texts.to_pylist(), mark_gaps
        )

    return with_columns_evaluated_once(df, **{output_col: find_longest_matches(text)})


def find_form_occurrences(texts_df: DataFrame, forms_df: DataFrame) -> DataFrame:
    """Return the text's ``_key``, the ``start`` offset and the ``forms_df`` row for each form occurrence in ``_value``.

    Candidate substrings are limited to the lengths of forms with the same first character. Hot join keys are salted.
    """
    first_char = substring("form", 1, 1).alias("initial")
    lengths_df = forms_df.groupBy(first_char).agg(
        collect_set(length("form")).alias("lengths")
    )
    max_length = forms_df.agg(F.max(length("form"))).first()[0] or 0
    chars_df = with_columns_evaluated_once(
        texts_df, letters=regexp_extract_all("_value", lit("(?s)."), 0)
    )
    lookahead = array_join(F.slice("letters", col("start") + 1, max_length), "").alias(
        "ahead"
    )
    positions_df = chars_df.select(
        "_key", "letters", posexplode("letters").alias("start", "initial")
    )
    substrings_df = (
        with_parent(
            positions_df.select("_key", "start", "initial", lookahead),
            lengths_df,
            "initial",
        )
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("ahead"))
        .select("_key", "start", left("ahead", "length").alias("form"))
    )
    return with_parent(substrings_df, forms_df, "form")


def with_contained_forms(
    df: DataFrame, text: Column, forms_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the distinct forms that occur anywhere in the text, using joins."""

    def find_contained_forms(texts_df: DataFrame) -> DataFrame:
        return (
            find_form_occurrences(texts_df, forms_df)
            .groupBy("_key")
            .agg(collect_set("form").alias("_words"))
        )

    return map_distinct_values(df, text, output_col, find_contained_forms)


def _find_longest_matches_by_join(
    texts_df: DataFrame, forms_df: DataFrame
) -> DataFrame:
    """Join candidate substrings to the lexicon, then select each text's leftmost-longest matches."""
    matches_df = find_form_occurrences(texts_df, forms_df)
    sortable_match = struct(
        "start", (-length("form")).alias("minus_length"), "form", "is_wanted"
    )

    @arrow_udf("array<string>")
    def select_longest_matches(match_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_scan_longest_matches(matches))
                for matches in match_lists.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    sorted_matches_df = matches_df.groupBy("_key").agg(
        sort_array(collect_list(sortable_match)).alias("hits")
    )
    return sorted_matches_df.select(
        "_key", select_longest_matches("hits").alias("_words")
    )


def _scan_longest_matches(matches: list[dict]) -> Iterator[str | None]:
    """Yield one text's leftmost-longest matches, with None for gaps and for forms not flagged ``is_wanted``."""
    cursor = 0
    for match in matches:
        if match["start"] > cursor:
            yield None
        if match["start"] >= cursor:
            yield match["form"] if match["is_wanted"] else None
            cursor = match["start"] + len(match["form"])
