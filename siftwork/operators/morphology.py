"""Morphological analysis of Korean text, using either a pluggable analyser or only a lexicon."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    length,
    sort_array,
    struct,
)

from siftwork.functions.text import fingerprint
from siftwork.operators.bounded import collect_table_if_small
from siftwork.operators.lexicon import (
    MAX_INDEXED_FORMS,
    find_form_occurrences,
    map_distinct_values,
    with_contained_forms,
    with_replacements,
)
from siftwork.sources.storage import checkpoint

Morpheme = tuple[str, str]
# An analyser splits a text into (form, part-of-speech tag) pairs, using the Sejong tag set.
Analyser = Callable[[str], Iterable[Morpheme]]
# Called in each task to build an analyser from the user dictionary words.
AnalyserFactory = Callable[[Sequence[str]], Analyser]

COMMON_NOUN, _FOREIGN = "NNG", "SL"

_WORD = re.compile(r"[^\W_]+")
_NON_HANGUL_PATTERN = re.compile(r"\d+|[A-Za-z]+|[^\dA-Za-z가-힣]+")
# Keyed by the tag's first letter: particles attach to nouns, and endings to verb and adjective stems.
_ALLOWED_PRECEDING_TAGS = {"J": "NJXS?", "E": "VEX"}
_UNKNOWN_TAG = "?"
_ATTACHED_COST = 0.5
_KNOWN_COST = 2.0
_GUESS_COST = 5.0
_GUESSED_SYLLABLE_COST = 1.2


def with_analyser_forms(
    df: DataFrame,
    text: Column,
    analyser_factory: AnalyserFactory,
    user_words_df: DataFrame,
    tags: Collection[str],
    output_col: str,
    inline_limit: int = MAX_INDEXED_FORMS,
) -> DataFrame:
    """Run an analyser on each full text and add ``output_col`` with the forms that have one of ``tags``, in order.

    Each distinct text is analysed once, and the result is joined back to the input rows.
    If the user dictionary is too large to send to every task, each batch gets only the words that occur in its texts.
    """
    user_words_df = user_words_df.select("form").dropna().distinct()
    collected = collect_table_if_small(user_words_df, inline_limit)
    inlined_words = (
        sorted(collected["form"].to_pylist()) if collected is not None else []
    )

    @arrow_udf("array<string>")
    def analyse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        loaded_words = analyser = None
        for texts, batch_words in batches:
            if (
                required_words := inlined_words
                or sorted(batch_words.flatten().unique().to_pylist())
            ) != loaded_words:
                loaded_words, analyser = required_words, analyser_factory(
                    required_words
                )
            forms = [
                [form for form, tag in analyser(row_text or "") if tag in tags]
                for row_text in texts.to_pylist()
            ]
            yield pa.array(forms, pa.list_(pa.string()))

    def extract_forms(distinct_df: DataFrame) -> DataFrame:
        texts_df = distinct_df.toDF("key", "text")
        if collected is None:
            texts_df = with_contained_forms(
                texts_df, col("text"), user_words_df, "user_words"
            )
        row_user_words = (
            col("user_words") if collected is None else array().cast("array<string>")
        )
        return checkpoint(
            texts_df.select("key", analyse_batches("text", row_user_words)).toDF(
                "_key", "_words"
            )
        )

    return map_distinct_values(df, text, output_col, extract_forms)


def kiwi_analyser(user_words: Sequence[str]) -> Analyser:
    """Build a statistical analyser with the optional ``kiwipiepy`` package, which must be installed on executors."""
    try:
        from kiwipiepy import Kiwi
    except ImportError as error:
        raise ImportError(
            "Install siftwork[korean] on the executors to use this analyser"
        ) from error
    model = Kiwi()
    for word in user_words:
        model.add_user_word(word, COMMON_NOUN)
    return lambda text: [(token.form, token.tag) for token in model.tokenize(text)]


def _segment_word(word: str, matches: list[dict]) -> list[Morpheme]:
    """Return the lowest-cost grammatical segmentation into known forms, unknown Hangul nouns and whole foreign runs."""
    lattice = [
        [(start + 1, _UNKNOWN_TAG)] if "가" <= char <= "힣" else []
        for start, char in enumerate(word)
    ]
    for run in _NON_HANGUL_PATTERN.finditer(word):
        lattice[run.start()].append((run.end(), _FOREIGN))
    for match in matches:
        lattice[match["start"]] += [(match["end"], tag) for tag in match["tags"]]

    # Viterbi table: the lowest cost and its back-linked path, per prefix length and tag class of the last morpheme.
    best = [{"^": (0.0, None)}] + [{} for _ in word]
    for start, candidates in enumerate(lattice):
        for (end, tag), (prev_class, (cost, path)) in product(
            candidates, best[start].items()
        ):
            if tag == prev_class == _UNKNOWN_TAG:
                cost += _GUESSED_SYLLABLE_COST
            elif tag in (_UNKNOWN_TAG, _FOREIGN):
                cost = cost + _GUESS_COST + _GUESSED_SYLLABLE_COST * (end - start)
                path = (start, tag, path)
            else:
                cost = cost + (
                    _ATTACHED_COST if tag[0] in _ALLOWED_PRECEDING_TAGS else _KNOWN_COST
                )
                path = (start, tag, path)
            is_valid_transition = (
                prev_class in _ALLOWED_PRECEDING_TAGS[tag[0]]
                if tag[0] in _ALLOWED_PRECEDING_TAGS
                else prev_class != "V"
            )
            if is_valid_transition and (
                tag[0] not in best[end] or cost < best[end][tag[0]][0]
            ):
                best[end][tag[0]] = cost, path
    _, path = min(
        (state for last_class, state in best[-1].items() if last_class != "V"),
        key=lambda state: state[0],
    )
    morphemes, end = [], len(word)
    while path:
        start, tag, path = path
        morphemes.append((word[start:end], COMMON_NOUN if tag == _UNKNOWN_TAG else tag))
        end = start
    return morphemes[::-1]


def with_lexicon_forms(
    df: DataFrame,
    text: Column,
    lexicon: DataFrame,
    tags: Collection[str],
    output_col: str,
    inline_limit: int = MAX_INDEXED_FORMS,
) -> DataFrame:
    """Add ``output_col`` with the forms that have one of ``tags``, using only a lexicon of ``form`` and ``tags``.

    Words are runs of letters and digits in any script. Each distinct word is joined to the forms it contains and
    segmented once, and the results are mapped back to the texts. Unlike longest matching, this looks ahead, accepts
    decomposed Hangul, and treats an unknown Hangul stem of any length as a noun.
    """

    @arrow_udf("array<string>")
    def normalise_and_tokenise(texts: pa.Array) -> pa.Array:
        normalised = (
            unicodedata.normalize("NFC", row_text or "")
            for row_text in texts.to_pylist()
        )
        return pa.array(map(_WORD.findall, normalised), pa.list_(pa.string()))

    @arrow_udf("array<string>")
    def extract_forms(words: pa.Array, match_lists: pa.Array) -> pa.Array:
        segmentations = (
            _segment_word(word, matches or [])
            for word, matches in zip(words.to_pylist(), match_lists.to_pylist())
        )
        return pa.array(
            [
                [form for form, tag in morphemes if tag in tags]
                for morphemes in segmentations
            ],
            pa.list_(pa.string()),
        )

    words_df = df.select(
        explode(normalise_and_tokenise(text)).alias("_value")
    ).distinct()
    words_df = checkpoint(words_df.withColumn("_key", fingerprint("_value")))
    match_struct = struct("start", (col("start") + length("form")).alias("end"), "tags")
    matches_df = (
        find_form_occurrences(words_df, lexicon)
        .groupBy("_key")
        .agg(sort_array(collect_list(match_struct)).alias("hits"))
    )
    analysed_df = (
        words_df.join(matches_df, "_key", "left")
        .select("_value", extract_forms("_value", "hits"))
        .toDF("form", "words")
    )
    return with_replacements(
        df,
        normalise_and_tokenise(text),
        checkpoint(analysed_df),
        output_col,
        inline_limit,
    )
