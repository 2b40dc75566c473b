"""Tests that candidate bigrams are pruned early without losing any collocations."""

import random

import pytest

from siftwork.operators import terms
from siftwork.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import assert_rows, settings

STOP_WORDS = ["the", "the", "w3", None]


def generate_zipf_texts(group, n_texts):
    rng = random.Random(n_texts)
    words = [f"w{rank}" for rank in range(2_000)]
    weights = [1 / (rank + 1) for rank in range(len(words))]
    return [(group, rng.choices(words, weights, k=10)) for _ in range(n_texts)]


TEXTS = [
    *generate_zipf_texts("large", 2_000),
    *[("large", ["only", "together"])] * 2,
    *[("large", ["shy", "the", "aloof"])] * 900,
    ("large", ["shy", "aloof"]),
    *generate_zipf_texts(None, 100),
    *[(None, [None, "after null", "", "two words", None])] * 6,
    *[("dominated", ["ha", "the", "ha"])] * 40,
    ("dominated", ["ha", "ha", "ho"]),
    ("one term", ["ha"] * 50),
    ("no terms", ["the", "the"]),
    ("no terms", []),
    ("no terms", None),
]


def find_collocations(spark, texts, min_score=30.0):
    df = create_small_dataframe(spark, texts, "g string, tokens array<string>")
    stop_words_df = create_small_dataframe(
        spark, [(word,) for word in STOP_WORDS], "form string"
    )
    return terms.collocations(df, ["g"], "tokens", stop_words_df, min_score)


def count_shuffled_rows(df):
    """Execute the DataFrame with adaptive query execution disabled and return the total shuffle records written."""

    def sum_shuffle_records(node):
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("min_score", [30.0, 3.0])
@pytest.mark.parametrize("max_frequent_terms", [1, 20, 300, 3_000, 100_000])
def test_collocations_are_independent_of_frequent_term_limit(
    spark, monkeypatch, max_frequent_terms, min_score
):
    monkeypatch.setattr(terms, "_MAX_FREQUENT_TERMS", max_frequent_terms)
    expected = brute_force.collocations(TEXTS, STOP_WORDS, min_score)
    assert {
        ("only", "together"),
        ("shy", "aloof"),
        (None, "after null"),
        ("ha", "ha"),
    } <= {r[1:3] for r in expected}
    assert_rows(find_collocations(spark, TEXTS, min_score), expected)


def test_collocations_without_groups_or_stop_words(spark):
    df = create_small_dataframe(spark, TEXTS, "g string, tokens array<string>")
    expected = brute_force.collocations(
        [("all", tokens) for _, tokens in TEXTS], [], 30.0
    )
    actual_df = terms.collocations(
        df, [], "tokens", create_small_dataframe(spark, [], "form string")
    )
    assert_rows(actual_df, [row[1:] for row in expected])


def test_insignificant_bigrams_are_pruned_before_shuffle_join(spark):
    unique_bigrams = [("g", [f"a{i}", f"b{j}"]) for i in range(100) for j in range(100)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            count_shuffled_rows(find_collocations(spark, unique_bigrams))
            < len(unique_bigrams) / 10
        )


def test_term_followed_by_different_stop_words_aggregates_to_one_row(
    spark, monkeypatch
):
    row_counts = []
    original_checkpoint = terms.checkpoint
    monkeypatch.setattr(
        terms,
        "checkpoint",
        lambda df: row_counts.append(df.count()) or original_checkpoint(df),
    )
    assert find_collocations(
        spark,
        [("g", [f"a{n}", stop_word]) for n in range(50) for stop_word in ("the", "w3")],
    ).isEmpty()
    assert max(row_counts) == 50


def test_handles_stop_word_list_exceeding_literal_limit(spark, monkeypatch):
    monkeypatch.setattr(terms, "MAX_LITERAL_WORDS", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows(
            find_collocations(spark, TEXTS),
            brute_force.collocations(TEXTS, STOP_WORDS, 30.0),
        )
