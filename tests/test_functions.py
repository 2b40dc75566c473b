import sqlite3
from contextlib import closing
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from siftwork.functions.dates import post_date
from siftwork.functions.numbers import round_half_even, rounded_mean
from siftwork.functions.patterns import glob, like_ascii
from siftwork.functions.text import join_fields, post_tokens
from siftwork.sources.tables import create_small_dataframe
from tests.support import assert_rows

SHORT_TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in product("aBä😀\\\n%]-", repeat=length)
]


def assert_function_results(spark, function, cases, input_type="string"):
    input_df = create_small_dataframe(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    assert_rows(input_df.withColumn("result", function(col("value"))), cases.items())


@pytest.mark.parametrize(
    ("predicate", "operator", "pieces"),
    [
        (like_ascii, "LIKE", [*"%%_AbÄä\\.]"]),
        (
            glob,
            "GLOB",
            [
                *"**?aBb\\%[",
                "[a-c]",
                "[^a]",
                "[]a]",
                "[a-]",
                "[^]]",
                "[😀\\]",
                "[A-Z&&ä]",
            ],
        ),
    ],
)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_wildcard_predicates_match_sqlite(spark, predicate, operator, pieces, data):
    pattern_strategy = st.lists(st.sampled_from(pieces), max_size=4).map("".join)
    patterns = data.draw(
        st.lists(pattern_strategy, min_size=25, max_size=25, unique=True)
    )
    with closing(sqlite3.connect(":memory:")) as conn:
        expected = {
            text: [
                conn.execute(f"SELECT ? {operator} ?", (text, pattern)).fetchone()
                == (1,)
                for pattern in patterns
            ]
            for text in SHORT_TEXTS
        }
    assert_function_results(
        spark,
        lambda text: array(*(predicate(text, pattern) for pattern in patterns)),
        expected,
    )


def test_many_wildcards_do_not_backtrack(spark):
    assert_function_results(
        spark,
        lambda text: like_ascii(text, "%a" * 20 + "%b"),
        {"a" * 50_000: False, "A" * 20 + "b": True},
    )


def test_post_tokens(spark):
    cases = {
        "@sam Loving #Day2 http://x.example/a !!": ["loving", "day"],
        "Don't stop &amp; well-made": ["dont", "stop", "amp", "wellmade"],
        "HTTP://X.EXAMPLE": ["httpxexample"],
        "@éa café": ["caf"],
        "123 !!!": [],
        None: [],
    }
    assert_function_results(spark, post_tokens, cases)


def test_post_date(spark):
    cases = {
        "Mon Apr 01 23:59:59 PDT 2025": date(2025, 4, 1),
        "Thu Feb 29 00:00:00 PST 2024": date(2024, 2, 29),
        "Sat Feb 29 00:00:00 PST 2025": None,
        "Tue Abr 01 04:53:30 PDT 2025": None,
        "Tue Apr 01 04:53:30 PDT 2025\n": None,
        "Tue Apr 1 04:53:30 PDT 2025": None,
        None: None,
    }
    assert_function_results(spark, post_date, cases)


def test_rounding_rules(spark):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -0.125: -0.12, None: None}
    assert_function_results(
        spark, lambda value: round_half_even(value, 2), cases, "double"
    )
    rows = [
        ("up", 1.0),
        ("up", 1.03),
        ("down", -1.0),
        ("down", -1.03),
        ("huge", 1e40),
        ("huge", 1.0),
    ]
    means = (
        create_small_dataframe(spark, rows, "name string, value double")
        .groupBy("name")
        .agg(rounded_mean("value", 2))
    )
    assert_rows(means, [("up", 1.02), ("down", -1.02), ("huge", 5e39)])


def test_join_fields_keeps_separators_around_nulls(spark):
    assert_function_results(
        spark,
        lambda text: join_fields(", ", lit("x"), text, lit("y")),
        {None: "x, , y", "a": "x, a, y"},
    )
