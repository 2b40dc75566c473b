"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siftwork.llm.tables import SCHEMAS
from siftwork.sources.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bands count first hash ids kind label length listed_id listed_key piece row row_no score spans start text_key "
    "text_no tokens value"
).split()


def generate_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang]) tuples or plain texts, which get sequential IDs."""
    rows = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    full_rows = [
        (*(*row, None)[:3], "web", None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_dataframe(spark, full_rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def evaluate_expression(
    spark: SparkSession, texts: Iterable[str | None], column
) -> list:
    """Evaluate a column expression on ``text`` for each input, in a DataFrame with conflicting column names."""
    rows = (
        with_conflicting_columns(documents(spark, texts))
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, "!!! ???"),
    (904, "one"),
    (905, "😀 naïve 漢字 \u00a0\u2029 \x00 text\r\nwith odd\u0085 characters \ufeff"),
    (906, generate_text(906, 30_000)),
    (907, "x" * 20_000),
    (908, generate_text(908, 40)),
    (908, generate_text(908, 40)),
    (908, generate_text(909, 40)),
    (None, generate_text(910, 40)),
    (None, None),
]
EDGE_CASE_TEXTS = [text for _, text in EDGE_CASE_DOCUMENTS]
