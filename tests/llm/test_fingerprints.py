import random
from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

from siftwork.llm.fingerprints import (
    DEFAULT_TABLE_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from siftwork.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    evaluate_expression,
    with_conflicting_columns,
)


def lines(numbers):
    return "\n".join(f"Paragraph number {number}." for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(0)
    pairs = [
        (lines(range(20_000)), lines(range(2, 20_001))),
        (lines(range(3000)), lines(range(2000, 6000))),
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS[:8] for new in EDGE_CASE_TEXTS[:8]]
    pairs += [
        tuple(lines(rng.choices(range(size), k=size)) for _ in "ab")
        for size in range(1, 150)
    ]
    df = create_small_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, old string, new string",
    )
    columns = {
        "result": compare_versions("old", "new"),
        "from_fingerprints": compare_fingerprints(
            fingerprint("old"), fingerprint("new")
        ),
        "old_paragraphs": paragraph_digests("old"),
        "new_paragraphs": paragraph_digests("new"),
        "fingerprint": fingerprint("old"),
    }
    return sorted(with_conflicting_columns(df).withColumns(columns).collect())


def test_decoding_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old_by_digest, new_by_digest = dict(row.old_paragraphs), dict(
            row.new_paragraphs
        )
        old_counts = Counter(old_by_digest.values())
        new_counts = Counter(new_by_digest.values())
        assert (
            Counter(old_by_digest[digest] for digest in row.result.removed)
            == old_counts - new_counts
        )
        assert (
            Counter(new_by_digest[digest] for digest in row.result.added)
            == new_counts - old_counts
        )
        union_size = (old_counts | new_counts).total()
        assert row.result.likeness == pytest.approx(
            (old_counts & new_counts).total() / union_size if union_size else 1
        )


def test_paragraphs_cover_the_whole_text(compared):
    for row in compared:
        assert "".join(
            "".join(entry.paragraph for entry in row.old_paragraphs).split()
        ) == "".join((row.old or "").split())


def test_table_width_scales_with_diff_size_not_text_length(compared):
    small_edit, rewrite = compared[:2]
    assert (
        small_edit.result.width == DEFAULT_TABLE_WIDTH
        and rewrite.result.width > 100 * DEFAULT_TABLE_WIDTH
    )
    assert {len(row.fingerprint) for row in compared} == {64 * DEFAULT_TABLE_WIDTH}


def test_fingerprint_comparison_matches_text_comparison_or_returns_null(compared):
    for row in compared:
        assert row.fingerprint == row.result.old_fingerprint
        assert (row.fingerprint == row.result.new_fingerprint) == (
            row.result.likeness == 1
        )
        assert row.from_fingerprints == (
            row.result[2:5] if row.result.width == DEFAULT_TABLE_WIDTH else None
        )


def test_edit_in_single_line_text_changes_one_chunk(spark):
    text = ". ".join(generate_text(seed, 12) for seed in range(60))
    (result,) = evaluate_expression(
        spark, [text], compare_versions("text", concat("text", lit(" and more")))
    )
    assert len(result.removed) == len(result.added) == 1 and result.likeness > 0.9


def test_comparison_returns_null_for_width_mismatch_or_null_input(spark):
    assert evaluate_expression(
        spark, ["a"], compare_fingerprints(fingerprint("text"), fingerprint("text", 5))
    ) == [None]
    assert evaluate_expression(
        spark, [None], compare_fingerprints("text", fingerprint("text"))
    ) == [None]
