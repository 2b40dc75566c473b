import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from siftwork.llm import queries
from siftwork.llm.batches import split_ranges_by_size
from siftwork.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from siftwork.llm.packing_plan import (
    pack_best_fit_decreasing,
    enumerate_exact_patterns,
    fit_repeats,
    plan_patterns,
)
from siftwork.llm.token_counts import token_count
from siftwork.llm.tokenizer import (
    IdEncoder,
    LengthEncoder,
    Vocabulary,
    _find_safe_split_points,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    evaluate_expression,
    with_conflicting_columns,
)
from tests.support import assert_rows, records

FRAGMENTS = [
    *" \n\t.,'sa1é漢😀\u00a0\u2029\u3000\u0085\x1c",
    "  ",
    "'re",
    "the",
    "<|endoftext|>",
    "<|",
    "</s>",
]
FRAGMENTS += "す진है、，。々\u1680\u2003\u205f\u3040\ufeff"
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Vocabulary.read().load()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def id_encoder():
    return IdEncoder(Vocabulary.read())


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def vocabulary(request):
    return Vocabulary.read(request.param)


@pytest.fixture(scope="module")
def length_encoder(vocabulary):
    return LengthEncoder(vocabulary)


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(id_encoder, library_ids, texts):
    assert [ids.tolist() for ids in id_encoder.encode(pa.array(texts))] == [
        library_ids(text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(id_encoder, library_ids, monkeypatch):
    monkeypatch.setattr("siftwork.llm.tokenizer._REMEMBERED_BYTES", 500)
    for text in (generate_text(seed % 3, 20) for seed in range(9)):
        assert next(id_encoder.encode(pa.array([text]))).tolist() == library_ids(text)


@settings(max_examples=300, deadline=None)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_splitting_preserves_token_count(length_encoder, text):
    assert (
        sum(length_encoder.lengths(length_encoder.parts(text, 1)))
        == length_encoder.lengths([text])[0]
    )


def test_long_texts_are_split(length_encoder):
    assert max(map(len, length_encoder.parts(generate_text(1, 2000), 100))) < 110


@pytest.mark.parametrize(
    "sentence",
    ["사진 기록\n", "漢字、これは文です。", "这是句子，", "यह एक वाक्य है। "],
)
def test_long_texts_in_asian_scripts_are_split(id_encoder, library_ids, sentence):
    text = sentence * 20_000
    split_points = np.flatnonzero(
        _find_safe_split_points(np.frombuffer(text.encode(), np.uint8))
    )
    assert np.diff([0, *split_points, len(text.encode())]).max() < 100
    assert next(id_encoder.encode(pa.array([text]))).tolist() == library_ids(text)


def test_batches_are_balanced_by_size():
    assert list(split_ranges_by_size(np.array([4, 4, 4, 30, 0, 1, 9, 1]), 10)) == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


def test_token_counts_for_edge_case_texts(spark, vocabulary, length_encoder):
    counts = evaluate_expression(
        spark,
        EDGE_CASE_TEXTS,
        token_count("text", vocabulary, batch_bytes=500, part_chars=64),
    )
    assert counts == length_encoder.lengths([text or "" for text in EDGE_CASE_TEXTS])


def test_token_count_query(spark, sample_dir, library_ids):
    rows_with_counts = [
        (row, len(library_ids(row.text))) for row in records(sample_dir, "documents")
    ]
    expected = [
        (row.doc_id, len((row.text or "").encode()), n, n > 1024)
        for row, n in rows_with_counts
    ]
    assert_rows(queries.token_counts(spark, sample_dir), expected)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_packing_plan_matches_length_histogram(counts):
    packed_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(
            length * copies for length, copies in pattern
        ) <= len(counts)
        for length, copies in pattern:
            packed_counts[length] += copies * repeats
    assert [packed_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_least_squares_finds_near_optimal_packing_that_best_fit_misses():
    rng = np.random.default_rng(0)
    first_lengths, second_lengths = rng.integers(300, 380, (2, 20_000))
    histogram = np.bincount(
        np.concatenate(
            [first_lengths, second_lengths, 1024 - first_lengths - second_lengths]
        ),
        minlength=1025,
    )
    assert fit_repeats(enumerate_exact_patterns(histogram), histogram).min() >= 0
    assert sum(repeats for _, repeats in plan_patterns(histogram)) < 20_000 * 1.003
    assert (
        sum(repeats for _, repeats in pack_best_fit_decreasing(histogram.tolist()))
        > 20_000 * 1.05
    )


def assert_contiguous(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_packing_query(spark, sample_dir, library_ids):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = []
    for row in records(sample_dir, "documents"):
        ids = np.array([*library_ids(row.text), 2], "<u4")
        bounds = [0, *reversed(range(len(ids), 0, -1024))]
        for piece_index, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (
                    row.doc_id,
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop].tobytes()),
                )
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = assert_contiguous(pieces, 1024)
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 1024 + 1


def test_edge_case_documents_round_trip_through_packing(spark, library_ids):
    rows = EDGE_CASE_DOCUMENTS + [
        (n_tokens, "a" + " a" * (n_tokens - 2)) for n_tokens in (31, 32, 33, 64, 65)
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(documents(spark, rows)), Vocabulary.read(), 32
        ),
        32,
    )
    pieces = packed_df.collect()
    assert_contiguous(pieces, 32)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        actual[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
        assert piece.piece == 0 or piece.length == 32
    for doc_id, text in rows:
        expected[doc_id] += [*library_ids(text), 2]
    for duplicate_id in (908, None):
        assert sorted(actual.pop(duplicate_id)) == sorted(expected.pop(duplicate_id))
    assert actual == expected


def test_packs_equal_length_pieces_with_conflicting_columns(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "3 AS length", "'x' AS offset", "7 AS row_no"
    )
    packed = pack_pieces(pieces_df, 10).collect()
    assert len(assert_contiguous(packed, 10)) == 1000 and {
        piece.row_no for piece in packed
    } == {7}
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(pieces_df.withColumn("length", lit(11)), 10)
