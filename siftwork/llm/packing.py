"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed capacity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from siftwork.llm.batches import BATCH_BYTES, slice_by_bytes, limit_arrow_batch_size
from siftwork.llm.packing_plan import Pattern, plan_patterns
from siftwork.llm.tables import materialise_as_parquet
from siftwork.llm.tokenizer import IdEncoder, Vocabulary
from siftwork.operators.ranking import with_position
from siftwork.sources.tables import create_small_dataframe

_PIECE_FIELDS = {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}
_SLOT_SCHEMA = "length bigint, first bigint, stop bigint, copies bigint, first_sequence bigint, first_offset bigint"
_TOKENS_PER_BATCH = 1 << 20


def _build_piece_batch(doc_ids: pa.Array, pieces: list[tuple]) -> pa.RecordBatch:
    rows, piece_indices, starts, lengths, ids = zip(*pieces)
    columns = [
        doc_ids.take(pa.array(rows)),
        pa.array(piece_indices, pa.int32()),
        *map(pa.array, (starts, lengths, ids)),
    ]
    return pa.record_batch(columns, ["doc_id", *_PIECE_FIELDS])


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    The output columns are doc_id, piece, start, length and ids (little-endian uint32). A document is split only if
    it exceeds ``capacity``, in which case every piece after the first is full. A null or empty text produces only
    ``end_id``. Duplicate rows and rows with a null doc_id are processed like any other.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = IdEncoder(vocabulary)
        end_bytes = end_id.to_bytes(4, "little")
        for batch in batches:
            encoded = (
                ids
                for texts in slice_by_bytes(batch["text"], BATCH_BYTES)
                for ids in encoder.encode(texts)
            )
            pieces = []
            for row, ids in enumerate(encoded):
                token_bytes = ids.astype("<u4", copy=False).tobytes() + end_bytes
                start = 0
                for piece_index, stop in enumerate(
                    range(len(ids) % capacity + 1, len(ids) + 2, capacity)
                ):
                    pieces.append(
                        (
                            row,
                            piece_index,
                            start,
                            stop - start,
                            token_bytes[4 * start : 4 * stop],
                        )
                    )
                    start = stop
                if len(pieces) * capacity >= _TOKENS_PER_BATCH or row + 1 == len(batch):
                    yield _build_piece_batch(batch["doc_id"], pieces)
                    pieces = []

    texts = limit_arrow_batch_size(documents.select("doc_id", "text"))
    return texts.mapInArrow(
        encode_partition,
        ", ".join(map(" ".join, [texts.dtypes[0], *_PIECE_FIELDS.items()])),
    )


def _build_slots(patterns: list[Pattern]) -> list[tuple]:
    """Build one slot per length in each pattern, mapping a range of length-sorted pieces to sequences and offsets."""
    placements, sequence_id = [], 0
    for contents, repeats in patterns:
        offset = 0
        for length, copies in contents:
            placements.append((length, copies * repeats, copies, sequence_id, offset))
            offset += length * copies
        sequence_id += repeats
    slots, start = [], 0
    for length, count, *placement in sorted(placements):
        slots.append((length, start, start + count, *placement))
        start += count
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to every piece, replacing any existing columns with those names.

    Only the histogram of ``length`` is collected to the driver. The packing plan is fitted to it and broadcast as a
    slot table, whose size is bounded by the capacity. Pieces are numbered in length order by a range-partitioned
    sort, which spreads a skewed length over many tasks, and then joined to the slot that covers their position. Other
    columns, such as the ids, are shuffled once at the end. Lengths outside 1 to ``capacity`` raise ``ValueError``.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    pieces = materialise_as_parquet(
        rows.withColumn("row_no", monotonically_increasing_id()), "pieces"
    )
    sort_keys = pieces.select("row.length", "row.doc_id", "row.piece", "row_no")

    length = col("length")
    counts = dict(
        sort_keys.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    patterns = plan_patterns(
        np.array([counts.get(size, 0) for size in range(capacity + 1)])
    )
    slots = broadcast(
        create_small_dataframe(
            pieces.sparkSession, _build_slots(patterns), _SLOT_SCHEMA
        )
    )

    ranked = with_position(sort_keys, sort_keys.columns)
    placements = (
        ranked.join(slots, "length")
        .filter("position >= first AND position < stop")
        .selectExpr(
            "row_no",
            "first_sequence + (position - first) div copies AS sequence_id",
            "first_offset + (position - first) % copies * length AS offset",
        )
    )
    return pieces.join(placements.hint("shuffle_hash"), "row_no").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, n_tokens, ids, doc_ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
