"""Exact token counting. The Python worker returns only the counts, not the token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from siftwork.llm.batches import BATCH_BYTES, split_ranges_by_size, slice_by_bytes
from siftwork.llm.tokenizer import (
    IdEncoder,
    LengthEncoder,
    UnsuitableTokenizerError,
    Vocabulary,
)


def _count_tokens_by_word(encoder: IdEncoder, batch: pa.Array) -> Iterator[np.ndarray]:
    return map(encoder.lengths, slice_by_bytes(batch, BATCH_BYTES))


def _count_tokens_by_chunk(
    encoder: LengthEncoder, batch_bytes: int, part_chars: int, batch: pa.Array
) -> Iterator[np.ndarray]:
    for texts in slice_by_bytes(batch, batch_bytes):
        chunks_by_row = [encoder.parts(text, part_chars) for text in texts.to_pylist()]
        chunks = [chunk for row_chunks in chunks_by_row for chunk in row_chunks]
        row_indices = np.repeat(
            np.arange(len(chunks_by_row)),
            [len(row_chunks) for row_chunks in chunks_by_row],
        )
        counts = np.zeros(len(chunks_by_row), np.int64)
        for start, stop in split_ranges_by_size(
            np.array([len(chunk.encode()) for chunk in chunks]), batch_bytes
        ):
            np.add.at(
                counts, row_indices[start:stop], encoder.lengths(chunks[start:stop])
            )
        yield counts


def token_count(
    text: Column | str,
    vocabulary: Vocabulary,
    batch_bytes: int = 1 << 18,
    part_chars: int = 1 << 13,
) -> Column:
    """Count the tokens in each full text, excluding BOS and EOS tokens. Null and empty texts count as 0.

    An encoder needs many times the memory of its input, so texts are split at safe boundaries and encoded in batches
    of similar byte size. Byte-level BPE allows a split before nearly every word, and encoded words are cached. Other
    tokenizers receive chunks of about ``part_chars`` characters in batches of ``batch_bytes``. Splitting never changes
    the count, and a segment with no safe split point is encoded whole.
    """

    @arrow_udf(LongType())
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            count_batch = partial(_count_tokens_by_word, IdEncoder(vocabulary))
        except UnsuitableTokenizerError:
            count_batch = partial(
                _count_tokens_by_chunk,
                LengthEncoder(vocabulary),
                batch_bytes,
                part_chars,
            )
        for batch in batches:
            yield from map(pa.array, count_batch(batch))

    return count_tokens(text)
