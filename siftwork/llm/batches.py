"""Helpers for Arrow text batches within a task: size-bounded slicing and conversion to byte or code point arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siftwork.session import apply_missing_settings

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 18


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at ``BATCH_BYTES`` unless a limit is already set, and return ``df`` unchanged.

    Spark's default suits short rows. With documents, its buffers use hundreds of megabytes of off-heap memory.
    """
    apply_missing_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )
    return df


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose total size is at most ``limit``. An oversized item gets its own range."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    side="right",
                )
            ),
        )
        yield start, stop
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, sized to bound a task's working memory. Nulls become empty strings."""
    texts = texts.fill_null("")
    for start, stop in split_ranges_by_size(
        pc.binary_length(texts).to_numpy(), max_bytes
    ):
        yield texts[start:stop]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the offsets that delimit each text."""
    _, offsets_buffer, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array; the inverse of ``to_utf8_buffer``. Offsets must fall on character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def ragged_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class CodePointEncoder:
    """Encodes texts as lowercase code points, mapping characters outside a regex character class to 0."""

    def __init__(self, character_class: str):
        self._class = character_class
        self._table = np.full(1, -1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points, with a 0 separator before each text and at the end, and the separator positions."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            "\0".join(["", *strings, ""]).encode("utf-32-le"), np.int32
        )
        encoded = self._table.take(code_points, mode="clip")
        if encoded.min() < 0:
            self._learn(np.unique(code_points[encoded < 0]))
            encoded = self._table.take(code_points)
        return encoded, np.cumsum([0, *(len(string) + 1 for string in strings)])

    def _learn(self, code_points: np.ndarray) -> None:
        """Add code points to the lookup table. Unseen entries are -1, as is the final out-of-range sentinel."""
        self._table = np.pad(
            self._table,
            (0, max(0, code_points.max() + 2 - len(self._table))),
            constant_values=-1,
        )
        characters = [chr(code_point) for code_point in code_points]
        matches = pc.match_substring_regex(
            pa.array(characters), self._class
        ).to_pylist()
        self._table[code_points] = [
            ord(character.lower()[0]) * is_match
            for character, is_match in zip(characters, matches)
        ]
