"""Convert texts to sets of hashed word shingles with TF-IDF weights."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode_outer

from siftwork.llm.batches import (
    CodePointEncoder,
    slice_by_bytes,
    limit_arrow_batch_size,
    splitmix64,
)
from siftwork.llm.tables import text_key

_HASH_BASE = 0x9E3779B97F4A7C15
_CELLS, _CELL_GROUPS = 1 << 21, 1 << 9
_MAX_FREQUENT = _CELLS // 4


def _hash_ranges(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash of each range of values using prefix sums."""
    powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    # Scale each range to the highest power, then apply one modular inverse, to make the hash position-independent.
    inverse_power = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))
    return splitmix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * powers[len(values) - 1 - starts]
        * inverse_power
    )


@dataclass(frozen=True)
class Shingler:
    """Extracts shingles of ``size`` words, where a word is a lowercased run of letters and digits in any script."""

    size: int = 5
    alphabet: CodePointEncoder = field(
        default_factory=lambda: CodePointEncoder(r"[\pL\pM\pN]")
    )

    def counted(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sorted distinct shingles and their counts. A text under ``size`` words is one shingle."""
        for batch in slice_by_bytes(texts):
            symbols, offsets = self.alphabet.encode(batch)
            word_boundaries = np.flatnonzero(np.diff(symbols != 0)) + 1
            word_hashes = _hash_ranges(
                symbols.view(np.uint32), word_boundaries[::2], word_boundaries[1::2]
            )
            offsets = np.searchsorted(word_boundaries[::2], offsets, side="right")
            starts = np.arange(len(word_hashes))
            text_ends = np.repeat(offsets[1:], np.diff(offsets))
            hashes = _hash_ranges(
                word_hashes, starts, np.minimum(starts + self.size, text_ends)
            )
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                yield np.unique(
                    hashes[start:stop][: max(stop - start - self.size + 1, 1)],
                    return_counts=True,
                )


def _cells(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (_CELLS - 1)


def _count_shingles_by_cell(documents: DataFrame, shingler: Shingler) -> np.ndarray:
    """Count shingles per cell (hash bucket). Each count is an upper bound on the document frequencies in that cell."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_CELLS, np.uint32)
        for batch in batches:
            for shingles, _ in shingler.counted(batch["text"]):
                np.add.at(totals, _cells(shingles), np.uint32(1))
        if totals.any():
            groups = [group.tobytes() for group in totals.reshape(_CELL_GROUPS, -1)]
            yield pa.record_batch({"group": np.arange(_CELL_GROUPS), "counts": groups})

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_CELLS // _CELL_GROUPS, np.int64))
        for batch in batches:
            for group, counts in zip(batch["group"].to_pylist(), batch["counts"]):
                totals[group] += np.frombuffer(counts.as_buffer(), np.uint32)
        if totals:
            yield pa.record_batch(
                {
                    "group": list(totals),
                    "counts": [counts.tobytes() for counts in totals.values()],
                }
            )

    schema = "group bigint, counts binary"
    merged_counts = (
        documents.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("group")
        .mapInArrow(merge_counts, schema)
    )
    cell_counts = np.zeros((_CELL_GROUPS, _CELLS // _CELL_GROUPS), np.int64)
    for group, counts in merged_counts.collect():
        cell_counts[group] = np.frombuffer(counts, np.int64)
    return cell_counts.ravel()


def _count_document_frequencies(
    documents: DataFrame, shingler: Shingler, is_frequent_cell: np.ndarray
) -> DataFrame:
    """Return each ``shingle`` in a frequent cell with the exact ``count`` of distinct texts that contain it."""

    @arrow_udf("array<bigint>")
    def extract_candidate_shingles(texts: pa.Array) -> pa.Array:
        candidates = [
            shingles[is_frequent_cell[_cells(shingles)]].view(np.int64)
            for shingles, _ in shingler.counted(texts)
        ]
        return pa.array(candidates, pa.list_(pa.int64()))

    texts = documents.select(
        text_key(), extract_candidate_shingles("text").alias("shingles")
    ).distinct()
    # Use explode_outer: a plain explode would make Spark evaluate the UDF again to filter out empty arrays.
    return (
        texts.select(explode_outer("shingles").alias("shingle"))
        .dropna()
        .groupBy("shingle")
        .count()
    )


@dataclass(frozen=True)
class ShingleWeights:
    """Corpus IDF weights: ``idf`` for each of the sorted ``frequent`` shingles, and ``rare_idf`` for all others."""

    shingler: Shingler
    frequent: np.ndarray
    idf: np.ndarray
    rare_idf: float

    @classmethod
    def fit(
        cls, documents: DataFrame, size: int = 5, rare_share: float = 0.001
    ) -> ShingleWeights:
        """Fit IDF weights on all documents, as 1 + ln(row count / max(document frequency, floor)).

        The floor is ``rare_share`` of the row count, but at least 1 and at least total postings / 2**19. Without it,
        the text shared by a near-duplicate cluster would lose weight relative to the edits as the cluster grows, and
        the largest clusters would be missed. It also guarantees that at most 2**19 shingles have their own IDF, so
        the lookup table fits in each task's memory. These are found with the two-pass PCY algorithm (Park, Chen and
        Yu, 1995), which avoids shuffling rare shingles.
        """
        documents = limit_arrow_batch_size(documents)
        shingler = Shingler(size)
        n_rows = max(documents.count(), 1)
        totals = _count_shingles_by_cell(documents, shingler)
        floor = max(1.0, rare_share * n_rows, int(totals.sum()) / _MAX_FREQUENT)
        table = (
            _count_document_frequencies(documents, shingler, totals > floor)
            .filter(col("count") > floor)
            .toArrow()
        )
        shingles = table["shingle"].to_numpy().view(np.uint64)
        counts = table["count"].to_numpy()
        order = np.argsort(shingles)
        return cls(
            shingler,
            shingles[order],
            1 + np.log(n_rows / counts[order]),
            1 + max(np.log(n_rows / floor), 0),
        )

    def weighted(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sorted distinct shingles and their TF-IDF weights, (1 + ln(count)) * IDF."""
        for shingles, counts in self.shingler.counted(texts):
            idf = self.rare_idf
            if len(self.frequent):
                indices = np.searchsorted(self.frequent[:-1], shingles)
                idf = np.where(
                    self.frequent[indices] == shingles, self.idf[indices], idf
                )
            yield shingles, (1 + np.log(counts)) * idf
