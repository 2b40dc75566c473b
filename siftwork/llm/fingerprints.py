"""Document fingerprints as invertible Bloom lookup tables (IBLTs) of paragraph digests (Eppstein et al., 2011).

Subtracting one version's table from another's cancels their shared paragraphs, regardless of how many there are.
Peeling the remaining cells recovers the digests of the paragraphs that differ.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from siftwork.llm.batches import split_ranges_by_size, splitmix64

DEFAULT_TABLE_WIDTH = 12

# Each line is a paragraph. Long lines are split at sentence boundaries so that an edit only affects nearby text.
_PARAGRAPH = re.compile(r"\S[^\n]{0,120}+(?:[^\n.!?。]++|[.!?](?=\S))*+[.!?。]?")
# Each digest is hashed to one cell in each of three rows.
_TABLE_ROWS = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_SLICE_BYTES = 2 << 20

_DIFF_FIELDS = {
    "removed": pa.list_(pa.int64()),
    "added": pa.list_(pa.int64()),
    "likeness": pa.float64(),
}
_COMPARISON_TYPE = pa.struct(
    {
        "old_fingerprint": pa.string(),
        "new_fingerprint": pa.string(),
        **_DIFF_FIELDS,
        "width": pa.int32(),
    }
)
_PARAGRAPHS_TYPE = pa.list_(pa.struct({"digest": pa.int64(), "paragraph": pa.string()}))


def _split_paragraphs(text: str) -> list[str]:
    return [paragraph.rstrip() for paragraph in _PARAGRAPH.findall(text)]


def _hash_paragraphs(text: str) -> np.ndarray:
    """Hash each paragraph, seeded with its occurrence number because duplicate digests cannot be peeled."""
    occurrences, digests = {}, []
    for paragraph in _split_paragraphs(text):
        occurrences[paragraph] = occurrence = occurrences.get(paragraph, -1) + 1
        digests.append(xxh3_64_intdigest(paragraph.encode(), occurrence))
    return np.array(digests, np.uint64)


def _rehash_digests(digests: np.ndarray, seed: int) -> np.ndarray:
    return splitmix64(digests + np.uint64(seed))


class _InvertibleBloomTables:
    """A vectorised batch of equal-width IBLTs. Each array is indexed by (table, row, column)."""

    def __init__(self, cells: np.ndarray):
        self.counts, self.digests, self.checks = (
            cells[name].copy() for name in _CELL_DTYPE.names
        )
        self.width = cells.shape[2]

    @classmethod
    def of(
        cls, digest_arrays: Sequence[np.ndarray], width: int
    ) -> _InvertibleBloomTables:
        tables = cls(np.zeros((len(digest_arrays), _TABLE_ROWS, width), _CELL_DTYPE))
        table_ids = np.repeat(
            np.arange(len(digest_arrays)), [len(digests) for digests in digest_arrays]
        )
        tables._add(
            table_ids, np.concatenate(digest_arrays), np.ones(len(table_ids), np.int32)
        )
        return tables

    @classmethod
    def parse(cls, fingerprint: str) -> _InvertibleBloomTables:
        return cls(
            np.frombuffer(b64decode(fingerprint), _CELL_DTYPE).reshape(
                1, _TABLE_ROWS, -1
            )
        )

    def _cells(self, *fields: np.ndarray) -> np.ndarray:
        cells = np.empty(self.counts.shape, _CELL_DTYPE)
        for name, values in zip(_CELL_DTYPE.names, fields):
            cells[name] = values
        return cells

    def fingerprints(self) -> list[str]:
        return [
            b64encode(table.tobytes()).decode()
            for table in self._cells(self.counts, self.digests, self.checks)
        ]

    def _add(
        self, table_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
    ) -> None:
        checksums = _rehash_digests(digests, _TABLE_ROWS).astype(np.uint32)
        deltas = (
            signs,
            digests * signs.astype(np.uint64),
            checksums * signs.astype(np.uint32),
        )
        for row in range(_TABLE_ROWS):
            cell_ids = (table_ids * _TABLE_ROWS + row) * self.width + (
                _rehash_digests(digests, row) % self.width
            ).astype(np.int64)
            for sums, delta in zip((self.counts, self.digests, self.checks), deltas):
                np.add.at(sums.reshape(-1), cell_ids, delta)

    def _peel(self) -> Iterator[tuple[int, int, int]]:
        """Peel pure (single-digest) cells in place until none remain, yielding (table index, sign, digest)."""
        row = stalled_rows = 0
        while stalled_rows < _TABLE_ROWS:
            table_ids, columns = np.nonzero(np.abs(self.counts[:, row]) == 1)
            signs = self.counts[table_ids, row, columns]
            digests = self.digests[table_ids, row, columns] * signs.astype(np.uint64)
            checksums = self.checks[table_ids, row, columns] * signs.astype(np.uint32)
            is_pure = (
                _rehash_digests(digests, _TABLE_ROWS).astype(np.uint32) == checksums
            )
            is_pure &= _rehash_digests(digests, row) % self.width == columns
            self._add(table_ids[is_pure], digests[is_pure], -signs[is_pure])
            yield from zip(
                table_ids[is_pure].tolist(),
                signs[is_pure].tolist(),
                digests[is_pure].view(np.int64).tolist(),
            )
            row = (row + 1) % _TABLE_ROWS
            stalled_rows = 0 if is_pure.any() else stalled_rows + 1

    def differences(self, new: _InvertibleBloomTables) -> list[tuple | None]:
        """Return (removed digests, added digests, Jaccard similarity) per table, or None where peeling fails."""
        residual = _InvertibleBloomTables(
            self._cells(
                self.counts - new.counts,
                self.digests - new.digests,
                self.checks - new.checks,
            )
        )
        diffs = [([], []) for _ in residual.counts]
        for table_id, sign, digest in residual._peel():
            diffs[table_id][sign < 0].append(digest)
        failed_mask = ((residual.counts != 0) | (residual.digests != 0)).any(
            axis=(1, 2)
        )
        return [
            (
                None
                if failed
                else (
                    sorted(removed),
                    sorted(added),
                    _jaccard_similarity(n_old, len(removed), len(added)),
                )
            )
            for (removed, added), n_old, failed in zip(
                diffs, self.counts[:, 0].sum(axis=1).tolist(), failed_mask
            )
        ]


def _jaccard_similarity(n_old: int, n_removed: int, n_added: int) -> float:
    return (n_old - n_removed) / (n_old + n_added) if n_old + n_added else 1.0


def _compare_texts(
    old_texts: list[str], new_texts: list[str], width: int
) -> list[tuple]:
    old = [*map(_hash_paragraphs, old_texts)]
    new = [*map(_hash_paragraphs, new_texts)]
    old_tables = _InvertibleBloomTables.of(old, width)
    new_tables = _InvertibleBloomTables.of(new, width)
    results = old_tables.differences(new_tables)
    widths = [width] * len(old)
    while failed_rows := [row for row, result in enumerate(results) if result is None]:
        width *= 2
        resized_old, resized_new = (
            _InvertibleBloomTables.of([digests[row] for row in failed_rows], width)
            for digests in (old, new)
        )
        for row, result in zip(failed_rows, resized_old.differences(resized_new)):
            results[row], widths[row] = result, width
    return list(
        zip(
            old_tables.fingerprints(), new_tables.fingerprints(), *zip(*results), widths
        )
    )


def _apply_in_slices(
    func: Callable[..., list], result_type: pa.DataType, *text_cols: Column | str
) -> Column:
    """Apply ``func`` to size-bounded slices, passing one list of strings per column. Nulls become empty strings."""

    @arrow_udf(from_arrow_type(result_type))
    def sketch_paragraphs(*columns: pa.Array) -> pa.Array:
        row_bytes = sum(
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            for column in columns
        )
        results = [pa.array([], result_type)]
        for start, stop in split_ranges_by_size(row_bytes, _SLICE_BYTES):
            strings = (
                column[start:stop].fill_null("").to_pylist() for column in columns
            )
            results.append(pa.array(func(*strings), result_type))
        return pa.concat_arrays(results)

    return sketch_paragraphs(*text_cols)


def paragraph_digests(text: Column | str) -> Column:
    """Return each text's paragraphs in order, with the digests used in comparison results. Blank lines are skipped."""

    def list_paragraphs(docs: list[str]) -> list[list[tuple]]:
        return [
            list(
                zip(
                    _hash_paragraphs(doc).view(np.int64).tolist(),
                    _split_paragraphs(doc),
                )
            )
            for doc in docs
        ]

    return _apply_in_slices(list_paragraphs, _PARAGRAPHS_TYPE, text)


def fingerprint(text: Column | str, width: int = DEFAULT_TABLE_WIDTH) -> Column:
    """Return the IBLT of each full text as a Base64 string of ``64 * width`` characters.

    Fingerprints are deterministic and ignore paragraph order. Null, empty and blank texts have the same fingerprint.
    """
    return _apply_in_slices(
        lambda texts: _InvertibleBloomTables.of(
            [*map(_hash_paragraphs, texts)], width
        ).fingerprints(),
        pa.string(),
        text,
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two fingerprints, returning the ``removed`` and ``added`` digests and the ``likeness``.

    ``likeness`` is the Jaccard similarity of the paragraphs, or 1 if neither version has any. The result is null if
    either fingerprint is null, the widths differ, or the difference is too large to decode. Decoding usually succeeds
    for up to about ``width`` differing paragraphs.
    """

    def diff_pair(before: str, after: str) -> tuple | None:
        comparable = before and len(before) == len(after)
        return (
            _InvertibleBloomTables.parse(before).differences(
                _InvertibleBloomTables.parse(after)
            )[0]
            if comparable
            else None
        )

    return _apply_in_slices(
        lambda *columns: [*map(diff_pair, *columns)], pa.struct(_DIFF_FIELDS), old, new
    )


def compare_versions(
    old: Column | str, new: Column | str, width: int = DEFAULT_TABLE_WIDTH
) -> Column:
    """Diff two texts, returning both fingerprints and the ``compare_fingerprints`` fields, which are never null here.

    If peeling fails, both tables are rebuilt at twice the width until it succeeds. The ``width`` field reports the
    final width. Null texts are treated as empty.
    """
    return _apply_in_slices(
        partial(_compare_texts, width=width), _COMPARISON_TYPE, old, new
    )
