"""Vectorised leftmost-longest matching of many forms against an Arrow batch of texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

_CODE_BITS = 21
# This sentinel is outside the Unicode range, so a match cannot cross text boundaries.
_END_OF_TEXT = (1 << _CODE_BITS) - 1


class FormIndex(NamedTuple):
    """An array-backed trie. Edge ``n`` leads to node ``n + 1`` and is keyed by parent node and character."""

    edges: pd.Index
    form_at_node: np.ndarray
    forms: pa.Array
    lengths: np.ndarray
    is_wanted: np.ndarray

    @classmethod
    def of(cls, forms: Sequence[str], is_wanted: Sequence[bool]) -> FormIndex:
        edges, terminal_nodes = {}, []
        for form in forms:
            node = 0
            for char in form:
                node = edges.setdefault(node << _CODE_BITS | ord(char), len(edges) + 1)
            terminal_nodes.append(node)
        form_at_node = np.full(len(edges) + 1, -1)
        form_at_node[terminal_nodes] = np.arange(len(forms))
        return cls(
            pd.Index(list(edges), dtype=np.int64),
            form_at_node,
            pa.array(forms, pa.string()),
            np.array([len(form) for form in forms], np.int64),
            np.array(is_wanted, bool),
        )

    def wanted_forms(self, texts: Sequence[str], mark_gaps: bool) -> pa.ListArray:
        """Return each text's ``is_wanted`` matches in order. ``mark_gaps`` puts a null between non-adjacent matches."""
        text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        code_points[text_ends - 1] = _END_OF_TEXT

        starts, form_ids = self._longest_at_each_place(code_points)
        selected = (
            _select_non_overlapping_spans(starts, starts + self.lengths[form_ids])
            & self.is_wanted[form_ids]
        )
        starts = starts[selected]
        form_ids = form_ids[selected]
        if mark_gaps:
            gap_indices = (
                np.flatnonzero(starts[1:] != (starts + self.lengths[form_ids])[:-1]) + 1
            )
            starts = np.insert(starts, gap_indices, starts[gap_indices])
            form_ids = np.insert(form_ids, gap_indices, -1)
        offsets = np.searchsorted(starts, np.append(0, text_ends)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self.forms.take(pa.array(form_ids, mask=form_ids < 0))
        )

    def _longest_at_each_place(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return match positions and the longest form's ID at each, traversing the trie for all positions at once."""
        longest_form_ids = np.full(len(code_points), -1)
        positions = np.arange(len(code_points))
        nodes = 0
        depth = 0
        while len(positions):
            nodes = (
                self.edges.get_indexer(
                    nodes << _CODE_BITS | code_points[positions + depth]
                )
                + 1
            )
            positions = positions[nodes > 0]
            nodes = nodes[nodes > 0]
            depth = depth + 1
            form_ids = self.form_at_node[nodes]
            longest_form_ids[positions[form_ids >= 0]] = form_ids[form_ids >= 0]
        starts = np.flatnonzero(longest_form_ids >= 0)
        return starts, longest_form_ids[starts]


def _select_non_overlapping_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted spans selected by a greedy left-to-right scan.

    A span is selected if no earlier span overlaps it, or if it is the first to start after a selected span ends.
    """
    selected = np.ones(len(starts) + 1, bool)
    selected[1:-1] = np.maximum.accumulate(ends)[:-1] <= starts[1:]
    frontier = np.flatnonzero(selected[:-1] & ~selected[1:])
    while len(frontier):
        next_indices = np.searchsorted(starts, ends[frontier])
        frontier = next_indices[~selected[next_indices]]
        selected[frontier] = True
    return selected[:-1]
