"""Native expressions for spans of text: finding them with their offsets, sorting them out, and blanking them.

Offsets count code points from 0, and ends are exclusive. Nothing here shuffles, and nothing scans a text once per
span, so that a long text with thousands of spans stays cheap.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    upper,
    when,
)

_CONTEXT_CHARS = 40
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body or the functions within it mention it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0 and then the running result after each integer. Arrays are copied as they grow, so they grow in blocks."""

    def extended(results: Column, value: Column) -> Column:
        return concat(results, array(combine(element_at(results, -1), value)))

    def in_blocks(numbers: Column) -> Column:
        size = sqrt(F.size(numbers)).cast("int") + 16

        def add_block(results: Column, start: Column) -> Column:
            block = aggregate(
                F.slice(numbers, start + 1, size),
                array(element_at(results, -1)),
                extended,
            )
            return concat(results, F.slice(block, 2, size))

        return aggregate(
            sequence(lit(0), F.size(numbers), size), array(lit(0)), add_block
        )

    return let(values, in_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches: ``start``, ``end``, ``value``, and the text ``before`` and ``after``.

    That context stops at the neighbouring match. The text must not be null, and the pattern must not match nothing.
    """

    def located(values: Column, gaps: Column) -> Column:
        def match(ends: Column, value: Column, at: Column) -> Column:
            return struct(
                (ends[at + 1] - length(value)).alias("start"),
                ends[at + 1].alias("end"),
                value.alias("value"),
                right(gaps[at], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[at + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        strides = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return let(
            _prefix_scan(strides, operator.add),
            lambda ends: transform(values, lambda v, at: match(ends, v, at)),
        )

    def if_any(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: located(values, gaps))
        return when(F.size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), if_any)


def span(
    match: Column, rank: Column, kind: Column, certain: Column, score: Column
) -> Column:
    """A match as the scanners report it. ``certain`` spans follow from a fixed rule, the others from a model."""
    fields = {
        "start": match["start"],
        "rank": rank,
        "end": match["end"],
        "kind": kind,
        "certain": certain,
    }
    return struct(
        *(value.alias(name) for name, value in fields.items()), score.alias("score")
    )


def sort_and_prune_spans(spans: Column) -> Column:
    """The spans by start and then rank, without those uncertain ones that lie within an earlier span."""

    def uncovered(ordered: Column) -> Column:
        reached = _prefix_scan(ordered["end"], greatest)
        return let(
            reached,
            lambda ends: F.filter(
                ordered, lambda one, at: one["certain"] | (one["end"] > ends[at])
            ),
        )

    return let(sort_array(spans), uncovered)


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with ordered spans replaced by their kind, as in ``<EMAIL>``. Overlapping ones share the first's."""

    def rebuilt(found: Column, points: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder drops one leading byte order mark, which must not be the text's own.
            piece = substring(points, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), piece), "UTF-32")

        def replaced(one: Column, at: Column) -> Column:
            blanked = concat(
                between(reached[at], one["start"]),
                lit("<"),
                upper(one["kind"]),
                lit(">"),
            )
            return when(one["start"] >= reached[at], blanked)

        return concat_ws(
            "",
            transform(found, replaced),
            between(element_at(reached, -1), length(text)),
        )

    def if_any(found: Column) -> Column:
        reached = _prefix_scan(found["end"], greatest)
        result = let(
            encode(text, "UTF-32"),
            lambda points: let(reached, lambda ends: rebuilt(found, points, ends)),
        )
        return when(F.size(found) > 0, result).otherwise(text)

    return let(spans, if_any)
