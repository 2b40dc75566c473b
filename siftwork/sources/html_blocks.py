"""Extraction of repeated blocks, such as list entries, from stored HTML pages into rows of raw text fields."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from siftwork.sources.markup import Page, Selector, attribute_value, decode_entities


class Field(NamedTuple):
    """A field to extract: the text or an attribute of the first element in a block that matches any selector."""

    selectors: tuple[Selector, ...]
    attribute: str | None = None

    def read(self, page: Page, tag_index: int, block_end: int) -> str | None:
        if self.attribute:
            return attribute_value(page.attributes[tag_index], self.attribute)
        span = slice(tag_index, min(page.extent(tag_index).stop, block_end))
        nodes = zip(page.tags[span], page.texts[span])
        return "".join(
            "\n" + decode_entities(text) if tag == "br" else decode_entities(text)
            for tag, text in nodes
        )


def _parse_blocks(
    html: str, block_selector: Selector, fields: Mapping[str, Field]
) -> list[dict]:
    page = Page(html)
    bounds = pairwise([*page.select(block_selector), len(page.tags)])
    spans = [
        slice(start, min(page.extent(start).stop, next_start))
        for start, next_start in bounds
    ]
    rows = [{} for _ in spans]
    for name, field in fields.items():
        matches = page.select(*field.selectors)
        for row, span in zip(rows, spans):
            match_index = bisect_right(matches, span.start)
            if match_index < len(matches) and matches[match_index] < span.stop:
                row[name] = field.read(page, matches[match_index], span.stop)
    return rows


def extract_blocks(
    html: Column, block_selector: Selector, fields: Mapping[str, Field]
) -> Column:
    """Extract a page's blocks in document order as an array of structs. Fields with no matching element are null.

    An element's text is its decoded text nodes concatenated, with ``br`` converted to a newline. An unclosed block
    ends where the next one starts. Null HTML yields an empty array.
    """
    arrow_type = pa.list_(pa.struct({name: pa.string() for name in fields}))

    @arrow_udf(
        ArrayType(StructType([StructField(name, StringType()) for name in fields]))
    )
    def read_blocks(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                _parse_blocks(page or "", block_selector, fields)
                for page in pages.to_pylist()
            ],
            arrow_type,
        )

    return read_blocks(html)
