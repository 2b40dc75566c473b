"""Extract one HTML table per stored page by caption, and look up cells of variable-length records by header."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrow_udf,
    get,
    map_from_arrays,
    reverse,
    size,
    transform,
    upper,
    when,
)

from siftwork.functions.text import SPACE_CHARACTERS
from siftwork.sources.markup import Page, decode_entities

_TABLE_TYPE = (
    "struct<caption: string, header: array<string>, records: array<array<string>>>"
)
_ROW = pa.list_(pa.string())
_ARROW_TABLE_TYPE = pa.struct(
    {"caption": pa.string(), "header": _ROW, "records": pa.list_(_ROW)}
)
# Tables held as Python objects use far more memory than their HTML, so flush after this many input characters.
_CHARACTERS_PER_CHUNK = 1 << 18


def _extract_rows(page: Page, table_index: int) -> list[list[str]]:
    """Return the cell texts of each row that has cells. Nested tables are flattened into the enclosing cell."""
    rows, in_cell = [], False
    footnote_end = nested_table_end = 0
    for index in range(table_index + 1, page.extent(table_index).stop):
        tag, text = page.tags[index], page.texts[index]
        if tag == "sup":
            footnote_end = max(footnote_end, page.extent(index).stop)
        elif tag == "table":
            nested_table_end = max(nested_table_end, page.extent(index).stop)
        elif index > nested_table_end:
            if tag in ("td", "th") and rows:
                rows[-1].append("")
                in_cell = True
            elif tag in ("/td", "/th", "/tr", "tr"):
                in_cell = False
                if tag == "tr":
                    rows.append([])
        if text and in_cell and index >= footnote_end:
            rows[-1][-1] += decode_entities(text).strip(SPACE_CHARACTERS)
    return [row for row in rows if row]


def _extract_caption(page: Page, start: int) -> str:
    """Return the caption text. An unclosed caption ends at the next ``caption``, ``table`` or ``tr`` tag."""
    end = page.extent(start).stop
    end = next(
        (
            index
            for index in range(start + 1, end)
            if page.tags[index] in ("caption", "table", "tr")
        ),
        end,
    )
    return "".join(
        decode_entities(text).strip(SPACE_CHARACTERS) for text in page.texts[start:end]
    )


def _find_table(html: str, caption_predicate: Callable[[str], bool]) -> dict | None:
    page = Page(html)
    table_stack = []
    for index, tag in enumerate(page.tags):
        if tag == "table":
            table_stack.append(index)
        elif tag == "caption":
            while table_stack and page.extent(table_stack[-1]).stop < index:
                table_stack.pop()
            if table_stack and caption_predicate(
                caption := _extract_caption(page, index)
            ):
                rows = _extract_rows(page, table_stack[-1])
                return {
                    "caption": caption,
                    "header": rows[0] if rows else None,
                    "records": rows[1:],
                }
    return None


def _iter_table_chunks(
    pages: pa.Array, caption_predicate: Callable[[str], bool]
) -> Iterator[pa.Array]:
    """Yield chunks of extracted tables in page order, converting only one page at a time to a Python string."""
    tables, chunk_chars = [], 0
    for page in pages:
        html = page.as_py() or ""
        tables.append(_find_table(html, caption_predicate))
        chunk_chars += len(html)
        if chunk_chars >= _CHARACTERS_PER_CHUNK:
            yield pa.array(tables, _ARROW_TABLE_TYPE)
            tables, chunk_chars = [], 0
    if tables:
        yield pa.array(tables, _ARROW_TABLE_TYPE)


def extract_table_by_caption(
    html: Column, caption_predicate: Callable[[str], bool]
) -> Column:
    """Extract the first table matching ``caption_predicate`` as a struct of caption, header and records, or null.

    The header is the first row with cells, or null, and the records are the remaining rows. Cell text is built
    from decoded, stripped text nodes joined without a separator, excluding footnote markers (``sup``).
    """

    @arrow_udf(_TABLE_TYPE)
    def find_tables(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield from _iter_table_chunks(pages, caption_predicate)

    return find_tables(html)


def find_header_by_prefix(header: Column, prefix: str) -> Column:
    """Return the first header that starts with ``prefix`` (case-insensitive), or null."""
    return get(F.filter(header, lambda name: upper(name).startswith(prefix.upper())), 0)


def get_cell_by_header(header: Column, cells: Column, name: Column) -> Column:
    """Return the cell for header ``name``, or null if the header is missing or the record is too short.

    Cells are matched to headers by position. For duplicate headers, the last matched cell is returned.
    """
    matched_headers = F.slice(header, 1, size(cells))
    position_from_end = array_position(reverse(matched_headers), name).cast("int")
    return when(
        position_from_end > 0, get(cells, size(matched_headers) - position_from_end)
    )


def record_to_map(header: Column, cells: Column) -> Column:
    """Convert a record to a header-to-cell map, following the rules of ``get_cell_by_header``."""
    names = array_distinct(F.slice(header, 1, size(cells)))
    return map_from_arrays(
        names, transform(names, lambda name: get_cell_by_header(header, cells, name))
    )
