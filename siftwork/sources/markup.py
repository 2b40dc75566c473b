"""Tokenize an HTML page into a flat list of tags for the table and block sources."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)                                # a comment
           | script(?=[\s/>]).*?(?:</script\s*>|\Z)          # raw text, in which there are no tags
           | style(?=[\s/>]).*?(?:</style\s*>|\Z)
           | (/?[a-z][^\s/>]*+)                              # the name of a tag
             ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >? # and its attributes, whose values may hold brackets
           | [!?/][^>]*+>? )                                 # a declaration
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# HTML elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


def decode_entities(text: str) -> str:
    """Decode HTML entities. Python rejects very long decimal references, so fall back to eight significant digits."""
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def attribute_value(attributes: str, name: str) -> str | None:
    """Return the decoded value of attribute ``name`` from a start tag's attribute text, or None if absent."""
    for attribute_name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        if attribute_name.lower() == name:
            return decode_entities("".join(value_groups))
    return None


class Selector(NamedTuple):
    """A selector that matches elements by tag name and attribute value. A ``tag`` of None matches any tag.

    ``operator`` follows CSS: "=" for an exact match, "~=" for a whitespace-separated word, "*=" for a substring.
    """

    tag: str | None
    attribute: str
    operator: str
    value: str

    def matches(self, tag: str, attributes: str) -> bool:
        if self.tag not in (None, tag) or (
            self.value not in attributes and "&" not in attributes
        ):
            return False
        actual_value = attribute_value(attributes, self.attribute) or ""
        return (
            self.value
            in {"=": [actual_value], "~=": actual_value.split(), "*=": actual_value}[
                self.operator
            ]
        )


def _pair_tags(tags: list[str]) -> dict[int, int]:
    """Map start tag indices to the index of the end tag closing them or an ancestor. Ignore unmatched end tags."""
    end_by_start, open_stack = {}, []
    stacks_by_end_tag = {
        "/" + tag: []
        for tag in set(tags)
        if tag and tag[0] != "/" and tag not in _VOID_TAGS
    }
    stacks_by_start_tag = {
        end_tag[1:]: starts for end_tag, starts in stacks_by_end_tag.items()
    }
    for index, tag in enumerate(tags):
        if tag in stacks_by_start_tag:
            stacks_by_start_tag[tag].append(index)
            open_stack.append(index)
        elif starts := stacks_by_end_tag.get(tag):
            start = starts.pop()
            while (nested_start := open_stack.pop()) != start:
                end_by_start[stacks_by_start_tag[tags[nested_start]].pop()] = index
            end_by_start[start] = index
    return end_by_start


class Page:
    """A tokenized HTML page: tags in document order, each with its attribute text and the undecoded text after it.

    End tags start with a slash. Comments, scripts, styles and declarations are tags with an empty name.
    """

    def __init__(self, html: str):
        tokens = _MARKUP_PATTERN.split(html)
        self.tags = [tag.lower() if tag else "" for tag in tokens[1::3]]
        self.attributes = tokens[2::3]
        self.texts = tokens[3::3]
        self._ends = _pair_tags(self.tags)
        self._starts = None

    def extent(self, start: int) -> slice:
        """Return the tag range of the element at ``start``. An unclosed element ends with an ancestor or the page."""
        return slice(
            start,
            (
                start
                if self.tags[start] in _VOID_TAGS
                else self._ends.get(start, len(self.tags))
            ),
        )

    def select(self, *selectors: Selector) -> list[int]:
        """Return the start indices of elements matching any selector. Identical start tags are tested once."""
        if self._starts is None:
            self._starts = defaultdict(list)
            for index, attributes in enumerate(self.attributes):
                if attributes:
                    self._starts[self.tags[index], attributes].append(index)
        matched_keys = {
            key
            for selector in selectors
            for key in self._starts
            if selector.matches(*key)
        }
        return sorted(index for key in matched_keys for index in self._starts[key])
