"""Wildcard predicates."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column

_GLOB_TOKEN = re.compile(r"\[(?P<negated>\^?+)(?P<members>.[^\]]*)\]|.", re.DOTALL)
_GLOB_MEMBER = re.compile(r"(.)-(.)|(.)", re.DOTALL)
_NEVER_MATCH = "(?!)"


def _escape_char(character: str) -> str:
    return "\\" + character if character in string.punctuation else character


def _build_anchored_regex(tokens: Iterable[str | None]) -> str:
    """Build an anchored regex from single-character patterns, where None matches any sequence of characters.

    Inner segments use atomic groups to limit backtracking, so matching stays linear even with many wildcards.
    """
    segments = [""]
    for token in tokens:
        if token is None:
            segments.append("")
        else:
            segments[-1] += token
    first, *rest = segments
    inner = "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    last = f".*{rest[-1]}" if rest else ""
    return rf"(?s)\A{first}{inner}{last}\z"


def like_ascii(text: Column, pattern: str) -> Column:
    """Match a SQL LIKE pattern, ignoring case for ASCII letters only and treating backslashes as literals.

    Spark's ``like`` is case-sensitive, and ``ilike`` also case-folds non-ASCII letters such as "Ä".
    """
    wildcards = {"%": None, "_": "."}
    return text.rlike(
        "(?i)"
        + _build_anchored_regex(
            wildcards.get(character, _escape_char(character)) for character in pattern
        )
    )


def _translate_glob_token(piece: re.Match) -> str | None:
    if piece["members"] is None:
        return {"*": None, "?": ".", "[": _NEVER_MATCH}.get(
            piece[0], _escape_char(piece[0])
        )
    members = "".join(
        (
            _escape_char(character)
            if character
            else f"{_escape_char(low)}-{_escape_char(high)}"
        )
        for low, high, character in _GLOB_MEMBER.findall(piece["members"])
        if low <= high
    )
    if not members:
        return "." if piece["negated"] else _NEVER_MATCH
    return f"[{piece['negated']}{members}]"


def glob(text: Column, pattern: str) -> Column:
    """Match the whole value against a case-sensitive glob with ``*``, ``?`` and classes like ``[a-f]`` or ``[^xy]``."""
    return text.rlike(
        _build_anchored_regex(map(_translate_glob_token, _GLOB_TOKEN.finditer(pattern)))
    )
