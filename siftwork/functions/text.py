"""Cleaning, splitting and joining text. Whitespace always follows the Unicode definition."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    transform,
    unhex,
)

# The characters with Unicode's White_Space property.
SPACE_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Patterns for a link in a post and for a username character in an @mention.
_LINK = r"http\S+|www\.\S+"
_NAME_CHARACTER = r"[\p{L}\p{N}_]"

# Links are removed even when they start inside a mention, so a mention must end where a link begins.
_MENTION = f"@(?:(?!{_LINK}){_NAME_CHARACTER})++"
# Most characters cannot start a noise match. Listing them individually lets Java skip them with a table lookup.
_SAFE_CHARACTERS = " " + string.ascii_letters.replace("h", "").replace("w", "")
_POST_NOISE = rf"(?U)(?=[^{_SAFE_CHARACTERS}])(?:{_LINK}|{_MENTION}|[^a-zA-Z\s])"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` removes plain spaces only."""
    return btrim(text, lit(SPACE_CHARACTERS))


def words(text: Column | str) -> Column:
    """Split on whitespace, dropping empty tokens."""
    return array_remove(split(text, r"(?U)\s"), "")


def post_tokens(text: Column | str) -> Column:
    """Tokenize a post into lowercase words, removing links and mentions and keeping only ASCII letters.

    Removed characters do not split words, so "don't" becomes "dont". Null text returns an empty array.
    """
    cleaned = regexp_replace(coalesce(text, lit("")), _POST_NOISE, "")
    return array_remove(split(lower(cleaned), f"[^{string.ascii_lowercase}]"), "")


def tokenize_prose(text: Column | str) -> Column:
    """Extract tokens of Unicode letters, digits and underscores, keeping internal and trailing apostrophes."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}_][\p{L}\p{N}_']*+"), 0)


def join_fields(separator: str, *fields: Column | str) -> Column:
    """Join fields, treating nulls as empty strings. ``concat_ws`` would drop nulls along with their separators."""
    return array_join(array(*fields), separator, null_replacement="")


def hash_terms(terms: Column | str, n_features: int) -> Column:
    """Hash an array of terms and return the distinct zero-based bucket indices."""
    return array_distinct(
        transform(terms, lambda term: pmod(F.hash(term), lit(n_features)))
    )


def fingerprint(text: Column | str) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as a compact shuffle or state key."""
    return unhex(sha2(text, 256))
