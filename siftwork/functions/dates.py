"""Date parsing and timestamp formatting. Malformed input and invalid dates parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    date_format,
    format_string,
    hour,
    lit,
    minute,
    second,
    split,
    substring,
    translate,
    when,
)

_YEAR = "(?!0000)[0-9]{4}"
_KOREAN_DATE = rf"\A{_YEAR}년 [0-9]{{1,2}}월 [0-9]{{1,2}}일\z"
_POST_TIME = (
    rf"\A[A-Za-z]{{3}} [A-Za-z]{{3}} \d\d \d\d:\d\d:\d\d [A-Za-z]{{3}} {_YEAR}\z"
)
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"


def parse_korean_date(text: Column) -> Column:
    """Parse a date formatted exactly like "2025년 9월 3일"; month and day may be zero-padded."""
    return when(
        text.rlike(_KOREAN_DATE), translate(text, "년월일 ", "--").try_cast("date")
    )


def post_date(text: Column) -> Column:
    """The calendar day written in a time like "Tue Apr 01 04:53:30 PDT 2025", with no zone conversion."""
    month = array_position(split(lit(_MONTHS), " "), substring(text, 5, 3))
    iso_text = concat_ws("-", substring(text, 25, 4), month, substring(text, 9, 2))
    return when(text.rlike(_POST_TIME), iso_text.try_cast("date"))


def iso_date(date: Column) -> Column:
    """Format a date as an ISO 8601 string like "2025-09-03"."""
    return date.cast("string")


def format_long_timestamp(timestamp: Column) -> Column:
    """Format a timestamp without time zone as a string like "2025-March-07-14-05-09".

    The time of day is formatted separately, because ``date_format`` would shift times that fall in a daylight saving
    gap in the session time zone.
    """
    time_part = format_string(
        "-%02d-%02d-%02d", hour(timestamp), minute(timestamp), second(timestamp)
    )
    return concat(date_format(timestamp.cast("date"), "yyyy-MMMM-dd"), time_part)
