"""Strict parsing of text columns into timestamps and integers, as native Spark expressions.

Formats are matched exactly with a regular expression (anchored with ``\\z``: Java's ``$`` would also accept a
trailing line break) before the parts are assembled with
``try_make_timestamp_ntz``: text that does not have the exact shape, or names no real date, gives NULL instead
of failing the query (ANSI mode) or being read leniently. Results carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(c: Column, pos: int, length: int) -> Column:
    # A fixed-width numeric field; only used after the whole text has matched its exact pattern.
    return F.substring(c, pos, length).try_cast("int")


def parse_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` text to a midnight ``timestamp_ntz``; any other shape or an impossible date is NULL."""
    c = _col(c)
    ok = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    ts = F.try_make_timestamp_ntz(_num(c, 7, 4), _num(c, 1, 2), _num(c, 4, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, ts)


def parse_date_time_12h(c: Column | str) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM|PM`` text (12-hour clock, 12 AM is hour 0) to ``timestamp_ntz``, else NULL."""
    c = _col(c)
    hour12 = _num(c, 12, 2)
    hour = (hour12 % 12) + F.when(F.substring(c, 21, 2) == "PM", 12).otherwise(0)
    ok = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9] (AM|PM)\z") & hour12.between(1, 12)
    ts = F.try_make_timestamp_ntz(_num(c, 7, 4), _num(c, 1, 2), _num(c, 4, 2), hour, _num(c, 15, 2), _num(c, 18, 2))
    return F.when(ok, ts)


def parse_date_code(c: Column | str, year: int) -> Column:
    """An eight-digit ``MMddHHmm`` code (24-hour clock, no year) to a ``timestamp_ntz`` in ``year``.

    Anything but exactly eight ASCII digits naming a real date and time of that year is NULL; 29 February
    parses in a leap year. Text is not trimmed.
    """
    c = _col(c)
    ok = c.rlike(r"^[0-9]{8}\z")
    ts = F.try_make_timestamp_ntz(F.lit(year), _num(c, 1, 2), _num(c, 3, 2), _num(c, 5, 2), _num(c, 7, 2), F.lit(0))
    return F.when(ok, ts)


def month_of_code(c: Column | str) -> Column:
    """Month number from the first two characters of a date code; NULL unless they are two ASCII digits."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{2}"), F.substring(c, 1, 2).try_cast("int"))


# Integer text: optional surrounding ASCII spaces, an optional sign, then ASCII digits.
_INT_TEXT = r"^ *([+-]?[0-9]+) *\z"


def is_missing_text(c: Column | str) -> Column:
    """True where the text is NULL or empty."""
    c = _col(c)
    return c.isNull() | (c == "")


def parse_int_text(c: Column | str) -> Column:
    """Integer text to ``int``: NULL when missing, malformed ('12.0', '1,205', 'NA', non-ASCII digits)
    or outside the 32-bit range."""
    c = _col(c)
    digits = F.regexp_extract(c, _INT_TEXT, 1)
    return F.when(c.rlike(_INT_TEXT), digits.try_cast("int"))


def is_int_text(c: Column | str) -> Column:
    """True for valid 32-bit integer text; NULL or empty text is not valid (see ``is_missing_text``)."""
    c = _col(c)
    return F.coalesce(c.rlike(_INT_TEXT) & parse_int_text(c).isNotNull(), F.lit(False))
