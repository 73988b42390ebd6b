"""Typing of raw text and doubles without ever failing a job on a bad value.

Dates and times arrive as text and money as doubles. Each function returns a
Column that is NULL where the raw value cannot be read, whatever the ANSI
setting or session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.schemas import MONEY

# A calendar date, optionally followed by a space or T and a time of day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"

# Date and time with a space or T between them and an optional fraction.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """The leading yyyy-MM-dd of the text as a date; NULL unless it is valid."""
    c = _col(c)
    return F.when(
        c.rlike(DATE_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    )


def parse_timestamp_text(c: str | Column) -> Column:
    """Wall-clock timestamp without zone; NULL for text that is not a valid time."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def to_money(c: str | Column) -> Column:
    """Two-decimal money from a double, rounded half up from its shortest text."""
    return _col(c).try_cast(MONEY)


def to_int(c: str | Column) -> Column:
    """32-bit integer; NULL when out of range."""
    return _col(c).try_cast("int")
