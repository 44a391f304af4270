"""Strict parsing of ``yyyy-MM-dd`` day text and the integer ``yyyyMMdd`` key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """The day named by exactly ``dddd-dd-dd`` text, else null.

    Other layouts, padding, impossible days (2025-02-30), empty text and null
    all give null; the length test keeps a trailing line break from matching.
    """
    c = _col(c)
    shaped = (F.length(c) == 10) & c.rlike(ISO_DAY_PATTERN)
    return F.when(shaped, c.try_cast("date"))  # faster than parsing by a pattern, which the shape makes needless


def is_valid_date_text(c: str | Column) -> Column:
    return parse_date_text(c).isNotNull()


def date_key(d: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date column (null stays null)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_day(ts: str | Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def key_to_day(date_id: str | Column) -> Column:
    """The date named by an integer ``yyyyMMdd`` key of a real day."""
    return F.to_date(_col(date_id).cast("string"), "yyyyMMdd")
