"""Parsing ``yyyyMMdd`` integer dates, and the years between dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(c: str | Column) -> Column:
    """``yyyyMMdd`` (int or string) to a date; NULL for missing or impossible values.

    Only 8-digit values are considered, so ``0``, seven-digit junk and
    negative numbers are NULL; ``try_to_date`` turns impossible days such as
    ``20160431`` into NULL instead of failing under ANSI mode.
    """
    s = _col(c).cast("string")
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def int_between(c: str | Column, lo: int, hi: int) -> Column:
    """Inclusive range test on the stored integer, which pushes down to the scan."""
    return _col(c).between(F.lit(lo), F.lit(hi))


def full_years(start: Column, end: Column) -> Column:
    """Full years from one date to another; negative if ``end`` comes first, NULL if either date is."""
    day_of_year = lambda date: F.month(date) * 100 + F.day(date)
    return F.year(end) - F.year(start) - (day_of_year(end) < day_of_year(start)).cast("int")
