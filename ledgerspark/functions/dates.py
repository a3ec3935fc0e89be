"""Date helpers for periods and fiscal years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date | None:
    """Accept ``date``, ``datetime`` or ISO text; ``None`` stays ``None``."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def fiscal_year_start(date_from, month: int = 1, day: int = 1) -> dt.date:
    """Start of the fiscal year that contains ``date_from`` (default 1 January)."""
    d = as_date(date_from)
    start = dt.date(d.year, month, day)
    return start if start <= d else dt.date(d.year - 1, month, day)


def month_start(c) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def between(col: Column, date_from, date_to) -> Column:
    """Inclusive date range; an absent bound does not limit."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (col >= F.lit(as_date(date_from)))
    if date_to is not None:
        cond = cond & (col <= F.lit(as_date(date_to)))
    return cond
