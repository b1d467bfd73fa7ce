"""Date expressions: month keys, month spines and report windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO date string or a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def month_start(value: str | dt.date) -> dt.date:
    """First day of the value's month."""
    d = as_date(value)
    return d.replace(day=1)


def add_months(d: dt.date, months: int) -> dt.date:
    """First-of-month arithmetic on Python dates (for window bounds only)."""
    idx = d.year * 12 + (d.month - 1) + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


def month_end(d: dt.date) -> dt.date:
    """Last day of the date's month."""
    return add_months(month_start(d), 1) - dt.timedelta(days=1)


def year_month(col: str | Column) -> Column:
    """'YYYY-MM' of a date column."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def month_of(col: str | Column) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def month_sequence(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` to ``last`` inclusive (empty if reversed)."""
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))).otherwise(
        F.array().cast("array<date>"))


def day_sequence(first: Column, last: Column) -> Column:
    """Array of days from ``first`` to ``last`` inclusive (empty if reversed)."""
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>"))


def lit_date(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def booked_between(first: str | dt.date | None, last: str | dt.date | None) -> Column:
    """Ledger rows dated in ``[first, last]`` (either bound may be open).

    The same bounds are also stated on ``date_year`` (the year of ``date``), so
    a ledger partitioned by year skips whole folders; on other layouts the
    extra predicate is a cheap pushed-down row filter.
    """
    cond = F.lit(True)
    if first is not None:
        lo = as_date(first)
        cond = cond & (F.col("date") >= F.lit(lo)) & (F.col("date_year") >= F.lit(lo.year))
    if last is not None:
        hi = as_date(last)
        cond = cond & (F.col("date") <= F.lit(hi)) & (F.col("date_year") <= F.lit(hi.year))
    return cond
