"""Shared settings of the named jobs."""

from __future__ import annotations

import datetime as dt

from saldora.functions import dates as D

#: Report date the jobs use unless told otherwise. Pass ``as_of`` to run a job
#: for another day; no job reads the clock.
AS_OF = dt.date(2026, 6, 15)


def report_end(as_of: str | dt.date) -> dt.date:
    """Last day of as_of's month: later (pending) bookings are left out of monthly reports."""
    return D.month_end(D.as_date(as_of))
