"""Schedule expansion: worked cases and a property test against stepping date by date."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from saldora.operators.schedule import INTERVALS, expand_schedule
from tests.frames import d, rules


def _dates(spark, rows, ws, we):
    out = expand_schedule(rules(spark, rows), ws, we).orderBy("forecast_id", "k").collect()
    return [(r.forecast_id, r.k, r.date) for r in out]


def test_month_end_clamp_sticks(spark):
    got = _dates(spark, [{"forecast_id": 1, "amount": -1, "interval_type": "monatlich",
                          "start_date": "2023-10-31"}], d("2023-10-01"), d("2024-04-30"))
    assert [x[2].isoformat()[5:] for x in got] == ["10-31", "11-30", "12-30", "01-30", "02-29", "03-29", "04-29"]


def test_old_daily_rule_stops_after_10001_dates(spark):
    got = _dates(spark, [{"forecast_id": 1, "amount": -1, "interval_type": "täglich",
                          "start_date": "1990-01-01"}], d("2017-05-01"), d("2030-01-01"))
    assert got[-1][2] == d("2017-05-19") and got[-1][1] == 10000


def test_no_dates_outside_or_unknown(spark):
    rows = [
        {"forecast_id": 1, "amount": -1, "interval_type": "monatlich", "start_date": "2031-01-01"},
        {"forecast_id": 2, "amount": -1, "interval_type": "monatlich", "start_date": "2020-01-01",
         "end_date": "2021-01-01"},
        {"forecast_id": 3, "amount": -1, "interval_type": "zweimonatlich", "start_date": "2024-01-01"},
        {"forecast_id": 4, "amount": -1, "interval_type": "Monatlich", "start_date": "2024-01-01"},
        {"forecast_id": 5, "amount": -1, "interval_type": "monatlich", "interval_num": 0, "start_date": "2024-01-01"},
    ]
    assert _dates(spark, rows, d("2026-06-01"), d("2028-06-01")) == []


def _step(start: dt.date, word: str, n: int, ws: dt.date, we: dt.date, end: dt.date | None):
    days, months = INTERVALS[word]
    out, cur = [], start
    for k in range(10001):
        if k:
            cur = cur + dt.timedelta(days=days * n) if days else (pd.Timestamp(cur) + pd.DateOffset(
                months=months * n)).date()
        if cur > we:
            break
        if cur >= ws and (end is None or cur <= end):
            out.append((k, cur))
    return out


@settings(max_examples=25, deadline=None)
@given(start=st.dates(dt.date(1995, 1, 1), dt.date(2029, 12, 31)), word=st.sampled_from(sorted(INTERVALS)),
       n=st.integers(1, 5), span=st.integers(0, 900), end_gap=st.one_of(st.none(), st.integers(-400, 3000)))
def test_matches_stepping_date_by_date(spark, start, word, n, span, end_gap):
    ws = dt.date(2026, 6, 1)
    we = ws + dt.timedelta(days=span)
    end = None if end_gap is None else start + dt.timedelta(days=end_gap)
    got = _dates(spark, [{"forecast_id": 7, "amount": -1, "interval_type": word, "interval_num": n,
                          "start_date": start, "end_date": end}], ws, we)
    assert [(k, x) for _, k, x in got] == _step(start, word, n, ws, we, end)
