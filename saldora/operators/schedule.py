"""Expansion of recurring rules into occurrence dates.

Occurrence ``k`` of a rule is ``d_0 = start`` stepped ``k`` times. Day steps
are plain arithmetic. Month steps add months to the *previous* date and clamp
to the month's last day, so a clamped day sticks (Jan 31, Feb 29, Mar 29):
the day of occurrence ``k`` is the smallest of the start day and the lengths
of all months visited by occurrences 1..k. That minimum is computed in closed
form per rule (which visit first lands in a 30-day month, in February, in a
non-leap February), so each rule emits only its in-window occurrences; there
is no per-rule loop over the dates before the window.

Only ``d_0`` to ``d_10000`` exist: a rule yields at most 10,001 dates counted
from its start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.functions import dates as D

#: Highest occurrence index: dates d_0 .. d_10000 exist.
MAX_STEPS = 10000

#: Interval words with their step: (days per unit, months per unit).
INTERVALS = {
    "täglich": (1, 0),
    "wöchentlich": (7, 0),
    "monatlich": (0, 1),
    "quartalsweise": (0, 3),
    "halbjährlich": (0, 6),
    "jährlich": (0, 12),
}

#: Zero-based months with 30 days: April, June, September, November.
_THIRTY_DAY_MONTHS = [3, 5, 8, 10]


def step_of(interval_type: Column, interval_num: Column) -> tuple[Column, Column]:
    """Days and months of one step; both null for unknown intervals."""
    days = F.lit(None).cast("int")
    months = F.lit(None).cast("int")
    for word, (d, m) in INTERVALS.items():
        hit = interval_type == F.lit(word)
        if d:
            days = F.when(hit, interval_num * d).otherwise(days)
        if m:
            months = F.when(hit, interval_num * m).otherwise(months)
    valid = interval_num >= 1
    return F.when(valid, days), F.when(valid, months)


def _ceil_div(a: Column, b: Column) -> Column:
    return -F.floor(-a / b)


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def expand_schedule(rules: DataFrame, window_start: str | dt.date, window_end: str | dt.date,
                    start_col: Column | None = None) -> DataFrame:
    """Occurrence dates of each rule inside ``[window_start, window_end]`` and on or before end_date.

    Adds ``date`` and ``k`` to the rule columns. ``start_col`` overrides the
    start date (the backtest moves later starts to its window start).
    Unknown interval words and ``interval_num < 1`` give no dates.
    """
    ws, we = D.as_date(window_start), D.as_date(window_end)
    start = start_col if start_col is not None else F.col("start_date")
    step_days, step_months = step_of(F.col("interval_type"), F.col("interval_num"))
    upper = F.least(F.lit(we), F.coalesce(F.col("end_date"), F.lit(we)))
    r = rules.withColumns({"_start": start, "_sd": step_days, "_sm": step_months, "_upper": upper})

    by_day = _day_steps(r.where(F.col("_sd").isNotNull()), ws)
    by_month = _month_steps(r.where(F.col("_sm").isNotNull()), ws)
    out = by_day.unionByName(by_month)
    return out.where(F.col("date").between(F.lit(ws), F.col("_upper"))).drop("_start", "_sd", "_sm", "_upper")


def _day_steps(r: DataFrame, ws: dt.date) -> DataFrame:
    lo = F.greatest(F.lit(0), _ceil_div(F.datediff(F.lit(ws), F.col("_start")), F.col("_sd")))
    hi = F.least(F.lit(MAX_STEPS), F.floor(F.datediff(F.col("_upper"), F.col("_start")) / F.col("_sd")))
    ks = F.when(lo <= hi, F.sequence(lo.cast("int"), hi.cast("int"))).otherwise(F.array().cast("array<int>"))
    out = r.withColumn("k", F.explode(ks))
    return out.withColumn("date", F.date_add(F.col("_start"), F.col("k") * F.col("_sd")))


def _first_visit(m0: Column, s: Column, hit) -> Column:
    """Smallest j in 1..12 whose visited month (m0 + j*s) satisfies ``hit``; NULL if none.

    Visited months of the year repeat with a period of at most 12 steps.
    """
    js = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda j: F.when(hit(F.pmod(m0 + j * s, F.lit(12))), j))
    return F.array_min(F.filter(js, lambda j: j.isNotNull()))


def _materialize(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add computed columns through a generator, so later expressions read them as plain values.

    Without this boundary Catalyst inlines the expressions into every use,
    including each element of the array scans below, and recomputes them
    there; ``inline`` of a one-element array keeps them computed once per rule.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def _month_steps(r: DataFrame, ws: dt.date) -> DataFrame:
    mi_ws = F.lit(ws.year * 12 + ws.month - 1)
    m0_expr = F.year("_start") * 12 + F.month("_start") - 1
    mi_up = F.year("_upper") * 12 + F.month("_upper") - 1
    r = _materialize(r, {
        "_m0": m0_expr,
        "_day0": F.dayofmonth("_start"),
        "_lo": F.greatest(F.lit(0), _ceil_div(mi_ws - m0_expr, F.col("_sm"))),
        "_hi": F.least(F.lit(MAX_STEPS), F.floor((mi_up - m0_expr) / F.col("_sm"))),
        "_period": (F.lit(12) / _gcd12(F.col("_sm"))).cast("int"),
    })
    s, m0, period = F.col("_sm"), F.col("_m0"), F.col("_period")
    r = _materialize(r, {
        "_j30": _first_visit(m0, s, lambda moy: moy.isin(_THIRTY_DAY_MONTHS)),
        "_jfeb": _first_visit(m0, s, lambda moy: moy == 1),
    })
    # February visits repeat every `period` steps. Scan them for the first one
    # in a non-leap year; the scan is bounded by the rule's own range (and by
    # 400 visits, enough to reach a non-leap century year).
    visits = F.least(F.lit(400), F.floor((F.col("_hi") - F.col("_jfeb")) / period)).cast("int")
    ts = F.when(F.col("_jfeb").isNotNull() & (visits >= 0), F.sequence(F.lit(0), visits)).otherwise(
        F.array().cast("array<int>"))

    def feb_visit(t: Column) -> Column:
        return F.col("_jfeb") + t * period

    def non_leap_visit(t: Column) -> Column:
        year = F.floor((m0 + feb_visit(t) * s) / 12)
        return F.when(~_is_leap(year), feb_visit(t))

    r = _materialize(r, {"_j28": F.array_min(F.filter(F.transform(ts, non_leap_visit), lambda j: j.isNotNull()))})

    ks = F.when(F.col("_lo") <= F.col("_hi"), F.sequence(F.col("_lo").cast("int"), F.col("_hi").cast("int"))
                ).otherwise(F.array().cast("array<int>"))
    out = r.withColumn("k", F.explode(ks))
    k = F.col("k")
    min_len = (F.when(F.col("_j28").isNotNull() & (k >= F.col("_j28")), F.lit(28))
               .when(F.col("_jfeb").isNotNull() & (k >= F.col("_jfeb")), F.lit(29))
               .when(F.col("_j30").isNotNull() & (k >= F.col("_j30")), F.lit(30))
               .otherwise(F.lit(31)))
    day = F.when(k == 0, F.col("_day0")).otherwise(F.least(F.col("_day0"), min_len))
    mk = F.col("_m0") + k * s
    out = out.withColumn("date", F.make_date(F.floor(mk / 12).cast("int"), (F.pmod(mk, F.lit(12)) + 1).cast("int"),
                                             day.cast("int")))
    return out.drop("_m0", "_day0", "_lo", "_hi", "_period", "_j30", "_jfeb", "_j28")


def _gcd12(s: Column) -> Column:
    """gcd(s, 12) for a positive integer column."""
    g = F.lit(1)
    for d in (2, 3, 4, 6, 12):
        g = F.when(s % d == 0, F.lit(d)).otherwise(g)
    return g
