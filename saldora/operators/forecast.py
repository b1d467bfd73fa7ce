"""Balance forecast: what-if pricing, events, monthly path, KPIs, scenarios, backtest.

The forecast is a table job: rules are priced, expanded into dated occurrences
(:mod:`saldora.operators.schedule`) with inflation and an uncertainty band,
unioned with one-off plans, and summed per month. Running balances are sums
over the short month series, or, for the per-event ledger, over sorted ranges
of events.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.functions.labels import NO_LABEL, OTHER, blank_to
from saldora.operators.balances import balances_of
from saldora.operators.ordering import numbered
from saldora.operators.schedule import expand_schedule
from saldora.sources.schemas import MONEY
from saldora.sources.tables import registered_ibans

ACTIVE = "aktiv"
RECURRING_SOURCE = "wiederkehrend"
ONEOFF_SOURCE = "einmalig"
DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class ForecastParams:
    """Forecast settings: horizon in months, uplift in percent, band width factor, one-offs on/off."""

    as_of: dt.date
    horizon: int = 24
    pct_increase: float = 0.0
    confidence: float = 1.0
    include_one: bool = True
    forecast_start: dt.date | None = None

    @property
    def first_month(self) -> dt.date:
        return D.month_start(self.forecast_start or self.as_of)

    @property
    def last_month(self) -> dt.date:
        return D.add_months(self.first_month, self.horizon)

    @property
    def n_months(self) -> int:
        return self.horizon + 1


def plan_items(rules: DataFrame, oneoffs: DataFrame) -> DataFrame:
    """Active rules and all one-offs as ``source, item_id, amount`` items."""
    r = rules.where(F.col("status") == ACTIVE).select(
        F.lit(RECURRING_SOURCE).alias("source"), F.col("forecast_id").alias("item_id"), "amount")
    o = oneoffs.select(F.lit(ONEOFF_SOURCE).alias("source"), F.col("oneoff_id").alias("item_id"), "amount")
    return r.unionByName(o)


def apply_what_if(items: DataFrame, pct_increase: float = 0.0, overrides: DataFrame | None = None,
                  excluded: DataFrame | None = None) -> DataFrame:
    """Drop excluded items, substitute override amounts (0 included), then scale by ``1 + pct/100``.

    ``overrides`` has ``source, item_id, amount``; ``excluded`` has ``source, item_id``.
    Adds ``base_amount`` (double).
    """
    out = items
    if excluded is not None:
        out = out.join(excluded.select("source", "item_id"), ["source", "item_id"], "left_anti")
    amount = F.col("amount")
    if overrides is not None:
        ov = overrides.select("source", "item_id", F.col("amount").alias("_override"))
        out = out.join(ov, ["source", "item_id"], "left")
        amount = F.when(F.col("_override").isNotNull(), F.col("_override")).otherwise(amount)
        out = out.withColumn("amount", amount).drop("_override")
    return out.withColumn("base_amount", F.col("amount").cast("double") * (1 + pct_increase / 100.0))


def inflation_by_group(categories: DataFrame, inflation: DataFrame) -> DataFrame:
    """Every taxonomy group with its annual rate (exact match), 0.0 where none is set."""
    groups = categories.select("group").distinct()
    return groups.join(inflation.select("group", "annual_pct"), "group", "left").select(
        "group", F.coalesce(F.col("annual_pct"), F.lit(0.0)).alias("annual_pct"))


def _labels(df: DataFrame, keep_relation: bool) -> DataFrame:
    cols = {"group": blank_to("group", OTHER), "category": blank_to("category", OTHER)}
    if keep_relation:
        cols.update({"relation": blank_to("relation", NO_LABEL), "context": blank_to("context", NO_LABEL)})
    else:
        cols.update({"relation": F.lit(NO_LABEL), "context": F.lit(NO_LABEL)})
    return df.withColumns(cols)


def with_rates(rules: DataFrame, inflation: DataFrame) -> DataFrame:
    """Adds the annual inflation rate of each rule's raw group as ``annual_pct`` (NULL without one)."""
    rates = inflation.select(F.col("group").alias("_g"), "annual_pct")
    return rules.join(rates, rules["group"] == rates["_g"], "left").drop("_g")


def price_factor(as_of: dt.date) -> Column:
    """What inflation multiplies an amount by from ``as_of`` until ``date``; earlier dates keep the amount."""
    years = F.greatest(F.lit(0.0), F.datediff(F.col("date"), F.lit(as_of)) / F.lit(DAYS_PER_YEAR))
    return F.pow(1 + F.coalesce(F.col("annual_pct"), F.lit(0.0)) / 100.0, years)


EVENT_COLUMNS = ["source", "item_id", "date", "amount", "lower", "upper", "applicant", "group", "category",
                 "relation", "context", "iban", "year_month"]


def rule_events(rules: DataFrame, inflation: DataFrame, params: ForecastParams,
                overrides: DataFrame | None = None, excluded: DataFrame | None = None) -> DataFrame:
    """Priced occurrences of active rules in the forecast window.

    amount = base * (1 + rate/100) ^ max(0, days(date - as_of) / 365.25), the
    rate looked up by the rule's raw group (0 without a row); the band is
    ``amount +/- |amount| * variability/100 * confidence``.
    """
    active = rules.where(F.col("status") == ACTIVE).withColumns(
        {"source": F.lit(RECURRING_SOURCE), "item_id": F.col("forecast_id")})
    priced = with_rates(apply_what_if(active, params.pct_increase, overrides, excluded), inflation)
    ev = expand_schedule(priced, params.first_month, params.last_month)
    ev = ev.withColumn("amount", F.col("base_amount") * price_factor(params.as_of))
    spread = F.abs(F.col("amount")) * F.col("variability") / 100.0 * F.lit(float(params.confidence))
    ev = ev.withColumns({"lower": F.col("amount") - spread, "upper": F.col("amount") + spread})
    return _labels(ev, keep_relation=True).withColumn("year_month", D.year_month("date")).select(*EVENT_COLUMNS)


def oneoff_events(oneoffs: DataFrame, params: ForecastParams, overrides: DataFrame | None = None,
                  excluded: DataFrame | None = None) -> DataFrame:
    """One-offs dated inside the window: uplift and overrides apply, no inflation, no band."""
    inside = oneoffs.where(F.col("event_date").between(F.lit(params.first_month), F.lit(params.last_month)))
    inside = inside.withColumns({"source": F.lit(ONEOFF_SOURCE), "item_id": F.col("oneoff_id"), "date": F.col("event_date")})
    ev = apply_what_if(inside, params.pct_increase, overrides, excluded).withColumns(
        {c: F.col("base_amount") for c in ("amount", "lower", "upper")})
    return _labels(ev, keep_relation=False).withColumn("year_month", D.year_month("date")).select(*EVENT_COLUMNS)


def forecast_events(rules: DataFrame, oneoffs: DataFrame, inflation: DataFrame, params: ForecastParams,
                    overrides: DataFrame | None = None, excluded: DataFrame | None = None) -> DataFrame:
    """All priced forecast events: rule occurrences plus one-offs when enabled."""
    ev = rule_events(rules, inflation, params, overrides, excluded)
    if params.include_one:
        ev = ev.unionByName(oneoff_events(oneoffs, params, overrides, excluded))
    return ev


def opening_ibans(rules: DataFrame, oneoffs: DataFrame, include_one: bool = True) -> DataFrame:
    """Distinct non-empty ibans named by active rules (and one-offs when included)."""
    ibans = rules.where(F.col("status") == ACTIVE).select("iban")
    if include_one:
        ibans = ibans.unionByName(oneoffs.select("iban"))
    return ibans.where(F.col("iban").isNotNull() & (F.col("iban") != "")).distinct()


def opening_balance(rules: DataFrame, oneoffs: DataFrame, ledger: DataFrame, accounts: DataFrame,
                    include_one: bool = True) -> DataFrame:
    """Current balance of each account the plan names (0 if unregistered), plus a total row (iban NULL)."""
    ibans = opening_ibans(rules, oneoffs, include_one)
    known = ledger.join(registered_ibans(accounts), "iban", "left_semi")
    per = balances_of(known, ibans)
    total = per.agg(F.coalesce(F.sum("balance"), F.lit(0)).cast(MONEY).alias("balance")).select(
        F.lit(None).cast("string").alias("iban"), "balance")
    return per.unionByName(total)


def opening_totals(rules: DataFrame, oneoffs: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: ``with_oneoffs`` and ``rules_only`` opening totals from a single balance lookup."""
    named = opening_ibans(rules, oneoffs, include_one=True)
    by_rules = opening_ibans(rules, oneoffs, include_one=False).withColumn("_rule", F.lit(True))
    known = ledger.join(registered_ibans(accounts), "iban", "left_semi")
    per = balances_of(known, named).join(by_rules, "iban", "left")
    return per.agg(F.coalesce(F.sum("balance"), F.lit(0)).cast("double").alias("with_oneoffs"),
                   F.coalesce(F.sum(F.when(F.col("_rule"), F.col("balance"))), F.lit(0)).cast("double").alias(
                       "rules_only"))


def opening_total(opening: DataFrame) -> Column:
    """The total row of :func:`opening_balance` as a scalar column (double)."""
    return opening.where(F.col("iban").isNull()).select(F.col("balance").cast("double")).scalar()


MONTH_SUMS = ["income", "expense", "net", "net_lower", "net_upper"]


def month_sums(events: DataFrame, *by: str) -> DataFrame:
    """Income, expense and net with its band per ``by`` columns and month with events."""
    a = F.col("amount")
    return events.groupBy(*by, F.trunc("date", "month").alias("month")).agg(
        F.sum(F.when(a > 0, a)).alias("income"), F.sum(F.when(a < 0, a)).alias("expense"),
        F.sum(a).alias("net"), F.sum("lower").alias("net_lower"), F.sum("upper").alias("net_upper"))


def forecast_monthly(events: DataFrame, opening: Column, params: ForecastParams) -> DataFrame:
    """Per month of the window: income, expense, net with band, and the balance paths."""
    spine = events.sparkSession.range(1).select(F.explode(D.month_sequence(
        F.lit(params.first_month), F.lit(params.last_month))).alias("month"))
    m = spine.join(month_sums(events), "month", "left").withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in MONTH_SUMS})
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    m = m.withColumns({
        "saldo": opening + F.sum("net").over(upto),
        "saldo_lower": opening + F.sum("net_lower").over(upto),
        "saldo_upper": opening + F.sum("net_upper").over(upto),
    })
    return m.select(D.year_month("month").alias("year_month"), *MONTH_SUMS, "saldo", "saldo_lower", "saldo_upper")


def owner_forecast(events: DataFrame, rules: DataFrame, oneoffs: DataFrame, balances: DataFrame, accounts: DataFrame,
                   params: ForecastParams) -> DataFrame:
    """The monthly forecast of every account owner (``Person``) with a plan, from the plans on their accounts.

    Plans without a registered account belong to the owner NULL, who starts at 0. ``balances`` has
    ``iban, balance``. Opening balances enter as a value of the first month, so one running sum per
    owner over the short month series gives the paths.
    """
    owners = accounts.select(F.col("IBAN").alias("iban"), "Person").dropDuplicates(["iban"])
    named = rules.where(F.col("status") == ACTIVE).select("iban").unionByName(oneoffs.select("iban")).distinct()
    openings = named.join(owners, "iban", "left").join(balances, "iban", "left").groupBy("Person").agg(
        F.coalesce(F.sum("balance"), F.lit(0)).cast("double").alias("_opening"))
    zeros = openings.select("Person", "_opening", F.explode(D.month_sequence(
        F.lit(params.first_month), F.lit(params.last_month))).alias("month"))
    zeros = zeros.select("Person", "month", *[F.lit(0.0).alias(c) for c in MONTH_SUMS],
                         F.when(F.col("month") == F.lit(params.first_month), F.col("_opening")).otherwise(0.0).alias("_opening"))
    sums = month_sums(events.join(owners, "iban", "left"), "Person").withColumn("_opening", F.lit(0.0))
    monthly = zeros.unionByName(sums).groupBy("Person", "month").agg(*[F.sum(c).alias(c) for c in (*MONTH_SUMS, "_opening")])
    upto = Window.partitionBy("Person").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("Person", D.year_month("month").alias("year_month"), "income", "expense", "net", *[
        F.sum(F.col("_opening") + F.col(net)).over(upto).alias(saldo)
        for net, saldo in (("net", "saldo"), ("net_lower", "saldo_lower"), ("net_upper", "saldo_upper"))])


def forecast_kpis(monthly: DataFrame, opening: Column) -> DataFrame:
    """Opening and final balance, total net, lowest pessimistic balance and monthly means."""
    return monthly.agg(
        F.max_by("saldo", "year_month").alias("final_saldo"), F.sum("net").alias("total_net"),
        F.min("saldo_lower").alias("min_saldo_lower"), F.avg("net").alias("avg_net"),
        F.avg("income").alias("avg_income"), F.avg("expense").alias("avg_expense"),
    ).select(opening.alias("opening"), "final_saldo", "total_net", "min_saldo_lower", "avg_net", "avg_income",
             "avg_expense")


def liquidity_warnings(monthly: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Months whose pessimistic balance is strictly below ``threshold``."""
    return monthly.where(F.col("saldo_lower") < F.lit(threshold)).select("year_month", "saldo_lower")


def forecast_group_expense(events: DataFrame) -> DataFrame:
    """Absolute forecast expense per month and group."""
    return events.where(F.col("amount") < 0).groupBy("year_month", "group").agg(
        F.sum(-F.col("amount")).alias("expense_abs"))


def forecast_income_sources(events: DataFrame, n_months: int) -> DataFrame:
    """Mean monthly income per payer, smallest first (``ord``)."""
    inc = events.where((F.col("amount") > 0) & F.col("applicant").isNotNull()).groupBy("applicant").agg(
        (F.sum("amount") / F.lit(float(n_months))).alias("monthly_income"))
    out = numbered(inc, ["monthly_income", "applicant"], name="ord")
    return out.select("applicant", "monthly_income", F.col("ord").cast("int").alias("ord"))


def forecast_context_matrix(events: DataFrame, n_months: int) -> DataFrame:
    """Absolute forecast expense per observed context x observed relation, gaps 0, total and per month."""
    exp = events.where(F.col("amount") < 0)
    cells = exp.groupBy("context", "relation").agg(F.sum(-F.col("amount")).alias("expense_abs"))
    relations = exp.select(F.array_sort(F.collect_set("relation"))).scalar()
    grid = exp.select("context").distinct().select("context", F.explode(relations).alias("relation"))
    out = grid.join(cells, ["context", "relation"], "left").withColumn(
        "expense_abs", F.coalesce(F.col("expense_abs"), F.lit(0.0)))
    return out.withColumn("monthly", F.col("expense_abs") / F.lit(float(n_months)))


def forecast_event_ledger(events: DataFrame, opening: Column) -> DataFrame:
    """Events in (date, source, item_id) order with running expected, lower and upper balance."""
    running = {"amount": "balance", "lower": "balance_lower", "upper": "balance_upper"}
    out = numbered(events.select("source", "item_id", "date", *running), ["date", "source", "item_id"], totals=running)
    return out.select("position", "source", "item_id", "date", "amount",
                      *[(opening + F.col(c)).alias(c) for c in running.values()])


def backtest(rules: DataFrame, ledger: DataFrame, as_of: str | dt.date, months_back: int = 6,
             exclude_special: bool = False) -> DataFrame:
    """What today's active rules would have predicted for the last months vs the bookings.

    Rules are back-projected at raw amounts from the window start (a later
    start moves to the window start); actual bookings count up to but
    excluding as_of's month. ``abweichung = ist - prognose``.
    """
    m0 = D.month_start(as_of)
    w = D.add_months(m0, -months_back)
    active = rules.where(F.col("status") == ACTIVE)
    start = F.when(F.col("start_date") > F.lit(w), F.lit(w)).otherwise(F.col("start_date"))
    sched = expand_schedule(active, w, m0, start_col=start)
    prognose = sched.groupBy(D.year_month("date").alias("year_month")).agg(F.sum("amount").alias("prognose"))
    actual = ledger.where((F.col("date") >= F.lit(w)) & (F.col("date") < F.lit(m0)) & F.col("amount").isNotNull())
    if exclude_special:
        actual = actual.where(~F.coalesce(F.col("special"), F.lit(False)))
    ist = actual.groupBy(D.year_month("date").alias("year_month")).agg(F.sum("amount").alias("ist"))
    both = prognose.join(ist, "year_month", "full_outer")
    p = F.coalesce(F.col("prognose"), F.lit(0))
    i = F.coalesce(F.col("ist"), F.lit(0))
    return both.select("year_month", p.cast(MONEY).alias("prognose"), i.cast(MONEY).alias("ist"),
                       (i - p).cast(MONEY).alias("abweichung"))


def backtest_totals(comparison: DataFrame) -> DataFrame:
    """Sums of forecast, actual and deviation over the backtest months."""
    return comparison.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c)
                            for c in ("prognose", "ist", "abweichung")])


def scenario_paths(scenarios: DataFrame, rules: DataFrame, oneoffs: DataFrame, inflation: DataFrame,
                   opening_all: Column, opening_rules: Column, as_of: dt.date) -> DataFrame:
    """Monthly balance path per scenario, all scenarios in one plan.

    Events are expanded once for the longest horizon at uplift 0 and
    confidence 1 and summed per month, split into day-1 and later events
    (the last month of a horizon holds only its day-1 events). Uplift scales
    amounts and band linearly, so each scenario's monthly net and band are
    ``(1 + pct/100) * S`` and ``|1 + pct/100| * confidence * B`` of those sums;
    scenarios never multiply the event rows.
    """
    h_max = scenarios.agg(F.max("horizon")).first()[0]
    h_max = max(int(h_max or 0), 0)
    base = ForecastParams(as_of=as_of, horizon=h_max)
    rev = rule_events(rules, inflation, base).select(
        "date", F.col("amount").alias("_s"), (F.col("upper") - F.col("amount")).alias("_b"),
        F.lit(0.0).alias("_o"))
    oev = oneoff_events(oneoffs, base).select("date", F.lit(0.0).alias("_s"), F.lit(0.0).alias("_b"),
                                              F.col("amount").alias("_o"))
    per_month = rev.unionByName(oev).groupBy(
        F.trunc("date", "month").alias("month"), (F.dayofmonth("date") == 1).alias("_day1")).agg(
        F.sum("_s").alias("_s"), F.sum("_b").alias("_b"), F.sum("_o").alias("_o"))
    first = F.lit(base.first_month)
    spine = scenarios.select(
        "name", "horizon", "pct_increase", "confidence", "include_one",
        F.add_months(first, F.col("horizon")).alias("_last"),
        F.explode(D.month_sequence(first, F.add_months(first, F.col("horizon")))).alias("month"))
    # Later events of a scenario's last month count nothing, but the month itself stays.
    counts = F.col("_day1") | (F.col("month") < F.col("_last"))
    j = spine.join(per_month, "month", "left").withColumns({c: F.when(counts, F.col(c)) for c in ("_s", "_b", "_o")})
    factor = 1 + F.col("pct_increase") / 100.0
    s = F.coalesce(F.col("_s"), F.lit(0.0)) + F.when(F.col("include_one"), F.coalesce(F.col("_o"), F.lit(0.0))
                                                     ).otherwise(F.lit(0.0))
    net = factor * s
    spread = F.abs(factor) * F.col("confidence") * F.coalesce(F.col("_b"), F.lit(0.0))
    monthly = j.groupBy("name", "month", "include_one").agg(
        F.sum(net).alias("net"), F.sum(net - spread).alias("net_lower"), F.sum(net + spread).alias("net_upper"))
    opening = F.when(F.col("include_one"), opening_all).otherwise(opening_rules)
    upto = Window.partitionBy("name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "name", D.year_month("month").alias("year_month"),
        (opening + F.sum("net").over(upto)).alias("saldo"),
        (opening + F.sum("net_lower").over(upto)).alias("saldo_lower"),
        (opening + F.sum("net_upper").over(upto)).alias("saldo_upper"))


__all__ = ["ForecastParams", "apply_what_if", "backtest", "backtest_totals", "forecast_context_matrix",
           "forecast_event_ledger", "forecast_events", "forecast_group_expense", "forecast_income_sources",
           "forecast_kpis", "forecast_monthly", "inflation_by_group", "liquidity_warnings", "oneoff_events",
           "opening_balance", "opening_total", "owner_forecast", "plan_items", "rule_events", "scenario_paths"]
