"""Forecast: band arithmetic, inclusive horizon, inflation, one-offs, opening balance, backtest."""

import pytest
from pyspark.sql import functions as F

from saldora.operators import forecast as FC
from tests.frames import accounts, d, inflation, ledger, oneoffs, rules


def _monthly(spark, rule_rows, opening=1000.0, horizon=3, as_of="2024-01-01", one=None):
    p = FC.ForecastParams(as_of=d(as_of), horizon=horizon)
    ev = FC.forecast_events(rules(spark, rule_rows), oneoffs(spark, one or []), inflation(spark, []), p)
    return FC.forecast_monthly(ev, F.lit(opening), p).orderBy("year_month").collect()


def test_inclusive_horizon_and_running_balance(spark):
    m = _monthly(spark, [{"forecast_id": 1, "amount": -100, "interval_type": "monatlich", "start_date": "2024-01-15"}])
    assert [r.year_month for r in m] == ["2024-01", "2024-02", "2024-03", "2024-04"]
    assert [r.saldo for r in m] == [900, 800, 700, 700]


def test_band_adds_linearly_and_warnings_are_strict(spark):
    rows = [{"forecast_id": 1, "amount": -100, "interval_type": "monatlich", "start_date": "2024-01-15",
             "variability": 10.0}]
    p = FC.ForecastParams(as_of=d("2024-01-01"), horizon=3)
    ev = FC.forecast_events(rules(spark, rows), oneoffs(spark, []), inflation(spark, []), p)
    monthly = FC.forecast_monthly(ev, F.lit(1000.0), p)
    lows = [r.saldo_lower for r in monthly.orderBy("year_month").collect()]
    assert lows == pytest.approx([890, 780, 670, 670])
    warn = FC.liquidity_warnings(monthly, 780).orderBy("year_month").collect()
    assert [r.year_month for r in warn] == ["2024-03", "2024-04"]


def test_inflation_compounds_by_days_over_365_25(spark):
    p = FC.ForecastParams(as_of=d("2024-01-01"), horizon=12)
    ev = FC.forecast_events(
        rules(spark, [{"forecast_id": 1, "amount": -100, "group": "Wohnen", "interval_type": "jährlich",
                       "start_date": "2025-01-01"}]),
        oneoffs(spark, []), inflation(spark, [{"group": "Wohnen", "annual_pct": 10.0}]), p).collect()
    assert len(ev) == 1 and ev[0].amount == pytest.approx(-100 * 1.1 ** (366 / 365.25))
    assert round(ev[0].amount, 4) == -110.0215


def test_oneoff_has_no_inflation_and_no_band(spark):
    p = FC.ForecastParams(as_of=d("2024-01-01"), horizon=24)
    ev = FC.forecast_events(
        rules(spark, []),
        oneoffs(spark, [{"oneoff_id": 5, "amount": -50, "group": "Wohnen", "relation": "Privat",
                         "context": "Urlaub", "event_date": "2025-06-01"}]),
        inflation(spark, [{"group": "Wohnen", "annual_pct": 10.0}]), p).collect()
    (e,) = ev
    assert (e.amount, e.lower, e.upper, e.relation, e.context, e.source) == (-50, -50, -50, "–", "–", "einmalig")


def test_opening_counts_excluded_items_but_not_paused_rules(spark):
    r = rules(spark, [{"forecast_id": 1, "amount": -1, "interval_type": "monatlich", "start_date": "2024-01-01",
                       "iban": "DE01"},
                      {"forecast_id": 2, "amount": -1, "interval_type": "monatlich", "start_date": "2024-01-01",
                       "iban": "DE02", "status": "pausiert"}])
    led = ledger(spark, [{"iban": "DE01", "row_id": 1, "date": "2024-01-01", "saldo": 10},
                         {"iban": "DE02", "row_id": 1, "date": "2024-01-01", "saldo": 20}])
    op = FC.opening_balance(r, oneoffs(spark, []), led, accounts(spark, ["DE01", "DE02"]))
    got = {x.iban: float(x.balance) for x in op.collect()}
    assert got == {"DE01": 10.0, None: 10.0}
    ev = FC.forecast_events(r, oneoffs(spark, []), inflation(spark, []), FC.ForecastParams(as_of=d("2024-01-01")),
                            excluded=spark.createDataFrame([("wiederkehrend", 1)], "source string, item_id long"))
    assert ev.count() == 0


def test_backtest_moves_later_starts_to_window_start(spark):
    r = rules(spark, [{"forecast_id": 1, "amount": -100, "interval_type": "monatlich", "start_date": "2024-03-20"}])
    out = FC.backtest(r, ledger(spark, []), "2024-04-10", months_back=2).orderBy("year_month").collect()
    assert [(x.year_month, float(x.prognose), float(x.ist), float(x.abweichung)) for x in out] == [
        ("2024-02", -100, 0, 100), ("2024-03", -100, 0, 100), ("2024-04", -100, 0, 100)]


def test_event_ledger_ends_at_final_monthly_balance(spark):
    rows = [{"forecast_id": i, "amount": a, "interval_type": "monatlich", "start_date": "2024-01-0%d" % (i % 9 + 1),
             "variability": 5.0} for i, a in enumerate([-10, 25, -3, 7, -100], start=1)]
    p = FC.ForecastParams(as_of=d("2024-01-01"), horizon=6)
    ev = FC.forecast_events(rules(spark, rows), oneoffs(spark, []), inflation(spark, []), p)
    led = FC.forecast_event_ledger(ev, F.lit(500.0)).orderBy("position").collect()
    monthly = FC.forecast_monthly(ev, F.lit(500.0), p).orderBy("year_month").collect()
    assert [x.position for x in led] == list(range(1, len(led) + 1))
    assert led[-1].balance == pytest.approx(monthly[-1].saldo)
    assert all(x.balance_lower <= x.balance <= x.balance_upper for x in led)


def test_what_if_overrides_exclusions_and_uplift(spark):
    items = spark.createDataFrame(
        [("wiederkehrend", 1, -100.0), ("wiederkehrend", 2, -50.0), ("einmalig", 1, 200.0)],
        "source string, item_id long, amount double")
    overrides = spark.createDataFrame([("wiederkehrend", 2, 0.0), ("einmalig", 1, 300.0)],
                                      "source string, item_id long, amount double")
    excluded = spark.createDataFrame([("wiederkehrend", 1)], "source string, item_id long")
    out = {(r.source, r.item_id): r.base_amount
           for r in FC.apply_what_if(items, 10.0, overrides, excluded).collect()}
    assert out == {("wiederkehrend", 2): 0.0, ("einmalig", 1): pytest.approx(330.0)}
