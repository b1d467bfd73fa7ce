"""Report aggregates on hand-worked cases."""

import datetime as dt

import pytest

from saldora.functions.labels import fill_report_labels
from saldora.operators import reports
from tests.frames import d, ledger


def test_heatmap_normalises_per_group(spark):
    rows = ledger(spark, [
        {"iban": "A", "row_id": 1, "date": "2026-01-05", "amount": -30, "group": "G"},
        {"iban": "A", "row_id": 2, "date": "2026-02-05", "amount": -10, "group": "G"},
        {"iban": "A", "row_id": 3, "date": "2026-02-06", "amount": -999, "group": "H"},
    ])
    got = {(r.group, r.year_month): r.pct for r in reports.expense_heatmap(fill_report_labels(rows)).collect()}
    assert got[("G", "2026-01")] == pytest.approx(75) and got[("G", "2026-02")] == pytest.approx(25)
    assert got[("H", "2026-01")] == 0 and got[("H", "2026-02")] == pytest.approx(100)


def test_histogram_band_edges(spark):
    rows = ledger(spark, [{"iban": "A", "row_id": i, "date": "2026-01-01", "amount": a}
                          for i, a in enumerate([9.99, 10, 50000, 50000.01, -0.5, 0])])
    got = {(r.direction, r.band_low): r.n for r in reports.amount_histogram(rows).collect()}
    assert len(got) == 16
    assert got[("income", 0)] == 1 and got[("income", 10)] == 1 and got[("income", 10000)] == 1
    assert sum(v for (k, _), v in got.items() if k == "income") == 3
    assert got[("expense", 0)] == 1


def test_kpis_with_zero_and_null_amounts(spark):
    rows = ledger(spark, [{"iban": "A", "row_id": i, "date": "2026-06-01", "amount": a}
                          for i, a in enumerate([-5, 0, None])])
    (k,) = reports.cashflow_kpis(rows, d("2026-06-01")).collect()
    assert (float(k.income), float(k.expense), k.n_income, k.n_expense, k.savings_rate, k.n_months) == (
        0, -5, 0, 1, 0.0, 1)


def test_rolling_mean_over_zero_filled_months(spark):
    rows = ledger(spark, [
        {"iban": "A", "row_id": 1, "date": "2026-01-10", "amount": 30},
        {"iban": "A", "row_id": 2, "date": "2026-03-10", "amount": 60},
        {"iban": "A", "row_id": 3, "date": "2026-04-10", "amount": 5},
        {"iban": "A", "row_id": 4, "date": "2026-04-11", "amount": -5},
    ])
    spine = reports.month_spine(spark, dt.date(2026, 1, 1), dt.date(2026, 4, 1))
    out = reports.rolling_mean(reports.monthly_net(rows, spine), "net", 3).orderBy("month").collect()
    assert [r.net_avg3 for r in out] == pytest.approx([30, 15, 30, 20])


def test_listing_positions_are_a_total_order(spark):
    rows = ledger(spark, [{"iban": i, "row_id": r, "date": dt_} for i, r, dt_ in [
        ("B", 1, "2026-01-02"), ("A", 1, "2026-01-02"), ("A", 2, "2026-01-01"), ("A", 3, "2026-01-03")]])
    out = reports.transaction_listing(rows).orderBy("position").collect()
    assert [(r.iban, r.row_id) for r in out] == [("A", 3), ("A", 1), ("B", 1), ("A", 2)]
    assert [r.position for r in out] == [1, 2, 3, 4]
