"""Balances: same-day ties, carry-in from before the window, month-end totals."""

from saldora.operators import balances
from tests.frames import accounts, d, ledger


def test_daily_balance_ties_and_seed(spark):
    rows = ledger(spark, [
        {"iban": "A", "row_id": 1, "date": "2026-05-20", "saldo": 50},
        {"iban": "A", "row_id": 8, "date": "2026-06-03", "saldo": 70},
        {"iban": "A", "row_id": 7, "date": "2026-06-03", "saldo": 80},
        {"iban": "A", "row_id": 9, "date": "2026-06-04", "saldo": None},
    ])
    out = balances.daily_balance(rows, accounts(spark, ["A", "Z"]), d("2026-06-01"), d("2026-06-05"))
    got = {(r.iban, r.day.isoformat()): float(r.balance) for r in out.collect()}
    assert [got[("A", f"2026-06-0{i}")] for i in range(1, 6)] == [50, 50, 70, 70, 70]
    assert [got[("Z", f"2026-06-0{i}")] for i in range(1, 6)] == [0] * 5
    assert got[(None, "2026-06-03")] == 70
    assert len(got) == 15


def test_month_end_balances_cap_at_as_of(spark):
    rows = ledger(spark, [
        {"iban": "A", "row_id": 1, "date": "2026-04-10", "saldo": 10},
        {"iban": "B", "row_id": 1, "date": "2026-05-10", "saldo": 5},
        {"iban": "A", "row_id": 2, "date": "2026-06-10", "saldo": 12},
        {"iban": "A", "row_id": 3, "date": "2026-06-20", "saldo": 99},
    ])
    out = {r.year_month: float(r.balance) for r in balances.month_end_balances(rows, "2026-06-15").collect()}
    assert out == {"2026-04": 10, "2026-05": 15, "2026-06": 17}


def test_latest_balance_defaults(spark):
    rows = ledger(spark, [{"iban": "A", "row_id": 1, "date": "2026-01-01", "saldo": 3},
                          {"iban": "A", "row_id": 2, "date": "2026-01-01", "saldo": None}])
    out = {r.IBAN: (float(r.saldo), r.last_date) for r in balances.latest_balance(
        rows, accounts(spark, ["A", "B"])).collect()}
    assert out == {"A": (3.0, d("2026-01-01")), "B": (0.0, None)}
