"""Balance jobs: current balances, month-end history and the daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from saldora.functions import dates as D
from saldora.operators import balances
from saldora.plans.common import AS_OF
from saldora.sources.tables import only_registered, read_table


def latest_balance(spark: SparkSession, base: str) -> DataFrame:
    """Each registered account's current balance and the date it was booked."""
    ledger = read_table(spark, base, "bookings").select("iban", "row_id", "date", "saldo")
    return balances.latest_balance(ledger, read_table(spark, base, "accounts"))


def balance_as_of(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Total balance of all registered accounts at each month's end, capped at as_of."""
    ledger = read_table(spark, base, "bookings").select("iban", "row_id", "date", "saldo")
    rows = only_registered(ledger, read_table(spark, base, "accounts"))
    return balances.month_end_balances(rows, as_of)


def daily_balance(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Day-by-day balance of each registered account over the report's months, plus the total."""
    as_of = D.as_date(as_of)
    first = D.add_months(D.month_start(as_of), -(months - 1))
    ledger = read_table(spark, base, "bookings").select("iban", "row_id", "date", "saldo")
    return balances.daily_balance(ledger, read_table(spark, base, "accounts"), first, as_of)


# DuckDB statements of the same results (independent test oracles).

LATEST_BALANCE_SQL = """
WITH ranked AS (SELECT iban, saldo, date,
                       row_number() OVER (PARTITION BY iban ORDER BY date DESC, row_id DESC) AS rn
                FROM bookings WHERE saldo IS NOT NULL)
SELECT a."IBAN", CAST(coalesce(r.saldo, 0) AS DECIMAL(18,2)) AS saldo, r.date AS last_date
FROM (SELECT DISTINCT "IBAN" FROM accounts) a LEFT JOIN ranked r ON r.iban = a."IBAN" AND r.rn = 1
"""

BALANCE_AS_OF_SQL = """
WITH r AS (SELECT * FROM bookings WHERE iban IN (SELECT "IBAN" FROM accounts)),
spine AS (SELECT CAST(s.generate_series AS DATE) AS m
          FROM generate_series(CAST((SELECT date_trunc('month', min(date)) FROM r) AS TIMESTAMP),
                               TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) s),
cut AS (SELECT m, least(last_day(m), DATE '2026-06-15') AS c FROM spine),
acc AS (SELECT DISTINCT iban FROM r),
pick AS (SELECT cut.m, acc.iban,
                (SELECT saldo FROM r WHERE r.iban = acc.iban AND r.saldo IS NOT NULL AND r.date <= cut.c
                 ORDER BY r.date DESC, r.row_id DESC LIMIT 1) AS s
         FROM cut, acc)
SELECT strftime(m, '%Y-%m') AS year_month, CAST(coalesce(sum(s), 0) AS DECIMAL(18,2)) AS balance
FROM pick GROUP BY m
"""

DAILY_BALANCE_SQL = """
WITH last_per_day AS (SELECT iban, date, arg_max(saldo, row_id) AS saldo
                      FROM bookings WHERE saldo IS NOT NULL GROUP BY iban, date),
days AS (SELECT CAST(s.generate_series AS DATE) AS day
         FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-06-15', INTERVAL 1 DAY) s),
grid AS (SELECT a.iban, d.day FROM (SELECT DISTINCT "IBAN" AS iban FROM accounts) a CROSS JOIN days d),
per AS (SELECT g.iban, g.day, coalesce(l.saldo, 0) AS balance
        FROM grid g ASOF LEFT JOIN last_per_day l ON g.iban = l.iban AND g.day >= l.date)
SELECT iban, day, CAST(balance AS DECIMAL(18,2)) AS balance FROM per
UNION ALL
SELECT NULL, day, CAST(sum(balance) AS DECIMAL(18,2)) FROM per GROUP BY day
"""
