"""Account balances: latest, month-end history and day-by-day series.

Balances come from the stored ``saldo`` of the latest booking (by date, then
row id) that carries one. Every step is an aggregate keyed by account (and
month or day), so a very large account is pre-aggregated map-side instead of
being sorted in one window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.sources.schemas import MONEY
from saldora.sources.tables import registered_ibans


def latest_saldo(rows: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` the saldo of the row with the greatest (date, row_id), and its date.

    First the last row of each day, then the last day: both steps are hash
    aggregates and work for any row id. Apply it to rows with a saldo.
    """
    days = rows.groupBy(*keys, "date").agg(F.max_by("saldo", "row_id").alias("saldo"))
    return days.groupBy(*keys).agg(F.max_by("saldo", "date").alias("saldo"), F.max("date").alias("last_date"))


def latest_balance(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current balance per registered account: ``IBAN, saldo, last_date`` (0 and NULL without one).

    Copies of a row carry the same values, so no dedup is needed here.
    """
    last = latest_saldo(ledger.where(F.col("saldo").isNotNull()), "iban").withColumnRenamed("iban", "_iban")
    registry = accounts.select("IBAN").dropDuplicates(["IBAN"])
    out = registry.join(last, registry["IBAN"] == last["_iban"], "left")
    return out.select("IBAN", F.coalesce(F.col("saldo"), F.lit(0).cast(MONEY)).alias("saldo"), "last_date")


def balances_of(ledger: DataFrame, ibans: DataFrame) -> DataFrame:
    """Latest balance of each ``iban`` in ``ibans`` (0 when it has no balance row)."""
    last = latest_saldo(ledger.where(F.col("saldo").isNotNull()), "iban")
    return ibans.join(last, "iban", "left").select(
        "iban", F.coalesce(F.col("saldo"), F.lit(0).cast(MONEY)).alias("balance"))


def month_end_balances(rows: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Total balance of all accounts at each month's end (capped at as_of).

    Months run from the first month holding a row through as_of's month. Each
    account contributes a *change* only in months where its balance moves
    (value minus its previous month-end value); a running sum of those changes
    over the short month series gives the total, so the result never
    materialises accounts x months.
    """
    as_of = D.as_date(as_of)
    last_month = D.month_start(as_of)
    first = rows.select(F.trunc(F.min("date"), "month")).scalar()
    known = rows.where((F.col("date") <= F.lit(as_of)) & F.col("saldo").isNotNull())
    per_month = latest_saldo(known.withColumn("month", D.month_of("date")), "iban", "month").withColumnRenamed("saldo", "value")
    prev = F.lag("value", 1, 0).over(Window.partitionBy("iban").orderBy("month"))
    changes = per_month.withColumn("change", F.col("value") - prev).groupBy("month").agg(
        F.sum("change").alias("change"))
    spine = rows.sparkSession.range(1).select(
        F.explode(D.month_sequence(first, F.lit(last_month))).alias("month"))
    total = spine.join(changes, "month", "left").withColumn("change", F.coalesce(F.col("change"), F.lit(0)))
    running = F.sum("change").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return total.select(D.year_month("month").alias("year_month"), running.cast(MONEY).alias("balance"))


def daily_balance(rows: DataFrame, accounts: DataFrame, first_day: str | dt.date,
                  last_day: str | dt.date) -> DataFrame:
    """Balance of every registered account on every day of a window, plus the stacked total.

    Each account's balance only changes on days with bookings. The value at
    the window start (earlier rows folded in) and the last value of each later
    booking day form change points; each change point is expanded over the
    days until the next one. The total is an aggregate per day (iban NULL).
    """
    first_day, last_day = D.as_date(first_day), D.as_date(last_day)
    known = rows.where(F.col("saldo").isNotNull() & (F.col("date") <= F.lit(last_day)))
    seed = latest_saldo(known.where(F.col("date") <= F.lit(first_day)), "iban").select("iban", F.col("saldo").alias("balance"))
    start = registered_ibans(accounts).join(seed, "iban", "left").select(
        "iban", F.lit(first_day).alias("day"), F.coalesce(F.col("balance"), F.lit(0).cast(MONEY)).alias("balance"))
    moves = known.where(F.col("date") > F.lit(first_day)).join(registered_ibans(accounts), "iban", "left_semi")
    moves = moves.groupBy("iban", F.col("date").alias("day")).agg(F.max_by("saldo", "row_id").alias("balance"))
    points = start.unionByName(moves)
    nxt = F.lead("day").over(Window.partitionBy("iban").orderBy("day"))
    points = points.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.lit(last_day)))
    per_account = points.select("iban", "balance",
                                F.explode(D.day_sequence(F.col("day"), F.col("_until"))).alias("day"))
    per_account = per_account.select("iban", "day", F.col("balance").cast(MONEY).alias("balance"))
    total = per_account.groupBy("day").agg(F.sum("balance").cast(MONEY).alias("balance")).select(
        F.lit(None).cast("string").alias("iban"), "day", "balance")
    return per_account.unionByName(total)


def closing_differences(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per delivery, what the bank's closing balance changed since the account's delivery before, and what was booked.

    ``difference`` is not zero where bookings are missing or doubled. Deliveries are ordered by balance date, then by
    time and id. The ledger is summed up per day first; running totals at the balance dates then give
    every period's sum without comparing periods with bookings.
    """
    last = F.max_by(F.struct("iban", "fetched_at", "balance_date", "closing_balance"), "seq").alias("d")
    deliveries = feed.groupBy("delivery_id").agg(last).select("delivery_id", "d.*")
    order = Window.partitionBy("iban").orderBy("balance_date", "fetched_at", "delivery_id")
    deliveries = deliveries.select("delivery_id", "iban", F.lag("balance_date").over(order).alias("from_date"), F.col("balance_date").alias("to_date"),
                                   (F.col("closing_balance") - F.lag("closing_balance").over(order)).cast(MONEY).alias("expected")).where("from_date IS NOT NULL")
    ends = deliveries.select("iban", F.explode(F.array("from_date", "to_date")).alias("date"), F.lit(0).cast(MONEY).alias("amount"))
    daily = ledger.join(ends.select("iban").distinct(), "iban", "left_semi").groupBy("iban", "date").agg(F.sum("amount").alias("amount"))
    daily = daily.unionByName(ends).groupBy("iban", "date").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    totals = daily.select("iban", "date", F.sum("amount").over(Window.partitionBy("iban").orderBy("date")).alias("total"))
    upto = totals.select("iban", F.col("date").alias("to_date"), F.col("total").alias("_to"))
    before = totals.select("iban", F.col("date").alias("from_date"), F.col("total").alias("_from"))
    booked = (F.col("_to") - F.col("_from")).cast(MONEY)
    return deliveries.join(upto, ["iban", "to_date"]).join(before, ["iban", "from_date"]).select(
        "delivery_id", "iban", "from_date", "to_date", "expected", booked.alias("booked"), (F.col("expected") - booked).cast(MONEY).alias("difference"))
