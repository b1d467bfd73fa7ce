"""Money moved between accounts of one owner."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIRS = "array<struct<out_iban: string, out_row_id: long, in_iban: string, in_row_id: long, days_apart: int>>"


def match(bookings: list[dict], reach: int) -> list[tuple]:
    """Pair outgoing with incoming bookings of one amount, nearest days first, each booking once.

    Incoming bookings wait in a queue for each day and account, so no list of all pairs is made.
    """
    outgoing, waiting = [], defaultdict(lambda: defaultdict(deque))
    for b in sorted(bookings, key=lambda b: (b["day"], b["iban"], b["row_id"])):
        if b["out"]:
            outgoing.append(b)
        else:
            waiting[b["day"]][b["iban"]].append(b["row_id"])
    found = []
    for apart in range(reach + 1):
        free = []
        for b in outgoing:
            days = {b["day"] - apart, b["day"] + apart} & waiting.keys()
            best = min(((iban, ids[0], day) for day in days for iban, ids in waiting[day].items() if ids and iban != b["iban"]), default=None)
            if best:
                iban, row_id, day = best
                waiting[day][iban].popleft()
                found.append((b["iban"], b["row_id"], iban, row_id, apart))
            else:
                free.append(b)
        outgoing = free
    return found


def own_transfers(rows: DataFrame, accounts: DataFrame, reach: int = 3) -> DataFrame:
    """Outgoing bookings with an incoming one of the same amount on another account of the same owner, at most ``reach`` days apart.

    Each booking belongs to one transfer at most; nearer days come first, then earlier outgoing bookings.
    An owner's bookings of one amount are cut wherever ``reach`` days pass without any, since no transfer
    reaches over such a gap; only parts with both directions and several accounts are matched.
    """
    owners = accounts.select(F.col("IBAN").alias("iban"), "Person").distinct()
    rows = rows.where("amount != 0").join(owners, "iban").withColumn("size", F.abs("amount"))
    days = rows.select("Person", "size", "date").distinct()
    before = Window.partitionBy("Person", "size").orderBy("date")
    starts = F.coalesce(F.date_diff("date", F.lag("date").over(before)) > reach, F.lit(True)).cast("int")
    days = days.withColumn("starts", starts).select("Person", "size", "date", F.sum("starts").over(before).alias("part"))
    booking = F.struct("iban", "row_id", F.unix_date("date").alias("day"), (F.col("amount") < 0).alias("out"))
    parts = rows.join(days, ["Person", "size", "date"]).groupBy("Person", "size", "part")
    parts = parts.agg(F.count_if(F.col("amount") < 0).alias("n_out"), F.count("*").alias("n"), F.min("iban").alias("a"), F.max("iban").alias("b"), F.collect_list(booking).alias("bookings"))

    @F.pandas_udf(PAIRS)
    def pairs(groups: pd.Series) -> pd.Series:
        return pd.Series([match(list(bookings), reach) for bookings in groups])

    found = parts.where("n_out > 0 AND n_out < n AND a != b").select("Person", F.col("size").cast("decimal(18,2)").alias("amount"), F.inline(pairs("bookings")))
    return found.select("Person", "out_iban", "out_row_id", "in_iban", "in_row_id", "amount", "days_apart")
