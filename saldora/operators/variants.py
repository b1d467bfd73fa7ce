"""Compare many what-if variants of the balance forecast in one plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.operators.forecast import ACTIVE, ONEOFF_SOURCE, RECURRING_SOURCE, price_factor, with_rates
from saldora.operators.schedule import expand_schedule

PARTS = ["income", "expense", "spread"]


def item_months(rules: DataFrame, oneoffs: DataFrame, inflation: DataFrame, first: dt.date, last: dt.date,
                as_of: dt.date) -> DataFrame:
    """Per planned item and month the factor that its amount counts with.

    Events on a month's first day stand apart (``day1``), since a window's last month holds only those.
    """
    active = with_rates(rules.where(F.col("status") == ACTIVE), inflation)
    dated = expand_schedule(active, first, last).select(
        F.lit(RECURRING_SOURCE).alias("source"), F.col("forecast_id").alias("item_id"), "amount", "variability", "date",
        price_factor(as_of).alias("factor"))
    once = oneoffs.where(F.col("event_date").between(F.lit(first), F.lit(last))).select(
        F.lit(ONEOFF_SOURCE).alias("source"), F.col("oneoff_id").alias("item_id"), "amount", F.lit(0.0).alias("variability"),
        F.col("event_date").alias("date"), F.lit(1.0).alias("factor"))
    return dated.unionByName(once).groupBy(
        "source", "item_id", "amount", "variability", F.trunc("date", "month").alias("month"),
        (F.dayofmonth("date") == 1).alias("day1")).agg(F.sum("factor").alias("factor"))


def latest_adjustments(adjustments: DataFrame) -> DataFrame:
    """Per variant and item what the latest adjustment counts instead of the stored amount (0 if left out)."""
    item = {"source": F.when(F.col("forecast_id").isNotNull(), RECURRING_SOURCE).otherwise(ONEOFF_SOURCE),
            "item_id": F.coalesce("forecast_id", "oneoff_id")}
    new = F.when(~F.coalesce("active", F.lit(True)), F.lit(0)).otherwise(F.col("alternative"))
    last = adjustments.withColumns(item).groupBy("variant", "source", "item_id").agg(
        F.max_by(F.struct(new.alias("instead")), "adjustment_id").alias("last"))
    return last.select("variant", "source", "item_id", "last.instead").where("instead is not null")


def _parts(amount: Column) -> dict[str, Column]:
    """What an amount adds to income, expense and the width of the band."""
    value = amount.cast("double")
    return {"income": F.greatest(value, F.lit(0.0)) * F.col("factor"), "expense": F.least(value, F.lit(0.0)) * F.col("factor"),
            "spread": F.abs(value) * F.col("variability") / 100.0 * F.col("factor")}


def variant_paths(variants: DataFrame, adjustments: DataFrame, rules: DataFrame, oneoffs: DataFrame, inflation: DataFrame,
                  opening_all: Column, opening_rules: Column, as_of: dt.date) -> DataFrame:
    """Monthly forecast of every variant: each with its own window, uplift, band, one-offs and adjusted items.

    Items are expanded once for all windows and summed per month. A variant's adjusted items enter
    as differences to those sums, so the work grows with plans and adjustments, not with their
    product with the variants. Uplift scales all sums alike. NULL settings take the defaults.
    """
    v = variants.select(
        "variant", F.trunc(F.coalesce("forecast_start", F.lit(as_of)), "month").alias("first"), F.coalesce("horizon", F.lit(24)).alias("horizon"),
        (1 + F.coalesce("pct_increase", F.lit(0.0)) / 100.0).alias("uplift"), F.coalesce("confidence", F.lit(1.0)).alias("confidence"),
        F.coalesce("include_one", F.lit(True)).alias("include_one")).withColumn("last", F.add_months("first", F.col("horizon")))
    first, last = v.agg(F.min("first"), F.max("last")).first()
    items = item_months(rules, oneoffs, inflation, first or as_of, last or as_of, as_of)
    months = v.select("variant", "include_one", "last", F.explode(D.month_sequence(F.col("first"), F.col("last"))).alias("month"))

    stored = items.withColumns(_parts(F.col("amount"))).groupBy("source", "month", "day1").agg(*[F.sum(c).alias(c) for c in PARTS])
    old, new = _parts(F.col("amount")), _parts(F.col("instead"))
    changed = items.join(latest_adjustments(adjustments), ["source", "item_id"]).withColumns({c: new[c] - old[c] for c in PARTS})
    changed = changed.groupBy("variant", "source", "month", "day1").agg(*[F.sum(c).alias(c) for c in PARTS])
    sums = months.join(stored, "month").unionByName(months.join(changed, ["variant", "month"]))
    counts = (F.col("day1") | (F.col("month") < F.col("last"))) & (F.col("include_one") | (F.col("source") == RECURRING_SOURCE))
    empty = months.select("variant", "month", *[F.lit(0.0).alias(c) for c in PARTS])
    monthly = sums.where(counts).select("variant", "month", *PARTS).unionByName(empty).groupBy("variant", "month").agg(
        *[F.sum(c).alias(c) for c in PARTS]).join(v, "variant")

    up, low, high = F.col("uplift"), F.col("income"), F.col("expense")
    spread = F.abs(up) * F.col("confidence") * F.col("spread")
    monthly = monthly.withColumns({"income": up * F.when(up >= 0, low).otherwise(high), "expense": up * F.when(up >= 0, high).otherwise(low),
                                   "spread": spread}).withColumn("net", F.col("income") + F.col("expense"))
    opening = F.when(F.col("include_one"), opening_all).otherwise(opening_rules)
    upto = Window.partitionBy("variant").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "variant", D.year_month("month").alias("year_month"), "income", "expense", "net",
        (opening + F.sum("net").over(upto)).alias("saldo"),
        (opening + F.sum(F.col("net") - F.col("spread")).over(upto)).alias("saldo_lower"),
        (opening + F.sum(F.col("net") + F.col("spread")).over(upto)).alias("saldo_upper"))
