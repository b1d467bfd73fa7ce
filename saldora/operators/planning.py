"""Plan tables: listings, saved scenarios and rules created from analyses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.labels import DEFAULT_CONTEXT, DEFAULT_RELATION
from saldora.operators.ordering import numbered
from saldora.operators.schedule import step_of
from saldora.operators.series import sign_of
from saldora.sources.schemas import MONEY, RECURRING_COLUMNS, SCENARIO_PARAMS

#: Scenario parameter defaults for keys a saved scenario leaves out.
SCENARIO_DEFAULTS = {"horizon": 24, "pct_increase": 0.0, "confidence": 1.0, "include_one": True}


def plan_listing(rules: DataFrame, oneoffs: DataFrame, active_only: bool = False) -> DataFrame:
    """Rules by group, category, applicant (NULLs last, then id) and one-offs by date, each numbered.

    With ``active_only`` finished and paused rules are left out.
    """
    if active_only:
        rules = rules.where(F.col("status") == "aktiv")
    r = rules.select(F.lit("recurring").alias("kind"), F.col("forecast_id").alias("item_id"), "applicant", "amount",
                     "group", "category", F.col("start_date").alias("date"), "status")
    r = numbered(r, [*[F.col(c).asc_nulls_last() for c in ("group", "category", "applicant")], "item_id"])
    o = oneoffs.select(F.lit("oneoff").alias("kind"), F.col("oneoff_id").alias("item_id"), "applicant", "amount",
                       "group", "category", F.col("event_date").alias("date"), F.lit(None).cast("string").alias("status"))
    o = numbered(o, [F.col("date").asc_nulls_last(), "item_id"])
    cols = ["kind", "item_id", "position", "applicant", "amount", "group", "category", "date", "status"]
    return r.select(*cols).unionByName(o.select(*cols))


def scenario_parameters(scenarios: DataFrame) -> DataFrame:
    """Each saved scenario's parameters with defaults for missing keys; unknown keys are ignored."""
    p = F.from_json(F.col("params_json"), SCENARIO_PARAMS)
    return scenarios.select(
        "name",
        *[F.coalesce(p[k], F.lit(v)).alias(k) for k, v in SCENARIO_DEFAULTS.items()],
        "created_at")


def with_next_ids(df: DataFrame, key: str, existing: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Rows with ids in ``key`` that continue after the greatest one of ``existing``, in ``order``."""
    out = numbered(df, order, name="_nth")
    last = existing.select(F.max(key)).scalar()
    return out.withColumn(key, (F.coalesce(last, F.lit(0)) + F.col("_nth")).cast("long")).drop("_nth")


def suggestions_to_rules(found: DataFrame, rules: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Detected patterns as active, open-ended monthly-or-other rules starting at as_of.

    New ids continue after the largest existing ``forecast_id`` in the order
    occurrences desc, amount, applicant, iban, sign.
    """
    out = found.select(
        "applicant", "amount",
        F.when(F.col("group") == "", F.lit(None)).otherwise(F.col("group")).alias("group"),
        F.when(F.col("category") == "", F.lit(None)).otherwise(F.col("category")).alias("category"),
        F.lit(DEFAULT_RELATION).alias("relation"), F.lit(DEFAULT_CONTEXT).alias("context"), "iban",
        "interval_type", "interval_num", F.lit(as_of).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"), F.lit("aktiv").alias("status"),
        F.col("variability_pct").alias("variability"),
        F.concat(F.lit("Auto-erkannt aus "), F.col("occurrences").cast("string"), F.lit(" Buchungen")).alias("note"),
        "occurrences", "sign")
    out = with_next_ids(out, "forecast_id", rules, [F.col("occurrences").desc(), "amount", "applicant", "iban", "sign"])
    return out.select(*RECURRING_COLUMNS)


def average_to_rule(averages: DataFrame, rules: DataFrame, as_of: str | dt.date, months: int,
                    variability: float = 20.0) -> DataFrame:
    """A monthly budget rule per taxonomy pair with a non-zero average, ids ordered by group, category."""
    out = averages.where(F.col("average") != 0).select(
        F.concat(F.lit("Ø "), F.col("group"), F.lit(" / "), F.col("category")).alias("applicant"),
        F.col("average").cast(MONEY).alias("amount"), "group", "category",
        F.lit(None).cast("string").alias("relation"), F.lit(None).cast("string").alias("context"),
        F.lit(None).cast("string").alias("iban"), F.lit("monatlich").alias("interval_type"),
        F.lit(1).alias("interval_num"), F.lit(as_of).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"), F.lit("aktiv").alias("status"),
        F.lit(float(variability)).alias("variability"), F.lit(f"Ø über {months} Monate").alias("note"))
    out = with_next_ids(out, "forecast_id", rules, ["group", "category"])
    return out.select(*RECURRING_COLUMNS)


def budget_check(rules: DataFrame, rows: DataFrame, months: int) -> DataFrame:
    """Each rule's planned amount beside the monthly average booked under its labels.

    A rule restricts its group and whichever of category, relation, context and
    account it names. Bookings are summed once per label combination and then
    for every subset of those columns, so each rule finds its total by one equi-join,
    however many bookings match it.
    """
    optional = ["category", "relation", "context", "iban"]
    subsets = [["group", *kept] for n in range(len(optional) + 1) for kept in combinations(optional, n)]
    sums = rows.groupBy("group", *optional).agg(F.sum("amount").alias("total"))
    totals = sums.groupingSets([[F.col(c) for c in kept] for kept in subsets], *[F.col(c) for c in ("group", *optional)]).agg(
        F.grouping_id().alias("open"), F.sum("total").alias("total"))
    blank = {c: F.col(c).isNull() | (F.col(c) == "") for c in optional}
    named = rules.select(
        "forecast_id", F.col("amount").alias("planned"), F.col("group").alias("_group"),
        sum((F.when(blank[c], 2 ** (3 - k)).otherwise(0) for k, c in enumerate(optional)), F.lit(0)).cast("long").alias("_open"),
        *[F.when(~blank[c], F.col(c)).alias(f"_{c}") for c in optional])
    match = (F.col("group") == F.col("_group")) & (F.col("open") == F.col("_open"))
    for c in optional:
        match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
    average = F.coalesce(F.round(F.col("total") / months, 2), F.lit(0)).cast(MONEY)
    return named.join(totals, match, "left").select("forecast_id", "planned", average.alias("average"), (average - F.col("planned")).cast(MONEY).alias("difference"))


def refresh_rules(rules: DataFrame, rows: DataFrame, as_of: dt.date) -> DataFrame:
    """End active rules whose payments stopped two steps ago, and correct amounts that changed for three payments.

    A rule's payments are bookings of its payee, account and direction. Rules without payments, daily rules
    and those without a known interval never end. ``rules`` has a ``change`` column, which keeps its value where it has one.
    """
    key = ["applicant", "iban", "sign"]
    plan = rules.withColumn("sign", sign_of("amount"))
    paid = rows.withColumn("sign", sign_of("amount")).join(plan.where("status = 'aktiv'").select(*key).distinct(), key, "left_semi")
    latest = Window.partitionBy(*key).orderBy(F.col("date").desc(), F.col("row_id").desc())
    paid = paid.withColumn("nth", F.row_number().over(latest)).where("nth <= 3").groupBy(*key).agg(
        F.max("date").alias("_last"), F.when((F.count("*") == 3) & (F.min("amount") == F.max("amount")), F.max("amount")).alias("_price"))
    plan = plan.join(paid, key, "left")
    days, months = step_of(F.col("interval_type"), F.col("interval_num"))
    since = F.greatest("start_date", "_last")
    due = F.when(F.col("interval_type") != "täglich", F.coalesce(F.date_add(since, days * 2), F.add_months(F.add_months(since, months), months)))
    active = (F.col("status") == "aktiv") & F.col("_last").isNotNull()
    ended = F.coalesce(active & (due < F.lit(as_of)), F.lit(False))
    price = F.when(active & ~ended, F.coalesce("_price", "amount")).otherwise(F.col("amount"))
    change = F.coalesce("change", F.when(ended, F.lit("ended")).when(price != F.col("amount"), F.lit("repriced")))
    return plan.withColumns({"amount": price, "status": F.when(ended, F.lit("beendet")).otherwise(F.col("status")), "change": change}).select(*RECURRING_COLUMNS, "change")
