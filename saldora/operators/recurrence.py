"""Recurring-payment detection, category votes and category averages.

Detection groups bookings by (payee, account, sign). A single payee can hold
a large share of all card payments, so nothing here sorts a group's rows:
the gap median and the amount median are exact weighted percentiles over
pre-aggregated (value, count) pairs. A group's distinct booking days are few
(at most one per calendar day of the lookback), so the day-gap step stays
small however many bookings share a day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.session import ensure_checkpoint_dir
from saldora.sources.schemas import MONEY

#: Median day gap bands (inclusive) and the interval they mean, checked in this order.
CADENCES = [
    (25, 35, "monatlich", 1),
    (6, 8, "wöchentlich", 1),
    (13, 16, "wöchentlich", 2),
    (85, 95, "quartalsweise", 1),
    (175, 190, "halbjährlich", 1),
    (355, 380, "jährlich", 1),
]

PATTERN_KEY = ["applicant", "iban", "sign"]


def voting() -> Column:
    """Rows that take part in category votes: payee, group and category all present."""
    return F.col("applicant").isNotNull() & F.col("group").isNotNull() & F.col("category").isNotNull()


def months_before(as_of: dt.date, months: int) -> dt.date:
    """Same day ``months`` earlier, clamped to the month's last day."""
    idx = as_of.year * 12 + as_of.month - 1 - months
    y, m = idx // 12, idx % 12 + 1
    return min(as_of.replace(year=y, month=m, day=1) + dt.timedelta(days=as_of.day - 1),
               D.month_end(dt.date(y, m, 1)))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key in ``order``.

    A ranking window limited to one row: Spark plans it as a group limit that
    already keeps one row per key within each partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _mode(facts: DataFrame, col: str) -> DataFrame:
    """Most frequent non-NULL value per pattern, ties to the smallest value."""
    counts = facts.where(F.col(col).isNotNull()).groupBy(*PATTERN_KEY, col).agg(F.sum("_c").alias("_n"))
    return first_per_key(counts, PATTERN_KEY, [F.col("_n").desc(), F.col(col)]).select(*PATTERN_KEY, col)


def detect_recurring(rows: DataFrame, as_of: str | dt.date, lookback_months: int = 12,
                     min_occurrences: int = 3, materialize: bool = True) -> DataFrame:
    """Periodic payments per (applicant, iban, sign) in the lookback, described as candidate rules.

    Median day gap (same-day repeats give gaps of 0) picks the cadence band;
    amount is the median (half-up to cents); variability is the sample
    standard deviation relative to the median, in percent, at most 100.
    """
    since = months_before(D.as_date(as_of), lookback_months)
    tx = rows.where((F.col("date") >= F.lit(since)) & F.col("applicant").isNotNull() & F.col("amount").isNotNull())
    tx = tx.withColumn("sign", F.when(F.col("amount") >= 0, F.lit(1)).otherwise(F.lit(-1)))
    # One compact fact table feeds every statistic: bookings counted per
    # (pattern, day, amount, labels). It is checkpointed to the session's
    # shared checkpoint folder, so the ledger is scanned and shuffled once and
    # every later aggregate reads the (much smaller) written table.
    facts = tx.groupBy(*PATTERN_KEY, "date", "amount", "group", "category").agg(F.count(F.lit(1)).alias("_c"))
    if materialize:
        ensure_checkpoint_dir(facts.sparkSession)
        facts = facts.checkpoint(eager=True)

    # Sample variance from exact decimal sums: (n*S2 - S1^2) / (n*(n-1)).
    amount, c = F.col("amount"), F.col("_c")
    stats = facts.groupBy(*PATTERN_KEY).agg(
        F.sum(c).alias("occurrences"), F.max("date").alias("last_seen"),
        F.sum(amount * c).alias("_s1"), F.sum(amount * amount * c).alias("_s2"))
    stats = stats.where(F.col("occurrences") >= min_occurrences)
    n = F.col("occurrences")
    spread = (n * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    var = spread / (n * (n - 1)).cast("double")
    stats = stats.withColumn("_std", F.sqrt(F.greatest(var, F.lit(0.0))))

    # Day gaps: consecutive distinct days (weight 1) plus one zero gap per same-day repeat.
    days = facts.groupBy(*PATTERN_KEY, "date").agg(F.sum(c).alias("_c"))
    prev = F.lag("date").over(Window.partitionBy(*PATTERN_KEY).orderBy("date"))
    gaps = days.select(*PATTERN_KEY, F.datediff("date", prev).alias("_gap"), F.lit(1).cast("long").alias("_w")).where(
        F.col("_gap").isNotNull())
    zeros = days.where(F.col("_c") > 1).select(*PATTERN_KEY, F.lit(0).alias("_gap"), (F.col("_c") - 1).alias("_w"))
    gap_median = gaps.unionByName(zeros).groupBy(*PATTERN_KEY).agg(
        F.percentile(F.col("_gap"), F.lit(0.5), F.col("_w")).alias("_gap_median"))

    # Exact amount median from (cents, count) pairs; the midpoint of two cents
    # values is exact in double and then rounded half-up as a decimal.
    cents = facts.groupBy(*PATTERN_KEY, (amount * 100).cast("long").alias("_cents")).agg(F.sum(c).alias("_w"))
    amount_median = cents.groupBy(*PATTERN_KEY).agg(
        F.percentile(F.col("_cents"), F.lit(0.5), F.col("_w")).alias("_median_cents"))

    found = stats.join(gap_median, PATTERN_KEY).join(amount_median, PATTERN_KEY)
    cadence_type: Column = F.lit(None).cast("string")
    cadence_num: Column = F.lit(None).cast("int")
    g = F.col("_gap_median")
    for lo, hi, word, num in reversed(CADENCES):
        hit = (g >= lo) & (g <= hi)
        cadence_type = F.when(hit, F.lit(word)).otherwise(cadence_type)
        cadence_num = F.when(hit, F.lit(num)).otherwise(cadence_num)
    found = found.withColumns({"interval_type": cadence_type, "interval_num": cadence_num}).where(
        F.col("interval_type").isNotNull())

    median = F.col("_median_cents") / 100.0
    ratio = F.when(median == 0, F.lit(0.0)).otherwise(
        F.abs(F.coalesce(F.col("_std"), F.lit(0.0)) / median) * 100)
    found = found.withColumns({
        "amount": F.round(F.col("_median_cents").cast("decimal(20,1)") / 100, 2).cast(MONEY),
        "variability_pct": F.round(F.least(ratio, F.lit(100.0)), 1),
    })
    found = found.join(_mode(facts, "group"), PATTERN_KEY, "left").join(_mode(facts, "category"), PATTERN_KEY, "left")
    return found.select("applicant", "iban", "sign", "amount", "group", "category", "interval_type",
                        "interval_num", F.col("occurrences").cast("int").alias("occurrences"), "variability_pct",
                        "last_seen")


def new_suggestions(found: DataFrame, rules: DataFrame) -> DataFrame:
    """Patterns no rule of any status covers on (applicant, iban, sign); NULL reads as '', zero is positive."""
    covered = rules.select(
        F.coalesce(F.col("applicant"), F.lit("")).alias("_a"), F.coalesce(F.col("iban"), F.lit("")).alias("_i"),
        F.when(F.col("amount") >= 0, F.lit(1)).otherwise(F.lit(-1)).alias("_s")).distinct()
    cond = ((F.coalesce(found["applicant"], F.lit("")) == covered["_a"])
            & (F.coalesce(found["iban"], F.lit("")) == covered["_i"]) & (found["sign"] == covered["_s"]))
    return found.join(covered, cond, "left_anti")


def category_votes(rows: DataFrame) -> DataFrame:
    """Per applicant the most frequent joint (group, category); ties to the smallest pair.

    Pair counts are one aggregate; the winner per applicant is the first row
    of a one-row ranking window over those counts, never a sort of the bookings.
    """
    voters = rows.where(voting())
    counts = voters.groupBy("applicant", "group", "category").agg(F.count(F.lit(1)).alias("votes"))
    best = first_per_key(counts, ["applicant"], [F.col("votes").desc(), F.col("group"), F.col("category")])
    return best.select("applicant", "group", "category", "votes")


def labelled(relation: str | None = None, context: str | None = None, special: bool | None = None) -> Column:
    """Rows with these labels; one that isn't named restricts nothing."""
    named = {"relation": relation, "context": context, "special": special}
    return reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in named.items() if v is not None], F.lit(True))


def category_average(rows: DataFrame, categories: DataFrame, as_of: str | dt.date, months: int = 6) -> DataFrame:
    """Average monthly signed amount per taxonomy pair since the first of as_of's month minus months-1.

    There is no upper bound (the partial month and later pending rows count),
    and the sum is divided by ``months`` even when months are empty. For the average of a
    whole group see :func:`average_selections`.
    """
    since = D.add_months(D.month_start(as_of), -(months - 1))
    sums = rows.where((F.col("date") >= F.lit(since)) & F.col("amount").isNotNull()).groupBy(
        "group", "category").agg(F.sum("amount").alias("_sum"))
    out = categories.join(sums, ["group", "category"], "left")
    avg = F.round(F.coalesce(F.col("_sum"), F.lit(0)) / F.lit(months), 2).cast(MONEY)
    return out.select("group", "category", avg.alias("average"))


def average_selections(rows: DataFrame, categories: DataFrame, as_of: str | dt.date, months: int = 6) -> DataFrame:
    """Average monthly signed amount of every selection that rows match: a group, optionally narrowed.

    Category, relation, context and special narrow a selection where they are not null. Rows without such a label
    count where it isn't named. Rows are summed once per label combination, and
    those few sums then for every subset of the labels.
    """
    since = D.add_months(D.month_start(as_of), 1 - months)
    narrow = ["category", "relation", "context", "special"]
    groups = categories.where("`group` <> ''").select("group").distinct()
    sums = rows.where(F.col("date") >= F.lit(since)).join(groups, "group", "left_semi").groupBy("group", *narrow).agg(F.sum("amount").alias("total"))
    subsets = [["group", *kept] for n in range(len(narrow) + 1) for kept in combinations(narrow, n)]
    found = sums.groupingSets([[F.col(c) for c in kept] for kept in subsets], "group", *narrow).agg(
        *[F.grouping(c).alias(f"_{c}") for c in narrow], F.sum("total").alias("total"))
    for c in narrow:  # a label that is named holds a value
        found = found.where((F.col(f"_{c}") == 1) | (F.col(c).isNotNull() if c == "special" else F.col(c) != ""))
    known = categories.select("group", "category").distinct()
    open_pairs = known.select("group", F.lit(None).cast("string").alias("category")).distinct()
    known = known.unionByName(open_pairs).select(F.col("group").alias("_g"), F.col("category").alias("_c"))
    found = found.join(known, (F.col("group") == F.col("_g")) & F.col("category").eqNullSafe(F.col("_c")), "left_semi")
    average = F.round(F.coalesce("total", F.lit(0)) / F.lit(months), 2).cast(MONEY)
    return found.select("group", *narrow, average.alias("average"))
