"""Invariants: results ignore partitioning and skew; shares and subtotals add up.

The skewed ledger below is made up for the test: one account and one payee
hold a third of all rows, and some rows are stored twice.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from saldora.functions.labels import fill_report_labels
from saldora.operators import balances, recurrence, reports
from tests.frames import accounts, ledger


def _skewed(spark, n=3000, others=40):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        iban = "DE00HOT" if hot else f"DE{rnd.randrange(others):02d}"
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randrange(540))
        rows.append({"iban": iban, "row_id": i, "date": day, "amount": round(rnd.uniform(-300, 200), 2),
                     "saldo": round(rnd.uniform(0, 9000), 2), "applicant": "grocer" if hot else f"p{rnd.randrange(60)}",
                     "group": rnd.choice(["G1", "G2", None, ""]), "category": rnd.choice(["C1", "C2", None]),
                     "context": rnd.choice(["Alltag", None]), "relation": rnd.choice(["Familie", "Privat"])})
    rows += rows[::97]
    return ledger(spark, rows)


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", ["kpis", "hierarchy", "heatmap", "votes", "detect", "month_end", "listing"])
def test_results_ignore_shuffle_partitions(spark, job):
    def run():
        rows = _skewed(spark)
        uniq = rows.distinct()
        return {
            "kpis": lambda: reports.cashflow_kpis(uniq, dt.date(2026, 6, 1)),
            "hierarchy": lambda: reports.expense_hierarchy(fill_report_labels(uniq)),
            "heatmap": lambda: reports.expense_heatmap(fill_report_labels(uniq)),
            "votes": lambda: recurrence.category_votes(uniq),
            "detect": lambda: recurrence.detect_recurring(uniq, dt.date(2026, 6, 15), 24, 3, materialize=False),
            "month_end": lambda: balances.month_end_balances(rows, "2026-06-15"),
            "listing": lambda: reports.transaction_listing(uniq),
        }[job]()

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7", "31"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(_collect(run()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2] and results[0]


def test_heatmap_shares_sum_to_100_per_group(spark):
    out = reports.expense_heatmap(fill_report_labels(_skewed(spark).distinct()))
    sums = out.groupBy("group").agg(F.sum("pct").alias("s")).collect()
    assert sums and all(abs(r.s - 100) < 1e-6 for r in sums)


def test_hierarchy_parts_add_up(spark):
    out = reports.expense_hierarchy(fill_report_labels(_skewed(spark).distinct())).collect()
    total = [r.expense for r in out if r.level == "total"][0]
    groups = {r.group: r.expense for r in out if r.level == "group"}
    assert sum(groups.values()) == total
    for g, v in groups.items():
        assert sum(r.expense for r in out if r.level == "category" and r.group == g) == v


def test_copies_do_not_change_balances(spark):
    rows = _skewed(spark)
    accs = accounts(spark, ["DE00HOT", "DE01", "DE02"])
    a = _collect(balances.latest_balance(rows, accs))
    b = _collect(balances.latest_balance(rows.distinct(), accs))
    assert a == b


@pytest.mark.parametrize("op", ["kpis", "hierarchy", "heatmap", "histogram", "top", "net"])
def test_by_run_equals_separate_runs(spark, op):
    rows = fill_report_labels(_skewed(spark, n=600, others=3).distinct())
    last = dt.date(2026, 6, 1)

    def run(df, by):
        if op == "kpis":
            return reports.cashflow_kpis(df, last, by)
        if op == "hierarchy":
            return reports.expense_hierarchy(df, by=by)
        if op == "heatmap":
            return reports.expense_heatmap(df, by)
        if op == "histogram":
            return reports.amount_histogram(df, by=by)
        if op == "top":
            return reports.top_expense(df, "applicant", 5, by)
        spine = reports.group_month_spine(df, by, last) if by else reports.month_spine(
            spark, df.select(F.trunc(F.min("date"), "month")).scalar(), last)
        return reports.monthly_net(df, spine, by)

    together = _collect(run(rows, ["iban"]))
    separate = []
    for (iban,) in rows.select("iban").distinct().collect():
        part = run(rows.where(F.col("iban") == iban), [])
        separate += _collect(part.select(F.lit(iban).alias("iban"), *part.columns))
    assert together == sorted(separate)
