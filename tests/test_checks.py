"""Transfers between own accounts, closing balances, settled prices, cash-flow directions and narrowed averages."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from saldora.operators import filters, reports
from saldora.operators.transfers import match, own_transfers
from saldora.plans import planning
from saldora.sources.tables import read_table
from tests.compare import diff
from tests.frames import frame, ledger


def test_transfers_contested_on_both_sides():
    """Made-up bookings: the same day wins over an earlier outgoing booking; an account never pays itself."""
    rows = [("A", 1, 10, True), ("A", 2, 11, True), ("B", 3, 11, False), ("A", 4, 10, False), ("C", 5, 14, False)]
    found = match([dict(zip(("iban", "row_id", "day", "out"), r)) for r in rows], 3)
    assert found == [("A", 2, "B", 3, 0)]
    found = match([dict(zip(("iban", "row_id", "day", "out"), r)) for r in [*rows, ("C", 6, 13, False)]], 3)
    assert found == [("A", 2, "B", 3, 0), ("A", 1, "C", 6, 3)]


def test_zero_and_null_amounts_have_no_direction(spark):
    rows = ledger(spark, [{"iban": "A", "row_id": k, "date": "2025-01-01", "amount": a} for k, a in enumerate([3, 0, None, -3])])
    assert [r.direction for r in filters.split_cashflow(rows).orderBy("row_id").collect()] == ["income", None, None, "expense"]
    assert reports.amount_histogram(rows).agg(F.sum("n")).first()[0] == 2


@pytest.mark.parametrize("named", [{"relation": "Familie"}, {"context": "Alltag"}, {"special": False}, {"relation": "Familie", "special": True}])
def test_narrowed_averages_agree(spark, sf_dir, named):
    """The average per category with a filter is what the list of all selections says."""
    selected = planning.average_selections(spark, sf_dir)
    for column in ("relation", "context", "special"):
        selected = selected.where(F.col(column).eqNullSafe(F.lit(named.get(column))))
    want = {(r.group, r.category): r.average for r in selected.where("category IS NOT NULL").collect()}
    got = {(r.group, r.category): r.average for r in planning.category_average(spark, sf_dir, **named).collect()}
    assert got == {pair: want.get(pair, 0) for pair in got} and want.keys() <= got.keys()


def test_whole_group_counts_rows_without_category(spark, sf_dir):
    """Signed sums of a group, its unlabelled categories included."""
    whole = planning.average_selections(spark, sf_dir).where("category IS NULL AND relation IS NULL AND context IS NULL AND special IS NULL")
    sums = read_table(spark, sf_dir, "bookings").distinct().join(read_table(spark, sf_dir, "accounts").select(F.col("IBAN").alias("iban")), "iban").where("date >= '2026-01-01'")
    sums = {r[0]: r[1] for r in sums.groupBy("group").agg(F.sum("amount")).collect()}
    rows = whole.collect()
    assert rows and all(abs(r.average * 6 - sums[r.group]) <= 3 for r in rows)
