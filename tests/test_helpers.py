"""Helpers without their own job: shared opening totals and changed-row counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saldora.operators import forecast as FC
from saldora.operators import maintenance as M
from saldora.plans.maintenance import changed_row_count
from saldora.sources import schemas
from saldora.sources.tables import read_table
from tests.frames import frame, ledger


def test_opening_totals_match_separate_openings(spark, sf_dir):
    rules, oneoffs = read_table(spark, sf_dir, "recurring"), read_table(spark, sf_dir, "oneoff")
    led, accs = read_table(spark, sf_dir, "bookings"), read_table(spark, sf_dir, "accounts")
    (t,) = FC.opening_totals(rules, oneoffs, led, accs).collect()

    def total(include_one):
        op = FC.opening_balance(rules, oneoffs, led, accs, include_one)
        return float(op.where(F.col("iban").isNull()).first().balance)

    assert t.with_oneoffs == pytest.approx(total(True)) and t.rules_only == pytest.approx(total(False))


def test_changed_row_count_counts_rows_not_cells(spark):
    led = ledger(spark, [{"iban": "A", "row_id": i, "date": "2026-01-01", "context": "Alltag", "note": "n"}
                         for i in range(3)])
    t = dt.datetime(2026, 2, 1)
    edits = frame(spark, schemas.BOOKING_EDITS, [
        {"iban": "A", "row_id": 0, "edited_at": t, "context": "Arbeit", "note": "x"},
        {"iban": "A", "row_id": 1, "edited_at": t, "context": "Alltag"},
        {"iban": "A", "row_id": 2, "edited_at": t, "special": True},
    ])
    assert changed_row_count(M.diff_booking_edits(led, edits)).first().changed_rows == 2
