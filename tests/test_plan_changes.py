"""Changes of plans and settings, labels for the backlog, and repeated import runs."""

from __future__ import annotations

import datetime as dt

from saldora.operators.maintenance import apply_plan_changes, refused_plan_changes
from saldora.plans import imports, maintenance
from saldora.sources import schemas
from saldora.sources.tables import read_ledger, read_table, unique_rows
from tests.frames import frame, rules

NEEDED = maintenance.PLAN_TABLES["recurring"][1]


def _changes(spark, rows):
    return frame(spark, schemas.PLAN_CHANGES, [
        {"change_id": n, "changed_at": dt.datetime(2026, 1, r.pop("day", 1)), "kind": "recurring", "set_columns": [], **r}
        for n, r in enumerate(rows)])


def test_plan_changes_follow_their_rules(spark):
    """Plans and changes are made up for the test."""
    plan = rules(spark, [{"forecast_id": n, "applicant": f"p{n}", "amount": 10, "interval_type": "monatlich",
                          "start_date": "2026-01-01", "end_date": "2026-12-31"} for n in (1, 2, 3)])
    new = {"op": "insert", "interval_type": "monatlich", "interval_num": 1, "start_date": "2026-02-01", "status": "aktiv", "variability": 0.0}
    changes = _changes(spark, [
        {"op": "update", "forecast_id": 1, "set_columns": ["end_date", "amount"], "amount": 20, "day": 2},  # clears the end
        {"op": "update", "forecast_id": 1, "set_columns": ["amount", "note"], "amount": 15, "note": "x", "day": 1},  # older
        {"op": "update", "forecast_id": 1, "set_columns": ["amount"], "day": 3},  # a plan needs an amount
        {"op": "delete", "forecast_id": 2, "day": 1},
        {"op": "update", "forecast_id": 2, "set_columns": ["note"], "note": "late", "day": 5},
        {"op": "update", "forecast_id": 99, "set_columns": ["note"], "note": "unknown"},
        {**new, "applicant": "second", "amount": 5, "day": 9},
        {**new, "applicant": "first", "amount": 5, "day": 8},
        {**new, "applicant": "", "amount": 5},
        {**new, "applicant": "zero", "amount": 0},
        {**new, "applicant": "none"},
    ])
    out = {r["forecast_id"]: r for r in apply_plan_changes(plan, changes, "forecast_id", NEEDED).collect()}
    assert out.keys() == {1, 3, 4, 5}
    assert (out[1]["amount"], out[1]["end_date"], out[1]["note"]) == (20, None, "x")
    assert out[3]["end_date"] == dt.date(2026, 12, 31)
    assert (out[4]["applicant"], out[5]["applicant"]) == ("first", "second")
    refused = refused_plan_changes(plan, changes, "forecast_id", NEEDED).collect()
    assert sorted(map(tuple, refused)) == [(5, "unknown item"), (8, "missing value"), (9, "missing value"), (10, "missing value")]


def test_settings_keep_the_latest_change(spark, sf_dir, tmp_path):
    maintenance.upsert_plan_settings(spark, sf_dir, str(tmp_path))
    changes = sorted(read_table(spark, sf_dir, "setting_changes").collect(), key=lambda r: (r["changed_at"], r["change_id"]))
    rates = {r["group"]: r["annual_pct"] for r in read_table(spark, sf_dir, "inflation").collect()}
    saved = {r["name"]: r["params_json"] for r in read_table(spark, sf_dir, "scenarios").collect()}
    for r in changes:
        if r["op"] == "set_inflation" and (r["group"] or "").strip() and r["annual_pct"] is not None:
            rates[r["group"]] = r["annual_pct"]
        elif r["op"] == "save_scenario" and (r["name"] or "").strip() and r["params_json"] is not None:
            saved[r["name"]] = r["params_json"]
        elif r["op"] == "delete_scenario":
            saved.pop(r["name"], None)
    assert {r["group"]: r["annual_pct"] for r in spark.read.parquet(f"{tmp_path}/inflation").collect()} == rates
    assert {r["name"]: r["params_json"] for r in spark.read.parquet(f"{tmp_path}/scenarios").collect()} == saved


def test_backlog_is_labelled_once(spark, sf_dir, tmp_path):
    labels = maintenance.label_backlog(spark, sf_dir, str(tmp_path))
    before, after = read_ledger(spark, f"{tmp_path}/edited"), read_ledger(spark, f"{tmp_path}/bookings")
    assert labels.count() == after.exceptAll(before).count() > 0
    left = after.where("group is null and category is null").select("applicant").distinct()
    assert left.join(labels, "applicant").count() == 0


def test_repeated_refresh_adds_nothing(spark, sf_dir, tmp_path):
    place = str(tmp_path / "ledger")
    first = imports.refresh_ledger(spark, sf_dir, place).count()
    stored = unique_rows(read_table(spark, sf_dir, "bookings"))
    again = imports.refresh_ledger(spark, sf_dir, place)
    assert again.count() == first > stored.count()
    assert again.select("iban", "row_id").distinct().count() == first
    assert stored.exceptAll(again).count() == 0
