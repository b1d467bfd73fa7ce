"""Values that storage or packing could lose: row ids of any size, odd strings, quiet months, repeated keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from saldora.operators.balances import latest_balance
from saldora.operators.forecast import scenario_paths
from saldora.operators.maintenance import taxonomy_search, upsert_by_key
from saldora.plans.maintenance import compact_ledger
from saldora.sources.schemas import TABLES
from saldora.sources.sinks import append_ledger, export_csv
from saldora.sources.tables import read_ledger


def test_latest_balance_with_huge_row_ids(spark):
    rows = [("a", 2**50, dt.date(2026, 1, 1), Decimal(1)), ("a", 3, dt.date(2026, 1, 2), Decimal(2)), ("a", 2**41, dt.date(2026, 1, 2), Decimal(3))]
    ledger = spark.createDataFrame(rows, "iban string, row_id long, date date, saldo decimal(18,2)")
    got = latest_balance(ledger, spark.createDataFrame([("a",), ("b",)], "IBAN string")).collect()
    assert {r.IBAN: (r.saldo, r.last_date) for r in got} == {"a": (Decimal(3), dt.date(2026, 1, 2)), "b": (Decimal(0), None)}


def test_csv_keeps_every_string(spark, tmp_path):
    values = [" outer ", "", None, 'quote " inside', "line\nbreak", "a,b", "\\", '"']
    df = spark.createDataFrame(list(enumerate(values)), "id int, text string")
    assert sorted(map(tuple, export_csv(df, str(tmp_path / "out")).collect())) == list(enumerate(values))


def test_scenario_keeps_a_quiet_last_month(spark):
    rule = {"forecast_id": 1, "applicant": "x", "amount": Decimal(-10), "group": "g", "interval_type": "monatlich", "interval_num": 1,
            "start_date": dt.date(2026, 1, 15), "status": "aktiv", "variability": 0.0}
    rules = spark.createDataFrame([rule], TABLES["recurring"])
    scenarios = spark.createDataFrame([("short", 3, 0.0, 0.0, True), ("long", 6, 0.0, 0.0, True)],
                                      "name string, horizon int, pct_increase double, confidence double, include_one boolean")
    paths = scenario_paths(scenarios, rules, spark.createDataFrame([], TABLES["oneoff"]), spark.createDataFrame([], TABLES["inflation"]),
                           F.lit(0.0), F.lit(0.0), dt.date(2026, 6, 1))
    assert {r.name: r["count"] for r in paths.groupBy("name").count().collect()} == {"short": 4, "long": 7}


def test_search_ignores_case_of_umlauts(spark):
    table = spark.createDataFrame([("Ämter", "x"), ("Reise", "y")], "group string, category string")
    assert [r.group for r in taxonomy_search(table, "^ä").collect()] == ["Ämter"]


def test_a_repeated_key_is_stored_once(spark):
    table = spark.createDataFrame([("a", 1)], "k string, v int")
    changes = spark.createDataFrame([("a", 2, 1), ("a", 3, 2), ("b", 4, 1)], "k string, v int, nth int")
    assert sorted(map(tuple, upsert_by_key(table, changes, "k", order="nth").collect())) == [("a", 3), ("b", 4)]


def test_rows_appended_to_a_compacted_ledger_are_read(spark, sf_dir, tmp_path):
    stored = compact_ledger(spark, sf_dir, str(tmp_path))
    path, n = str(tmp_path / "bookings.parquet"), stored.count()
    append_ledger(stored.limit(5).withColumn("row_id", F.lit(10**9)), path)
    assert read_ledger(spark, path).count() == n + 5
