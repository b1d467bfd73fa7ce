"""What-if variants, owner forecasts and numbering against one run per variant, sums and plain sorting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saldora.operators.ordering import numbered
from saldora.plans import forecast
from saldora.sources.tables import read_table

PATHS = ["income", "expense", "net", "saldo", "saldo_lower", "saldo_upper"]


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): [r[c] for c in PATHS] for r in df.collect()}


def test_every_variant_equals_its_own_forecast(spark, sf_dir):
    """Each variant is run alone with its settings, overrides and exclusions."""
    found = _rows(forecast.forecast_what_if_sweep(spark, sf_dir), "variant", "year_month")
    items = {}
    for r in sorted(read_table(spark, sf_dir, "what_if_items").collect(), key=lambda r: r["adjustment_id"]):
        item = ("wiederkehrend", r["forecast_id"]) if r["forecast_id"] is not None else ("einmalig", r["oneoff_id"])
        items[r["variant"], *item] = r
    expected = {}
    for v in read_table(spark, sf_dir, "what_if_variants").collect():
        mine = {k[1:]: r for k, r in items.items() if k[0] == v["variant"]}
        out = [k for k, r in mine.items() if r["active"] is False]
        other = [(*k, r["alternative"]) for k, r in mine.items() if k not in out and r["alternative"] is not None]
        settings = {k: v[k] for k in ("forecast_start", "horizon", "pct_increase", "confidence", "include_one") if v[k] is not None}
        single = forecast.balance_forecast(
            spark, sf_dir, overrides=spark.createDataFrame(other, "source string, item_id long, amount decimal(18,2)"),
            excluded=spark.createDataFrame(out, "source string, item_id long"), **settings)
        expected |= {(v["variant"], *k): row for k, row in _rows(single, "year_month").items()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, abs=1e-6), key


def test_owner_forecasts_add_up(spark, sf_dir):
    owners = forecast.owner_balance_forecast(spark, sf_dir).cache()
    counts = owners.groupBy("Person").count().collect()
    assert len(counts) > 1 and {r["count"] for r in counts} == {25}
    summed = _rows(owners.groupBy("year_month").agg(*[F.sum(c).alias(c) for c in PATHS]), "year_month")
    for key, row in _rows(forecast.balance_forecast(spark, sf_dir), "year_month").items():
        assert summed[key] == pytest.approx(row, abs=1e-6)


@pytest.mark.parametrize("parts", [1, 7, 31])
def test_numbering_is_independent_of_partitions(spark, parts):
    """A third of the rows share the leading key; groups and running sums follow the same order."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        rows = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("k"),
                                        (F.col("id") % 2).alias("g"), F.lit(2.0).alias("v"))
        out = numbered(rows, ["k", F.col("id").desc()], by=["g"], totals={"v": "sum"}).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(out) == 3000
    for g in (0, 1):
        group = sorted((r for r in out if r["g"] == g), key=lambda r: (r["k"], -r["id"]))
        assert [r["position"] for r in group] == list(range(1, 1501))
        assert [r["sum"] for r in group] == [2.0 * n for n in range(1, 1501)]
