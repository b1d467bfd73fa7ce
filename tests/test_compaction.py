"""A compacted ledger (no copies, partitioned by year) gives the same reports, and prunes year folders."""

import os

from saldora.plans import maintenance, planning, reports
from saldora.sources.tables import UNIQUE_LEDGER_CONF

OTHER_TABLES = ["accounts", "categories", "recurring", "oneoff", "inflation", "scenarios", "feed_records",
                "statement_files", "booking_edits", "account_requests"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_on_compacted_ledger(spark, sf_dir, tmp_path):
    base = tmp_path / "compacted"
    maintenance.compact_ledger(spark, sf_dir, out_dir=str(base))
    for t in OTHER_TABLES:
        os.symlink(os.path.join(sf_dir, f"{t}.parquet"), base / f"{t}.parquet")
    jobs = [reports.monthly_cashflow, reports.cashflow_kpis, reports.expense_hierarchy, planning.detect_recurring]
    want = [_rows(job(spark, sf_dir)) for job in jobs]
    spark.conf.set(UNIQUE_LEDGER_CONF, "true")
    try:
        got = [_rows(job(spark, str(base))) for job in jobs]
        plan = reports.monthly_cashflow(spark, str(base))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(UNIQUE_LEDGER_CONF)
    assert got == want
    assert "PartitionFilters: [isnotnull(date_year" in plan and "date_year#" in plan
