"""The analysis page as one job: seven KPIs and ten chart tables from one selection.

The selection (current accounts, default preset, optional drill-down) is
computed once and checkpointed to the session's shared checkpoint folder,
so every chart reads the same rows and a lost executor re-reads files
instead of recomputing the scan. All results are returned together in long
form: ``section, item, dim1, dim2, value``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.operators import balances, filters, reports
from saldora.plans.common import AS_OF
from saldora.session import ensure_checkpoint_dir
from saldora.sources.tables import only_registered, read_table, unique_rows

REPORT_COLUMNS = ["date", "amount", "applicant", "group", "category", "context", "relation", "new_entry", "special"]


def _long(df: DataFrame, section: str, item: Column | str, dim1: Column | None, dim2: Column | None,
          value: Column) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (F.lit(item) if isinstance(item, str) else item).cast("string").alias("item"),
        (dim1 if dim1 is not None else F.lit(None)).cast("string").alias("dim1"),
        (dim2 if dim2 is not None else F.lit(None)).cast("string").alias("dim2"),
        value.cast("double").alias("value"))


def _cells(df: DataFrame, cells: list[tuple[Column, Column, str]]) -> DataFrame:
    """One output row per (section, item, value column) of each row, from a single pass."""
    none = F.lit(None).cast("string")
    return df.select(F.inline(F.array(*[
        F.struct(section.alias("section"), item.alias("item"), none.alias("dim1"), none.alias("dim2"), F.col(value).cast("double").alias("value"))
        for section, item, value in cells])))


def _items(df: DataFrame, section: str, values: dict[str, str]) -> DataFrame:
    return _cells(df, [(F.lit(section), F.lit(item), value) for item, value in values.items()])


def _sections(df: DataFrame, item: Column, values: dict[str, str]) -> DataFrame:
    return _cells(df, [(F.lit(section), item, value) for section, value in values.items()])


def dashboard_report(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                     drill: dict[str, str] | None = None) -> DataFrame:
    """All KPIs and chart tables of the report page for one selection.

    ``drill`` holds the equality filters of a clicked chart segment (group,
    category, applicant, year_month, context, relation); rerunning with it
    recomputes every section for that segment.
    """
    as_of = D.as_date(as_of)
    ensure_checkpoint_dir(spark)
    accounts = read_table(spark, base, "accounts")
    ledger = read_table(spark, base, "bookings")
    loaded = filters.report_selection(ledger.select("iban", "row_id", *REPORT_COLUMNS), accounts)
    view = filters.report_view(loaded, as_of)
    if drill:
        view = filters.drill_filter(view.withColumn("year_month", D.year_month("date")), **drill).drop("year_month")
    view = unique_rows(view).checkpoint(eager=True)

    first, last = filters.report_range(loaded, as_of)
    spine = reports.month_spine(spark, first, last)
    flows = view.where(F.col("amount").isNotNull())

    kpi = reports.cashflow_kpis(flows, last, first_month=first)
    raw = only_registered(ledger.select("iban", "row_id", "date", "saldo"), accounts).join(
        filters.giro_ibans(accounts), "iban", "left_semi")
    giro = filters.giro_ibans(accounts)
    month_end = balances.balances_of(raw.where(F.col("date") <= F.lit(as_of)), giro).agg(
        F.coalesce(F.sum("balance"), F.lit(0)).alias("balance"))
    kpis = _items(kpi, "kpi", {c: c for c in ("income", "expense", "net", "savings_rate", "avg_income", "avg_expense")}).unionByName(
        _long(month_end, "kpi", "balance", None, None, F.col("balance")))

    months = reports.monthly_income_expense(flows, spine).withColumn("net", F.col("income") - F.col("expense_abs"))
    months = reports.rolling_mean(months, "net", 3, "net_avg3")
    charts = [
        _sections(months, D.year_month("month"), {"monthly_net": "net", "monthly_net_avg3": "net_avg3", "monthly_income": "income",
                                                  "monthly_expense": "expense_abs"}),
        _long(reports.context_relation_net(flows), "context_relation_net", "net", F.col("context"),
              F.col("relation"), F.col("net")),
        _long(reports.expense_hierarchy(flows), "expense_hierarchy", F.col("level"), F.col("group"),
              F.col("category"), F.col("expense")),
        _long(reports.top_expense(flows, "category", 10), "top_categories",
              F.col("rank"), F.col("category"), None, F.col("expense_abs")),
        _long(reports.expense_heatmap(flows), "expense_heatmap", F.col("year_month"), F.col("group"), None,
              F.col("pct")),
        _long(balances.daily_balance(raw, accounts.where(filters.is_giro(F.col("Konto"))),
                                     D.add_months(D.month_start(as_of), -11), as_of).where(F.col("iban").isNull()),
              "daily_balance", F.col("day"), None, None, F.col("balance")),
        _long(reports.amount_histogram(flows), "amount_histogram", F.col("band_low"), F.col("direction"), None,
              F.col("n")),
        _long(reports.yearly_group_expense(flows), "yearly_group_expense", F.col("year"), F.col("group"), None,
              F.col("expense_abs")),
        _long(reports.top_expense(flows.where(F.col("applicant").isNotNull()), "applicant", 12), "top_payees",
              F.col("rank"), F.col("applicant"), None, F.col("expense_abs")),
    ]
    out = kpis
    for chart in charts:
        out = out.unionByName(chart)
    return out
