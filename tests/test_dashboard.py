"""The dashboard job: one selection feeds every section, and a drill-down narrows all of them."""

from pyspark.sql import functions as F

from saldora.functions.labels import fill_report_labels
from saldora.operators import filters, reports
from saldora.plans import dashboard
from saldora.plans.common import AS_OF
from saldora.sources.tables import read_table


def _kpi(df, item):
    return df.where((F.col("section") == "kpi") & (F.col("item") == item)).first().value


def test_drill_down_narrows_every_section(spark, sf_dir):
    full = dashboard.dashboard_report(spark, sf_dir)
    drilled = dashboard.dashboard_report(spark, sf_dir, drill={"group": "Lebensmittel"})
    loaded = fill_report_labels(read_table(spark, sf_dir, "bookings")).join(
        filters.giro_ibans(read_table(spark, sf_dir, "accounts")), "iban", "left_semi")
    view = filters.report_view(loaded, AS_OF).distinct()
    want = reports.cashflow_kpis(view.where(F.col("group") == "Lebensmittel"), AS_OF.replace(day=1)).first()
    assert _kpi(drilled, "expense") == float(want.expense)
    assert _kpi(drilled, "income") == float(want.income)
    assert _kpi(full, "expense") <= _kpi(drilled, "expense")
    groups = drilled.where(F.col("section") == "expense_hierarchy").where(F.col("item") == "group")
    assert {r.dim1 for r in groups.collect()} <= {"Lebensmittel"}


def test_means_divide_by_all_months_of_the_range(spark, sf_dir):
    one_month = dashboard.dashboard_report(spark, sf_dir, drill={"year_month": "2026-05"})
    months = one_month.where("section = 'monthly_net'").count()
    assert months > 1
    assert abs(_kpi(one_month, "avg_income") * months - _kpi(one_month, "income")) < 0.01
