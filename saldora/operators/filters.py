"""Selections over the ledger: account choice, facet lists, text search, drill-down.

All filters are plain predicates, so Catalyst pushes date and equality
predicates into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.functions.labels import DEFAULT_RELATION, fill_report_labels
from saldora.sources.tables import registered_ibans

#: Context the default report leaves out (work-related bookings).
WORK_CONTEXT = "Arbeit"


def is_giro(konto: Column) -> Column:
    """A current account: lowercase account type equals 'giro' exactly."""
    return F.lower(konto) == "giro"


def account_directory(accounts: DataFrame) -> DataFrame:
    """Registered accounts with display key and label, current-account flag and retrieval method."""
    parts = [F.col("Person"), F.col("Bank"), F.col("Konto")]
    return accounts.select(
        "IBAN",
        F.concat_ws("_", *parts).alias("KEY"),
        F.concat_ws(" · ", *parts).alias("LABEL"),
        is_giro(F.col("Konto")).alias("is_giro"),
        F.coalesce(F.col("Abruf"), F.lit("FinTS")).alias("method"),
    )


def giro_ibans(accounts: DataFrame) -> DataFrame:
    """IBANs of registered current accounts."""
    return registered_ibans(accounts.where(is_giro(F.col("Konto"))))


def facet_filter(df: DataFrame, include: Mapping[str, Iterable] | None = None,
                 exclude: Mapping[str, Iterable] | None = None) -> DataFrame:
    """Inclusion and exclusion lists on labels and flags, all ANDed.

    An inclusion passes only listed values (NULL fails); an exclusion removes
    listed values but never NULL. An empty list restricts nothing.
    """
    cond = F.lit(True)
    for col, values in (include or {}).items():
        values = list(values)
        if values:
            cond = cond & F.coalesce(F.col(col).isin(values), F.lit(False))
    for col, values in (exclude or {}).items():
        values = list(values)
        if values:
            cond = cond & ~F.coalesce(F.col(col).isin(values), F.lit(False))
    return df.where(cond)


def month_range_filter(df: DataFrame, first_month: str | dt.date, last_month: str | dt.date) -> DataFrame:
    """Rows whose date lies in the inclusive month range; a date range, so it pushes down."""
    lo = D.month_start(first_month)
    hi = D.month_end(D.as_date(last_month))
    if "date_year" in df.columns:
        return df.where(D.booked_between(lo, hi))
    return df.where(F.col("date").between(F.lit(lo), F.lit(hi)))


def text_search(df: DataFrame, terms: Iterable[tuple[str, str]]) -> DataFrame:
    """Case-insensitive literal substring tests on text columns, ANDed.

    A NULL field reads as ''; an empty term matches every row.
    """
    cond = F.lit(True)
    for col, term in terms:
        if term:
            cond = cond & F.lower(F.coalesce(F.col(col), F.lit(""))).contains(F.lower(F.lit(term)))
    return df.where(cond)


def drill_filter(df: DataFrame, **keys: str | None) -> DataFrame:
    """Equality filters for a chart segment; empty values are ignored.

    ``year_month`` ('YYYY-MM') becomes a date range so it reaches the scan.
    """
    out = df
    for col, value in keys.items():
        if value in (None, ""):
            continue
        if col == "year_month":
            out = month_range_filter(out, f"{value}-01", f"{value}-01")
        else:
            out = out.where(F.col(col) == F.lit(value))
    return out


def split_cashflow(df: DataFrame) -> DataFrame:
    """Adds ``direction``: income for amount > 0, expense for < 0; zero and NULL are neither."""
    return df.withColumn(
        "direction",
        F.when(F.col("amount") > 0, F.lit("income")).when(F.col("amount") < 0, F.lit("expense")))


def report_selection(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """The report's loaded rows: current accounts only, labels filled."""
    return fill_report_labels(ledger.join(giro_ibans(accounts), "iban", "left_semi"))


def report_range(loaded: DataFrame, as_of: str | dt.date, months: int = 12) -> tuple[Column, dt.date]:
    """Default report months: the last ``months`` months ending at as_of's month,
    clipped to the first month holding a loaded row.

    Returns the first month as a scalar-subquery column and the last month.
    """
    last = D.month_start(as_of)
    default_first = D.add_months(last, -(months - 1))
    # The clip only matters when no loaded row precedes the default range: a
    # LIMIT 1 lookup stops at the first such row, and the minimum is taken over
    # the recent rows only, which the date filter prunes at the scan.
    older = loaded.where(F.col("date") < F.lit(default_first)).select(F.lit(True)).limit(1).scalar()
    recent = loaded.where(F.col("date") >= F.lit(default_first)).select(F.trunc(F.min("date"), "month")).scalar()
    first = F.when(older.isNotNull(), F.lit(default_first)).otherwise(F.coalesce(recent, F.lit(default_first)))
    return first, last


def report_view(loaded: DataFrame, as_of: str | dt.date, months: int = 12) -> DataFrame:
    """Default household preset over the loaded rows.

    Keeps the last ``months`` months, relation 'Familie' when that value occurs
    among the loaded rows, drops context 'Arbeit' and special rows.
    """
    last = D.month_start(as_of)
    first = D.add_months(last, -(months - 1))
    family_occurs = loaded.where(F.col("relation") == DEFAULT_RELATION).exists()
    return (
        month_range_filter(loaded, first, last)
        .where((F.col("relation") == DEFAULT_RELATION) | ~family_occurs)
        .where(F.col("context") != WORK_CONTEXT)
        .where(~F.col("special"))
    )
