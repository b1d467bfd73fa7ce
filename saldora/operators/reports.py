"""Cash-flow reports: monthly series, KPIs, breakdowns, rankings and listings.

Every report aggregates before anything else: the partial (map-side) hash
aggregate shrinks each partition to one row per key before the shuffle, so a
very large account or payee never lands whole in one task. Month spines are
generated from a handful of dates, never by crossing two tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.operators.filters import split_cashflow
from saldora.operators.ordering import numbered
from saldora.sources.schemas import MONEY

#: Amount band edges of the histogram; the last band also holds its upper edge.
HISTOGRAM_EDGES = [0, 10, 50, 100, 500, 1000, 5000, 10000, 50000]


def _money(col: Column) -> Column:
    return col.cast(MONEY)


def _income(amount: Column) -> Column:
    return F.sum(F.when(amount > 0, amount))


def _expense(amount: Column) -> Column:
    return F.sum(F.when(amount < 0, amount))


def month_spine(spark: SparkSession, first: Column | dt.date, last: Column | dt.date) -> DataFrame:
    """One row per month start from ``first`` to ``last`` inclusive, column ``month``."""
    first_c = first if isinstance(first, Column) else F.lit(first)
    last_c = last if isinstance(last, Column) else F.lit(last)
    return spark.range(1).select(F.explode(D.month_sequence(first_c, last_c)).alias("month"))


def group_month_spine(rows: DataFrame, by: Sequence[str], last: dt.date) -> DataFrame:
    """Per ``by`` group, every month from the group's first month with a row through ``last``."""
    firsts = rows.groupBy(*by).agg(F.trunc(F.min("date"), "month").alias("_first"))
    return firsts.select(*by, F.explode(D.month_sequence(F.col("_first"), F.lit(last))).alias("month"))


def densify_months(agg: DataFrame, spine: DataFrame, value_cols: list[str], by: Sequence[str] = ()) -> DataFrame:
    """Left-join monthly aggregates onto a complete month spine and fill 0."""
    out = spine.join(agg, [*by, "month"], "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in value_cols})


def monthly_net(rows: DataFrame, spine: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Signed sum per month (and ``by`` group), zero-filled over the spine: ``*by, month, net``."""
    agg = rows.where(F.col("amount").isNotNull()).groupBy(*by, D.month_of("date").alias("month")).agg(
        F.sum("amount").alias("net"))
    return densify_months(agg, spine, ["net"], by).withColumn("net", _money(F.col("net")))


def rolling_mean(monthly: DataFrame, value: str, n: int = 3, name: str | None = None,
                 by: Sequence[str] = ()) -> DataFrame:
    """Trailing mean over the current and up to ``n - 1`` preceding months (shorter at the start).

    Runs on an already aggregated month series (one short series per ``by`` group).
    """
    w = Window.partitionBy(*by).orderBy("month").rowsBetween(-(n - 1), 0)
    return monthly.withColumn(name or f"{value}_avg{n}", F.avg(F.col(value).cast("double")).over(w))


def monthly_income_expense(rows: DataFrame, spine: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Income and absolute expense per spine month: ``*by, month, income, expense_abs``."""
    a = F.col("amount")
    agg = rows.groupBy(*by, D.month_of("date").alias("month")).agg(
        _income(a).alias("income"), F.sum(F.when(a < 0, -a)).alias("expense_abs"))
    out = densify_months(agg, spine, ["income", "expense_abs"], by)
    return out.withColumns({"income": _money(F.col("income")), "expense_abs": _money(F.col("expense_abs"))})


def cashflow_kpis(rows: DataFrame, last_month: dt.date, by: Sequence[str] = (), first_month: Column | None = None) -> DataFrame:
    """Headline figures over ``rows`` (already limited to the report's end), per ``by`` group.

    Monthly means divide by every month from ``first_month``, or else the first
    month holding a row, through ``last_month``, empty months included.
    """
    a = F.col("amount")
    agg = rows.groupBy(*by).agg(
        F.coalesce(_income(a), F.lit(0)).alias("income"),
        F.coalesce(_expense(a), F.lit(0)).alias("expense"),
        F.count_if(a > 0).alias("n_income"),
        F.count_if(a < 0).alias("n_expense"),
        F.min("date").alias("_first"),
    )
    n_months = F.coalesce(
        (F.months_between(F.lit(last_month), F.trunc("_first", "month") if first_month is None else first_month) + 1).cast("int"), F.lit(0))
    income = _money(F.col("income"))
    expense = _money(F.col("expense"))
    net = _money(F.col("income") + F.col("expense"))
    out = agg.select(
        *by, income.alias("income"), expense.alias("expense"),
        F.col("n_income"), F.col("n_expense"), net.alias("net"),
        F.when(F.col("income") == 0, F.lit(0.0)).otherwise(
            (F.col("income") + F.col("expense")).cast("double") / F.col("income").cast("double") * 100
        ).alias("savings_rate"),
        n_months.alias("n_months"),
    )

    def per_month(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), F.col("n_months").cast("double"))

    return out.select("*", per_month("income").alias("avg_income"), per_month("expense").alias("avg_expense"),
                      per_month("net").alias("avg_net"))


def context_relation_net(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Signed sum and count per observed (context, relation) pair."""
    return rows.where(F.col("amount").isNotNull()).groupBy(*by, "context", "relation").agg(
        _money(F.sum("amount")).alias("net"), F.count(F.lit(1)).alias("n"))


def _expenses(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("amount") < 0).withColumn("expense_abs", -F.col("amount"))


def expense_hierarchy(rows: DataFrame, value: str = "expense", scale: Column | None = None,
                      by: Sequence[str] = ()) -> DataFrame:
    """Absolute expense by group then category, with subtotals and shares.

    Category sums come from one aggregate; group and total rows are sums of
    that small result, and parent and total values come from windows over it.
    """
    cats = _expenses(rows).groupBy(*by, "group", "category").agg(F.sum("expense_abs").alias("_v"))
    groups = cats.groupBy(*by, "group").agg(F.sum("_v").alias("_v"))
    totals = cats.groupBy(*by).agg(F.sum("_v").alias("_v"))
    none = F.lit(None).cast("string")
    agg = (cats.select(*by, F.lit("category").alias("level"), "group", "category", "_v")
           .unionByName(groups.select(*by, F.lit("group").alias("level"), "group", none.alias("category"), "_v"))
           .unionByName(totals.select(*by, F.lit("total").alias("level"), none.alias("group"),
                                      none.alias("category"), "_v")))
    total = F.max(F.when(F.col("level") == "total", F.col("_v"))).over(Window.partitionBy(*by))
    group_total = F.max(F.when(F.col("level") == "group", F.col("_v"))).over(Window.partitionBy(*by, "group"))
    v = F.col("_v").cast("double")
    parent = F.when(F.col("level") == "category", group_total).when(F.col("level") == "group", total)
    out = agg.select(
        *by, "level", "group", "category", F.col("_v"),
        F.when(F.col("level") == "total", F.lit(1.0)).otherwise(v / parent.cast("double")).alias("share_parent"),
        (v / total.cast("double")).alias("share_total"),
    )
    val = _money(F.col("_v")) if scale is None else F.col("_v").cast("double") / scale
    return out.select(*by, "level", "group", "category", val.alias(value), "share_parent", "share_total")


def expense_heatmap(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group x month expense as a share of that group's own total.

    Observed groups are crossed with observed months (per ``by`` group) by
    exploding the sorted array of observed months, which the calendar bounds.
    """
    exp = _expenses(rows).withColumn("year_month", D.year_month("date"))
    cells = exp.groupBy(*by, "group", "year_month").agg(F.sum("expense_abs").alias("expense_abs"))
    groups = cells.groupBy(*by, "group").agg(F.sum("expense_abs").alias("_total"))
    if by:
        months = exp.groupBy(*by).agg(F.array_sort(F.collect_set("year_month")).alias("_months"))
        grid = groups.join(months, list(by)).select(*by, "group", "_total",
                                                    F.explode("_months").alias("year_month"))
    else:
        months = exp.select(F.array_sort(F.collect_set("year_month"))).scalar()
        grid = groups.select("group", "_total", F.explode(months).alias("year_month"))
    out = grid.join(cells, [*by, "group", "year_month"], "left")
    value = F.coalesce(F.col("expense_abs"), F.lit(0))
    return out.select(
        *by, "group", "year_month", _money(value).alias("expense_abs"),
        (value.cast("double") / F.col("_total").cast("double") * 100).alias("pct"))


def amount_histogram(rows: DataFrame, edges: list[int] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Counts of incoming and outgoing bookings per amount band; empty bands kept.

    Bands are [low, high) except the last, which includes its upper edge;
    larger values are not counted. With ``by``, every observed group gets all bands.
    """
    edges = edges or HISTOGRAM_EDGES
    value = F.abs(F.col("amount"))
    band = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        last = i == len(edges) - 2
        cond = (value >= lo) & ((value <= hi) if last else (value < hi))
        band = F.when(cond, F.lit(lo)) if band is None else band.when(cond, F.lit(lo))
    rows = split_cashflow(rows).where(F.col("direction").isNotNull())
    counted = (rows.select(*by, "direction", band.alias("band_low"))
               .where(F.col("band_low").isNotNull())
               .groupBy(*by, "direction", "band_low").agg(F.count(F.lit(1)).alias("n")))
    bands = F.array(*[
        F.struct(F.lit(d).alias("direction"), F.lit(edges[i]).alias("band_low"), F.lit(edges[i + 1]).alias("band_high"))
        for d in ("income", "expense") for i in range(len(edges) - 1)])
    if by:
        bins = rows.select(*by).distinct().select(*by, F.inline(bands))
    else:
        bins = F.broadcast(rows.sparkSession.range(1).select(F.inline(bands)))
    return (bins.join(counted, [*by, "direction", "band_low"], "left")
            .select(*by, "direction", "band_low", "band_high",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def yearly_group_expense(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Absolute expense per calendar year and group."""
    return _expenses(rows).groupBy(*by, F.year("date").alias("year"), "group").agg(
        _money(F.sum("expense_abs")).alias("expense_abs"))


def review_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Signed totals of rows awaiting review, per (group, category), with counts."""
    return (rows.where(F.coalesce(F.col("new_entry"), F.lit(False)) & F.col("amount").isNotNull())
            .groupBy(*by, "group", "category").agg(_money(F.sum("amount")).alias("total"),
                                                   F.count(F.lit(1)).alias("n")))


def top_expense(rows: DataFrame, key: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` keys with the largest absolute expense, ties by key; ``*by, rank, key, expense_abs``.

    Without ``by``, ``orderBy().limit()`` plans as a per-partition top-k
    followed by a merge of ``k`` rows per partition. With ``by``, a ranking
    window limited to ``k`` rows per group (planned as a group limit).
    """
    agg = _expenses(rows).groupBy(*by, key).agg(F.sum("expense_abs").alias("expense_abs"))
    order = [F.col("expense_abs").desc(), F.col(key).asc()]
    if by:
        ranked = agg.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        top = ranked.where(F.col("rank") <= k)
        return top.select(*by, "rank", key, _money(F.col("expense_abs")).alias("expense_abs"))
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key,
                      _money(F.col("expense_abs")).alias("expense_abs"))


def transaction_listing(rows: DataFrame) -> DataFrame:
    """Booking list newest first with a unique position (date desc, row_id desc, iban)."""
    return numbered(rows, [F.col("date").desc(), F.col("row_id").desc(), "iban"])


def distinct_field_values(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct non-empty values per field with their case-insensitive position ``ord``."""
    stacked = rows.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])).alias("s"))
    values = stacked.select("s.field", "s.value").where(
        F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    out = numbered(values, [F.lower("value"), "value"], by=["field"], name="ord")
    return out.select("field", "value", F.col("ord").cast("int").alias("ord"))


def owner_monthly_cashflow(rows: DataFrame, last_month: dt.date) -> DataFrame:
    """Monthly income, expense and net per owner (``Person``), zero-filled per owner.

    Each owner's months run from their first month with a row through
    ``last_month``; the spine is generated per owner with ``sequence``.
    """
    a = F.col("amount")
    monthly = rows.groupBy("Person", D.month_of("date").alias("month")).agg(
        F.sum(F.when(a > 0, a)).alias("income"), F.sum(F.when(a < 0, a)).alias("expense"),
        F.min("date").alias("_first"))
    spans = monthly.groupBy("Person").agg(F.min("month").alias("_first"))
    spine = spans.select("Person", F.explode(D.month_sequence(F.col("_first"), F.lit(last_month))).alias("month"))
    out = spine.join(monthly.drop("_first"), ["Person", "month"], "left")
    income = F.coalesce(F.col("income"), F.lit(0))
    expense = F.coalesce(F.col("expense"), F.lit(0))
    return out.select("Person", D.year_month("month").alias("year_month"), _money(income).alias("income"),
                      _money(expense).alias("expense"), _money(income + expense).alias("net"))
