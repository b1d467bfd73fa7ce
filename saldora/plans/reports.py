"""Report jobs: each reads a table folder and returns one report DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, plus keyword parameters with the defaults of the analysis page.
Row filters are applied to the stored rows before copies are removed, so
they reach the Parquet scan and shrink the dedup shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.functions.labels import fill_report_labels
from saldora.operators import filters, reports
from saldora.plans.common import AS_OF, report_end
from saldora.sources.schemas import LEDGER_COLUMNS
from saldora.sources.tables import ledger_rows, ledger_scan, read_table, unique_rows


def registered_ledger(spark: SparkSession, base: str) -> DataFrame:
    """All stored bookings of registered accounts, one row per (iban, row_id)."""
    return ledger_scan(spark, base).select(*LEDGER_COLUMNS)


def account_directory(spark: SparkSession, base: str) -> DataFrame:
    """Registered accounts with display key, label, current-account flag and retrieval method."""
    return filters.account_directory(read_table(spark, base, "accounts"))


def _loaded(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Rows of registered current accounts with report labels filled (copies not yet removed)."""
    rows = ledger_rows(spark, base, columns, registered=False)
    return filters.report_selection(rows, read_table(spark, base, "accounts"))


def report_view(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """The default household selection: current accounts, last twelve months, family
    bookings, without work-related and exceptional ones."""
    cols = ["date", "amount", "applicant", "group", "category", "context", "relation", "new_entry", "special"]
    loaded = _loaded(spark, base, [*cols, "date_year"])
    return unique_rows(filters.report_view(loaded, as_of).select("iban", "row_id", *cols))


def monthly_cashflow(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Net cash flow per month of the default report range with its three-month trailing mean."""
    loaded = _loaded(spark, base, ["date", "date_year", "amount", "context", "relation", "special"])
    view = unique_rows(filters.report_view(loaded, as_of).select("iban", "row_id", "date", "amount"))
    first, last = filters.report_range(loaded, as_of)
    spine = reports.month_spine(spark, first, last)
    monthly = reports.rolling_mean(reports.monthly_net(view, spine), "net", 3, "net_avg3")
    return monthly.select(D.year_month("month").alias("year_month"), "net", "net_avg3")


def _until_report_end(spark: SparkSession, base: str, columns: list[str], as_of, registered=False) -> DataFrame:
    return ledger_scan(spark, base, columns, registered=registered,
                       where=D.booked_between(None, report_end(as_of)))


def cashflow_kpis(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Income, spending, counts, net, savings rate and monthly means over the whole ledger."""
    rows = _until_report_end(spark, base, ["date", "amount"], as_of)
    return reports.cashflow_kpis(rows, D.month_start(as_of))


def monthly_income_expense(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Income and absolute spending for every month of the ledger's history, gaps as zero."""
    end = D.booked_between(None, report_end(as_of))
    first = ledger_rows(spark, base, ["date"], registered=False, where=end).select(
        F.trunc(F.min("date"), "month")).scalar()
    rows = ledger_scan(spark, base, ["date", "amount"], registered=False, where=end & F.col("amount").isNotNull())
    spine = reports.month_spine(spark, first, D.month_start(as_of))
    out = reports.monthly_income_expense(rows, spine)
    return out.select(D.year_month("month").alias("year_month"), "income", "expense_abs")


def _filled(spark: SparkSession, base: str, columns: list[str], where: Column | None = None) -> DataFrame:
    """Unique rows of all accounts, filtered first, with report labels filled."""
    return fill_report_labels(ledger_scan(spark, base, columns, registered=False, where=where))


def _expense_rows() -> Column:
    return F.col("amount") < 0


def context_relation_net(spark: SparkSession, base: str) -> DataFrame:
    """Net cash flow and count per occurring (context, relation) pair."""
    rows = _filled(spark, base, ["amount", "context", "relation"], F.col("amount").isNotNull())
    return reports.context_relation_net(rows)


def expense_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Spending by group and category with subtotals and shares of parent and total."""
    return reports.expense_hierarchy(_filled(spark, base, ["amount", "group", "category"], _expense_rows()))


def expense_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Each group's spending spread over the months, as percent of the group's total."""
    return reports.expense_heatmap(_filled(spark, base, ["date", "amount", "group"], _expense_rows()))


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Incoming and outgoing bookings per fixed amount band, empty bands kept."""
    rows = ledger_scan(spark, base, ["amount"], registered=False,
                       where=F.col("amount").isNotNull() & (F.col("amount") != 0))
    return reports.amount_histogram(rows)


def yearly_group_expense(spark: SparkSession, base: str) -> DataFrame:
    """Absolute spending per calendar year and group."""
    return reports.yearly_group_expense(_filled(spark, base, ["date", "amount", "group"], _expense_rows()))


def review_totals(spark: SparkSession, base: str) -> DataFrame:
    """Signed totals of bookings awaiting review, by group and category ('' for missing labels)."""
    rows = ledger_scan(spark, base, ["amount", "group", "category", "new_entry"], registered=False,
                       where=F.coalesce(F.col("new_entry"), F.lit(False)) & F.col("amount").isNotNull())
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in ("group", "category")})
    return reports.review_totals(rows)


def top_categories(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The categories with the largest absolute spending, equal names merged across groups."""
    return reports.top_expense(_filled(spark, base, ["amount", "category"], _expense_rows()), "category", k)


def top_payees(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """The payees who received the most money; spelling variants stay apart."""
    rows = ledger_scan(spark, base, ["amount", "applicant"], registered=False,
                       where=_expense_rows() & F.col("applicant").isNotNull())
    return reports.top_expense(rows, "applicant", k)


LISTING_COLUMNS = ["iban", "row_id", "date_year", "date_month", "applicant", "location", "amount", "purpose",
                   "posting_text", "group", "category", "context", "relation", "new_entry", "special", "date",
                   "note"]


def transaction_listing(spark: SparkSession, base: str) -> DataFrame:
    """The booking list for display, newest first, report labels filled, with its position."""
    rows = _filled(spark, base, LISTING_COLUMNS)
    return reports.transaction_listing(rows).select("position", *LISTING_COLUMNS)


def text_search(spark: SparkSession, base: str, term_1: str = "korn", term_2: str = "beleg",
                field_1: str = "applicant", field_2: str = "purpose") -> DataFrame:
    """Bookings whose two text fields contain the two terms (case-insensitive, literal)."""
    rows = ledger_rows(spark, base, [field_1, field_2], registered=False)
    found = filters.text_search(rows, [(field_1, term_1), (field_2, term_2)])
    return unique_rows(found.select("iban", "row_id", "applicant", "purpose"))


def facet_filter(spark: SparkSession, base: str, include=None, exclude=None) -> DataFrame:
    """Bookings passing inclusion and exclusion lists; excluded values never remove unlabelled rows."""
    include = include if include is not None else {"group": ["Lebensmittel", "Mobilität"]}
    exclude = exclude if exclude is not None else {"context": ["Arbeit", "Urlaub"], "special": [True]}
    rows = ledger_rows(spark, base, ["group", "context", "special", "category", "relation", "new_entry"],
                       registered=False)
    found = filters.facet_filter(rows, include, exclude)
    return unique_rows(found.select("iban", "row_id", "group", "context", "special"))


def drill_down(spark: SparkSession, base: str, group: str = "Lebensmittel", year_month: str = "2026-05",
               category: str = "", applicant: str = "", context: str = "", relation: str = "") -> DataFrame:
    """The bookings behind one chart segment; empty filter values are ignored."""
    cols = ["date", "date_year", "amount", "applicant", "group", "category", "context", "relation"]
    rows = fill_report_labels(ledger_rows(spark, base, cols, registered=False))
    out = filters.drill_filter(rows, group=group, year_month=year_month, category=category,
                               applicant=applicant, context=context, relation=relation)
    return unique_rows(out.select("iban", "row_id", "date", "amount", "applicant", "category"))


def distinct_field_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct label and payee values of registered accounts, in case-insensitive order.

    Distinct values do not depend on copies, so stored rows are read as they are.
    """
    fields = ["group", "category", "context", "relation", "applicant"]
    return reports.distinct_field_values(ledger_rows(spark, base, fields), fields)


def owner_monthly_cashflow(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Monthly income, spending and net per account owner, empty months as zero."""
    rows = _until_report_end(spark, base, ["date", "amount"], as_of, registered=True)
    owners = read_table(spark, base, "accounts").select(F.col("IBAN").alias("iban"), "Person").dropDuplicates(
        ["iban"])
    return reports.owner_monthly_cashflow(rows.join(owners, "iban"), D.month_start(as_of))


def owner_cashflow_kpis(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Headline cash-flow figures per account owner across their registered accounts.

    The same figures as ``cashflow_kpis`` with the owner as grouping key; each
    owner's monthly means count the months from their own first booking.
    """
    rows = _until_report_end(spark, base, ["date", "amount"], as_of, registered=True)
    owners = read_table(spark, base, "accounts").select(F.col("IBAN").alias("iban"), "Person").dropDuplicates(
        ["iban"])
    return reports.cashflow_kpis(rows.join(owners, "iban"), D.month_start(as_of), by=["Person"])


# DuckDB statements of the same results, used by the tests as independent
# oracles over the stored tables (registered as views under their names).

_UNIQUE = "u AS (SELECT DISTINCT * FROM bookings)"
_FILLED = """f AS (SELECT iban, row_id, date, amount, applicant, coalesce("group", 'Sonstiges') AS "group",
  coalesce(category, 'Sonstiges') AS category, coalesce(context, 'Sonstiges') AS context,
  coalesce(relation, 'Sonstiges') AS relation, coalesce(new_entry, false) AS new_entry,
  coalesce(special, false) AS special FROM u)"""

REGISTERED_LEDGER_SQL = f"""
WITH {_UNIQUE}
SELECT * FROM u WHERE iban IN (SELECT "IBAN" FROM accounts)
"""

ACCOUNT_DIRECTORY_SQL = """
SELECT "IBAN", "Person" || '_' || "Bank" || '_' || "Konto" AS "KEY",
       "Person" || ' · ' || "Bank" || ' · ' || "Konto" AS "LABEL",
       lower("Konto") = 'giro' AS is_giro, coalesce("Abruf", 'FinTS') AS method
FROM accounts
"""

_LOADED = f"""{_UNIQUE}, {_FILLED},
loaded AS (SELECT * FROM f WHERE iban IN (SELECT "IBAN" FROM accounts WHERE lower("Konto") = 'giro')),
fam AS (SELECT count(*) > 0 AS has FROM loaded WHERE relation = 'Familie'),
sel AS (SELECT loaded.* FROM loaded, fam
        WHERE date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
          AND (relation = 'Familie' OR NOT fam.has) AND context <> 'Arbeit' AND NOT special)"""

REPORT_VIEW_SQL = f"""
WITH {_LOADED}
SELECT iban, row_id, date, amount, applicant, "group", category, context, relation, new_entry, special FROM sel
"""

MONTHLY_CASHFLOW_SQL = f"""
WITH {_LOADED},
first AS (SELECT greatest(DATE '2025-07-01', CAST(date_trunc('month', min(date)) AS DATE)) AS m FROM loaded),
spine AS (SELECT CAST(s.generate_series AS DATE) AS m
          FROM first, generate_series(CAST(first.m AS TIMESTAMP), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) s),
agg AS (SELECT CAST(date_trunc('month', date) AS DATE) AS m, sum(amount) AS net
        FROM sel WHERE amount IS NOT NULL GROUP BY 1)
SELECT strftime(spine.m, '%Y-%m') AS year_month, CAST(coalesce(agg.net, 0) AS DECIMAL(18,2)) AS net,
       CAST(avg(coalesce(agg.net, 0)) OVER (ORDER BY spine.m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS net_avg3
FROM spine LEFT JOIN agg USING (m)
"""

CASHFLOW_KPIS_SQL = f"""
WITH {_UNIQUE}, r AS (SELECT * FROM u WHERE date <= DATE '2026-06-30'),
a AS (SELECT coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS income,
             coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS expense,
             count(*) FILTER (WHERE amount > 0) AS n_income, count(*) FILTER (WHERE amount < 0) AS n_expense,
             CAST(date_diff('month', CAST(date_trunc('month', min(date)) AS DATE), DATE '2026-06-01') + 1 AS INTEGER)
               AS n_months
      FROM r)
SELECT CAST(income AS DECIMAL(18,2)) AS income, CAST(expense AS DECIMAL(18,2)) AS expense, n_income, n_expense,
       CAST(income + expense AS DECIMAL(18,2)) AS net,
       CASE WHEN income = 0 THEN 0.0 ELSE CAST(income + expense AS DOUBLE) / CAST(income AS DOUBLE) * 100 END
         AS savings_rate,
       n_months, CAST(income AS DOUBLE) / n_months AS avg_income, CAST(expense AS DOUBLE) / n_months AS avg_expense,
       CAST(income + expense AS DOUBLE) / n_months AS avg_net
FROM a
"""

MONTHLY_INCOME_EXPENSE_SQL = f"""
WITH {_UNIQUE}, r AS (SELECT * FROM u WHERE date <= DATE '2026-06-30'),
spine AS (SELECT CAST(s.generate_series AS DATE) AS m
          FROM (SELECT date_trunc('month', min(date)) AS first FROM r) b,
               generate_series(CAST(b.first AS TIMESTAMP), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) s),
agg AS (SELECT CAST(date_trunc('month', date) AS DATE) AS m, sum(amount) FILTER (WHERE amount > 0) AS income,
               sum(-amount) FILTER (WHERE amount < 0) AS expense_abs FROM r WHERE amount IS NOT NULL GROUP BY 1)
SELECT strftime(m, '%Y-%m') AS year_month, CAST(coalesce(income, 0) AS DECIMAL(18,2)) AS income,
       CAST(coalesce(expense_abs, 0) AS DECIMAL(18,2)) AS expense_abs
FROM spine LEFT JOIN agg USING (m)
"""

CONTEXT_RELATION_NET_SQL = f"""
WITH {_UNIQUE}, {_FILLED}
SELECT context, relation, CAST(sum(amount) AS DECIMAL(18,2)) AS net, count(*) AS n
FROM f WHERE amount IS NOT NULL GROUP BY context, relation
"""

EXPENSE_HIERARCHY_SQL = f"""
WITH {_UNIQUE}, {_FILLED}, e AS (SELECT "group", category, -amount AS v FROM f WHERE amount < 0),
c AS (SELECT "group", category, sum(v) AS v FROM e GROUP BY 1, 2),
g AS (SELECT "group", sum(v) AS v FROM e GROUP BY 1),
t AS (SELECT sum(v) AS v FROM e)
SELECT 'total' AS level, NULL AS "group", NULL AS category, CAST(t.v AS DECIMAL(18,2)) AS expense,
       1.0 AS share_parent, 1.0 AS share_total FROM t WHERE t.v IS NOT NULL
UNION ALL
SELECT 'group', g."group", NULL, CAST(g.v AS DECIMAL(18,2)), CAST(g.v AS DOUBLE) / CAST(t.v AS DOUBLE),
       CAST(g.v AS DOUBLE) / CAST(t.v AS DOUBLE) FROM g, t
UNION ALL
SELECT 'category', c."group", c.category, CAST(c.v AS DECIMAL(18,2)), CAST(c.v AS DOUBLE) / CAST(g.v AS DOUBLE),
       CAST(c.v AS DOUBLE) / CAST(t.v AS DOUBLE) FROM c JOIN g USING ("group"), t
"""

EXPENSE_HEATMAP_SQL = f"""
WITH {_UNIQUE}, {_FILLED},
e AS (SELECT "group", strftime(date, '%Y-%m') AS year_month, -amount AS v FROM f WHERE amount < 0),
cells AS (SELECT "group", year_month, sum(v) AS v FROM e GROUP BY 1, 2),
groups AS (SELECT "group", sum(v) AS total FROM e GROUP BY 1),
months AS (SELECT DISTINCT year_month FROM e)
SELECT g."group", m.year_month, CAST(coalesce(c.v, 0) AS DECIMAL(18,2)) AS expense_abs,
       CAST(coalesce(c.v, 0) AS DOUBLE) / CAST(g.total AS DOUBLE) * 100 AS pct
FROM groups g CROSS JOIN months m LEFT JOIN cells c ON c."group" = g."group" AND c.year_month = m.year_month
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH {_UNIQUE},
bins AS (SELECT * FROM (VALUES (0, 10), (10, 50), (50, 100), (100, 500), (500, 1000), (1000, 5000),
                               (5000, 10000), (10000, 50000)) b(band_low, band_high)),
dirs AS (SELECT * FROM (VALUES ('income'), ('expense')) d(direction)),
v AS (SELECT CASE WHEN amount > 0 THEN 'income' ELSE 'expense' END AS direction, abs(amount) AS v
      FROM u WHERE amount IS NOT NULL AND amount <> 0)
SELECT d.direction, CAST(b.band_low AS INTEGER) AS band_low, CAST(b.band_high AS INTEGER) AS band_high,
       (SELECT count(*) FROM v WHERE v.direction = d.direction AND v.v >= b.band_low
          AND (v.v < b.band_high OR (b.band_high = 50000 AND v.v = 50000))) AS n
FROM dirs d CROSS JOIN bins b
"""

YEARLY_GROUP_EXPENSE_SQL = f"""
WITH {_UNIQUE}, {_FILLED}
SELECT CAST(year(date) AS INTEGER) AS year, "group", CAST(sum(-amount) AS DECIMAL(18,2)) AS expense_abs
FROM f WHERE amount < 0 GROUP BY 1, 2
"""

REVIEW_TOTALS_SQL = f"""
WITH {_UNIQUE}
SELECT coalesce("group", '') AS "group", coalesce(category, '') AS category,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS n
FROM u WHERE coalesce(new_entry, false) AND amount IS NOT NULL GROUP BY 1, 2
"""

TOP_CATEGORIES_SQL = f"""
WITH {_UNIQUE}, {_FILLED},
a AS (SELECT category, sum(-amount) AS v FROM f WHERE amount < 0 GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY v DESC, category) AS INTEGER) AS rank, category,
             CAST(v AS DECIMAL(18,2)) AS expense_abs FROM a)
SELECT * FROM r WHERE rank <= 10
"""

TOP_PAYEES_SQL = f"""
WITH {_UNIQUE},
a AS (SELECT applicant, sum(-amount) AS v FROM u WHERE amount < 0 AND applicant IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY v DESC, applicant) AS INTEGER) AS rank, applicant,
             CAST(v AS DECIMAL(18,2)) AS expense_abs FROM a)
SELECT * FROM r WHERE rank <= 12
"""

TRANSACTION_LISTING_SQL = f"""
WITH {_UNIQUE}
SELECT row_number() OVER (ORDER BY date DESC, row_id DESC, iban) AS position, iban, row_id, date_year, date_month,
       applicant, location, amount, purpose, posting_text, coalesce("group", 'Sonstiges') AS "group",
       coalesce(category, 'Sonstiges') AS category, coalesce(context, 'Sonstiges') AS context,
       coalesce(relation, 'Sonstiges') AS relation, coalesce(new_entry, false) AS new_entry,
       coalesce(special, false) AS special, date, note
FROM u
"""

TEXT_SEARCH_SQL = f"""
WITH {_UNIQUE}
SELECT iban, row_id, applicant, purpose FROM u
WHERE contains(lower(coalesce(applicant, '')), 'korn') AND contains(lower(coalesce(purpose, '')), 'beleg')
"""

FACET_FILTER_SQL = f"""
WITH {_UNIQUE}
SELECT iban, row_id, "group", context, special FROM u
WHERE "group" IN ('Lebensmittel', 'Mobilität')
  AND (context IS NULL OR context NOT IN ('Arbeit', 'Urlaub'))
  AND (special IS NULL OR special <> true)
"""

DRILL_DOWN_SQL = f"""
WITH {_UNIQUE}, {_FILLED}
SELECT iban, row_id, date, amount, applicant, category FROM f
WHERE "group" = 'Lebensmittel' AND strftime(date, '%Y-%m') = '2026-05'
"""

DISTINCT_FIELD_VALUES_SQL = f"""
WITH {_UNIQUE}, r AS (SELECT * FROM u WHERE iban IN (SELECT "IBAN" FROM accounts)),
v AS (SELECT DISTINCT 'group' AS field, "group" AS value FROM r
      UNION SELECT 'category', category FROM r UNION SELECT 'context', context FROM r
      UNION SELECT 'relation', relation FROM r UNION SELECT 'applicant', applicant FROM r)
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY lower(value), value) AS INTEGER) AS ord
FROM v WHERE value IS NOT NULL AND value <> ''
"""

OWNER_MONTHLY_CASHFLOW_SQL = f"""
WITH {_UNIQUE}, owners AS (SELECT DISTINCT "IBAN" AS iban, "Person" FROM accounts),
r AS (SELECT u.*, owners."Person" FROM u JOIN owners USING (iban) WHERE date <= DATE '2026-06-30'),
firsts AS (SELECT "Person", date_trunc('month', min(date)) AS first FROM r GROUP BY 1),
spine AS (SELECT "Person", CAST(s.generate_series AS DATE) AS m
          FROM firsts, generate_series(CAST(firsts.first AS TIMESTAMP), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) s),
agg AS (SELECT "Person", CAST(date_trunc('month', date) AS DATE) AS m,
               sum(amount) FILTER (WHERE amount > 0) AS income, sum(amount) FILTER (WHERE amount < 0) AS expense
        FROM r GROUP BY 1, 2)
SELECT "Person", strftime(m, '%Y-%m') AS year_month, CAST(coalesce(income, 0) AS DECIMAL(18,2)) AS income,
       CAST(coalesce(expense, 0) AS DECIMAL(18,2)) AS expense,
       CAST(coalesce(income, 0) + coalesce(expense, 0) AS DECIMAL(18,2)) AS net
FROM spine LEFT JOIN agg USING ("Person", m)
"""
