"""Planning jobs: payment-pattern detection, category averages and the rules made from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.operators import labelling, payees, planning, recurrence
from saldora.plans.common import AS_OF
from saldora.session import work_path
from saldora.sources.sinks import write_snapshot
from saldora.sources.tables import ledger_scan, read_table


def detect_recurring(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, lookback_months: int = 12,
                     min_occurrences: int = 3) -> DataFrame:
    """Periodic payments of registered accounts in the lookback, as candidate rules."""
    since = recurrence.months_before(D.as_date(as_of), lookback_months)
    rows = ledger_scan(spark, base, ["date", "amount", "applicant", "group", "category"],
                       where=D.booked_between(since, None) & F.col("applicant").isNotNull()
                       & F.col("amount").isNotNull())
    return recurrence.detect_recurring(rows, D.as_date(as_of), lookback_months, min_occurrences)


def new_suggestions(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Detected patterns no existing recurring rule covers."""
    return recurrence.new_suggestions(detect_recurring(spark, base, as_of), read_table(spark, base, "recurring"))


def _append_rules(spark: SparkSession, rules: DataFrame, new_rules: DataFrame, out_dir: str | None,
                  job: str) -> DataFrame:
    """Write old and new rules as the next recurring snapshot; return the new rules as written."""
    out_dir = out_dir or work_path(spark, job)
    written = write_snapshot(new_rules, f"{out_dir}/added")
    write_snapshot(rules.unionByName(written), f"{out_dir}/recurring")
    return written


def recurring_suggestions(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """New detected patterns as active open-ended rules, appended to the plan as a new snapshot."""
    rules = read_table(spark, base, "recurring")
    found = recurrence.new_suggestions(detect_recurring(spark, base, as_of), rules)
    new_rules = planning.suggestions_to_rules(found, rules, D.as_date(as_of))
    return _append_rules(spark, rules, new_rules, out_dir, "recurring-suggestions")


def category_votes(spark: SparkSession, base: str) -> DataFrame:
    """Per payee the group and category pair it was most often booked under."""
    return recurrence.category_votes(ledger_scan(spark, base, ["applicant", "group", "category"],
                                                 where=recurrence.voting()))


def label_unknown_payees(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Suggested group and category for unlabelled bookings whose payee was never labelled; the ledger stays as it is.

    Writes the suggestions (``labels``) and how well payees hidden from learning are labelled (``hidden``), besides what they were
    learned from (``labelled``, ``model``).
    """
    out_dir = out_dir or work_path(spark, "unknown-payees")
    columns = ["applicant", "purpose", "posting_text", "amount", "group", "category"]
    labelled = ledger_scan(spark, base, columns, registered=False, where=(F.col("group") != "") & (F.col("category") != ""))
    labelled = write_snapshot(labelled, f"{out_dir}/labelled")  # read many times, without its copies
    model = write_snapshot(labelling.learn_labels(labelled), f"{out_dir}/model")
    open_rows = ledger_scan(spark, base, columns, registered=False, where=F.col("group").isNull() & F.col("category").isNull())
    open_rows = open_rows.join(category_votes(spark, base).select("applicant"), "applicant", "left_anti")
    write_snapshot(labelling.hidden_share(labelled), f"{out_dir}/hidden")
    return write_snapshot(labelling.suggest_labels(open_rows, model), f"{out_dir}/labels")


def unify_payees(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The payee that each spelling in the ledger stands for, written as a table that votes and reports can look up."""
    found = payees.unify_payees(ledger_scan(spark, base, ["applicant"], registered=False))
    return write_snapshot(found, f"{out_dir or work_path(spark, 'payee-names')}/payees")


def category_average(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, months: int = 6, relation: str | None = None,
                     context: str | None = None, special: bool | None = None) -> DataFrame:
    """Average monthly signed amount per taxonomy pair over the last months, optionally of rows with some labels only."""
    since = D.add_months(D.month_start(as_of), -(months - 1))
    rows = ledger_scan(spark, base, ["date", "amount", "group", "category"], where=D.booked_between(since, None)
                       & F.col("amount").isNotNull() & recurrence.labelled(relation, context, special))
    return recurrence.category_average(rows, read_table(spark, base, "categories"), as_of, months)


def average_selections(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, months: int = 6) -> DataFrame:
    """Average monthly signed amount of whole groups and categories, each with every narrowing by relation, context and special."""
    since = D.add_months(D.month_start(as_of), 1 - months)
    rows = ledger_scan(spark, base, ["date", "amount", "group", "category", "relation", "context", "special"], where=D.booked_between(since, None))
    return recurrence.average_selections(rows, read_table(spark, base, "categories"), as_of, months)


def average_to_rule(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, months: int = 6,
                    out_dir: str | None = None) -> DataFrame:
    """A monthly budget rule from each pair's average, appended to the plan as a new snapshot."""
    rules = read_table(spark, base, "recurring")
    averages = category_average(spark, base, as_of, months)
    new_rules = planning.average_to_rule(averages, rules, D.as_date(as_of), months)
    return _append_rules(spark, rules, new_rules, out_dir, "average-rules")


def refresh_plan(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Regular upkeep of the recurring rules: end those whose payments stopped, correct amounts, add detected ones.

    Writes the plan as the next snapshot (``recurring``) and the number of changes of each kind (``summary``).
    Returns the plan with each rule's ``change``: 'new', 'ended', 'repriced' or null.
    """
    out_dir, added = out_dir or work_path(spark, "plan-refresh"), F.lit("new")
    rules = read_table(spark, base, "recurring").withColumn("change", F.lit(None).cast("string"))
    rules = rules.unionByName(recurring_suggestions(spark, base, as_of).withColumn("change", added))
    rows = ledger_scan(spark, base, ["date", "amount", "applicant"], where=F.col("amount").isNotNull() & F.col("applicant").isNotNull())
    refreshed = write_snapshot(planning.refresh_rules(rules, rows, D.as_date(as_of)), f"{out_dir}/refreshed")
    write_snapshot(refreshed.drop("change"), f"{out_dir}/recurring")
    write_snapshot(refreshed.where("change IS NOT NULL").groupBy("change").count(), f"{out_dir}/summary")
    return refreshed


# DuckDB statements of the same results (independent test oracles).

_REGISTERED = """u AS (SELECT DISTINCT * FROM bookings),
reg AS (SELECT * FROM u WHERE iban IN (SELECT "IBAN" FROM accounts))"""

CATEGORY_VOTES_SQL = f"""
WITH {_REGISTERED},
c AS (SELECT applicant, "group", category, count(*) AS votes FROM reg
      WHERE applicant IS NOT NULL AND "group" IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
SELECT applicant, "group", category, votes
FROM (SELECT *, row_number() OVER (PARTITION BY applicant ORDER BY votes DESC, "group", category) AS rn FROM c)
WHERE rn = 1
"""

CATEGORY_AVERAGE_SQL = f"""
WITH {_REGISTERED},
s AS (SELECT "group", category, CAST(sum(amount) * 100 AS BIGINT) AS cents FROM reg
      WHERE date >= DATE '2026-01-01' AND amount IS NOT NULL GROUP BY ALL)
SELECT c."group", c.category,
       CAST(CAST(sign(coalesce(s.cents, 0)) * ((abs(coalesce(s.cents, 0)) + 3) // 6) AS DECIMAL(20,0)) / 100
            AS DECIMAL(18,2)) AS average
FROM categories c LEFT JOIN s USING ("group", category)
"""

_DETECTED = f"""{_REGISTERED},
r AS (SELECT applicant, iban, amount, date, "group", category, CASE WHEN amount >= 0 THEN 1 ELSE -1 END AS sign
      FROM reg WHERE date >= DATE '2025-06-15' AND applicant IS NOT NULL AND amount IS NOT NULL),
g AS (SELECT applicant, iban, sign, count(*) AS n, max(date) AS last_seen,
             stddev_samp(CAST(amount AS DOUBLE)) AS sd, median(CAST(amount * 100 AS BIGINT)) AS med_cents
      FROM r GROUP BY ALL HAVING count(*) >= 3),
gaps AS (SELECT applicant, iban, sign,
                date_diff('day', lag(date) OVER (PARTITION BY applicant, iban, sign ORDER BY date), date) AS gap
         FROM r),
gm AS (SELECT applicant, iban, sign, median(gap) AS mg FROM gaps WHERE gap IS NOT NULL GROUP BY ALL),
mode_g AS (SELECT applicant, iban, sign, "group" FROM (
         SELECT applicant, iban, sign, "group",
                row_number() OVER (PARTITION BY applicant, iban, sign ORDER BY count(*) DESC, "group") AS rn
         FROM r WHERE "group" IS NOT NULL GROUP BY applicant, iban, sign, "group") WHERE rn = 1),
mode_c AS (SELECT applicant, iban, sign, category FROM (
         SELECT applicant, iban, sign, category,
                row_number() OVER (PARTITION BY applicant, iban, sign ORDER BY count(*) DESC, category) AS rn
         FROM r WHERE category IS NOT NULL GROUP BY applicant, iban, sign, category) WHERE rn = 1),
typed AS (SELECT g.*, gm.mg,
            CASE WHEN mg BETWEEN 25 AND 35 THEN 'monatlich' WHEN mg BETWEEN 6 AND 8 THEN 'wöchentlich'
                 WHEN mg BETWEEN 13 AND 16 THEN 'wöchentlich' WHEN mg BETWEEN 85 AND 95 THEN 'quartalsweise'
                 WHEN mg BETWEEN 175 AND 190 THEN 'halbjährlich' WHEN mg BETWEEN 355 AND 380 THEN 'jährlich'
            END AS interval_type,
            CASE WHEN mg BETWEEN 13 AND 16 AND NOT mg BETWEEN 6 AND 8 AND NOT mg BETWEEN 25 AND 35 THEN 2
                 ELSE 1 END AS interval_num
          FROM g JOIN gm USING (applicant, iban, sign)),
detected AS (
  SELECT t.applicant, t.iban, t.sign,
         CAST(CAST(sign(t.med_cents) * floor(abs(t.med_cents) + 0.5) AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2))
           AS amount,
         mode_g."group", mode_c.category, t.interval_type, t.interval_num, CAST(t.n AS INTEGER) AS occurrences,
         round(least(CASE WHEN t.med_cents = 0 THEN 0.0
                          ELSE abs(coalesce(t.sd, 0.0) / (t.med_cents / 100.0)) * 100 END, 100.0), 1)
           AS variability_pct,
         t.last_seen
  FROM typed t LEFT JOIN mode_g USING (applicant, iban, sign) LEFT JOIN mode_c USING (applicant, iban, sign)
  WHERE t.interval_type IS NOT NULL)"""

DETECT_RECURRING_SQL = f"""
WITH {_DETECTED}
SELECT * FROM detected
"""

def monthly_budget_check(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, months: int = 6) -> DataFrame:
    """Planned amounts of active monthly rules against the last months' bookings, to find outdated budgets."""
    rules = read_table(spark, base, "recurring").where(
        "status = 'aktiv' AND interval_type = 'monatlich' AND interval_num = 1 AND `group` <> ''")
    since = D.add_months(D.month_start(as_of), 1 - months)
    rows = ledger_scan(spark, base, ["date", "amount", "group", "category", "relation", "context"],
                       where=D.booked_between(since, None) & (~F.col("special")) & F.col("group").isNotNull() & F.col("amount").isNotNull())
    return planning.budget_check(rules, rows, months)


MONTHLY_BUDGET_CHECK_SQL = """
WITH rows AS (SELECT DISTINCT iban, row_id, amount, "group", category, relation, context FROM bookings
              WHERE iban IN (SELECT IBAN FROM accounts) AND date >= DATE '2026-01-01' AND special = false)
SELECT r.forecast_id, r.amount AS planned,
       CAST(round(coalesce(sum(b.amount), 0) / 6.0, 2) AS DECIMAL(18,2)) AS average,
       CAST(round(coalesce(sum(b.amount), 0) / 6.0, 2) AS DECIMAL(18,2)) - r.amount AS difference
FROM recurring r LEFT JOIN rows b ON b."group" = r."group"
  AND (coalesce(r.category, '') = '' OR b.category = r.category) AND (coalesce(r.relation, '') = '' OR b.relation = r.relation)
  AND (coalesce(r.context, '') = '' OR b.context = r.context) AND (coalesce(r.iban, '') = '' OR b.iban = r.iban)
WHERE r.status = 'aktiv' AND r.interval_type = 'monatlich' AND r.interval_num = 1 AND r."group" <> ''
GROUP BY r.forecast_id, r.amount
"""


NEW_SUGGESTIONS_SQL = f"""
WITH {_DETECTED}
SELECT * FROM detected d
WHERE NOT EXISTS (SELECT 1 FROM recurring x
                  WHERE coalesce(x.applicant, '') = coalesce(d.applicant, '')
                    AND coalesce(x.iban, '') = coalesce(d.iban, '')
                    AND CASE WHEN x.amount >= 0 THEN 1 ELSE -1 END = d.sign)
"""

RECURRING_SUGGESTIONS_SQL = f"""
WITH {_DETECTED},
fresh AS (SELECT * FROM detected d
          WHERE NOT EXISTS (SELECT 1 FROM recurring x
                            WHERE coalesce(x.applicant, '') = coalesce(d.applicant, '')
                              AND coalesce(x.iban, '') = coalesce(d.iban, '')
                              AND CASE WHEN x.amount >= 0 THEN 1 ELSE -1 END = d.sign)),
top AS (SELECT coalesce(max(forecast_id), 0) AS m FROM recurring)
SELECT CAST(top.m + row_number() OVER (ORDER BY occurrences DESC, amount, applicant, iban, sign) AS BIGINT)
         AS forecast_id,
       applicant, amount, nullif("group", '') AS "group", nullif(category, '') AS category, 'Familie' AS relation,
       'Alltag' AS context, iban, interval_type, interval_num, DATE '2026-06-15' AS start_date,
       CAST(NULL AS DATE) AS end_date, 'aktiv' AS status, variability_pct AS variability,
       'Auto-erkannt aus ' || occurrences || ' Buchungen' AS note
FROM fresh, top
"""

AVERAGE_TO_RULE_SQL = f"""
WITH avg AS ({CATEGORY_AVERAGE_SQL}),
top AS (SELECT coalesce(max(forecast_id), 0) AS m FROM recurring)
SELECT CAST(top.m + row_number() OVER (ORDER BY "group", category) AS BIGINT) AS forecast_id,
       'Ø ' || "group" || ' / ' || category AS applicant, average AS amount, "group", category,
       CAST(NULL AS VARCHAR) AS relation, CAST(NULL AS VARCHAR) AS context, CAST(NULL AS VARCHAR) AS iban,
       'monatlich' AS interval_type, 1 AS interval_num, DATE '2026-06-15' AS start_date,
       CAST(NULL AS DATE) AS end_date, 'aktiv' AS status, 20.0 AS variability, 'Ø über 6 Monate' AS note
FROM avg, top WHERE average <> 0
"""

AVERAGE_SELECTIONS_SQL = f"""
WITH {_REGISTERED},
r AS (SELECT * FROM reg WHERE date >= DATE '2026-01-01' AND "group" IN (SELECT "group" FROM categories WHERE "group" <> '')),
n AS (SELECT "group", category, relation, context, special, sum(amount) AS total, grouping(category) AS gc, grouping(relation) AS gr,
             grouping(context) AS gx, grouping(special) AS gs FROM r GROUP BY "group", CUBE (category, relation, context, special))
SELECT "group", category, relation, context, special,
       CAST(sign(coalesce(total, 0)) * ((CAST(abs(coalesce(total, 0)) * 100 AS BIGINT) + 3) // 6) / 100.0 AS DECIMAL(18,2)) AS average
FROM n WHERE (gc = 1 OR category <> '' AND ("group", category) IN (SELECT ("group", category) FROM categories))
  AND (gr = 1 OR relation <> '') AND (gx = 1 OR context <> '') AND (gs = 1 OR special IS NOT NULL)
"""

REFRESH_PLAN_SQL = f"""
WITH fresh AS ({RECURRING_SUGGESTIONS_SQL}),
plan AS (SELECT *, NULL AS change FROM recurring UNION ALL BY NAME SELECT *, 'new' AS change FROM fresh),
u AS (SELECT DISTINCT iban, row_id, date, amount, applicant FROM bookings WHERE iban IN (SELECT "IBAN" FROM accounts) AND amount IS NOT NULL),
p AS (SELECT forecast_id, max(b.date) AS last_date, arg_max(b.amount, struct_pack(d := b.date, r := b.row_id), 3) AS latest
      FROM plan r JOIN u b ON b.applicant = r.applicant AND b.iban = r.iban AND (b.amount >= 0) = (r.amount >= 0)
      WHERE r.status = 'aktiv' GROUP BY forecast_id),
j AS (SELECT r.*, latest, greatest(start_date, last_date) AS since,
             CASE WHEN interval_num < 1 THEN NULL WHEN interval_type = 'wöchentlich' THEN to_days(7 * interval_num) WHEN interval_type = 'monatlich' THEN to_months(interval_num)
                  WHEN interval_type = 'quartalsweise' THEN to_months(3 * interval_num) WHEN interval_type = 'halbjährlich' THEN to_months(6 * interval_num)
                  WHEN interval_type = 'jährlich' THEN to_months(12 * interval_num) END AS step
      FROM plan r LEFT JOIN p USING (forecast_id)),
e AS (SELECT *, latest IS NOT NULL AND coalesce(CAST(since + step AS DATE) + step < DATE '2026-06-15', false) AS ended FROM j),
c AS (SELECT *, CASE WHEN NOT ended AND len(latest) = 3 AND latest[1] = latest[2] AND latest[2] = latest[3] THEN latest[1] ELSE amount END AS now FROM e)
SELECT forecast_id, applicant, now AS amount, "group", category, relation, context, iban, interval_type, interval_num, start_date, end_date,
       CASE WHEN ended THEN 'beendet' ELSE status END AS status, variability, note,
       coalesce(change, CASE WHEN ended THEN 'ended' WHEN now <> amount THEN 'repriced' END) AS change
FROM c
"""
