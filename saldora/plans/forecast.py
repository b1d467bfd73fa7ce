"""Forecast jobs: events, monthly balance path, KPIs, breakdowns, scenarios and backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.operators import forecast as FC
from saldora.operators import planning, reports, variants
from saldora.operators.schedule import expand_schedule as _expand
from saldora.plans.common import AS_OF
from saldora.session import work_path
from saldora.sources.sinks import export_csv
from saldora.sources.tables import ledger_scan, read_table


def _params(as_of, horizon=24, **settings) -> FC.ForecastParams:
    return FC.ForecastParams(as_of=D.as_date(as_of), horizon=horizon, **settings)


def _plans(spark: SparkSession, base: str):
    return (read_table(spark, base, "recurring"), read_table(spark, base, "oneoff"),
            read_table(spark, base, "inflation"))


def plan_listing(spark: SparkSession, base: str, active_only: bool = False) -> DataFrame:
    """Recurring rules by group, category and payee and one-off plans by date, numbered per kind."""
    rules, oneoffs, _ = _plans(spark, base)
    return planning.plan_listing(rules, oneoffs, active_only)


def inflation_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Every taxonomy group with its annual inflation rate, zero where none is set."""
    return FC.inflation_by_group(read_table(spark, base, "categories"), read_table(spark, base, "inflation"))


def scenario_parameters(spark: SparkSession, base: str) -> DataFrame:
    """Each saved what-if scenario's parameters with defaults applied."""
    return planning.scenario_parameters(read_table(spark, base, "scenarios"))


def apply_what_if(spark: SparkSession, base: str, pct_increase: float = 5.0, overrides: DataFrame | None = None,
                  excluded: DataFrame | None = None) -> DataFrame:
    """Planned items priced under a what-if (exclusions, override amounts, percentage uplift)."""
    rules, oneoffs, _ = _plans(spark, base)
    items = FC.plan_items(rules, oneoffs)
    return FC.apply_what_if(items, pct_increase, overrides, excluded).select("source", "item_id", "base_amount")


def expand_schedule(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, horizon: int = 24) -> DataFrame:
    """Occurrence dates of every rule (any status) inside the forecast window."""
    p = _params(as_of, horizon)
    rules = read_table(spark, base, "recurring")
    return _expand(rules, p.first_month, p.last_month).select("forecast_id", "date", "k")


def forecast_events(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, horizon: int = 24,
                    overrides: DataFrame | None = None, excluded: DataFrame | None = None, **settings) -> DataFrame:
    """Priced forecast events of active rules and one-offs over the horizon.

    ``settings`` are those of :class:`ForecastParams`; ``overrides`` and ``excluded`` those of :func:`apply_what_if`.
    """
    return FC.forecast_events(*_plans(spark, base), _params(as_of, horizon, **settings), overrides, excluded)


def opening_balance(spark: SparkSession, base: str, include_one: bool = True) -> DataFrame:
    """Current balance of every account the plan names, plus the total (iban NULL)."""
    rules, oneoffs, _ = _plans(spark, base)
    ledger = read_table(spark, base, "bookings").select("iban", "row_id", "date", "saldo")
    return FC.opening_balance(rules, oneoffs, ledger, read_table(spark, base, "accounts"), include_one)


def _monthly(spark: SparkSession, base: str, params: FC.ForecastParams, overrides: DataFrame | None = None,
             excluded: DataFrame | None = None):
    events = FC.forecast_events(*_plans(spark, base), params, overrides, excluded)
    opening = FC.opening_total(opening_balance(spark, base, params.include_one))
    return events, opening, FC.forecast_monthly(events, opening, params)


def balance_forecast(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, horizon: int = 24,
                     overrides: DataFrame | None = None, excluded: DataFrame | None = None, **settings) -> DataFrame:
    """Monthly forecast: income, spending, net with band and the projected balance paths.

    Takes the settings of :func:`forecast_events`.
    """
    return _monthly(spark, base, _params(as_of, horizon, **settings), overrides, excluded)[2]


def forecast_kpis(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, horizon: int = 24,
                  overrides: DataFrame | None = None, excluded: DataFrame | None = None, **settings) -> DataFrame:
    """Opening and final balance, total net, lowest pessimistic balance and monthly means."""
    _, opening, monthly = _monthly(spark, base, _params(as_of, horizon, **settings), overrides, excluded)
    return FC.forecast_kpis(monthly, opening)


def liquidity_warnings(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, threshold: float = 1000.0,
                       **settings) -> DataFrame:
    """Forecast months whose pessimistic balance falls below the threshold."""
    return FC.liquidity_warnings(balance_forecast(spark, base, as_of, **settings), threshold)


def owner_balance_forecast(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, horizon: int = 24) -> DataFrame:
    """The monthly forecast of every account owner, from the plans on their own accounts."""
    rules, oneoffs, inflation = _plans(spark, base)
    params = _params(as_of, horizon)
    events = FC.forecast_events(rules, oneoffs, inflation, params)
    balances = opening_balance(spark, base).where("iban is not null")
    return FC.owner_forecast(events, rules, oneoffs, balances, read_table(spark, base, "accounts"), params)


def _opening_totals(spark: SparkSession, base: str, rules: DataFrame, oneoffs: DataFrame):
    """Opening balance with and without the accounts that only one-offs name, as scalar columns."""
    ledger = read_table(spark, base, "bookings").select("iban", "row_id", "date", "saldo")
    totals = FC.opening_totals(rules, oneoffs, ledger, read_table(spark, base, "accounts"))
    return totals.select("with_oneoffs").scalar(), totals.select("rules_only").scalar()


def forecast_what_if_sweep(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """The monthly forecast of every stored what-if variant, with its settings, left-out items and other amounts."""
    rules, oneoffs, inflation = _plans(spark, base)
    return variants.variant_paths(read_table(spark, base, "what_if_variants"), read_table(spark, base, "what_if_items"),
                                  rules, oneoffs, inflation, *_opening_totals(spark, base, rules, oneoffs), D.as_date(as_of))


def forecast_group_expense(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Forecast spending per month and group."""
    return FC.forecast_group_expense(forecast_events(spark, base, as_of))


def forecast_expense_hierarchy(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                               horizon: int = 24) -> DataFrame:
    """Mean monthly forecast spending by group and category with subtotals and shares."""
    events = forecast_events(spark, base, as_of, horizon)
    return reports.expense_hierarchy(events, value="monthly_expense", scale=F.lit(float(horizon + 1)))


def forecast_income_sources(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                            horizon: int = 24) -> DataFrame:
    """Mean monthly forecast income per payer, smallest first."""
    return FC.forecast_income_sources(forecast_events(spark, base, as_of, horizon), horizon + 1)


def forecast_context_matrix(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                            horizon: int = 24) -> DataFrame:
    """Forecast spending for every context x relation combination, total and per month."""
    return FC.forecast_context_matrix(forecast_events(spark, base, as_of, horizon), horizon + 1)


def forecast_event_ledger(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Forecast events in date order with the running expected, lower and upper balance."""
    params = _params(as_of)
    rules, oneoffs, inflation = _plans(spark, base)
    events = FC.forecast_events(rules, oneoffs, inflation, params)
    opening = FC.opening_total(opening_balance(spark, base))
    return FC.forecast_event_ledger(events, opening)


def forecast_backtest(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, months_back: int = 6,
                      exclude_special: bool = False) -> DataFrame:
    """Active rules' back-projection for the last months against the booked amounts, per month."""
    rules = read_table(spark, base, "recurring")
    m0 = D.month_start(as_of)
    window = D.booked_between(D.add_months(m0, -months_back), m0)
    ledger = ledger_scan(spark, base, ["date", "amount", "special"], where=window)
    return FC.backtest(rules, ledger, as_of, months_back, exclude_special)


def backtest_totals(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, months_back: int = 6) -> DataFrame:
    """Forecast, actual and deviation summed over the backtest months."""
    return FC.backtest_totals(forecast_backtest(spark, base, as_of, months_back))


def scenario_comparison(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Monthly balance path with bands for every saved scenario, in one plan."""
    rules, oneoffs, inflation = _plans(spark, base)
    scen = planning.scenario_parameters(read_table(spark, base, "scenarios"))
    return FC.scenario_paths(scen, rules, oneoffs, inflation, *_opening_totals(spark, base, rules, oneoffs), D.as_date(as_of))


def export_forecast_csv(spark: SparkSession, base: str, out_dir: str | None = None,
                        as_of: str | dt.date = AS_OF) -> DataFrame:
    """Write forecast months and events as CSV with a header; returns the months as written."""
    out_dir = out_dir or work_path(spark, "forecast-export")
    events, _, monthly = _monthly(spark, base, _params(as_of))
    export_csv(events, f"{out_dir}/events")
    return export_csv(monthly, f"{out_dir}/months")


# DuckDB statements of the same results (independent test oracles). The
# schedule is a recursive CTE that literally steps each rule from its start:
# day steps add days, month steps add months to the previous date (DuckDB
# clamps to the month's end, so a clamped day sticks), at most 10,000 steps.

_KNOWN_INTERVAL = "('täglich', 'wöchentlich', 'monatlich', 'quartalsweise', 'halbjährlich', 'jährlich')"


def _steps_sql(start_expr: str, where: str, stop: str) -> str:
    return f"""steps AS (
  SELECT forecast_id, 0 AS k, CAST({start_expr} AS DATE) AS d, interval_type AS t, interval_num AS n, end_date
  FROM recurring WHERE interval_num >= 1 AND interval_type IN {_KNOWN_INTERVAL} {where}
  UNION ALL
  SELECT forecast_id, k + 1,
         CAST(CASE t WHEN 'täglich' THEN d + n WHEN 'wöchentlich' THEN d + 7 * n
                     WHEN 'monatlich' THEN d + to_months(n) WHEN 'quartalsweise' THEN d + to_months(3 * n)
                     WHEN 'halbjährlich' THEN d + to_months(6 * n) ELSE d + to_months(12 * n) END AS DATE),
         t, n, end_date
  FROM steps WHERE k < 10000 AND d <= DATE '{stop}')"""


EXPAND_SCHEDULE_SQL = f"""
WITH RECURSIVE {_steps_sql("start_date", "", "2028-06-01")}
SELECT forecast_id, d AS date, CAST(k AS INTEGER) AS k FROM steps
WHERE d BETWEEN DATE '2026-06-01' AND DATE '2028-06-01' AND (end_date IS NULL OR d <= end_date)
"""


def _events_sql(last: str) -> str:
    return f"""{_steps_sql("start_date", "AND status = 'aktiv'", last)},
sched AS (SELECT forecast_id, d AS date FROM steps
          WHERE d BETWEEN DATE '2026-06-01' AND DATE '{last}' AND (end_date IS NULL OR d <= end_date)),
ev_r AS (SELECT r.forecast_id AS item_id, s.date,
                CAST(r.amount AS DOUBLE) * pow(1 + coalesce(i.annual_pct, 0) / 100,
                    greatest(0, date_diff('day', DATE '2026-06-15', s.date) / 365.25)) AS amount,
                r.variability, r.applicant, r."group" AS g, r.category AS c, r.relation AS rel, r.context AS ctx,
                r.iban
         FROM sched s JOIN recurring r USING (forecast_id) LEFT JOIN inflation i ON i."group" = r."group"),
events AS (
  SELECT 'wiederkehrend' AS source, item_id, date, amount, amount - abs(amount) * variability / 100 AS lower,
         amount + abs(amount) * variability / 100 AS upper, applicant,
         CASE WHEN g IS NULL OR g = '' THEN 'Sonstiges' ELSE g END AS "group",
         CASE WHEN c IS NULL OR c = '' THEN 'Sonstiges' ELSE c END AS category,
         CASE WHEN rel IS NULL OR rel = '' THEN '–' ELSE rel END AS relation,
         CASE WHEN ctx IS NULL OR ctx = '' THEN '–' ELSE ctx END AS context,
         iban, strftime(date, '%Y-%m') AS year_month, variability
  FROM ev_r
  UNION ALL
  SELECT 'einmalig', oneoff_id, event_date, CAST(amount AS DOUBLE), CAST(amount AS DOUBLE), CAST(amount AS DOUBLE),
         applicant, CASE WHEN "group" IS NULL OR "group" = '' THEN 'Sonstiges' ELSE "group" END,
         CASE WHEN category IS NULL OR category = '' THEN 'Sonstiges' ELSE category END, '–', '–', iban,
         strftime(event_date, '%Y-%m'), 0.0
  FROM oneoff WHERE event_date BETWEEN DATE '2026-06-01' AND DATE '{last}')"""


_EVENTS = _events_sql("2028-06-01")
_EVENT_COLUMNS = ("source, item_id, date, amount, lower, upper, applicant, \"group\", category, relation, context, "
                  "iban, year_month")

_OPENING = """ib AS (SELECT DISTINCT iban FROM (SELECT iban FROM recurring WHERE status = 'aktiv'
                                             UNION ALL SELECT iban FROM oneoff) x
           WHERE iban IS NOT NULL AND iban <> ''),
ib_rules AS (SELECT DISTINCT iban FROM recurring WHERE status = 'aktiv' AND iban IS NOT NULL AND iban <> ''),
lb AS (SELECT iban, saldo FROM (
         SELECT iban, saldo, row_number() OVER (PARTITION BY iban ORDER BY date DESC, row_id DESC) AS rn
         FROM bookings WHERE saldo IS NOT NULL AND iban IN (SELECT "IBAN" FROM accounts)) WHERE rn = 1),
opening AS (SELECT ib.iban, coalesce(lb.saldo, 0) AS balance FROM ib LEFT JOIN lb USING (iban)),
total AS (SELECT CAST(coalesce(sum(balance), 0) AS DOUBLE) AS v FROM opening),
total_rules AS (SELECT CAST(coalesce(sum(coalesce(lb.saldo, 0)), 0) AS DOUBLE) AS v
                FROM ib_rules LEFT JOIN lb USING (iban))"""

FORECAST_EVENTS_SQL = f"""
WITH RECURSIVE {_EVENTS}
SELECT {_EVENT_COLUMNS} FROM events
"""

OPENING_BALANCE_SQL = f"""
WITH {_OPENING}
SELECT iban, CAST(balance AS DECIMAL(18,2)) AS balance FROM opening
UNION ALL SELECT NULL, CAST(coalesce(sum(balance), 0) AS DECIMAL(18,2)) FROM opening
"""

_MONTHLY = f"""{_EVENTS}, {_OPENING},
spine AS (SELECT strftime(s.generate_series, '%Y-%m') AS year_month
          FROM generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2028-06-01', INTERVAL 1 MONTH) s),
agg AS (SELECT year_month, sum(amount) FILTER (WHERE amount > 0) AS income,
               sum(amount) FILTER (WHERE amount < 0) AS expense, sum(amount) AS net, sum(lower) AS net_lower,
               sum(upper) AS net_upper FROM events GROUP BY 1),
monthly AS (
  SELECT year_month, coalesce(income, 0.0) AS income, coalesce(expense, 0.0) AS expense, coalesce(net, 0.0) AS net,
         coalesce(net_lower, 0.0) AS net_lower, coalesce(net_upper, 0.0) AS net_upper,
         (SELECT v FROM total) + sum(coalesce(net, 0.0)) OVER w AS saldo,
         (SELECT v FROM total) + sum(coalesce(net_lower, 0.0)) OVER w AS saldo_lower,
         (SELECT v FROM total) + sum(coalesce(net_upper, 0.0)) OVER w AS saldo_upper
  FROM spine LEFT JOIN agg USING (year_month)
  WINDOW w AS (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

BALANCE_FORECAST_SQL = f"""
WITH RECURSIVE {_MONTHLY}
SELECT * FROM monthly
"""

FORECAST_KPIS_SQL = f"""
WITH RECURSIVE {_MONTHLY}
SELECT (SELECT v FROM total) AS opening, arg_max(saldo, year_month) AS final_saldo, sum(net) AS total_net,
       min(saldo_lower) AS min_saldo_lower, avg(net) AS avg_net, avg(income) AS avg_income,
       avg(expense) AS avg_expense
FROM monthly
"""

LIQUIDITY_WARNINGS_SQL = f"""
WITH RECURSIVE {_MONTHLY}
SELECT year_month, saldo_lower FROM monthly WHERE saldo_lower < 1000
"""

FORECAST_GROUP_EXPENSE_SQL = f"""
WITH RECURSIVE {_EVENTS}
SELECT year_month, "group", sum(-amount) AS expense_abs FROM events WHERE amount < 0 GROUP BY 1, 2
"""

FORECAST_EXPENSE_HIERARCHY_SQL = f"""
WITH RECURSIVE {_EVENTS}, e AS (SELECT "group", category, -amount AS v FROM events WHERE amount < 0),
c AS (SELECT "group", category, sum(v) AS v FROM e GROUP BY 1, 2),
g AS (SELECT "group", sum(v) AS v FROM e GROUP BY 1),
t AS (SELECT sum(v) AS v FROM e)
SELECT 'total' AS level, NULL AS "group", NULL AS category, t.v / 25 AS monthly_expense, 1.0 AS share_parent,
       1.0 AS share_total FROM t WHERE t.v IS NOT NULL
UNION ALL SELECT 'group', g."group", NULL, g.v / 25, g.v / t.v, g.v / t.v FROM g, t
UNION ALL SELECT 'category', c."group", c.category, c.v / 25, c.v / g.v, c.v / t.v FROM c JOIN g USING ("group"), t
"""

FORECAST_INCOME_SOURCES_SQL = f"""
WITH RECURSIVE {_EVENTS},
a AS (SELECT applicant, sum(amount) / 25 AS monthly_income FROM events
      WHERE amount > 0 AND applicant IS NOT NULL GROUP BY 1)
SELECT applicant, monthly_income, CAST(row_number() OVER (ORDER BY monthly_income, applicant) AS INTEGER) AS ord
FROM a
"""

FORECAST_CONTEXT_MATRIX_SQL = f"""
WITH RECURSIVE {_EVENTS}, e AS (SELECT context, relation, -amount AS v FROM events WHERE amount < 0),
cells AS (SELECT context, relation, sum(v) AS v FROM e GROUP BY 1, 2)
SELECT x.context, y.relation, coalesce(c.v, 0.0) AS expense_abs, coalesce(c.v, 0.0) / 25 AS monthly
FROM (SELECT DISTINCT context FROM e) x CROSS JOIN (SELECT DISTINCT relation FROM e) y
LEFT JOIN cells c ON c.context = x.context AND c.relation = y.relation
"""

FORECAST_EVENT_LEDGER_SQL = f"""
WITH RECURSIVE {_EVENTS}, {_OPENING}
SELECT row_number() OVER w AS position, source, item_id, date, amount,
       (SELECT v FROM total) + sum(amount) OVER w AS balance,
       (SELECT v FROM total) + sum(lower) OVER w AS balance_lower,
       (SELECT v FROM total) + sum(upper) OVER w AS balance_upper
FROM events WINDOW w AS (ORDER BY date, source, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FORECAST_BACKTEST_SQL = f"""
WITH RECURSIVE {_steps_sql("CASE WHEN start_date > DATE '2025-12-01' THEN DATE '2025-12-01' ELSE start_date END",
                           "AND status = 'aktiv'", "2026-06-01")},
sched AS (SELECT forecast_id, d FROM steps
          WHERE d BETWEEN DATE '2025-12-01' AND DATE '2026-06-01' AND (end_date IS NULL OR d <= end_date)),
p AS (SELECT strftime(d, '%Y-%m') AS year_month, sum(r.amount) AS prognose
      FROM sched JOIN recurring r USING (forecast_id) GROUP BY 1),
u AS (SELECT DISTINCT * FROM bookings),
i AS (SELECT strftime(date, '%Y-%m') AS year_month, sum(amount) AS ist FROM u
      WHERE iban IN (SELECT "IBAN" FROM accounts) AND date >= DATE '2025-12-01' AND date < DATE '2026-06-01'
        AND amount IS NOT NULL GROUP BY 1)
SELECT year_month, CAST(coalesce(prognose, 0) AS DECIMAL(18,2)) AS prognose,
       CAST(coalesce(ist, 0) AS DECIMAL(18,2)) AS ist,
       CAST(coalesce(ist, 0) - coalesce(prognose, 0) AS DECIMAL(18,2)) AS abweichung
FROM p FULL OUTER JOIN i USING (year_month)
"""

BACKTEST_TOTALS_SQL = f"""
WITH bt AS ({FORECAST_BACKTEST_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1)})
SELECT CAST(coalesce(sum(prognose), 0) AS DECIMAL(18,2)) AS prognose,
       CAST(coalesce(sum(ist), 0) AS DECIMAL(18,2)) AS ist,
       CAST(coalesce(sum(abweichung), 0) AS DECIMAL(18,2)) AS abweichung
FROM bt
"""

INFLATION_BY_GROUP_SQL = """
SELECT g."group", coalesce(i.annual_pct, 0.0) AS annual_pct
FROM (SELECT DISTINCT "group" FROM categories) g LEFT JOIN inflation i USING ("group")
"""

SCENARIO_PARAMETERS_SQL = """
SELECT name, coalesce(CAST(json_extract(params_json, '$.horizon') AS INTEGER), 24) AS horizon,
       coalesce(CAST(json_extract(params_json, '$.pct_increase') AS DOUBLE), 0.0) AS pct_increase,
       coalesce(CAST(json_extract(params_json, '$.confidence') AS DOUBLE), 1.0) AS confidence,
       coalesce(CAST(json_extract(params_json, '$.include_one') AS BOOLEAN), true) AS include_one,
       created_at
FROM scenarios
"""

APPLY_WHAT_IF_SQL = """
SELECT 'wiederkehrend' AS source, forecast_id AS item_id, CAST(amount AS DOUBLE) * 1.05 AS base_amount
FROM recurring WHERE status = 'aktiv'
UNION ALL
SELECT 'einmalig', oneoff_id, CAST(amount AS DOUBLE) * 1.05 FROM oneoff
"""

PLAN_LISTING_SQL = """
SELECT 'recurring' AS kind, forecast_id AS item_id,
       row_number() OVER (ORDER BY "group" NULLS LAST, category NULLS LAST, applicant NULLS LAST, forecast_id)
         AS position,
       applicant, amount, "group", category, start_date AS date, status
FROM recurring
UNION ALL
SELECT 'oneoff', oneoff_id, row_number() OVER (ORDER BY event_date, oneoff_id), applicant, amount, "group", category,
       event_date, NULL
FROM oneoff
"""

SCENARIO_COMPARISON_SQL = f"""
WITH RECURSIVE {_events_sql("2031-06-01")}, {_OPENING},
scen AS (SELECT name, coalesce(CAST(json_extract(params_json, '$.horizon') AS INTEGER), 24) AS h,
                coalesce(CAST(json_extract(params_json, '$.pct_increase') AS DOUBLE), 0.0) AS p,
                coalesce(CAST(json_extract(params_json, '$.confidence') AS DOUBLE), 1.0) AS conf,
                coalesce(CAST(json_extract(params_json, '$.include_one') AS BOOLEAN), true) AS inc
         FROM scenarios),
priced AS (SELECT s.name, e.year_month, e.amount * (1 + s.p / 100) AS a,
                  abs(e.amount * (1 + s.p / 100)) * e.variability / 100 * s.conf AS spread
           FROM scen s JOIN events e
             ON e.date <= CAST(DATE '2026-06-01' + to_months(s.h) AS DATE)
            AND (e.source = 'wiederkehrend' OR s.inc)),
months AS (SELECT s.name, s.inc, strftime(g.generate_series, '%Y-%m') AS year_month
           FROM scen s, generate_series(TIMESTAMP '2026-06-01',
                                        CAST(DATE '2026-06-01' + to_months(s.h) AS TIMESTAMP), INTERVAL 1 MONTH) g),
agg AS (SELECT name, year_month, sum(a) AS net, sum(a - spread) AS lo, sum(a + spread) AS hi
        FROM priced GROUP BY 1, 2)
SELECT m.name, m.year_month,
       CASE WHEN m.inc THEN (SELECT v FROM total) ELSE (SELECT v FROM total_rules) END
         + sum(coalesce(net, 0.0)) OVER w AS saldo,
       CASE WHEN m.inc THEN (SELECT v FROM total) ELSE (SELECT v FROM total_rules) END
         + sum(coalesce(lo, 0.0)) OVER w AS saldo_lower,
       CASE WHEN m.inc THEN (SELECT v FROM total) ELSE (SELECT v FROM total_rules) END
         + sum(coalesce(hi, 0.0)) OVER w AS saldo_upper
FROM months m LEFT JOIN agg USING (name, year_month)
WINDOW w AS (PARTITION BY m.name ORDER BY m.year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
