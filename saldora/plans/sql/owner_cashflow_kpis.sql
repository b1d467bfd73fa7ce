-- Cash-flow figures per owner over their registered accounts, rows up to the report month's end.
WITH u AS (SELECT DISTINCT * FROM bookings),
owners AS (SELECT DISTINCT "IBAN" AS iban, "Person" FROM accounts),
r AS (SELECT u.*, owners."Person" FROM u JOIN owners USING (iban) WHERE date <= DATE '2026-06-30'),
a AS (SELECT "Person", coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS income,
             coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS expense,
             count(*) FILTER (WHERE amount > 0) AS n_income, count(*) FILTER (WHERE amount < 0) AS n_expense,
             CAST(date_diff('month', CAST(date_trunc('month', min(date)) AS DATE), DATE '2026-06-01') + 1 AS INTEGER)
               AS n_months
      FROM r GROUP BY "Person")
SELECT "Person", CAST(income AS DECIMAL(18,2)) AS income, CAST(expense AS DECIMAL(18,2)) AS expense, n_income,
       n_expense, CAST(income + expense AS DECIMAL(18,2)) AS net,
       CASE WHEN income = 0 THEN 0.0 ELSE CAST(income + expense AS DOUBLE) / CAST(income AS DOUBLE) * 100 END
         AS savings_rate,
       n_months, CAST(income AS DOUBLE) / n_months AS avg_income, CAST(expense AS DOUBLE) / n_months AS avg_expense,
       CAST(income + expense AS DOUBLE) / n_months AS avg_net
FROM a
