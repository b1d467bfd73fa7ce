-- Each feed record's payee with the winning (group, category) vote of registered ledger rows.
WITH u AS (SELECT DISTINCT * FROM bookings),
c AS (SELECT applicant, "group", category, count(*) AS votes FROM u
      WHERE iban IN (SELECT "IBAN" FROM accounts) AND applicant IS NOT NULL AND "group" IS NOT NULL
        AND category IS NOT NULL GROUP BY ALL),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY applicant ORDER BY votes DESC, "group", category)
                       AS rn FROM c) WHERE rn = 1),
f AS (SELECT delivery_id, seq, lower(applicant_name) AS n FROM feed_records),
a AS (SELECT delivery_id, seq, CASE WHEN strpos(n, '/') > 0 THEN substr(n, 1, strpos(n, '/') - 1) ELSE n END
               AS applicant FROM f)
SELECT a.delivery_id, a.seq, a.applicant, v."group", v.category FROM a LEFT JOIN v USING (applicant)
