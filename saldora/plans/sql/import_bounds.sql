-- Per registered account: latest date, fetch start 28 days earlier (1970-01-01 without rows), next row id.
WITH b AS (SELECT iban, max(date) AS last_date, max(row_id) AS top FROM bookings GROUP BY iban)
SELECT a."IBAN", b.last_date, coalesce(CAST(b.last_date - INTERVAL 28 DAY AS DATE), DATE '1970-01-01') AS fetch_start,
       coalesce(b.top + 1, 0) AS next_row_id
FROM (SELECT DISTINCT "IBAN" FROM accounts) a LEFT JOIN b ON b.iban = a."IBAN"
