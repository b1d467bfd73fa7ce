-- Lowercased counterparty split at its first '/'.
WITH l AS (SELECT delivery_id, seq, lower(applicant_name) AS n FROM feed_records)
SELECT delivery_id, seq,
       CASE WHEN strpos(n, '/') > 0 THEN substr(n, 1, strpos(n, '/') - 1) ELSE n END AS applicant,
       CASE WHEN strpos(n, '/') > 0 THEN substr(n, strpos(n, '/') + 1) END AS location
FROM l
