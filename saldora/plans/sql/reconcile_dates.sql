-- Entry date (the guess wins on a NULL-safe mismatch) and the earlier of booking and entry date.
WITH m AS (SELECT delivery_id, seq, date, entry_date IS DISTINCT FROM guessed_entry_date AS mismatch,
                  CASE WHEN entry_date IS DISTINCT FROM guessed_entry_date THEN guessed_entry_date
                       ELSE entry_date END AS entry_date_used
           FROM feed_records),
d AS (SELECT delivery_id, seq, mismatch, entry_date_used,
             CASE WHEN date IS NULL THEN entry_date_used WHEN entry_date_used IS NULL THEN date
                  ELSE least(date, entry_date_used) END AS date
      FROM m)
SELECT delivery_id, seq, mismatch, entry_date_used, date, CAST(year(date) AS INTEGER) AS date_year,
       CAST(month(date) AS INTEGER) AS date_month
FROM d
