-- A feed record is a duplicate when its reference key is in the account's ledger since the fetch start,
-- or in a record of an earlier delivery (by fetched_at, delivery_id) of the same account.
WITH b AS (SELECT iban, coalesce(CAST(max(date) - INTERVAL 28 DAY AS DATE), DATE '1970-01-01') AS fetch_start
           FROM bookings GROUP BY iban),
f AS (SELECT delivery_id, seq, iban, fetched_at, coalesce(bank_reference, '') AS k1,
             coalesce(applicant_iban, '') AS k2, coalesce(purpose, '') AS k3 FROM feed_records),
h AS (SELECT DISTINCT x.iban, coalesce(x.bank_reference, '') AS k1, coalesce(x.applicant_iban, '') AS k2,
             coalesce(x.purpose, '') AS k3
      FROM bookings x JOIN b USING (iban) WHERE x.date >= b.fetch_start)
SELECT f.delivery_id, f.seq, f.iban,
       EXISTS (SELECT 1 FROM h WHERE h.iban = f.iban AND h.k1 = f.k1 AND h.k2 = f.k2 AND h.k3 = f.k3)
       OR EXISTS (SELECT 1 FROM f g WHERE g.iban = f.iban AND g.k1 = f.k1 AND g.k2 = f.k2 AND g.k3 = f.k3
                    AND (g.fetched_at < f.fetched_at
                         OR (g.fetched_at = f.fetched_at AND g.delivery_id < f.delivery_id))) AS duplicate
FROM f
