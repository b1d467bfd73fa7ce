-- Closing balance minus the amounts of all later records of the same delivery.
WITH p AS (SELECT delivery_id, seq, closing_balance,
                  CAST(TRY_CAST(nullif(regexp_extract(amount, '[-0-9.]+'), '') AS DECIMAL(38,10)) AS DECIMAL(18,2))
                    AS amount
           FROM feed_records)
SELECT delivery_id, seq, amount,
       CAST(closing_balance - coalesce((SELECT sum(coalesce(q.amount, 0)) FROM p q
                                        WHERE q.delivery_id = p.delivery_id AND q.seq > p.seq), 0)
            AS DECIMAL(18,2)) AS saldo
FROM p
