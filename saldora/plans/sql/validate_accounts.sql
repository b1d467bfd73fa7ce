-- First failing check per request: missing, format, known, repeat (of an earlier valid request).
WITH r AS (SELECT *, regexp_replace("IBAN", '^\s+|\s+$', '', 'g') AS iban_clean FROM account_requests),
c AS (SELECT r.*, CASE
        WHEN "Person" IS NULL OR "Person" = '' OR "Bank" IS NULL OR "Bank" = '' OR "Konto" IS NULL OR "Konto" = ''
             OR "IBAN" IS NULL OR "IBAN" = '' THEN 'missing'
        WHEN NOT regexp_full_match(iban_clean, '[A-Z]{2}[0-9A-Z]{13,32}') THEN 'format'
        WHEN iban_clean IN (SELECT "IBAN" FROM accounts) THEN 'known' END AS reason0
      FROM r),
d AS (SELECT *, CASE WHEN reason0 IS NULL AND row_number() OVER (PARTITION BY iban_clean, reason0 IS NULL
                                                                 ORDER BY requested_at, request_id) > 1
                     THEN 'repeat' ELSE reason0 END AS reason
      FROM c)
SELECT request_id, iban_clean, reason IS NULL AS valid, reason FROM d
