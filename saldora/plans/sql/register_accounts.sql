-- The registry plus every valid request.
WITH r AS (SELECT *, regexp_replace("IBAN", '^\s+|\s+$', '', 'g') AS iban_clean FROM account_requests),
c AS (SELECT r.*, CASE
        WHEN "Person" IS NULL OR "Person" = '' OR "Bank" IS NULL OR "Bank" = '' OR "Konto" IS NULL OR "Konto" = ''
             OR "IBAN" IS NULL OR "IBAN" = '' THEN 'missing'
        WHEN NOT regexp_full_match(iban_clean, '[A-Z]{2}[0-9A-Z]{13,32}') THEN 'format'
        WHEN iban_clean IN (SELECT "IBAN" FROM accounts) THEN 'known' END AS reason0
      FROM r),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iban_clean ORDER BY requested_at, request_id) AS rn
                     FROM c WHERE reason0 IS NULL) WHERE rn = 1)
SELECT "Person", "Bank", "Konto", "IBAN", "Abruf", false AS is_new FROM accounts
UNION ALL
SELECT "Person", "Bank", "Konto", iban_clean, coalesce("Abruf", 'FinTS'), true FROM v
