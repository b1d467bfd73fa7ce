-- The taxonomy plus every stripped, non-empty ledger pair not yet present.
WITH p AS (SELECT DISTINCT regexp_replace("group", '^\s+|\s+$', '', 'g') AS "group",
                           regexp_replace(category, '^\s+|\s+$', '', 'g') AS category
           FROM bookings WHERE "group" IS NOT NULL AND category IS NOT NULL)
SELECT "group", category, false AS is_new FROM categories
UNION ALL
SELECT "group", category, true FROM p
WHERE "group" <> '' AND category <> ''
  AND NOT EXISTS (SELECT 1 FROM categories c WHERE c."group" = p."group" AND c.category = p.category)
