-- 'group · category' when both parts are non-empty, and the split back at the first separator.
WITH l AS (SELECT "group", category,
                  CASE WHEN "group" <> '' AND category <> '' THEN "group" || ' · ' || category END AS label
           FROM categories)
SELECT "group", category, label,
       CASE WHEN label IS NOT NULL THEN substr(label, 1, strpos(label, ' · ') - 1) END AS group_back,
       CASE WHEN label IS NOT NULL THEN substr(label, strpos(label, ' · ') + 3) END AS category_back
FROM l
