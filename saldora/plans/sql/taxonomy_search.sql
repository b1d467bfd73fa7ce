-- Taxonomy pairs whose group matches '^(ein|wohn)' case-insensitively, in order.
SELECT "group", category, CAST(row_number() OVER (ORDER BY "group", category) AS INTEGER) AS ord
FROM categories WHERE regexp_matches("group", '(?i)^(ein|wohn)')
