-- Groups owning the chosen categories and categories inside the chosen group.
SELECT DISTINCT 'group' AS kind, "group" AS value FROM categories WHERE category IN ('Sonstiges', 'Gebühren')
UNION ALL
SELECT DISTINCT 'category', category FROM categories WHERE "group" IN ('Wohnen')
