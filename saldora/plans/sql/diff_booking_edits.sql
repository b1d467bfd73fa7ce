-- Editable cells whose latest setting edit differs (NULL-safe) from the stored value.
WITH u AS (SELECT DISTINCT * FROM bookings),
e AS (SELECT iban, row_id,
             arg_max("group", edited_at) FILTER (WHERE "group" IS NOT NULL) AS n_group,
             arg_max(category, edited_at) FILTER (WHERE category IS NOT NULL) AS n_category,
             arg_max(context, edited_at) FILTER (WHERE context IS NOT NULL) AS n_context,
             arg_max(relation, edited_at) FILTER (WHERE relation IS NOT NULL) AS n_relation,
             arg_max(note, edited_at) FILTER (WHERE note IS NOT NULL) AS n_note,
             arg_max(new_entry, edited_at) FILTER (WHERE new_entry IS NOT NULL) AS n_new_entry,
             arg_max(special, edited_at) FILTER (WHERE special IS NOT NULL) AS n_special
      FROM booking_edits GROUP BY iban, row_id),
j AS (SELECT u.*, e.* EXCLUDE (iban, row_id) FROM u JOIN e USING (iban, row_id)),
cells AS (
  SELECT iban, row_id, 'group' AS "column", "group" AS old_value, coalesce(n_group, "group") AS new_value FROM j
  UNION ALL SELECT iban, row_id, 'category', category, coalesce(n_category, category) FROM j
  UNION ALL SELECT iban, row_id, 'context', context, coalesce(n_context, context) FROM j
  UNION ALL SELECT iban, row_id, 'relation', relation, coalesce(n_relation, relation) FROM j
  UNION ALL SELECT iban, row_id, 'note', note, coalesce(n_note, note) FROM j
  UNION ALL SELECT iban, row_id, 'new_entry', CAST(new_entry AS VARCHAR),
                   CAST(coalesce(n_new_entry, new_entry) AS VARCHAR) FROM j
  UNION ALL SELECT iban, row_id, 'special', CAST(special AS VARCHAR), CAST(coalesce(n_special, special) AS VARCHAR)
            FROM j)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
