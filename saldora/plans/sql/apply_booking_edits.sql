-- The ledger without copies, each editable cell replaced by its latest setting edit.
WITH u AS (SELECT DISTINCT * FROM bookings),
e AS (SELECT iban, row_id,
             arg_max("group", edited_at) FILTER (WHERE "group" IS NOT NULL) AS n_group,
             arg_max(category, edited_at) FILTER (WHERE category IS NOT NULL) AS n_category,
             arg_max(context, edited_at) FILTER (WHERE context IS NOT NULL) AS n_context,
             arg_max(relation, edited_at) FILTER (WHERE relation IS NOT NULL) AS n_relation,
             arg_max(note, edited_at) FILTER (WHERE note IS NOT NULL) AS n_note,
             arg_max(new_entry, edited_at) FILTER (WHERE new_entry IS NOT NULL) AS n_new_entry,
             arg_max(special, edited_at) FILTER (WHERE special IS NOT NULL) AS n_special
      FROM booking_edits GROUP BY iban, row_id)
SELECT u.iban, u.row_id, u.date, u.entry_date, u.guessed_entry_date, u.date_year, u.date_month, u.amount, u.saldo,
       u.applicant_name, u.applicant, u.location, u.applicant_iban, u.bank_reference, u.end_to_end_reference,
       u.purpose, u.posting_text, coalesce(e.n_note, u.note) AS note, coalesce(e.n_group, u."group") AS "group",
       coalesce(e.n_category, u.category) AS category, coalesce(e.n_context, u.context) AS context,
       coalesce(e.n_relation, u.relation) AS relation, coalesce(e.n_new_entry, u.new_entry) AS new_entry,
       coalesce(e.n_special, u.special) AS special
FROM u LEFT JOIN e USING (iban, row_id)
