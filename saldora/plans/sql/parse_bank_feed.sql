-- Feed records with the first run of '-', digits and '.' of the amount text read as money.
SELECT delivery_id, seq, iban, fetched_at, date, entry_date, guessed_entry_date,
       CAST(TRY_CAST(nullif(regexp_extract(amount, '[-0-9.]+'), '') AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS amount,
       applicant_name, applicant_iban, bank_reference, end_to_end_reference, purpose, posting_text, closing_balance
FROM feed_records
