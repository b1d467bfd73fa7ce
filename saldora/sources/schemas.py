"""Declared schemas of every stored table.

Tables are read with these schemas instead of inferring them, so a missing or
mistyped file fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

LEDGER = T.StructType([
    T.StructField("iban", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("entry_date", T.DateType()),
    T.StructField("guessed_entry_date", T.DateType()),
    T.StructField("date_year", T.IntegerType()),
    T.StructField("date_month", T.IntegerType()),
    T.StructField("amount", MONEY),
    T.StructField("saldo", MONEY),
    T.StructField("applicant_name", T.StringType()),
    T.StructField("applicant", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("applicant_iban", T.StringType()),
    T.StructField("bank_reference", T.StringType()),
    T.StructField("end_to_end_reference", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("posting_text", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("group", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("new_entry", T.BooleanType()),
    T.StructField("special", T.BooleanType()),
])

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

ACCOUNTS = T.StructType([
    T.StructField("Person", T.StringType()),
    T.StructField("Bank", T.StringType()),
    T.StructField("Konto", T.StringType()),
    T.StructField("IBAN", T.StringType()),
    T.StructField("Abruf", T.StringType()),
])

ACCOUNT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("Person", T.StringType()),
    T.StructField("Bank", T.StringType()),
    T.StructField("Konto", T.StringType()),
    T.StructField("IBAN", T.StringType()),
    T.StructField("Abruf", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

CATEGORIES = T.StructType([
    T.StructField("group", T.StringType()),
    T.StructField("category", T.StringType()),
])

INFLATION = T.StructType([
    T.StructField("group", T.StringType()),
    T.StructField("annual_pct", T.DoubleType()),
])

SCENARIOS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("params_json", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

#: Parameters a saved scenario may hold; other keys are ignored.
SCENARIO_PARAMS = T.StructType([
    T.StructField("horizon", T.IntegerType()),
    T.StructField("pct_increase", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("include_one", T.BooleanType()),
])

RECURRING = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("applicant", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("group", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("iban", T.StringType()),
    T.StructField("interval_type", T.StringType()),
    T.StructField("interval_num", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("variability", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

RECURRING_COLUMNS = [f.name for f in RECURRING.fields]

ONEOFF = T.StructType([
    T.StructField("oneoff_id", T.LongType()),
    T.StructField("applicant", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("group", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("iban", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("note", T.StringType()),
])

ONEOFF_COLUMNS = [f.name for f in ONEOFF.fields]

FEED_RECORDS = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("iban", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("entry_date", T.DateType()),
    T.StructField("guessed_entry_date", T.DateType()),
    T.StructField("amount", T.StringType()),
    T.StructField("applicant_name", T.StringType()),
    T.StructField("applicant_iban", T.StringType()),
    T.StructField("applicant_bin", T.StringType()),
    T.StructField("bank_reference", T.StringType()),
    T.StructField("end_to_end_reference", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("posting_text", T.StringType()),
    T.StructField("closing_balance", MONEY),
    T.StructField("balance_date", T.DateType()),
])

STATEMENT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("iban", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

BOOKING_EDITS = T.StructType([
    T.StructField("iban", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("edited_at", T.TimestampNTZType()),
    T.StructField("group", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("relation", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("new_entry", T.BooleanType()),
    T.StructField("special", T.BooleanType()),
])

#: Ledger columns a review may change; booking fields stay read-only.
EDITABLE_COLUMNS = ["group", "category", "context", "relation", "note", "new_entry", "special"]

PLAN_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("forecast_id", T.LongType()),
    T.StructField("oneoff_id", T.LongType()),
    T.StructField("set_columns", T.ArrayType(T.StringType())),
    *[f for f in RECURRING.fields if f.name != "forecast_id"],
    ONEOFF["event_date"],
])

SETTING_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("group", T.StringType()),
    T.StructField("annual_pct", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("params_json", T.StringType()),
])

WHAT_IF_VARIANTS = T.StructType([
    T.StructField("variant", T.StringType()),
    T.StructField("forecast_start", T.DateType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("pct_increase", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("include_one", T.BooleanType()),
])

WHAT_IF_ITEMS = T.StructType([
    T.StructField("adjustment_id", T.LongType()),
    T.StructField("variant", T.StringType()),
    T.StructField("forecast_id", T.LongType()),
    T.StructField("oneoff_id", T.LongType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("alternative", MONEY),
])

TABLES = {
    "bookings": LEDGER,
    "accounts": ACCOUNTS,
    "account_requests": ACCOUNT_REQUESTS,
    "categories": CATEGORIES,
    "inflation": INFLATION,
    "scenarios": SCENARIOS,
    "recurring": RECURRING,
    "oneoff": ONEOFF,
    "feed_records": FEED_RECORDS,
    "statement_files": STATEMENT_FILES,
    "booking_edits": BOOKING_EDITS,
    "plan_changes": PLAN_CHANGES,
    "setting_changes": SETTING_CHANGES,
    "what_if_variants": WHAT_IF_VARIANTS,
    "what_if_items": WHAT_IF_ITEMS,
}
