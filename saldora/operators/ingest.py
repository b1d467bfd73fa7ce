"""Import of bank-feed deliveries and statement files into the ledger.

Both pipelines are one lazy plan per run:

* feed: type amounts, reconcile dates, set aside records older than the
  account's fetch start, drop bookings already stored or already delivered,
  number the survivors, rebuild balances from the delivery's closing balance,
  split counterparties and label them from the ledger's category votes;
* statements: parse files, drop rows already stored or in an earlier file,
  number the survivors (oldest line first) and label them.

Duplicate checks are aggregates and anti/semi joins keyed by (iban, key):
"already delivered" compares each record with the earliest delivery that
carried its key, so no delivery is ever paired with all earlier ones.
Row numbering counts survivors per (iban, delivery or file) and offsets
them by the counts of earlier deliveries, so no window holds a whole account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.functions.labels import DEFAULT_CONTEXT, DEFAULT_RELATION, split_counterparty
from saldora.operators.ordering import ordered_position
from saldora.sources.schemas import LEDGER_COLUMNS, MONEY

#: Days of overlap a new fetch re-reads before the account's latest booking.
FETCH_OVERLAP_DAYS = 28
EPOCH = dt.date(1970, 1, 1)


def import_bounds(ledger: DataFrame, ibans: DataFrame) -> DataFrame:
    """Per iban in ``ibans``: ``last_date``, ``fetch_start`` (last date - 28 days, else 1970-01-01)
    and ``next_row_id`` (max row_id + 1, else 0)."""
    agg = ledger.groupBy("iban").agg(F.max("date").alias("last_date"), F.max("row_id").alias("_max_id"))
    out = ibans.join(agg, "iban", "left")
    return out.select(
        "iban", "last_date",
        F.coalesce(F.date_sub("last_date", FETCH_OVERLAP_DAYS), F.lit(EPOCH)).alias("fetch_start"),
        F.coalesce(F.col("_max_id") + 1, F.lit(0)).cast("long").alias("next_row_id"))


def reconcile_dates(feed: DataFrame) -> DataFrame:
    """Adds ``mismatch``, ``entry_date_used`` and replaces ``date`` / ``date_year`` / ``date_month``.

    The guessed entry date wins when it differs (NULL-safe) from the bank's;
    the booking date is the earlier non-NULL of date and that entry date.
    """
    mismatch = ~F.col("entry_date").eqNullSafe(F.col("guessed_entry_date"))
    used = F.when(mismatch, F.col("guessed_entry_date")).otherwise(F.col("entry_date"))
    out = feed.withColumns({"mismatch": mismatch, "entry_date_used": used})
    out = out.withColumn("date", F.least(F.col("date"), F.col("entry_date_used")))
    return out.withColumns({"date_year": F.year("date"), "date_month": F.month("date")})


def normalize_counterparty(df: DataFrame, name: str = "applicant_name") -> DataFrame:
    """Adds lowercased ``applicant`` and ``location`` split at the first '/'."""
    applicant, location = split_counterparty(F.col(name))
    return df.withColumns({"applicant": applicant, "location": location})


def _reference_key(df: DataFrame) -> DataFrame:
    return df.withColumns({f"_k_{c}": F.coalesce(F.col(c), F.lit("")) for c in
                           ("bank_reference", "applicant_iban", "purpose")})


REFERENCE_KEY = ["_k_bank_reference", "_k_applicant_iban", "_k_purpose"]


def _first_units(rows: DataFrame, earlier: DataFrame | None, key: list[str], unit: list[str]) -> DataFrame:
    """Per key the first unit (delivery or file, in the order of ``unit``) that held it, as ``_first``."""
    rows = rows.select(*key, *unit)
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*key, *unit))
    return rows.groupBy(*key).agg(F.min(F.struct(*unit)).alias("_first"))


def flag_reference_duplicates(feed: DataFrame, ledger: DataFrame, bounds: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Adds ``duplicate``: the (bank_reference, applicant_iban, purpose) key, NULL as '', is
    already in the account's ledger on or after its fetch start, or arrived in an earlier
    delivery (by fetched_at, delivery_id) of the same account.

    ``feed`` needs ``iban, delivery_id, fetched_at`` and the key columns; ``earlier`` holds the same
    of records that were processed before, and isn't judged again.
    """
    f = _reference_key(feed)
    hist = _reference_key(ledger.join(bounds.select("iban", "fetch_start"), "iban"))
    hist = hist.where(F.col("date") >= F.col("fetch_start")).select("iban", *REFERENCE_KEY).distinct()
    hist = hist.withColumn("_in_ledger", F.lit(True))
    first = _first_units(f, earlier if earlier is None else _reference_key(earlier), ["iban", *REFERENCE_KEY], ["fetched_at", "delivery_id"])
    out = f.join(hist, ["iban", *REFERENCE_KEY], "left").join(first, ["iban", *REFERENCE_KEY], "left")
    earlier = F.col("_first") < F.struct("fetched_at", "delivery_id")
    out = out.withColumn("duplicate", F.coalesce(F.col("_in_ledger"), F.lit(False)) | earlier)
    return out.drop("_in_ledger", "_first", *REFERENCE_KEY)


CONTENT_KEY = ["date", "amount", "_k_purpose"]


def _content_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_k_purpose", F.coalesce(F.col("purpose"), F.lit("")))


def flag_content_duplicates(rows: DataFrame, ledger: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Adds ``duplicate`` to parsed statement rows: (date, amount, purpose or '') already in the
    account's ledger, or in an earlier file (by uploaded_at, file_id) of the same account.

    A ledger row with an equal key has the row's own date, which is never before
    the earliest date of the row's file, so the ledger side is a plain semi-join on the key.
    ``earlier`` holds ``iban, uploaded_at, file_id`` and the key columns of rows that were processed before.
    """
    r = _content_key(rows)
    # Ledger rows before the earliest parsed date are left out before keys are shuffled, once; only keys of parsed rows are kept.
    low = r.select(F.min("date")).scalar()
    key = ["iban", *CONTENT_KEY]
    hist = r.select(*key).distinct().join(_content_key(ledger.where(F.col("date") >= low)).select(*key), key, "left_semi")
    hist = hist.withColumn("_in_ledger", F.lit(True))
    first = _first_units(r, earlier if earlier is None else _content_key(earlier), ["iban", *CONTENT_KEY], ["uploaded_at", "file_id"])
    out = r.join(hist, ["iban", *CONTENT_KEY], "left").join(first, ["iban", *CONTENT_KEY], "left")
    earlier = F.col("_first") < F.struct("uploaded_at", "file_id")
    out = out.withColumn("duplicate", F.coalesce(F.col("_in_ledger"), F.lit(False)) | earlier)
    return out.drop("_in_ledger", "_first", "_k_purpose")


def auto_categorize(df: DataFrame, votes: DataFrame) -> DataFrame:
    """Adds ``group`` and ``category`` of the applicant's winning vote (NULL when unknown)."""
    v = votes.select(F.col("applicant").alias("_va"), F.col("group").alias("_vg"), F.col("category").alias("_vc"))
    out = df.join(v, df["applicant"] == v["_va"], "left")
    return out.withColumns({"group": F.col("_vg"), "category": F.col("_vc")}).drop("_va", "_vg", "_vc")


def reconstruct_balance(df: DataFrame) -> DataFrame:
    """``saldo`` = the delivery's closing balance minus the amounts of all later-seq records
    of the same delivery (NULL as 0), rounded to cents."""
    later = Window.partitionBy("delivery_id").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = F.coalesce(F.sum(F.coalesce(F.col("amount"), F.lit(0))).over(later), F.lit(0))
    return df.withColumn("saldo", F.round(F.col("closing_balance") - after, 2).cast(MONEY))


def assign_row_ids(df: DataFrame, bounds: DataFrame, unit: list[str], unit_order: list[Column],
                   within: list[Column]) -> DataFrame:
    """``row_id`` = the account's next free id + position among its rows in processing order.

    Processing order is ``unit_order`` (deliveries or files) then ``within``.
    """
    numbered = ordered_position(df, bucket_keys=unit, bucket_order=unit_order, within_order=within,
                                partition_by=["iban"], name="_pos")
    numbered = numbered.join(bounds.select("iban", "next_row_id"), "iban", "left")
    return numbered.withColumn(
        "row_id", (F.coalesce(F.col("next_row_id"), F.lit(0)) + F.col("_pos") - 1).cast("long")).drop(
        "_pos", "next_row_id")


def stamp_import_defaults(df: DataFrame) -> DataFrame:
    """Labels every new booking gets: context 'Alltag', relation 'Familie', awaiting review."""
    return df.withColumns({"context": F.lit(DEFAULT_CONTEXT), "relation": F.lit(DEFAULT_RELATION),
                           "new_entry": F.lit(True), "special": F.lit(False), "note": F.lit(None).cast("string")})


def feed_candidates(parsed_feed: DataFrame, ledger: DataFrame, bounds: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Feed records with reconciled dates and their fate: ``set_aside`` (dated before the
    fetch start) and ``duplicate`` (already stored or delivered)."""
    rec = reconcile_dates(parsed_feed).join(bounds.select("iban", "fetch_start", "next_row_id"), "iban", "left")
    rec = rec.withColumn("fetch_start", F.coalesce(F.col("fetch_start"), F.lit(EPOCH)))
    rec = rec.withColumn("set_aside", F.coalesce(F.col("date") < F.col("fetch_start"), F.lit(False)))
    return flag_reference_duplicates(rec, ledger, bounds, earlier)


def import_feed_rows(candidates: DataFrame, bounds: DataFrame, votes: DataFrame) -> DataFrame:
    """New ledger rows from classified feed records (survivors only), in ledger columns."""
    keep = candidates.where(~F.col("set_aside") & ~F.col("duplicate")).drop("next_row_id")
    keep = assign_row_ids(keep, bounds, ["fetched_at", "delivery_id"],
                          [F.col("fetched_at"), F.col("delivery_id")], [F.col("seq")])
    keep = reconstruct_balance(keep)
    keep = normalize_counterparty(keep)
    keep = auto_categorize(keep, votes)
    keep = stamp_import_defaults(keep).withColumn("entry_date", F.col("entry_date_used"))
    return keep.select(*LEDGER_COLUMNS)


def statement_dates(parsed: DataFrame) -> DataFrame:
    """Parsed statement rows with their ledger dates."""
    return parsed.withColumns({
        "guessed_entry_date": F.col("entry_date"),
        "date": F.least(F.col("booking_date"), F.col("entry_date")),
    })


def statement_candidates(parsed: DataFrame, files: DataFrame, ledger: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Parsed statement rows with ledger dates and their ``duplicate`` flag."""
    rows = parsed.join(files.select("file_id", "uploaded_at"), "file_id")
    return flag_content_duplicates(statement_dates(rows), ledger, earlier)


def import_statement_rows(candidates: DataFrame, bounds: DataFrame, votes: DataFrame) -> DataFrame:
    """New ledger rows from classified statement rows; within a file the oldest line comes first."""
    keep = candidates.where(~F.col("duplicate"))
    keep = assign_row_ids(keep, bounds, ["uploaded_at", "file_id"],
                          [F.col("uploaded_at"), F.col("file_id")], [F.col("line_no").desc()])
    applicant, location = split_counterparty(F.coalesce(F.col("applicant_name"), F.lit("")))
    keep = keep.withColumns({"applicant": applicant, "location": location,
                             "date_year": F.year("date"), "date_month": F.month("date"),
                             "applicant_iban": F.lit(None).cast("string"),
                             "bank_reference": F.lit(None).cast("string"),
                             "end_to_end_reference": F.lit(None).cast("string")})
    keep = auto_categorize(keep, votes)
    keep = stamp_import_defaults(keep)
    return keep.select(*LEDGER_COLUMNS)


def feed_summary(candidates: DataFrame) -> DataFrame:
    """Per delivery: rows read, set aside, duplicates and new rows."""
    return candidates.groupBy(F.col("delivery_id").alias("unit_id"), "iban").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if("set_aside").alias("set_aside"),
        F.count_if(~F.col("set_aside") & F.col("duplicate")).alias("duplicates"),
        F.count_if(~F.col("set_aside") & ~F.col("duplicate")).alias("rows_new"),
    ).select(F.lit("feed").alias("source"), "unit_id", "iban", "rows_read", "set_aside", "duplicates", "rows_new")


def statement_summary(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per statement file (files without a header included): rows read, duplicates and new rows."""
    counts = candidates.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if("duplicate").alias("duplicates"),
        F.count_if(~F.col("duplicate")).alias("rows_new"))
    out = files.select("file_id", "iban").join(counts, "file_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(F.lit("statement").alias("source"), F.col("file_id").alias("unit_id"), "iban",
                      F.coalesce("rows_read", zero).alias("rows_read"), zero.alias("set_aside"),
                      F.coalesce("duplicates", zero).alias("duplicates"), F.coalesce("rows_new", zero).alias("rows_new"))
