"""Import jobs: type and check landed bank data, and turn it into new ledger rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.functions import dates as D
from saldora.operators import ingest, recurrence
from saldora.session import ensure_checkpoint_dir, work_path
from saldora.sources import bank_files
from saldora.sources.sinks import append_ledger as _append
from saldora.sources.sinks import conform_to_ledger, export_csv, location_exists, single_writer, write_snapshot
from saldora.sources.tables import only_registered, read_ledger, read_table, table_path, unique_rows


def parse_bank_feed(spark: SparkSession, base: str) -> DataFrame:
    """Landed feed records with the amount text parsed to money."""
    feed = read_table(spark, base, "feed_records")
    return bank_files.parse_bank_feed(feed).select(*bank_files.FEED_COLUMNS)


def normalize_counterparty(spark: SparkSession, base: str) -> DataFrame:
    """Each feed record's counterparty split into lowercased payee and location."""
    feed = read_table(spark, base, "feed_records").select("delivery_id", "seq", "applicant_name")
    return ingest.normalize_counterparty(feed).select("delivery_id", "seq", "applicant", "location")


def reconcile_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each feed record's entry date, mismatch flag and booking date with year and month."""
    feed = read_table(spark, base, "feed_records").select(
        "delivery_id", "seq", "date", "entry_date", "guessed_entry_date")
    return ingest.reconcile_dates(feed).select("delivery_id", "seq", "mismatch", "entry_date_used", "date",
                                               "date_year", "date_month")


def reconstruct_balance(spark: SparkSession, base: str) -> DataFrame:
    """Balance after each record of a delivery, rebuilt from the delivery's closing balance."""
    feed = bank_files.parse_bank_feed(read_table(spark, base, "feed_records").select(
        "delivery_id", "seq", "amount", "closing_balance"))
    return ingest.reconstruct_balance(feed).select("delivery_id", "seq", "amount", "saldo")


def _ledger(spark: SparkSession, base: str, parts: str | None = None) -> DataFrame:
    """The stored ledger, with what earlier imports appended to ``parts``."""
    if parts and location_exists(spark, parts):
        return read_table(spark, base, "bookings").unionByName(read_ledger(spark, parts))
    return read_table(spark, base, "bookings")


def import_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Per registered account: latest booking date, next fetch start and next free row id."""
    ibans = read_table(spark, base, "accounts").select(F.col("IBAN").alias("iban")).distinct()
    out = ingest.import_bounds(_ledger(spark, base).select("iban", "row_id", "date"), ibans)
    return out.select(F.col("iban").alias("IBAN"), "last_date", "fetch_start", "next_row_id")


def _feed_bounds(spark: SparkSession, base: str, feed: DataFrame) -> DataFrame:
    return ingest.import_bounds(_ledger(spark, base).select("iban", "row_id", "date"),
                                feed.select("iban").distinct())


def dedup_by_reference(spark: SparkSession, base: str) -> DataFrame:
    """Feed records already stored (since the fetch start) or already delivered earlier."""
    feed = read_table(spark, base, "feed_records")
    bounds = _feed_bounds(spark, base, feed)
    flagged = ingest.flag_reference_duplicates(feed, _ledger(spark, base), bounds)
    return flagged.select("delivery_id", "seq", "iban", "duplicate")


def _votes(spark: SparkSession, base: str, parts: str | None = None, payees: DataFrame | None = None) -> DataFrame:
    """Category votes of all stored bookings, those that earlier imports appended included; only for ``payees`` if given."""
    voters = _ledger(spark, base, parts).where(recurrence.voting()).select("iban", "row_id", "applicant", "group", "category")
    if payees is not None:
        voters = voters.join(payees, "applicant", "left_semi")
    return recurrence.category_votes(unique_rows(only_registered(voters, read_table(spark, base, "accounts"))))


def auto_categorize(spark: SparkSession, base: str) -> DataFrame:
    """Feed records labelled with their payee's most frequent ledger group and category."""
    feed = ingest.normalize_counterparty(
        read_table(spark, base, "feed_records").select("delivery_id", "seq", "applicant_name"))
    return ingest.auto_categorize(feed, _votes(spark, base)).select(
        "delivery_id", "seq", "applicant", "group", "category")


@dataclass
class ImportRun:
    """An import run: the judged records or statement rows, each account's bounds, and how survivors become ledger rows."""

    candidates: DataFrame
    bounds: DataFrame
    to_rows: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]
    votes: DataFrame | None = None
    files: DataFrame | None = None

    def payees(self) -> DataFrame:
        """Payees of the new rows, the only ones whose category votes count."""
        new = self.candidates.where(~F.col("duplicate"))
        return ingest.normalize_counterparty(new.select(F.coalesce("applicant_name", F.lit("")).alias("applicant_name"))).select("applicant").distinct()

    @property
    def rows(self) -> DataFrame:
        return self.to_rows(self.candidates, self.bounds, self.votes)

    def summary(self) -> DataFrame:
        return self.summarize(self.candidates)

    def rejected(self) -> DataFrame:
        """Uploaded files without a header line."""
        return bank_files.rejected_statement_files(self.files)


def plan_feed_import(spark: SparkSession, feed: DataFrame, ledger: DataFrame, votes: DataFrame | None = None) -> ImportRun:
    """The feed import as one plan over landed records and a ledger.

    The per-account bounds (one row per account) are checkpointed once; their
    earliest fetch start then bounds the duplicate history as a literal date,
    so that read is pruned at the scan instead of only after the join.
    """
    ensure_checkpoint_dir(spark)
    bounds = ingest.import_bounds(ledger.select("iban", "row_id", "date"), feed.select("iban").distinct())
    bounds = bounds.checkpoint(eager=True)
    since = bounds.agg(F.min("fetch_start")).first()[0]
    history = ledger.where(D.booked_between(since, None)) if since is not None else ledger
    candidates = ingest.feed_candidates(bank_files.parse_bank_feed(feed), history, bounds)
    return ImportRun(candidates, bounds, ingest.import_feed_rows, ingest.feed_summary, votes)


def _feed_import(spark: SparkSession, base: str) -> ImportRun:
    return plan_feed_import(spark, read_table(spark, base, "feed_records"), _ledger(spark, base), _votes(spark, base))


def _persist_and_append(spark: SparkSession, base: str, run: ImportRun, folder: str, ledger_path: str) -> DataFrame:
    """Write the judged records once, and from them the new rows and the run's report; append the rows to the ledger location.

    Returns the written rows.
    """
    run = replace(run, candidates=write_snapshot(run.candidates, f"{folder}/judged"))
    run = replace(run, votes=_votes(spark, base, ledger_path, run.payees()))
    written = write_snapshot(conform_to_ledger(run.rows), f"{folder}/batch")
    write_snapshot(run.summary(), f"{folder}/summary")
    if run.files is not None:
        write_snapshot(run.rejected(), f"{folder}/rejected")
    _append(written, ledger_path)
    return written


def import_feed_batch(spark: SparkSession, base: str, ledger_path: str | None = None, report_dir: str | None = None) -> DataFrame:
    """New ledger rows from all landed feed deliveries, appended to ``ledger_path``.

    Rows that earlier runs appended there count as stored, so a repeated run adds
    nothing. ``report_dir`` gets the new rows (``batch``) and, per delivery, the rows read,
    set aside, dropped and added (``summary``).
    """
    folder = report_dir or work_path(spark, "feed-import")
    ledger_path = ledger_path or f"{folder}/ledger-additions"
    with single_writer(spark, ledger_path):
        run = plan_feed_import(spark, read_table(spark, base, "feed_records"), _ledger(spark, base, ledger_path))
        return _persist_and_append(spark, base, run, folder, ledger_path)


def export_import_preview(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The rows a feed import would add, written as CSV for review; the ledger is untouched."""
    cols = ["iban", "row_id", "date", "amount", "saldo", "applicant_name", "applicant", "location", "purpose",
            "posting_text", "group", "category"]
    out_dir = out_dir or work_path(spark, "import-preview")
    return export_csv(_feed_import(spark, base).rows.select(*cols), f"{out_dir}/preview")


def append_ledger(spark: SparkSession, base: str, ledger_parts: str | None = None) -> DataFrame:
    """The ledger after appending the feed import: stored rows as they are, then the new rows.

    The stored snapshot is never rewritten; new rows go to an appended-parts folder
    and the ledger is read as snapshot plus parts.
    """
    parts = ledger_parts or f"{work_path(spark, 'ledger')}/parts"
    import_feed_batch(spark, base, parts)
    return read_ledger(spark, [table_path(base, "bookings"), parts])


def parse_bank_statements(spark: SparkSession, base: str) -> DataFrame:
    """Typed booking rows of every uploaded statement file."""
    return bank_files.parse_bank_statements(read_table(spark, base, "statement_files"))


def rejected_statement_files(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded files without a header line, listed instead of failing the job."""
    return bank_files.rejected_statement_files(read_table(spark, base, "statement_files"))


def _statement_candidates(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, base, "statement_files")
    parsed = bank_files.parse_bank_statements(files)
    return files, ingest.statement_candidates(parsed, files, _ledger(spark, base))


def dedup_by_content(spark: SparkSession, base: str) -> DataFrame:
    """Parsed statement rows whose date, amount and purpose are already stored or in an earlier file."""
    _, cand = _statement_candidates(spark, base)
    return cand.select("file_id", "line_no", "iban", "date", "duplicate")


def plan_statement_import(spark: SparkSession, files: DataFrame, ledger: DataFrame, votes: DataFrame | None = None) -> ImportRun:
    """The statement import as one lazy plan over uploaded files and a ledger."""
    candidates = ingest.statement_candidates(bank_files.parse_bank_statements(files), files, ledger)
    bounds = ingest.import_bounds(ledger.select("iban", "row_id", "date"), files.select("iban").distinct())
    return ImportRun(candidates, bounds, ingest.import_statement_rows, partial(ingest.statement_summary, files), votes, files)


def import_csv_statements(spark: SparkSession, base: str, ledger_path: str | None = None, report_dir: str | None = None) -> DataFrame:
    """New ledger rows from all uploaded statement files, appended to ``ledger_path``.

    Works as :func:`import_feed_batch`; ``report_dir`` also lists files without a header (``rejected``).
    """
    folder = report_dir or work_path(spark, "statement-import")
    ledger_path = ledger_path or f"{folder}/ledger-additions"
    with single_writer(spark, ledger_path):
        run = plan_statement_import(spark, read_table(spark, base, "statement_files"), _ledger(spark, base, ledger_path))
        return _persist_and_append(spark, base, run, folder, ledger_path)


def refresh_ledger(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """The regular import run: first all new feed deliveries, then all new statement files; returns the whole ledger.

    ``location`` keeps what runs add: the appended bookings (``rows``), the deliveries and files
    already processed, which later runs skip, and each run's reports. Statements are judged on the
    ledger with the feed's bookings. If a run is lost after appending and before noting its
    deliveries, the next one finds their bookings stored already.
    """
    location = location or work_path(spark, "ledger-refresh")
    rows = f"{location}/rows"
    sources = {"feed_records": ("delivery_id", plan_feed_import), "statement_files": ("file_id", plan_statement_import)}
    with single_writer(spark, location):
        for table, (key, plan) in sources.items():
            landed, done = read_table(spark, base, table), f"{location}/processed/{table}"
            if location_exists(spark, done):
                landed = landed.join(spark.read.parquet(done), key, "left_anti")
            keys = landed.select(key).distinct()
            if keys.isEmpty():
                continue
            folder = f"{location}/reports/{table}-{uuid.uuid4().hex[:12]}"
            keys = write_snapshot(keys, f"{folder}/processed")
            run = plan(spark, landed.join(keys, key, "left_semi"), _ledger(spark, base, rows))
            _persist_and_append(spark, base, run, folder, rows)
            keys.write.mode("append").parquet(done)
    return unique_rows(_ledger(spark, base, rows))


def import_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery and per statement file: rows read, set aside, duplicates and new rows."""
    feed = _feed_import(spark, base).summary()
    files, cand = _statement_candidates(spark, base)
    return feed.unionByName(ingest.statement_summary(files, cand))
