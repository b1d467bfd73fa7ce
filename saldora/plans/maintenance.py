"""Maintenance jobs: account registry, taxonomy, review edits and plan-table change sets.

Jobs that change a table write the next snapshot to ``out_dir`` (a fresh
folder below the session's checkpoint folder when not given) and return it
read back from the written files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.operators import maintenance as M
from saldora.operators.recurrence import category_votes
from saldora.session import work_path
from saldora.sources.schemas import LEDGER, LEDGER_COLUMNS
from saldora.sources.sinks import write_snapshot
from saldora.sources.tables import only_registered, read_table, table_path, unique_rows

#: Per plan table its id and the columns that every item needs.
PLAN_TABLES = {
    "recurring": ("forecast_id", ["amount", "interval_type", "interval_num", "start_date", "status", "variability"]),
    "oneoff": ("oneoff_id", ["amount", "event_date"]),
}


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or work_path(spark, job)


def validate_accounts(spark: SparkSession, base: str) -> DataFrame:
    """A decision per account registration request with the first failing check."""
    out = M.validate_accounts(read_table(spark, base, "account_requests"), read_table(spark, base, "accounts"))
    return out.select("request_id", "iban_clean", "valid", "reason")


def register_accounts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The registry with every valid new request added, written as a new snapshot."""
    reg = M.register_accounts(read_table(spark, base, "account_requests"), read_table(spark, base, "accounts"))
    return write_snapshot(reg, f"{_out(spark, out_dir, 'accounts')}/accounts")


def sync_categories(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The taxonomy with every stripped ledger pair added, written as a new snapshot."""
    ledger = read_table(spark, base, "bookings").select("group", "category")
    tax = M.sync_categories(ledger, read_table(spark, base, "categories"))
    return write_snapshot(tax, f"{_out(spark, out_dir, 'categories')}/categories")


def taxonomy_labels(spark: SparkSession, base: str) -> DataFrame:
    """The combined 'group · category' label of each taxonomy pair and its parse back."""
    return M.taxonomy_labels(read_table(spark, base, "categories"))


def taxonomy_search(spark: SparkSession, base: str, group_re: str = "^(ein|wohn)", category_re: str = "") -> DataFrame:
    """Taxonomy pairs matching case-insensitive regular expressions, in order."""
    return M.taxonomy_search(read_table(spark, base, "categories"), group_re, category_re)


def cascade_options(spark: SparkSession, base: str, chosen_categories: Sequence[str] = ("Sonstiges", "Gebühren"),
                    chosen_groups: Sequence[str] = ("Wohnen",)) -> DataFrame:
    """Consistent filter choices for chosen categories and groups."""
    return M.cascade_options(read_table(spark, base, "categories"), chosen_categories, chosen_groups)


def _ledger_and_edits(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return unique_rows(read_table(spark, base, "bookings")), read_table(spark, base, "booking_edits")


def apply_booking_edits(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The ledger with review edits applied to label, note and flag columns, as a new snapshot."""
    ledger, edits = _ledger_and_edits(spark, base)
    return write_snapshot(M.apply_booking_edits(ledger, edits), f"{_out(spark, out_dir, 'ledger')}/bookings")


def diff_booking_edits(spark: SparkSession, base: str) -> DataFrame:
    """Every ledger cell the review edits change, with old and new value."""
    ledger, edits = _ledger_and_edits(spark, base)
    return M.diff_booking_edits(ledger, edits)


def changed_row_count(diff: DataFrame) -> DataFrame:
    """Number of ledger rows an edit batch changes (one row, ``changed_rows``)."""
    return diff.select("iban", "row_id").distinct().agg(F.count(F.lit(1)).alias("changed_rows"))


def label_backlog(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Label what is still unlabelled after the review edits with its payee's most frequent pair.

    Writes the labelled ledger as a new snapshot (``bookings``) and returns the labels given. The
    bookings stay up for review.
    """
    out = _out(spark, out_dir, "backlog")
    edited = write_snapshot(M.apply_booking_edits(*_ledger_and_edits(spark, base)), f"{out}/edited")
    votes = category_votes(only_registered(edited.select("iban", "applicant", "group", "category"), read_table(spark, base, "accounts")))
    labels = write_snapshot(M.backlog_labels(edited, votes), f"{out}/labels")
    write_snapshot(M.label_rows(edited, labels), f"{out}/bookings")
    return labels


def apply_plan_changes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the waiting changes to rules and one-offs, write both snapshots, and list what changed.

    Returns ``table, item_id, action`` ('inserted', 'updated', 'deleted'); changes without effect are
    written with their reason to ``refused``.
    """
    out, logs, refused = _out(spark, out_dir, "plans"), [], []
    changes = read_table(spark, base, "plan_changes")
    for name, (key, required) in PLAN_TABLES.items():
        before, mine = read_table(spark, base, name), changes.where(F.col("kind") == name)
        after = write_snapshot(M.apply_plan_changes(before, mine, key, required), f"{out}/{name}")
        logs.append(_change_log(name, before, after, key))
        refused.append(M.refused_plan_changes(before, mine, key, required))
    write_snapshot(refused[0].unionByName(refused[1]), f"{out}/refused")
    return logs[0].unionByName(logs[1])


def _change_log(name: str, before: DataFrame, after: DataFrame, key: str, changed_word: str = "updated"
                ) -> DataFrame:
    """``table, item_id, action`` for every key that differs between two snapshots."""
    changed = M.changed_keys(before, after, [key])
    b = before.select(key, F.lit(True).alias("_b"))
    a = after.select(key, F.lit(True).alias("_a"))
    log = changed.join(b, key, "left").join(a, key, "left")
    action = F.when(F.col("_b").isNull(), F.lit("inserted")).when(F.col("_a").isNull(), F.lit("deleted")).otherwise(
        F.lit(changed_word))
    return log.select(F.lit(name).alias("table"), F.col(key).cast("string").alias("item_id"),
                      action.alias("action"))


def upsert_plan_settings(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the waiting changes to inflation rates and saved scenarios and write both snapshots.

    The latest change per group or name counts; one without a rate or parameters is ignored. A saved
    scenario's ``created_at`` is the time of the change. Returns ``table, key, action``.
    """
    out = _out(spark, out_dir, "settings")
    changes = read_table(spark, base, "setting_changes")
    inflation, scenarios = read_table(spark, base, "inflation"), read_table(spark, base, "scenarios")
    rates = M.latest_settings(changes.where("op = 'set_inflation' and annual_pct is not null"), "group")
    named = M.latest_settings(changes.where("op = 'delete_scenario' or (op = 'save_scenario' and params_json is not null)"), "name")
    saved = named.where("op = 'save_scenario'").withColumn("created_at", F.col("changed_at"))
    new_inf = write_snapshot(M.upsert_by_key(inflation, rates, "group"), f"{out}/inflation")
    new_sc = write_snapshot(M.upsert_by_key(scenarios, saved, "name", named.where("op = 'delete_scenario'")), f"{out}/scenarios")
    inf_log = _change_log("inflation", inflation, new_inf, "group", "replaced")
    sc_log = _change_log("scenarios", scenarios, new_sc, "name", "replaced")
    return inf_log.unionByName(sc_log).withColumnRenamed("item_id", "key")


def compact_ledger(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger once without copies, partitioned by year and clustered by account and date.

    Date filters then prune whole year folders, and each file covers a narrow
    range of accounts and days, so Parquet statistics skip most row groups.
    Range partitioning on (year, iban, date, row_id) splits even a very large
    account across tasks. Returns the compacted ledger read back.
    """
    ledger = unique_rows(read_table(spark, base, "bookings"))
    path = table_path(_out(spark, out_dir, "ledger-compact"), "bookings")
    (ledger.repartitionByRange("date_year", "iban", "date", "row_id")
     .sortWithinPartitions("date_year", "iban", "date", "row_id")
     .write.partitionBy("date_year").parquet(path))
    return spark.read.schema(LEDGER).parquet(path).select(*LEDGER_COLUMNS)


COMPACT_LEDGER_SQL = "SELECT DISTINCT * FROM bookings"
