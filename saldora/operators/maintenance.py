"""Table maintenance as batch change sets: registry, taxonomy, review edits and plans.

Each job is a join of the current table with a change set, producing the
next snapshot; nothing is edited in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.functions.labels import split_taxonomy_label, taxonomy_label
from saldora.operators.ordering import numbered
from saldora.operators.planning import with_next_ids
from saldora.operators.recurrence import first_per_key
from saldora.sources.bank_files import WHITESPACE
from saldora.sources.schemas import EDITABLE_COLUMNS, LEDGER_COLUMNS

#: A structurally valid IBAN: two capital letters, then 13 to 32 capitals or digits (no checksum).
IBAN_PATTERN = r"\A[A-Z]{2}[0-9A-Z]{13,32}\z"


def strip(col: Column) -> Column:
    """Leading and trailing white space removed (inner spaces stay)."""
    return F.regexp_replace(col, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def _blank(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == "")


def validate_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """One decision per request: ``request_id, iban_clean, valid, reason``.

    The reason is the first failing check: 'missing' (a required field NULL
    or ''), 'format', 'known' (already registered) or 'repeat' (an earlier
    valid request, by requested_at then request_id, had the same IBAN).
    """
    r = requests.withColumn("iban_clean", strip(F.col("IBAN")))
    known = accounts.select(F.col("IBAN").alias("_known")).distinct()
    r = r.join(known, r["iban_clean"] == known["_known"], "left")
    reason = (F.when(_blank("Person") | _blank("Bank") | _blank("Konto") | _blank("IBAN"), F.lit("missing"))
              .when(~F.col("iban_clean").rlike(IBAN_PATTERN), F.lit("format"))
              .when(F.col("_known").isNotNull(), F.lit("known")))
    r = r.withColumn("reason", reason)
    # Only requests that passed so far compete; the first of each IBAN is one small aggregate.
    first = r.where(F.col("reason").isNull()).groupBy(F.col("iban_clean").alias("_iban")).agg(
        F.min(F.struct("requested_at", "request_id"))["request_id"].alias("_first"))
    r = r.join(first, r["iban_clean"] == first["_iban"], "left")
    r = r.withColumn("reason", F.when(F.col("reason").isNull() & (F.col("request_id") != F.col("_first")),
                                      F.lit("repeat")).otherwise(F.col("reason")))
    return r.select("request_id", "iban_clean", F.col("reason").isNull().alias("valid"), "reason",
                    "Person", "Bank", "Konto", "Abruf")


def register_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """The new registry: existing rows (``is_new`` false) plus each valid request."""
    accepted = validate_accounts(requests, accounts).where("valid")
    new = accepted.select("Person", "Bank", "Konto", F.col("iban_clean").alias("IBAN"),
                          F.coalesce(F.col("Abruf"), F.lit("FinTS")).alias("Abruf"), F.lit(True).alias("is_new"))
    old = accounts.select("Person", "Bank", "Konto", "IBAN", "Abruf", F.lit(False).alias("is_new"))
    return old.unionByName(new)


def sync_categories(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """The new taxonomy: stored pairs (``is_new`` false) plus stripped ledger pairs not yet present."""
    pairs = ledger.where(F.col("group").isNotNull() & F.col("category").isNotNull()).select(
        strip(F.col("group")).alias("group"), strip(F.col("category")).alias("category"))
    pairs = pairs.where((F.col("group") != "") & (F.col("category") != "")).distinct()
    new = pairs.join(categories, ["group", "category"], "left_anti").withColumn("is_new", F.lit(True))
    return categories.select("group", "category", F.lit(False).alias("is_new")).unionByName(new)


def taxonomy_labels(categories: DataFrame) -> DataFrame:
    """'group · category' labels and their parse back into the two parts."""
    out = categories.withColumn("label", taxonomy_label(F.col("group"), F.col("category")))
    g, c = split_taxonomy_label(F.col("label"))
    return out.select("group", "category", "label", g.alias("group_back"), c.alias("category_back"))


def taxonomy_search(categories: DataFrame, group_re: str = "", category_re: str = "") -> DataFrame:
    """Taxonomy rows whose group and category match case-insensitive regular expressions (search)."""
    out = categories
    if group_re:
        out = out.where(F.col("group").rlike("(?iu)" + group_re))
    if category_re:
        out = out.where(F.col("category").rlike("(?iu)" + category_re))
    return numbered(out, ["group", "category"], name="ord").withColumn("ord", F.col("ord").cast("int"))


def cascade_options(categories: DataFrame, chosen_categories: Sequence[str] = (),
                    chosen_groups: Sequence[str] = ()) -> DataFrame:
    """Groups owning the chosen categories and categories inside the chosen groups (all without a choice)."""
    g = categories
    if chosen_categories:
        g = g.where(F.col("category").isin(list(chosen_categories)))
    c = categories
    if chosen_groups:
        c = c.where(F.col("group").isin(list(chosen_groups)))
    return (g.select(F.lit("group").alias("kind"), F.col("group").alias("value")).distinct()
            .unionByName(c.select(F.lit("category").alias("kind"), F.col("category").alias("value")).distinct()))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Per (iban, row_id) and editable column, the value of the latest edit that sets it.

    NULL means "not edited"; '' is a value. Exact duplicate edits agree, so they act once.
    """
    return edits.groupBy("iban", "row_id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("edited_at"))).alias(f"_new_{c}")
        for c in EDITABLE_COLUMNS])


def apply_booking_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """The edited ledger: each editable cell takes its latest edit, all other columns unchanged.

    Edits of rows missing from the ledger are ignored (left join from the ledger).
    """
    out = ledger.join(latest_edits(edits), ["iban", "row_id"], "left")
    out = out.withColumns({c: F.coalesce(F.col(f"_new_{c}"), F.col(c)) for c in EDITABLE_COLUMNS})
    return out.select(*LEDGER_COLUMNS)


def diff_booking_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Every editable cell the edits change: ``iban, row_id, column, old_value, new_value`` (NULL-safe)."""
    cols = ["iban", "row_id", *EDITABLE_COLUMNS]
    joined = ledger.select(*cols).join(latest_edits(edits), ["iban", "row_id"], "inner")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("old_value"),
                 F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast("string").alias("new_value"))
        for c in EDITABLE_COLUMNS])
    out = joined.select("iban", "row_id", F.explode(cells).alias("cell")).select("iban", "row_id", "cell.*")
    return out.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def backlog_labels(ledger: DataFrame, votes: DataFrame) -> DataFrame:
    """Label pairs for bookings that have neither group nor category and whose payee was voted on.

    A booking with only one of them NULL, or with '' in either, was labelled or cleared on purpose.
    """
    open_rows = ledger.where(F.col("group").isNull() & F.col("category").isNull())
    return open_rows.select("iban", "row_id", "applicant").join(votes.select("applicant", "group", "category"), "applicant").select(
        "iban", "row_id", "applicant", "group", "category")


def label_rows(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """The ledger with the group and category of ``labels`` in the rows they name; all else stays."""
    new = labels.select("iban", "row_id", F.col("group").alias("_g"), F.col("category").alias("_c"), F.lit(True).alias("_new"))
    out = ledger.join(new, ["iban", "row_id"], "left")
    return out.withColumns({"group": F.when(F.col("_new"), F.col("_g")).otherwise(F.col("group")),
                            "category": F.when(F.col("_new"), F.col("_c")).otherwise(F.col("category"))}).select(*LEDGER_COLUMNS)


def _missing(columns: Sequence[str]) -> Column:
    """Whether a new item lacks its payee, a non-zero amount or another required value."""
    empty = [F.col(c).isNull() for c in columns]
    return reduce(lambda a, b: a | b, empty, F.coalesce(F.col("applicant") == "", F.lit(True)) | F.coalesce(F.col("amount") == 0, F.lit(True)))


def apply_plan_changes(table: DataFrame, changes: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """Next snapshot of a plan table after deletes, partial updates and inserts.

    ``changes`` holds ``change_id``, ``changed_at``, ``op`` ('insert', 'update', 'delete'), ``key``,
    ``set_columns`` and the table's columns. Delete beats update, whichever came first. An update
    sets the columns it names, a NULL clears them; the latest one per column wins. ``required``
    columns are never cleared. Inserts need a payee and a non-zero amount and get ids after the
    greatest one, in the order of their time.
    """
    kept = table.join(changes.where(F.col("op") == "delete").select(key).distinct(), key, "left_anti")
    columns = [c for c in table.columns if c != key]
    at = F.struct("changed_at", "change_id")
    sets = {c: F.array_contains("set_columns", c) & (F.col(c).isNotNull() if c in required else F.lit(True)) for c in columns}
    latest = changes.where(F.col("op") == "update").groupBy(key).agg(
        *[F.max_by(F.struct(F.col(c).alias("value")), F.when(sets[c], at)).alias(f"_u_{c}") for c in columns])
    kept = kept.join(latest, key, "left").withColumns(
        {c: F.when(F.col(f"_u_{c}").isNotNull(), F.col(f"_u_{c}")["value"]).otherwise(F.col(c)) for c in columns})
    new = changes.where((F.col("op") == "insert") & ~_missing(required))
    new = with_next_ids(new, key, table, ["changed_at", "change_id"])
    return kept.select(*table.columns).unionByName(new.select(*table.columns))


def refused_plan_changes(table: DataFrame, changes: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """Changes without effect and why: inserts that lack a value, and changes of items that the plan doesn't have."""
    inserts = changes.where((F.col("op") == "insert") & _missing(required)).select("change_id", F.lit("missing value").alias("reason"))
    others = changes.where(F.col("op") != "insert").join(table.select(key), key, "left_anti")
    return inserts.unionByName(others.select("change_id", F.lit("unknown item").alias("reason")))


def latest_settings(changes: DataFrame, key: str) -> DataFrame:
    """Per ``key`` the latest change, by time and then id; keys that are null or blank are ignored."""
    named = changes.where(F.trim(key) != "")
    return first_per_key(named, [key], [F.col("changed_at").desc(), F.col("change_id").desc()])


def upsert_by_key(table: DataFrame, rows: DataFrame, key: str, deletes: DataFrame | None = None,
                  order: str | None = None) -> DataFrame:
    """Insert-or-replace ``rows`` by ``key`` and drop ``deletes``.

    Of rows that repeat a key, the one with the greatest ``order`` is stored, without ``order`` any one.
    """
    rows = first_per_key(rows, [key], [F.col(order).desc()]) if order else rows.dropDuplicates([key])
    gone = rows.select(key)
    if deletes is not None:
        gone = gone.unionByName(deletes.select(key))
    return table.join(gone.distinct(), key, "left_anti").unionByName(rows.select(*table.columns))


def changed_keys(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose row differs between two snapshots (NULL-safe), for change reports."""
    cols = [c for c in before.columns if c not in keys]
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in cols])
    joined = b.join(after, list(keys), "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"_b_{c}").eqNullSafe(F.col(c)) for c in cols])
    return joined.where(~same).select(*keys)
