"""Readers for the stored tables and the ledger views every report starts from."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.sources import schemas


def table_path(base: str, name: str) -> str:
    """Location of one stored table below a table folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def read_ledger(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read a ledger kept as one or more Parquet locations (a snapshot plus appended parts)."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schemas.LEDGER).parquet(*list(paths))


#: Session setting declaring that the ledger holds no copies (for example the
#: output of ``compact_ledger``); readers then skip the dedup shuffle.
UNIQUE_LEDGER_CONF = "saldora.ledger.unique"


def unique_rows(ledger: DataFrame) -> DataFrame:
    """One row per stored booking.

    Rows equal in (iban, row_id) are exact copies, so ``distinct()`` over any
    projection that keeps ``iban`` and ``row_id`` leaves one row per booking.
    It plans as a hash aggregate with map-side combine; its shuffle is keyed
    on all kept columns, which spreads even a very large account evenly.
    Filter before calling this: copies share every value, so a row filter
    commutes with the dedup and then reaches the Parquet scan.

    When the session sets ``saldora.ledger.unique`` to ``true`` the ledger is
    known to be compacted and the rows are returned as they are.
    """
    if ledger.sparkSession.conf.get(UNIQUE_LEDGER_CONF, "false").lower() == "true":
        return ledger
    return ledger.distinct()


def registered_ibans(accounts: DataFrame) -> DataFrame:
    """Distinct registered IBANs as a one-column ``iban`` frame."""
    return accounts.select(F.col("IBAN").alias("iban")).where(F.col("iban").isNotNull()).distinct()


def only_registered(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep ledger rows whose iban is registered (exact string match).

    A left-semi join: AQE broadcasts the registry when its measured size is
    small and otherwise runs a skew-aware sort-merge join.
    """
    return ledger.join(registered_ibans(accounts), "iban", "left_semi")


def ledger_rows(spark: SparkSession, base: str, columns: Iterable[str] | None = None, registered: bool = True,
                where: Column | None = None) -> DataFrame:
    """Stored ledger rows (copies included), filtered and projected, optionally only registered accounts.

    For steps that copies cannot change (existence, minimum date, latest balance).
    """
    ledger = read_table(spark, base, "bookings")
    if where is not None:
        ledger = ledger.where(where)
    if columns is not None:
        ledger = ledger.select(*dict.fromkeys(["iban", "row_id", *columns]))
    if registered:
        ledger = only_registered(ledger, read_table(spark, base, "accounts"))
    return ledger


def ledger_scan(spark: SparkSession, base: str, columns: Iterable[str] | None = None, registered: bool = True,
                where: Column | None = None) -> DataFrame:
    """Stored bookings, one row per (iban, row_id), optionally only registered accounts.

    ``where`` and the projection are applied before the dedup, so filters reach
    the scan and only the needed columns and rows are shuffled.
    """
    return unique_rows(ledger_rows(spark, base, columns, registered, where))
