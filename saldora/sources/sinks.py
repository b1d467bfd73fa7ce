"""Sinks: new table snapshots, ledger appends and CSV exports.

Plain Parquet has no MERGE, so a change to a table is written as a new
snapshot next to the old one; the ledger grows by appending Parquet parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from saldora.sources import schemas


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return it read back.

    Reading back cuts the lineage: later steps scan the written files instead
    of recomputing the job, and a lost executor only re-reads files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conform_to_ledger(batch: DataFrame) -> DataFrame:
    """Map a batch onto the ledger columns by name: unknown columns dropped, missing ones NULL."""
    from pyspark.sql import functions as F

    cols = []
    for field in schemas.LEDGER.fields:
        if field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def _location(spark: SparkSession, path: str):
    """A storage path and its file system, whatever store it is in."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def location_exists(spark: SparkSession, path: str) -> bool:
    where, store = _location(spark, path)
    return store.exists(where)


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """The column that the folders below a table location are named by, if any."""
    where, store = _location(spark, path)
    names = [entry.getPath().getName() for entry in store.listStatus(where)] if store.exists(where) else []
    return sorted({name.split("=")[0] for name in names if "=" in name})


@contextmanager
def single_writer(spark: SparkSession, ledger_path: str) -> Iterator[None]:
    """Refuse a second import into one ledger location while the first still runs.

    Row ids continue from the greatest stored one, so two runs at once would give
    the same ids twice. The lock is a file beside the location.
    """
    where, store = _location(spark, ledger_path.rstrip("/") + ".lock")
    if not store.createNewFile(where):
        raise RuntimeError(f"another import writes to {ledger_path}; if none does, remove {where}")
    try:
        yield
    finally:
        store.delete(where, False)


def append_ledger(batch: DataFrame, ledger_path: str) -> None:
    """Append a batch to a ledger location by column name, in the folder layout it has (existing files are untouched)."""
    writer = conform_to_ledger(batch).write.mode("append")
    if columns := partition_columns(batch.sparkSession, ledger_path):
        writer = writer.partitionBy(*columns)
    writer.parquet(ledger_path)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write comma-separated UTF-8 files with a header line and return them read back.

    Outer blanks, empty strings (quoted, unlike nulls), quotes and line breaks all survive.
    """
    text = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(**text).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**text, multiLine=True, nullValue="\0", emptyValue="").csv(path)
