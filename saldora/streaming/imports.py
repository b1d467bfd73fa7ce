"""Continuous imports with Structured Streaming.

Landed feed files and uploaded statement files are read as file streams with
declared schemas. Each micro-batch applies the rules of the batch imports, against the
ledger as it stood before the stream plus everything the stream already added:

    <out>/start/...              what the stream needs of the ledger before it, written once
    <out>/records/batch_id=N     the batch's input (feed records or parsed rows)
    <out>/seen/...               keys of all processed records and files (see ``seen``)
    <out>/additions/batch_id=N   the ledger rows the batch adds
    <out>/rejected/batch_id=N    statement files without a header

A batch reads only the keys stored for its own accounts, neither the ledger nor earlier
batches, so its work doesn't grow with the stream's age. A replayed batch overwrites exactly
its own folders and never reads them as history, so a restart from the checkpoint (or a
replay of a processed batch) yields the same final rows: none lost, none
added twice. The additions folder is the ledger's appended part; the stored
ledger snapshot is never rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from saldora.operators import ingest, recurrence
from saldora.sources import bank_files, schemas
from saldora.sources.sinks import conform_to_ledger, location_exists
from saldora.sources.tables import only_registered, read_ledger, unique_rows
from saldora.streaming.seen import SeenRows, bucket_of, read_buckets, write_buckets

BATCH = "batch_id"
STAMP, LONG, TEXT, DATE = T.TimestampNTZType(), T.LongType(), T.StringType(), T.DateType()


def _fields(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


#: Ledger keys that deliveries and statement rows are compared with.
STORED_REFERENCES = _fields(iban=TEXT, date=DATE, bank_reference=TEXT, applicant_iban=TEXT, purpose=TEXT)
STORED_CONTENT = _fields(iban=TEXT, date=DATE, amount=schemas.MONEY, purpose=TEXT)
#: Keys of processed feed records and statement rows; ``row_id`` is the last id given to the account in the batch.
SEEN_RECORDS = _fields(iban=TEXT, delivery_id=LONG, seq=T.IntegerType(), fetched_at=STAMP, bank_reference=TEXT,
                       applicant_iban=TEXT, purpose=TEXT, row_id=LONG)
SEEN_ROWS = _fields(iban=TEXT, file_id=LONG, uploaded_at=STAMP, date=DATE, amount=schemas.MONEY, purpose=TEXT, row_id=LONG)


def _write(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir}/{name}/{BATCH}={batch_id}")


def _once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Folder of a table that the stream's first start writes and every later one reads.

    A folder without Spark's success mark was left by a start that crashed; the next free one is used then.
    """
    paths = (f"{folder}-{n}" for n in count())
    path = next(p for p in paths if location_exists(spark, f"{p}/_SUCCESS") or not location_exists(spark, p))
    if not location_exists(spark, path):
        write(path)
    return path


class _Start:
    """What a stream keeps of the ledger before it: category votes, bounds of each account, and keys by account."""

    def __init__(self, spark: SparkSession, ledger: DataFrame, accounts: DataFrame, out_dir: str, keys: T.StructType, overlap_only: bool):
        def votes(path: str) -> None:
            voters = ledger.where(recurrence.voting()).select("iban", "row_id", "applicant", "group", "category")
            recurrence.category_votes(unique_rows(only_registered(voters, accounts))).write.parquet(path)

        def bounds(path: str) -> None:
            ingest.import_bounds(ledger.select("iban", "row_id", "date"), ledger.select("iban").distinct()).write.parquet(path)

        def stored(path: str) -> None:
            rows = ledger.join(self.bounds.select("iban", "fetch_start"), "iban").where("date >= fetch_start") if overlap_only else ledger
            write_buckets(rows.select(*keys.names), path, ["iban", "date"])  # copies change no look-up

        self.keys, self.folder = keys, f"{out_dir}/start"
        self.votes = spark.read.parquet(_once(spark, f"{out_dir}/start/votes", votes))
        self.bounds = spark.read.parquet(_once(spark, f"{out_dir}/start/bounds", bounds))
        self.part = _once(spark, f"{out_dir}/start/keys", stored).rpartition("/")[2]

    def stored(self, spark: SparkSession, wanted: list[int]) -> DataFrame:
        """Ledger keys of the wanted account buckets."""
        return read_buckets(spark, f"{self.folder}/{self.part}", ["."], self.keys, wanted)

    def bounds_after(self, seen: DataFrame, ibans: DataFrame) -> DataFrame:
        """Fetch start from the ledger before the stream; next row id after everything added so far."""
        top = seen.groupBy("iban").agg((F.max("row_id") + 1).alias("_next"))
        out = ibans.join(self.bounds, "iban", "left").join(top, "iban", "left")
        return out.select("iban", "last_date", F.coalesce("fetch_start", F.lit(ingest.EPOCH)).alias("fetch_start"),
                          F.greatest(F.coalesce("next_row_id", F.lit(0)), F.coalesce("_next", F.lit(0))).cast("long").alias("next_row_id"))


def _buckets(batch: DataFrame) -> list[int]:
    return [row[0] for row in batch.select(bucket_of("iban")).distinct().collect()]


def _last_ids(added: DataFrame) -> DataFrame:
    return added.groupBy("iban").agg(F.max("row_id").alias("row_id"))


def additions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All ledger rows a stream has appended so far."""
    schema = T.StructType([*schemas.LEDGER.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/additions").drop(BATCH)


def _run(spark: SparkSession, landing: str, schema: T.StructType, run_batch: Callable[[DataFrame, int], None], out_dir: str,
         checkpoint: str, files_per_trigger: int | None, available_now: bool) -> StreamingQuery:
    spark.createDataFrame([], schemas.LEDGER).write.mode("ignore").parquet(f"{out_dir}/additions/{BATCH}=-1")
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = reader.parquet(landing).writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_feed_import(spark: SparkSession, landing: str, ledger_paths: str | Iterable[str], accounts: DataFrame,
                      out_dir: str, checkpoint: str, files_per_trigger: int | None = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Import landed feed files continuously; deliveries must land in (fetched_at, delivery_id) order.

    Without ``files_per_trigger`` a batch takes all files that wait, so a large backlog costs one batch; these may have landed in any order.
    """
    start = _Start(spark, read_ledger(spark, ledger_paths), accounts, out_dir, STORED_REFERENCES, overlap_only=True)
    index = SeenRows(f"{out_dir}/seen", SEEN_RECORDS)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        index.merge(s, batch_id)
        wanted = _buckets(batch)
        seen = index.before(s, batch_id, wanted)
        # A delivery that lands again is skipped: its records were processed already.
        current = batch.select(*schemas.FEED_RECORDS.names).dropDuplicates(["delivery_id", "seq"])
        current = current.join(seen.select("iban", "delivery_id", "seq"), ["iban", "delivery_id", "seq"], "left_anti")
        _write(current.select(*schemas.FEED_RECORDS.names), out_dir, "records", batch_id)
        mine = s.read.schema(schemas.FEED_RECORDS).parquet(f"{out_dir}/records/{BATCH}={batch_id}")
        bounds = start.bounds_after(seen, mine.select("iban").distinct())
        stored = start.stored(s, wanted)
        earlier = seen.where(F.col("delivery_id").isNotNull())
        cand = ingest.feed_candidates(bank_files.parse_bank_feed(mine), stored, bounds, earlier)
        _write(conform_to_ledger(ingest.import_feed_rows(cand, bounds, start.votes)), out_dir, "additions", batch_id)
        added = s.read.schema(schemas.LEDGER).parquet(f"{out_dir}/additions/{BATCH}={batch_id}")
        index.add(mine.unionByName(_last_ids(added), allowMissingColumns=True), batch_id)

    return _run(spark, landing, schemas.FEED_RECORDS, run_batch, out_dir, checkpoint, files_per_trigger, available_now)


PARSED = _fields(file_id=LONG, line_no=T.IntegerType(), iban=TEXT, booking_date=DATE, entry_date=DATE, applicant_name=TEXT,
                 posting_text=TEXT, purpose=TEXT, saldo=schemas.MONEY, amount=schemas.MONEY, uploaded_at=STAMP)


def start_statement_import(spark: SparkSession, landing: str, ledger_paths: str | Iterable[str],
                           accounts: DataFrame, out_dir: str, checkpoint: str, files_per_trigger: int | None = 1,
                           available_now: bool = True) -> StreamingQuery:
    """Import uploaded statement files continuously; files must land in (uploaded_at, file_id) order.

    Each landed row holds one whole uploaded file. Files without a header are
    recorded as rejected and add nothing; the stream keeps running.
    ``files_per_trigger`` works as for feeds.
    """
    start = _Start(spark, read_ledger(spark, ledger_paths), accounts, out_dir, STORED_CONTENT, overlap_only=False)
    index = SeenRows(f"{out_dir}/seen", SEEN_ROWS)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        index.merge(s, batch_id)
        wanted = _buckets(batch)
        seen = index.before(s, batch_id, wanted)
        # A file that is uploaded again under the same id was processed already.
        files = batch.select(*schemas.STATEMENT_FILES.names).dropDuplicates(["file_id"])
        files = files.join(seen.select("iban", "file_id"), ["iban", "file_id"], "left_anti")
        units = files.select("file_id", "iban", "uploaded_at")
        parsed = bank_files.parse_bank_statements(files).join(units.drop("iban"), "file_id")
        _write(parsed.select(*PARSED.names), out_dir, "records", batch_id)
        _write(bank_files.rejected_statement_files(files), out_dir, "rejected", batch_id)
        mine = s.read.schema(PARSED).parquet(f"{out_dir}/records/{BATCH}={batch_id}")
        stored = start.stored(s, wanted)
        cand = ingest.statement_candidates(mine.drop("uploaded_at"), mine.select("file_id", "uploaded_at").distinct(), stored,
                                           seen.where(F.col("date").isNotNull()))
        bounds = start.bounds_after(seen, mine.select("iban").distinct())
        _write(conform_to_ledger(ingest.import_statement_rows(cand, bounds, start.votes)), out_dir, "additions", batch_id)
        added = s.read.schema(schemas.LEDGER).parquet(f"{out_dir}/additions/{BATCH}={batch_id}")
        keys = ingest.statement_dates(mine).select("iban", "file_id", "uploaded_at", "date", "amount", "purpose")
        both = keys.unionByName(units, allowMissingColumns=True).unionByName(_last_ids(added), allowMissingColumns=True)
        index.add(both, batch_id)

    return _run(spark, landing, schemas.STATEMENT_FILES, run_batch, out_dir, checkpoint, files_per_trigger, available_now)
