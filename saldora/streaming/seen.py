"""A lasting index of the rows that a stream has processed, read by account.

Each batch writes its keys once, in a folder for each account bucket:

    <folder>/span=<first>-<end>/bucket=K     keys of the batches first to end - 1

Whenever ``FAN`` folders of one size are complete, the next batch first copies them into one. So
the folders to read grow with the logarithm of the batches, and each key is copied as often at most.
A batch reads only the buckets of its own accounts. It never reads its own folder, so processing a
batch again gives the same result, and writes the same folders again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folders of one size that are copied into one.
FAN = 8
#: Folders that accounts are dealt to by default.
BUCKETS = 64


def spans(batches: int, fan: int = FAN) -> list[tuple[int, int]]:
    """Folders, as (first, end), that hold the first ``batches`` batches, the largest first."""
    out, start, size = [], 0, 1
    while size * fan <= batches:
        size *= fan
    while start < batches:
        while start + size > batches:
            size //= fan
        out.append((start, start + size))
        start += size
    return out


def bucket_of(iban: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(iban), F.lit(buckets)).cast("int").alias("bucket")


def write_buckets(rows: DataFrame, path: str, order: list[str], buckets: int = BUCKETS) -> None:
    """Write rows by account bucket, sorted, so that filters skip most of a large bucket. Spark splits large buckets over tasks."""
    dealt = rows.select("*", bucket_of("iban", buckets)).hint("rebalance", "bucket")
    dealt.sortWithinPartitions("bucket", *order).write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_buckets(spark: SparkSession, folder: str, parts: list[str], schema: T.StructType, wanted: list[int]) -> DataFrame:
    """Rows of the wanted account buckets only, from the named parts of a folder."""
    if not parts:
        return spark.createDataFrame([], schema)
    held = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    rows = spark.read.schema(held).option("basePath", folder).parquet(*[f"{folder}/{part}" for part in parts])
    return rows.where(F.col("bucket").isin(wanted)).select(*schema.names)


class SeenRows:
    """Keys of earlier batches; ``schema`` needs an ``iban`` column."""

    def __init__(self, folder: str, schema: T.StructType, buckets: int = BUCKETS):
        self.folder, self.schema, self.buckets = folder, schema, buckets

    def write(self, rows: DataFrame, first: int, end: int) -> None:
        write_buckets(rows, f"{self.folder}/span={first}-{end}", ["iban"], self.buckets)

    def read(self, spark: SparkSession, parts: list[tuple[int, int]], wanted: list[int]) -> DataFrame:
        return read_buckets(spark, self.folder, [f"span={first}-{end}" for first, end in parts], self.schema, wanted)

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        """Copy folders that became complete with the last batch into larger ones."""
        size = FAN
        while batch_id and batch_id % size == 0:
            parts = [(k, k + size // FAN) for k in range(batch_id - size, batch_id, size // FAN)]
            held = self.read(spark, parts, list(range(self.buckets)))
            self.write(held, batch_id - size, batch_id)
            size *= FAN

    def before(self, spark: SparkSession, batch_id: int, wanted: list[int]) -> DataFrame:
        """Keys of all batches before ``batch_id`` in the wanted buckets."""
        return self.read(spark, spans(batch_id), wanted)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self.write(rows.select(*self.schema.names), batch_id, batch_id + 1)
