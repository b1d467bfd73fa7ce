"""What several corpus operators need: stored intermediate tables, running totals, connected components."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.session import ensure_checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on any executor's disk,
    and Spark plans their joins with the table's real size.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_range(key: str, rows: int, per_range: int = 4096):
    """Number of the equal-width range of 64-bit hashes that ``key`` falls in.

    Hash keys are uniform, so each range holds about ``per_range`` of ``rows``
    rows at most, whatever group they belong to; ranges keep the order of keys.
    """
    bits = math.ceil(math.log2(max(1.0, rows / per_range)))
    return F.shiftright(F.col(key), 64 - bits) if bits else F.lit(0).cast("long")


def range_offsets(sums: DataFrame, group: str, span: str, value: str, before: str) -> DataFrame:
    """Add what all earlier ranges of the same group hold together."""
    earlier = Window.partitionBy(group).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn(before, F.coalesce(F.sum(value).over(earlier), F.lit(0).cast("long")))


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node reaches.

    ``edges`` has two long columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node that is not the smallest of its own component.
    Larger neighbours are linked to a node's smallest neighbour and then smaller
    ones likewise, until every component is a star; the number of turns grows
    with the logarithm of the graph. Only (a, b) pairs travel.

    Each node's smallest neighbour is stored before links are joined with it. So the join has plain
    tables on both sides, and Spark splits the links of a node that has very many over several tasks.
    """
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()

    links = stored(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    now = state(links)
    while now[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lows")
        large = stored(both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        low = stored(large.groupBy("a").agg(F.min("b").alias("low")), "lows")
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("low").alias("b"))
        links = stored(small.unionAll(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, now = now, state(links)
        if now == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
