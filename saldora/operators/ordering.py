"""Positions in a total order without pulling all rows into one task.

A global ``row_number()`` sorts every row in one partition. :func:`numbered`
deals the rows out by ranges of the order instead, so that every task sorts a
bounded share and only one row per range is needed to join the parts up.
:func:`ordered_position` numbers within units that are small by themselves,
such as one delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldora.session import work_path
from saldora.sources.sinks import write_snapshot

#: Bits of ``monotonically_increasing_id`` that count the rows of one partition.
ROW_BITS = 33


def numbered(df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = (), name: str = "position",
             totals: dict[str, str] | None = None) -> DataFrame:
    """Adds a 1-based ``name`` column numbering all rows, or those of each ``by`` group, in ``order``.

    The rows are range-partitioned and sorted by ``by`` and ``order``, which must be total, and
    written once with their place in the range. Counts per range then give each range's offset.
    ``totals`` maps columns to names for their running sums over the same order.
    ``by`` columns hold no nulls and few distinct values.
    """
    totals = totals or {}
    keys = [*map(F.col, by), *[F.col(o) if isinstance(o, str) else o for o in order]]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    rows = write_snapshot(ranged, work_path(df.sparkSession, "ordered")).select(
        *df.columns, F.shiftright("_id", ROW_BITS).alias("_part"), F.col("_id").bitwiseAND((1 << ROW_BITS) - 1).alias("_row"))
    parts = rows.groupBy("_part", *by).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"),
                                           *[F.sum(c).alias(f"_t_{c}") for c in totals])
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *by, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"),
                         *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_t_{c}") for c in totals])
    upto = Window.partitionBy("_part", *by).orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({new: F.sum(c).over(upto) for c, new in totals.items()}) if totals else rows
    # One row per range and group, so its size follows the number of partitions, not the rows.
    out = rows.join(F.broadcast(parts), ["_part", *by]).withColumns(
        {name: F.col("_offset") + F.col("_row"), **{new: F.col(f"_t_{c}") + F.col(new) for c, new in totals.items()}})
    return out.select(*[c for c in df.columns if c != name], name, *totals.values())


def ordered_position(df: DataFrame, *, bucket_keys: Sequence[str], bucket_order: Sequence[Column],
                     within_order: Sequence[Column], partition_by: Sequence[str] = (),
                     name: str = "position") -> DataFrame:
    """Adds a 1-based ``name`` column numbering rows within ``partition_by``.

    The order is ``bucket_order`` (over ``bucket_keys`` only) followed by
    ``within_order``; it should be total for the numbering to be deterministic.
    """
    part = list(partition_by)
    keys = list(bucket_keys)
    counts = df.groupBy(*part, *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in part + keys], "_offset")
    ranked = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*part, *keys).orderBy(*within_order)))
    cond = reduce(lambda a, b: a & b, [ranked[k].eqNullSafe(offsets[f"_o_{k}"]) for k in part + keys])
    joined = ranked.join(offsets, cond, "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long")).drop(
        "_rn", "_offset", *[f"_o_{k}" for k in part + keys])
