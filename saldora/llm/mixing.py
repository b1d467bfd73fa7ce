"""Mix the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.llm.shared import key_range, range_offsets, stored

#: A word: a run of characters that are neither a space nor an ASCII control space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source (``source``, ``grp``, ``source_size``). The sources,
    in code-point order with null last, weigh ``weights`` in turn and split ``share``
    times all words. A source gives at most ``most`` times its size; what it cannot give
    is shared by weight among the others: the common level ``words per weight`` that
    spends the whole budget follows from running sums over the sources by their ratio of
    limit to weight. Windows here see one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    fill = Window.orderBy("ratio", "place")
    everything = Window.partitionBy()
    return (
        sizes.withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("spent", F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("spent")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(everything))
        .select("grp", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target"))
    )


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        whole: bool = False, seed: int = 0, carry: tuple[str, ...] = ("*",)) -> DataFrame:
    """Decide how many words of each document the mix takes.

    Documents get hash-random keys and are ordered by them within their source; running
    sums of words over that order cut each source exactly where its target is reached,
    after as many full passes over the source as the target holds. Sums run over ranges of
    keys, so a source with most of the corpus is spread over many tasks.

    ``documents`` needs ``doc_id``, ``text`` and ``source``. Returns ``doc`` (the input row, or its columns in
    ``carry``), ``size``, ``source_size``, ``target`` and ``taken``: words the mix takes of the
    document, repeats counted. With ``whole`` the document at the cut is taken entirely
    if at least half of it lies before the cut, else not.

    A null text has no words; null sources form a source of their own; rows that are equal
    count as separate documents; no rows give no rows. The same rows give the same mix.
    """
    rows = documents.select(
        F.struct(*carry).alias("doc"),
        F.col("source"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("grp"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    ).withColumn("span", key_range("key", documents.count()))
    sums = stored(rows.groupBy("grp", "span", "source").agg(F.sum("size").alias("words")), "sums")
    sources = sums.groupBy("grp", "source").agg(F.sum("words").alias("source_size"))
    cuts = range_offsets(sums, "grp", "span", "words", "earlier").join(source_targets(sources, weights, share, most), "grp")
    order = Window.partitionBy("grp", "span").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    before = F.col("earlier") + F.coalesce(F.sum("size").over(order), F.lit(0))
    last = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))
    if whole:
        last = F.when(F.col("rest") - F.col("before") >= F.col("size") / 2, F.col("size")).otherwise(0)
    return (
        rows.drop("source").join(cuts.drop("source", "words"), ["grp", "span"])
        .withColumn("before", before)
        .withColumn("passes", passes)
        .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
        .select("doc", "size", "source_size", "target", (F.col("passes") * F.col("size") + last).cast("long").alias("taken"))
    )


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every row of ``documents`` as often as the mix takes it, columns unchanged.

    Documents stay whole. Empty documents hold nothing to take and are left out.
    """
    taken = mix(documents, whole=True, **settings).filter("taken > 0")
    times = F.array_repeat(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return taken.select("doc", F.explode(times)).select("doc.*")
