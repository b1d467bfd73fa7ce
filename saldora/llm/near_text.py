"""Find near copies of texts: word n-gram sets with a Jaccard similarity from a threshold on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.llm.shared import components, stored

#: Rows whose n-gram sets one task holds at a time, from each side of a comparison.
BLOCK = 400


def choose_bands(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that find a pair at the threshold with chance ``recall``."""
    for rows in range(hashes, 1, -1):
        bands = hashes // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


def ngrams(text: str, n: int) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``n`` words, lower-cased; a shorter text is one run."""
    import xxhash

    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    runs = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        runs = (runs ^ hashes[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


class Bands:
    """MinHash bands of an n-gram set: sets that share a band's key are candidates."""

    def __init__(self, bands: int, rows: int):
        random = np.random.default_rng(7)
        self.shape = (bands, rows)
        self.flips = random.integers(0, 1 << 63, (bands * rows, 1), np.uint64)
        self.factors = random.integers(0, 1 << 63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        self.mix = random.integers(0, 1 << 63, self.shape, np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        low = np.full(len(self.flips), np.iinfo(np.uint64).max)
        for k in range(0, len(grams), 1024):
            low = np.minimum(low, ((grams[k : k + 1024] ^ self.flips) * self.factors).min(axis=1))
        keys = ((low ^ low >> np.uint64(31)).reshape(self.shape) * self.mix).sum(axis=1, dtype=np.uint64)
        return (keys ^ keys >> np.uint64(29)).view(np.int64)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, by products over the n-grams that both sides hold."""
    grams, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    lower = row < len(left)
    both = np.zeros(len(grams), np.uint8)
    both[column[lower]] |= 1
    both[column[~lower]] |= 2
    place = np.cumsum(both == 3) - 1
    keep = both[column] == 3
    row, column = row[keep], place[column[keep]]
    counts = np.zeros((len(left), len(right)), np.float32)
    width = 8192
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        part = (column >= start) & (column < start + width)
        held = np.zeros((len(left) + len(right), width), np.float32)
        held[row[part], column[part] - start] = 1
        counts += held[: len(left)] @ held[len(left) :].T
    return counts


def local_links(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over a square matrix of links."""
    low = ids.copy()
    while True:
        new = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new == low).all():
            return low
        low = new


def near_copies(documents: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9999, hashes: int = 128) -> DataFrame:
    """Group texts whose sets of ``n``-word runs have a Jaccard similarity of at least ``threshold``.

    Texts with the same set are one class with a count. Classes that share a MinHash band are
    candidates; ``choose_bands`` picks the bands so that a pair at the threshold is missed with a chance of
    1 - ``recall`` at most. Only band keys and ids are shuffled for this. Candidates are then compared on
    their full sets, in blocks (see ``partner_blocks``), so that a large group is spread over
    many tasks; links are counted there and never written out as pairs.

    ``documents`` needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``class_id`` (smallest
    doc_id that links lead to), ``n_links`` (other documents within the threshold) and ``kept`` (doc_id = class_id).
    Texts of fewer than ``n`` words are one run. Null, empty and blank texts link with nothing and
    are kept. A row with a null doc_id has a null class and is kept. Rows that repeat a doc_id are judged by their own texts;
    equal ones count as copies.
    """
    bands, rows = choose_bands(threshold, recall, hashes)

    @F.pandas_udf("grams binary, bands array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        signer = Bands(bands, rows)
        for texts in batches:
            sets = [ngrams(text or "", n) for text in texts]
            yield pd.DataFrame({
                "grams": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [signer.keys(s) if len(s) else None for s in sets],
            })

    signed = stored(documents.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "bands")
    known = signed.filter("doc_id is not null and grams is not null")
    classes = stored(known.groupBy("grams").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
                     .withColumn("node", F.xxhash64("grams")), "classes")

    keys = classes.select("node", F.explode("bands").alias("band"))
    firsts = stored(keys.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "firsts")
    stars = keys.join(firsts, "band").filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = components(stars)
    clusters = stored(clusters.unionAll(clusters.select(F.col("component").alias("node"), "component").distinct()), "clusters")

    members = stored(partner_blocks(keys, clusters), "members")
    links = stored(_verify(documents, classes, members, threshold, n), "links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(links.select(F.col("node").alias("a"), F.col("low").alias("b")))
    linked = classes.select("node", "grams", "rep", "copies").join(counts, "node").join(reached, "node", "left")
    linked = linked.withColumn("component", F.coalesce("component", "node"))
    linked = linked.join(linked.groupBy("component").agg(F.min("rep").alias("class_id")), "component")
    copies = classes.filter("copies > 1").join(counts, "node", "left_anti").select("grams", F.col("rep").alias("class_id"), (F.col("copies") - 1).alias("n_links"))
    found = linked.select("grams", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links")).unionAll(copies)
    out = signed.select("doc_id", "grams").join(stored(found, "found"), "grams", "left")
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return out.select("doc_id", class_id.alias("class_id"), F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                      F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept"))


def partner_blocks(keys: DataFrame, clusters: DataFrame) -> DataFrame:
    """Deal the classes of each cluster over blocks; ``others`` lists the blocks that a class has to meet.

    ``keys`` holds ``node`` and ``band``, ``clusters`` holds ``node`` and ``component``. A cluster of at most ``BLOCK`` classes is
    one block. In a larger one, a class meets its own block and those that hold a class with an equal band, so a long chain
    of candidates costs what its links cost, not the square of its length.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    split = keys.join(members.filter("blocks > 1"), "node").select("node", "band", "block")
    held = split.select("band", F.col("block").alias("other")).distinct()
    others = split.join(held, "band").groupBy("node").agg(F.collect_set("other").alias("others"))
    return members.join(others, "node", "left").select("node", "component", "block", F.coalesce("others", F.array("block")).alias("others"))


def _verify(documents: DataFrame, classes: DataFrame, members: DataFrame, threshold: float, n: int) -> DataFrame:
    """Compare classes whose blocks meet: per class its links and the smallest class it reaches, block pair by block pair."""
    members = members.join(classes.select("node", "rep", "grams", "copies"), "node")
    texts = documents.select(F.col("doc_id").alias("rep"), "text").join(members, "rep")
    tiles = texts.select("component", "node", "grams", "copies", "text", "block", F.explode("others").alias("other"))
    tiles = tiles.withColumn("p", F.least("block", "other")).withColumn("q", F.greatest("block", "other")).drop("other")

    def compare(rows: pa.Table) -> pa.Table:
        import xxhash

        rows = rows.take(np.argsort(rows["block"].to_numpy() != rows["p"][0].as_py(), kind="stable"))
        sets = [ngrams(text.as_py() or "", n) for text in rows["text"]]
        # Of texts that repeat a doc_id, one belongs to the class.
        mine = {node: k for k, (node, s, known) in enumerate(zip(rows["node"].to_pylist(), sets, rows["grams"].to_pylist())) if xxhash.xxh3_128_digest(s.tobytes()) == known}
        at = np.sort(np.fromiter(mine.values(), int, len(mine)))
        rows, sets = rows.take(at), [sets[k] for k in at]
        p, q = rows["p"][0].as_py(), rows["q"][0].as_py()
        nodes, blocks, copies = (rows[name].to_numpy() for name in ("node", "block", "copies"))
        sizes = np.array([len(s) for s in sets], float)
        cut = len(sets) if p == q else int((blocks == p).sum())
        start = 0 if p == q else cut
        shared = shared_counts(sets[:cut], sets[start:])
        linked = np.zeros((len(sets), len(sets)), bool)
        linked[:cut, start:] = shared >= threshold * (sizes[:cut, None] + sizes[None, start:] - shared) - 1e-6
        linked |= linked.T
        np.fill_diagonal(linked, False)
        found = linked.any(axis=1)
        low = local_links(linked, nodes)
        return pa.table({"node": nodes[found], "links": (linked @ copies)[found].astype(np.int64), "low": low[found]})

    return tiles.groupBy("component", "p", "q").applyInArrow(compare, "node long, links long, low long")


def without_near_copies(documents: DataFrame, **settings) -> DataFrame:
    """One document of each group of near copies, columns unchanged. Rows that repeat a doc_id all stay if one does."""
    dropped = near_copies(documents, **settings).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("not kept").select("doc_id")
    return documents.join(stored(dropped, "dropped"), "doc_id", "left_anti").select(*documents.columns)
