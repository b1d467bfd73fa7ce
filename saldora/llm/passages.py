"""Remove passages that another document has already, word for word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.llm.shared import stored

#: Difference covers by period: for any two places, some shift below the period puts both on a covered one.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that a task works on at a time.
SLICE = 4_000_000
#: Texts that share a doc_id lie this far apart in the places of that document.
APART = 1 << 32


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE`` bytes of text, one document at least."""
    ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // SLICE, prepend=0)).tolist()
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


class Words:
    """The words of several texts in one row, hashed, with each word's text and its place there."""

    def __init__(self, texts: pa.Array):
        import xxhash

        words = [text.split() if text else [] for text in texts.cast(pa.binary()).to_pylist()]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.text = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.text)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, len(self.text))

    def runs(self, n: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the wanted runs of ``n`` words that lie within one text, and their hashes."""
        at = np.flatnonzero(wanted & (self.place + n <= self.lengths[self.text]))
        out = np.zeros(len(at), np.uint64)
        for k in range(n):
            out = (out ^ self.hashes[at + k]) * FACTOR
            out ^= out >> np.uint64(32)
        return at, out


def questions(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, earlier: bool) -> pa.RecordBatch:
    """What is to be asked of all documents about these runs, and what is settled among them.

    A run that other documents here have too (smaller ones, if ``earlier``) is settled and gets a negative
    place; one row for each hash asks for the rest. So a run that very many documents share
    makes few rows of one hash.
    """
    order = np.lexsort((ids, hashes))
    hashes, ids, places = hashes[order], ids[order], places[order]
    starts = np.diff(hashes, prepend=~hashes[:1]) != 0
    first, group = np.flatnonzero(starts), np.cumsum(starts) - 1
    last = np.append(first[1:], len(hashes)) - 1
    settled = ids > ids[first][group] if earlier else (ids[last] > ids[first])[group]
    asks = ~settled
    asks[first] = True
    spread = hashes[settled] + (places[settled].astype(np.uint64) + ids[settled].astype(np.uint64) * FACTOR) * FACTOR
    return pa.record_batch({
        "hash": np.concatenate([hashes[asks], spread]).view(np.int64),
        "doc_id": np.concatenate([ids[asks], ids[settled]]),
        "place": np.concatenate([places[asks], -1 - places[settled]]),
    })


def merged(before: int, after: int):
    """Column function: the ranges from ``before`` each place to ``after`` it, joined where they meet, as from, to, from, to..."""
    @F.pandas_udf("array<long>")
    def join(all_places: pd.Series) -> pd.Series:
        out = []
        for places in all_places:
            places = np.unique(places)
            cut = np.flatnonzero(np.diff(places) > before + after)
            starts, ends = places[np.append(0, cut + 1)] - before, places[np.append(cut, len(places) - 1)] + after
            out.append(np.stack([starts, ends], axis=1).ravel())
        return pd.Series(out)

    return join


def covered(words: Words, bases: np.ndarray, ranges: pa.Array) -> np.ndarray:
    """Which words lie in their document's ranges."""
    change = np.zeros(len(words.text) + 1, np.int64)
    starts = np.cumsum(words.lengths) - words.lengths
    for start, length, base, edges in zip(starts.tolist(), words.lengths.tolist(), bases.tolist(), ranges.to_pylist()):
        if edges:
            inner = np.clip(np.array(edges, np.int64) - base, 0, length) + start
            np.add.at(change, inner[::2], 1)
            np.add.at(change, inner[1::2], -1)
    return np.cumsum(change[:-1]) > 0


def without_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word within ``window`` words in a row that a document with a smaller doc_id has too.

    Only runs at the places of a difference cover are hashed and shuffled at first: any two equal
    windows have such a run at the same distance from their starts. Around the runs that two documents share,
    the full windows are then hashed and compared. Windows are judged on the texts as given.

    Words are what lies between blanks, tabs and line breaks. ``documents`` needs ``doc_id`` and ``text``.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words,
    joined by one blank; empty for null and empty texts). Rows with a null doc_id take no part and
    stay whole. Texts that repeat a doc_id belong to one document, so none of them is the other's
    earlier copy. Windows are told apart by 64-bit hashes.
    """
    period = max(p for p in COVERS if 2 * p <= window + 1)
    anchor, cover = window - period + 1, np.isin(np.arange(period), COVERS[period])
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    version = F.xxhash64("text")
    versions = documents.filter("doc_id is not null").groupBy("doc_id").agg(F.array_sort(F.collect_set(version)).alias("versions")).filter(F.size("versions") > 1)
    base = F.coalesce(F.array_position("versions", version) - 1, F.lit(0)) * APART
    documents = documents.join(stored(versions, "versions"), "doc_id", "left").select("doc_id", "text", base.cast("long").alias("base"))
    known = documents.filter("doc_id is not null and text is not null")

    def ask(batches: Iterator[pa.RecordBatch], n: int, earlier: bool) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(slices, batches)):
            words, bases = Words(part["text"]), part["base"].to_numpy()
            wanted = covered(words, bases, part["ranges"]) if earlier else cover[words.place % period]
            at, hashes = words.runs(n, wanted)
            if len(at):
                text = words.text[at]
                yield questions(hashes, part["doc_id"].to_numpy()[text], words.place[at] + bases[text], earlier)

    def answered(rows: DataFrame, found: str, before: int, after: int, name: str) -> DataFrame:
        """Ranges around the places whose hash other documents have, by document."""
        asked, same = F.when(F.col("place") >= 0, F.col("doc_id")), Window.partitionBy("hash")
        rows = rows.select("doc_id", "place", F.min(asked).over(same).alias("low"), F.max(asked).over(same).alias("high")).filter(f"place < 0 or {found}")
        place = F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place"))
        places = rows.groupBy("doc_id").agg(F.collect_list(place).alias("places"))
        return stored(places.select("doc_id", merged(before, after)("places").alias("ranges")), name)

    schema = "hash long, doc_id long, place long"
    anchors = known.mapInArrow(lambda batches: ask(batches, anchor, False), schema)
    near = answered(anchors, "low < high", period - 1, 1, "shared-runs")
    windows = known.join(near, "doc_id").mapInArrow(lambda batches: ask(batches, window, True), schema)
    repeats = answered(windows, "low < doc_id", 0, window, "repeats")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(slices, batches)):
            texts = [text.split() if text else [] for text in part["text"].cast(pa.binary()).to_pylist()]
            removed = []
            for n, (base, edges) in enumerate(zip(part["base"].to_pylist(), part["ranges"].to_pylist())):
                length = len(texts[n])
                edges = [min(max(edge - base, 0), length) for edge in edges or ()]
                if edges:
                    texts[n] = list(chain.from_iterable(texts[n][a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], length])))
                removed.append(length - len(texts[n]))
            yield pa.record_batch({
                "doc_id": part["doc_id"], "n_words": pa.array([len(t) + r for t, r in zip(texts, removed)], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "text": pa.array(map(b" ".join, texts), pa.binary()).cast(pa.string()),
            })

    return documents.join(repeats, "doc_id", "left").mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")
