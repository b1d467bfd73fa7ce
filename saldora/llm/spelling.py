"""Group spelling variants: words that differ by one character, led by the most frequent one."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.llm.shared import stored

#: Letters of words: a to z, and those of Latin-1 from À on. A to Z count as a to z.
LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
#: What each Latin-1 character becomes before texts are split: letters stay, all else parts words.
TO_WORDS = bytes(c if c in LETTERS else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: Distinct words a task counts before it passes them on.
COUNTED = 200_000
#: Words that the filters hold at a time, 16 bits each; a larger vocabulary is probed in several turns.
FILTER_WORDS = 8_000_000
#: Words per 64-bit block of a filter, and edits that are probed at a time.
PER_BLOCK, PROBES = 4, 1_000_000
STEP = 0x9E3779B97F4A7C15
BACK = np.uint64(pow(STEP, -1, 1 << 64))
CODES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs in all texts; ``word`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def batch() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in found], pa.string())
            return pa.record_batch({"word": words, "n": pa.array(list(found.values()), pa.int64())})

        for rows in batches:
            for text in rows["text"]:
                found.update((text.as_py() or "").encode("latin-1", "replace").translate(TO_WORDS).split())
                if len(found) >= COUNTED:
                    yield batch()
                    found.clear()
        yield batch()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of each character in a word's hash (words of equal length, a row of bytes each), and the factors by place."""
    factors = np.cumprod(np.append(np.uint64(1), np.full(words.shape[1], STEP, np.uint64)), dtype=np.uint64)
    return CODES[words] * factors[:-1], factors


def places(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A word's place among all blocks (as a share of 2**64), and its four bits within a block."""
    mixed = (sums ^ sums >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    bits = np.zeros_like(mixed)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return mixed >> np.uint64(32), bits


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and characters of the words of each length, in parts whose edits fit the memory."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for at in np.array_split(same, -(-len(same) * (int(length) + len(LETTERS)) // PROBES)):
            text = "".join(words[k] for k in at).encode("latin-1")
            yield at, np.frombuffer(text, np.uint8).reshape(len(at), length)


class Filters:
    """Blocked Bloom filters of a vocabulary, one for each word length."""

    def __init__(self, blocks: dict[int, np.ndarray], part: int, parts: int):
        self.blocks, self.part, self.parts = blocks, np.uint64(part), np.uint64(parts)

    def hold(self, length: int, sums: np.ndarray) -> np.ndarray:
        """Whether words of these hashes may be in the vocabulary."""
        if length not in self.blocks:
            return np.zeros(sums.shape, bool)
        blocks = self.blocks[length]
        share, bits = places(sums)
        return (blocks[share * np.uint64(len(blocks)) >> np.uint64(32)] & bits == bits) & (sums % self.parts == self.part)

    def near(self, words: np.ndarray, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Edits that may be words: rows of ``words`` and the edited words. One character is left out, or replaced
        by a later one of ``letters``; so each near pair comes up once, from its longer or its smaller word."""
        terms, factors = hashes(words)
        total, length = terms.sum(axis=1, dtype=np.uint64), words.shape[1]
        before = np.zeros(len(words), np.uint64)
        for k in range(length):
            without = before + (total - before - terms[:, k]) * BACK
            new = words[:, k] != words[:, k - 1] if k else np.ones(len(words), bool)
            rows = np.flatnonzero(self.hold(length - 1, without) & new)
            yield rows, np.delete(words[rows], k, axis=1)
            edits = (total - terms[:, k])[:, None] + (CODES[letters] * factors[k])[None, :]
            rows, picks = np.nonzero(self.hold(length, edits) & (letters[None, :] > words[:, k, None]))
            edited = words[rows]
            edited[:, k] = letters[picks]
            yield rows, edited
            before = before + terms[:, k]


def vocabulary_filters(words: DataFrame) -> Iterator[Filters]:
    """Filters of all words, built in Spark; each turn holds at most ``FILTER_WORDS`` of them or so."""
    sizes = {row["length"]: row["count"] for row in words.groupBy(F.length("word").alias("length")).count().collect()}
    parts = max(1, -(-sum(sizes.values()) // FILTER_WORDS))
    wide = {length: max(1, -(-n // (PER_BLOCK * parts))) for length, n in sizes.items()}

    @F.pandas_udf("length int, part int, block long, bits long")
    def place(batch: pd.Series) -> pd.DataFrame:
        out = np.zeros((4, len(batch)), np.int64)
        for at, same in by_length(batch.tolist()):
            sums = hashes(same)[0].sum(axis=1, dtype=np.uint64)
            share, bits = places(sums)
            length = same.shape[1]
            out[0, at], out[1, at], out[2, at], out[3, at] = length, sums % np.uint64(parts), share * np.uint64(wide[length]) >> np.uint64(32), bits.view(np.int64)
        return pd.DataFrame(dict(zip(("length", "part", "block", "bits"), out))).astype({"length": "int32", "part": "int32"})

    blocks = words.select(place("word").alias("at")).select("at.*").groupBy("part", "length", "block").agg(F.expr("bit_or(bits)").alias("bits"))
    blocks = stored(blocks, "filters") if parts > 1 else blocks
    for part in range(parts):
        held = {length: np.zeros(n, np.uint64) for length, n in wide.items()}
        rows = blocks.filter(F.col("part") == part).toArrow()
        lengths, at, bits = (rows[name].to_numpy() for name in ("length", "block", "bits"))
        for length in np.unique(lengths):
            held[int(length)][at[lengths == length]] = bits[lengths == length].view(np.uint64)
        yield Filters(held, part, parts)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character: ``word``, ``n``, ``near``, ``near_n``, each pair both ways.

    The edits of each word are looked up in Bloom filters of the vocabulary, and only those that the
    filters may hold are joined with the vocabulary itself.
    """
    letters = np.array(sorted(row[0].encode("latin-1")[0] for row in words.select(F.explode(F.split("word", "")).alias("c")).filter("c != ''").distinct().collect()), np.uint8)
    found = []
    for filters in vocabulary_filters(words):
        sent = words.sparkSession.sparkContext.broadcast(filters)

        def probe(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                known, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
                for at, same in by_length(known):
                    for hits, edited in sent.value.near(same, letters):
                        if len(hits):
                            yield pa.record_batch({
                                "word": pa.array([known[k] for k in at[hits]], pa.string()), "n": counts[at[hits]],
                                "near": pa.array([row.tobytes().decode("latin-1") for row in edited], pa.string())})

        found.append(words.select("word", "n").mapInArrow(probe, "word string, n long, near string"))
    pairs = reduce(DataFrame.unionAll, found).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """The words of all texts with the more frequent word that each is a variant of.

    Words are runs of Latin letters (a to z and À to ÿ; A to Z count as a to z) of at least ``min_length``
    characters that occur at least ``min_count`` times. Two words are near if they differ by one inserted, deleted or
    replaced character. A word's form is its most frequent near word (ties: the first in character
    order) if that occurs at least ``ratio`` times as often; its root is where forms lead in the end.

    ``documents`` needs ``text``. Returns ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form`` and ``form_n`` (null if
    none) and ``root`` (the word itself if it has no form). Null and empty texts hold no words.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(word_counts(documents).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = F.coalesce(-F.col("best.minus") >= ratio * F.col("n"), F.lit(False))
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("best.near")).alias("form"), F.when(led, -F.col("best.minus")).alias("form_n")), "forms")
    roots = judged.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps taken; counts grow with every step, so forms never lead in a circle
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return judged.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
