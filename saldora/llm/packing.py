"""Pack tokenised documents into as few sequences of fixed length as possible."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.llm.shared import key_range, range_offsets, stored
from saldora.llm.tokens import LONG_WORD, slices

#: Words kept per worker process. Beyond half of it, those that no text uses again are dropped.
MAX_KEPT = 1_600_000
#: Punctuation that is stored apart from the words before it.
TAIL = ".,;:!?"
#: A token in which such punctuation follows a letter or digit; a blank and a line break are letters in vocabularies.
MIXED = re.compile(rf"(?![ĠĊ])[^\W_][{TAIL}]")


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers.

    A byte-level vocabulary splits texts before white space at the latest, so each distinct
    word, with the white space before it, is encoded once. Texts that hold an added token's
    string, or white space other than single blanks and line breaks, go to the library whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.blank = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(self.tokenizer.get_vocab_size())])
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        self.apart = not any(map(MIXED.search, self.tokenizer.get_vocab()))

    def ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Encode new words in one go; a token that begins with a blank tells where each word starts."""
        for lead in ("", "x"):  # a word that begins with a line break stands behind another one
            some = [word for word in words if (word[:1] == "\n") == bool(lead)]
            ids = np.frombuffer(self.ids(["".join(f" {lead}{word}" for word in some)])[0], "<u4")
            edges = np.append(np.flatnonzero(self.blank[ids]), len(ids))
            if len(edges) != len(some) + 1:
                raise ValueError("this vocabulary doesn't start a token at every blank")
            raw, starts = ids.tobytes(), (4 * (edges[:-1] + len(lead))).tolist()
            self.words.update(zip(some, map(raw.__getitem__, map(slice, starts, (4 * edges[1:]).tolist()))))

    def missing(self, words: set[str]) -> set[str]:
        """Words that aren't stored; those in the older store move to the newer one."""
        new = words.difference(self.words)  # unlike "- keys()", this doesn't walk through the store
        unknown = new.difference(self.older)
        again = new - unknown
        self.words.update(zip(again, map(self.older.__getitem__, again)))
        return unknown

    def add(self, words: set[str]) -> None:
        """Store new words. If no token reaches from a word into the punctuation behind it, both are encoded once and joined."""
        ends = {}
        if self.apart:
            for word in words:
                stem = word.rstrip(TAIL)
                if stem and stem is not word and stem[-1].isalnum():
                    ends[word] = stem
        self.learn(list(self.missing((words - ends.keys()).union(ends.values()))))
        for word, stem in ends.items():
            tail = word[len(stem) :]
            if tail not in self.tails:
                self.tails[tail] = self.ids([tail])[0]
            self.words[word] = self.words[stem] + self.tails[tail]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. A stored word stands for itself with a blank before it, or without if it begins with a line break."""
        split = []
        for text in texts:
            words = text.replace("\n", " \n").split(" ")
            plain = text.replace("\n", "").isprintable() and "" not in words and "\n" not in words
            split.append(words if plain and not any(token in text for token in self.added) else [text])
        starts = self.ids([words[0] for words in split])
        if len(self.words) >= MAX_KEPT // 2:
            self.words, self.older = {}, self.words
        new = self.missing(set().union(*(words[1:] for words in split)))
        self.add(new)
        out = [b"".join([start, *map(self.words.__getitem__, words[1:])]) for start, words in zip(starts, split)]
        for word in new:
            if len(word) > LONG_WORD:
                self.words.pop(word, None)
                self.words.pop(word.rstrip(TAIL), None)
        return out


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def token_pieces(documents: DataFrame, capacity: int, end_id: int, tokenizer_file: str) -> DataFrame:
    """Tokenise every document, add ``end_id``, and cut those longer than ``capacity``.

    All pieces of a cut document are full but for the first, which takes what is left over.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("array<struct<piece: int, start: long, length: int, ids_crc32: long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(tokenizer_file)
        for texts in batches:
            out = []
            for part in slices(texts):
                for ids in encoder.encode(part):
                    ids += end
                    edges = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                    out.append([(n, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for n, (a, b) in enumerate(zip(edges, edges[1:]))])
            yield pd.Series(out)

    return documents.select("doc_id", F.inline(cut("text")))


class Packings:
    """Packings of a corpus known by how many pieces it has of each length.

    A packing maps bin patterns (the lengths in a bin, longest first) to how often they are
    used. Its size depends on the capacity, not on the number of documents.
    """

    def __init__(self, supply: np.ndarray, seed: int):
        self.supply, self.capacity, self.random = supply, len(supply) - 1, np.random.default_rng(seed)

    def fill(self, left: np.ndarray, packing: dict[tuple[int, ...], int], noise: float = 0.0) -> dict[tuple[int, ...], int]:
        """Best fit: the longest remaining piece opens a bin, and the longest that fits joins until none does.

        All bins that the remaining pieces can fill alike are made at once. With ``noise``, a
        shorter piece than the longest fitting one joins now and then.
        """
        left, packing = left.copy(), dict(packing)
        lengths = np.flatnonzero(left)
        while len(lengths):
            room, pattern, used = self.capacity, [], {}
            while True:
                n = int(np.searchsorted(lengths, room, side="right"))
                if pattern and noise and n > 1 and self.random.random() < noise:
                    n = int(self.random.integers(1, n + 1))
                while n and left[lengths[n - 1]] <= used.get(int(lengths[n - 1]), 0):
                    n -= 1
                if not n:
                    break
                length = int(lengths[n - 1])
                pattern.append(length)
                used[length] = used.get(length, 0) + 1
                room -= length
            times = min(int(left[length]) // n for length, n in used.items())
            for length, n in used.items():
                left[length] -= n * times
            key = tuple(sorted(pattern, reverse=True))
            packing[key] = packing.get(key, 0) + times
            lengths = lengths[left[lengths] > 0]
        return packing

    def cross(self, one: dict, other: dict) -> dict:
        """Take over well-filled bins of ``other`` whole, drop bins of ``one`` that now hold pieces twice, refit the rest."""
        full = [p for p in other if sum(p) >= self.capacity - self.random.integers(0, 3)]
        taken, left = {}, self.supply.copy()

        def put(pattern: tuple[int, ...], times: int) -> None:
            used = {length: pattern.count(length) for length in pattern}
            times = min([times, *(int(left[length]) // n for length, n in used.items())])
            if times > 0:
                taken[pattern] = taken.get(pattern, 0) + times
                for length, n in used.items():
                    left[length] -= n * times

        for k in self.random.permutation(len(full))[: max(1, len(full) // 2)]:
            put(full[k], other[full[k]])
        for pattern in sorted(one, key=sum, reverse=True):
            if sum(pattern) >= self.capacity - 2:
                put(pattern, one[pattern])
        return self.fill(left, taken, noise=0.02)

    @staticmethod
    def cost(packing: dict) -> int:
        return sum(packing.values())

    def evolve(self, population: list[dict], turns: int, size: int) -> list[dict]:
        """Breed for ``turns`` generations and return the best packings first."""
        while len(population) < size:
            population.append(self.fill(self.supply, {}, noise=0.05 * len(population)))
        best = -(-int(self.supply @ np.arange(len(self.supply))) // self.capacity)
        for _ in range(turns):
            population.sort(key=self.cost)
            if self.cost(population[0]) <= best:
                break
            a, b = self.random.choice(size // 2 + 1, 2, replace=False)
            child = self.cross(population[a], population[b])
            if self.cost(child) <= self.cost(population[-1]):
                population[-1] = child
        return sorted(population, key=self.cost)


def best_packing(lengths: DataFrame, capacity: int, islands: int = 6, rounds: int = 3, turns: int = 12, size: int = 5) -> DataFrame:
    """Search for a good packing with a grouping genetic algorithm on islands.

    ``lengths`` has one row per piece length (``length``, ``n``): at most ``capacity`` rows, which
    is what travels to every island. In each round every island breeds its own population; its
    best packing then also moves to the next island. Returns the best packing of all as rows of
    ``pattern`` (lengths in a sequence, longest first) and ``times``.
    """
    spark = lengths.sparkSession
    supply = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.select("length", "n").collect():
        supply[length] = n
    schema = "island int, place int, cost long, patterns array<struct<pattern: array<int>, times: long>>"

    def turn(number: int):
        def breed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            packings = Packings(supply, seed=1000 * number + int(key[0]))
            known = [{tuple(int(x) for x in p["pattern"]): int(p["times"]) for p in one} for one in rows.sort_values(["cost", "place"])["patterns"] if len(one)]
            bred = packings.evolve(known[:size], turns, size)
            return pd.DataFrame({
                "island": int(key[0]), "place": range(len(bred)), "cost": [packings.cost(p) for p in bred],
                "patterns": [[{"pattern": list(k), "times": n} for k, n in sorted(p.items(), reverse=True)] for p in bred],
            })
        return breed

    state = spark.range(islands).selectExpr("cast(id as int) island", "0 place", "0L cost", "cast(array() as array<struct<pattern: array<int>, times: long>>) patterns")
    for number in range(rounds):
        state = state.groupBy("island").applyInPandas(turn(number), schema)
        if number + 1 < rounds:
            home = F.when(F.col("place") == 0, F.array("island", (F.col("island") + 1) % islands)).otherwise(F.array("island"))
            state = state.select(F.explode(home).alias("island"), "place", "cost", "patterns")
    return state.orderBy("cost", "island", "place").limit(1).select(F.inline("patterns"))


def pack(documents: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer_file: str | None = None) -> DataFrame:
    """Lay out all documents in sequences of at most ``capacity`` tokens.

    The search sees the number of pieces of each length. The packing it finds is a list of
    sequence patterns; pieces of one length are numbered and take its places in turn. Numbers
    are running counts over ranges of hashed keys, so that a length that many copies share is
    spread over many tasks.

    ``documents`` needs ``doc_id`` and ``text``. Returns one row per piece: ``doc_id``, ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (over
    little-endian 32-bit ids), ``sequence_id`` and ``offset`` (its place there, without gaps).
    Null and empty texts hold the end token only; no rows give no rows. ``tokenizer_file`` is a byte-level tokenizer
    file that every executor can open; by default ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(token_pieces(documents, capacity, end_id, file), "pieces")
    rows = pieces.withColumn("key", F.xxhash64("doc_id", "piece", "ids_crc32")).withColumn("span", key_range("key", pieces.count()))
    counts = rows.groupBy("length", "span").agg(F.count("*").alias("n"))
    packing = stored(best_packing(counts.groupBy("length").agg(F.sum("n").alias("n")), capacity), "packing")

    # One row per pattern and length in it: which numbers of that length it takes, and where they go.
    numbered = Window.orderBy(F.col("pattern").desc()).rowsBetween(Window.unboundedPreceding, -1)
    patterns = packing.withColumn("first_sequence", F.coalesce(F.sum("times").over(numbered), F.lit(0)))
    slots = patterns.select("first_sequence", "times", "pattern", F.explode(F.array_distinct("pattern")).alias("length")).select(
        "first_sequence", "length",
        F.expr("size(filter(pattern, x -> x = length))").alias("each"),
        F.expr("aggregate(filter(pattern, x -> x > length), 0, (a, x) -> a + x)").alias("base"),
        F.expr("times * size(filter(pattern, x -> x = length))").alias("takes"),
    )
    by_length = Window.partitionBy("length").orderBy("first_sequence").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("from", F.coalesce(F.sum("takes").over(by_length), F.lit(0)))
    places = slots.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("from", "first_sequence", "each", "base"))).alias("slots"))

    order = Window.partitionBy("length", "span").orderBy("key", "doc_id", "piece")
    offsets = range_offsets(counts, "length", "span", "n", "earlier").drop("n")
    ranked = rows.join(offsets, ["length", "span"]).withColumn("number", F.col("earlier") + F.row_number().over(order) - 1)
    # ``places`` has a row per length, so at most ``capacity`` rows.
    placed = ranked.join(F.broadcast(places), "length").withColumn("slot", F.expr("element_at(filter(slots, s -> s.from <= number), -1)"))
    nth = F.col("number") - F.col("slot.from")
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        (F.col("slot.first_sequence") + F.floor(nth / F.col("slot.each"))).cast("long").alias("sequence_id"),
        (F.col("slot.base") + F.pmod(nth, F.col("slot.each")) * F.col("length")).cast("long").alias("offset"),
    )
