"""Exact token counts at every prefix of a text, for a byte-pair vocabulary of pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SPACE = "▁"
#: A word with all spaces before it.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Multiplier of the hashes that find pieces.
BASE = 0x9E3779B97F4A7C15
#: Words kept per worker process; the store starts anew beyond that.
MAX_KEPT = 500_000
#: Answers about 2**PAIR_BITS pairs of pieces are kept, a newer one in place of an older.
PAIR_BITS = 21
#: Characters of text whose new words are worked out together.
SLICE = 1_000_000
#: Words between two of these lengths are worked out together, longer ones one by one.
LENGTHS = (0, 5, 8, 11, 14, 18, 25, 40)
LONG_WORD = LENGTHS[-1]


class PrefixCounter:
    """Token counts of all prefixes, kept as one byte per character: 128 plus the change there.

    The last token of a prefix's encoding is the one vocabulary piece ending there that
    stays apart from the last token of the prefix before it. So the counts follow from
    left to right. No piece reaches over the start of a word, so each distinct word, with
    the space before it, is worked out once.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = [model.id_to_piece(i) for i in plain]
        self.score = {piece: model.get_score(i) for i, piece in zip(plain, self.pieces)}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("pieces of this vocabulary reach over the start of a word")
        self.longest = max(map(len, self.pieces))
        self.words: dict[str, bytes] = {}
        self.pair_key = np.full(1 << PAIR_BITS, -1, np.int64)
        self.pair_apart = np.zeros(1 << PAIR_BITS, bool)
        self.number = {piece: n for n, piece in enumerate(self.pieces)}
        self.powers = np.array([pow(BASE, k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        hashes = np.array([self._hash(piece) for piece in self.pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value * BASE + ord(char) + 1) % (1 << 64)
        return value

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scoring neighbours first."""
        parts, score = list(text), self.score
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                found = score.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def apart(self, pairs: np.ndarray) -> np.ndarray:
        """Whether two pieces next to each other stay two tokens, for pairs packed as left << 32 | right."""
        slot = (pairs.astype(np.uint64) * np.uint64(BASE) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        new = self.pair_key[slot] != pairs
        if not new.any():
            return self.pair_apart[slot]
        apart = self.pair_apart[slot]
        fresh, back = np.unique(pairs[new], return_inverse=True)
        found = []
        for pair in fresh.tolist():
            left, right = self.pieces[pair >> 32], self.pieces[pair & 0xFFFFFFFF]
            found.append(self.merged(left + right) == [left, right])
        apart[new] = np.array(found)[back]
        self.pair_key[slot], self.pair_apart[slot] = pairs, apart
        return apart

    def walk(self, word: str) -> bytes:
        """Steps of one word, by character."""
        last, count = [-1], [0]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = self.number.get(word[start:end], -1)
                if piece >= 0 and (last[start] < 0 or self.apart(np.array([last[start] << 32 | piece]))[0]):
                    last.append(piece)
                    count.append(count[start] + 1)
                    break
            else:  # not in the vocabulary: one token per byte, and nothing merges with it
                last.append(-1)
                count.append(count[-1] + len(word[end - 1].encode("utf-8", "surrogatepass")))
        return bytes(128 + b - a for a, b in zip(count, count[1:]))

    def learn(self, words: list[str]) -> None:
        """Work out many words of up to LONG_WORD characters side by side, one place after the other."""
        width = max(map(len, words))
        padded = "".join(word.ljust(width, "\0") for word in words)
        codes = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, width).T.astype(np.uint64)
        n_bytes = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        sums = np.zeros((width + 1, len(words)), np.uint64)
        last = np.full((width + 1, len(words)), -1, np.int64)
        count = np.zeros((width + 1, len(words)), np.int32)
        for end in range(1, width + 1):
            sums[end] = sums[end - 1] * np.uint64(BASE) + codes[end - 1] + np.uint64(1)
            start = max(0, end - self.longest)
            hashes = sums[end] - sums[start:end] * self.powers[end - start : 0 : -1, None]
            at, word = np.nonzero(self.maybe[hashes >> np.uint64(44)])
            hashes = hashes[at, word]
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            fits = self.hashes[place] == hashes
            at, word, piece = at[fits] + start, word[fits], self.order[place[fits]]
            before = last[at, word]
            fits = before < 0
            fits[~fits] = self.apart(before[~fits] << 32 | piece[~fits])
            at, word, piece = at[fits], word[fits], piece[fits]
            count[end] = count[end - 1] + n_bytes[end - 1]
            last[end, word], count[end, word] = piece, count[at, word] + 1
        steps = np.ascontiguousarray((128 + np.diff(count, axis=0)).astype(np.uint8).T).tobytes()
        for n, word in enumerate(words):
            self.words[word[1:]] = steps[n * width : n * width + len(word)]

    def split(self, text: str) -> list[str]:
        """Words of a text without the one space that stands before each; the library puts one before the text."""
        if "  " in text or SPACE in text or text[0] == " ":
            return [word[1:] for word in WORD.findall(SPACE + text.replace(" ", SPACE))]
        return text.split(" ")

    def steps(self, texts: list[str]) -> list[bytes]:
        """Changes of the count at every character of each text."""
        split = [self.split(text) if text else [] for text in texts]
        if len(self.words) >= MAX_KEPT:
            self.words.clear()
        new = set().union(*split) - self.words.keys()
        for low, high in zip(LENGTHS, LENGTHS[1:]):
            if some := [SPACE + word for word in new if low <= len(word) < high]:
                self.learn(some)
        long = {word: self.walk(SPACE + word) for word in new if len(word) >= LONG_WORD}
        self.words |= long
        out = []
        for words in split:
            steps = b"".join(map(self.words.__getitem__, words))
            out.append(bytes([steps[0] + steps[1] - 128]) + steps[2:] if steps else b"")
        for word in long:
            del self.words[word]
        return out


def slices(texts: pd.Series, chars: int = SLICE) -> Iterator[list[str]]:
    """Texts in parts of at least ``chars`` characters, null as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def token_total(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.uint8).sum(dtype=np.int64)) - 128 * len(steps)


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def prefix_tokens(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Store the exact token count of every prefix of every text.

    ``documents`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` (the whole text, without begin or end tokens) and ``steps``: one byte per
    character, 128 plus the change of the token count at that character, so that the sum over
    the first n characters is the count of that prefix. ``longest_prefix`` reads it.

    Null and empty texts have no bytes, tokens or steps. Every input row gives one row.
    ``model_file`` is a sentencepiece byte-pair model that every executor can open; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("n_tokens long, steps binary")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(file)
        for texts in batches:
            steps = [one for part in slices(texts) for one in counter.steps(part)]
            yield pd.DataFrame({"n_tokens": [token_total(one) for one in steps], "steps": steps})

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = documents.select("doc_id", n_bytes.alias("n_bytes"), count("text").alias("counts"))
    return rows.select("doc_id", "n_bytes", "counts.n_tokens", "counts.steps")


@F.pandas_udf(LongType())
def longest_prefix(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    def cut(one: bytes, most: int) -> int:
        counts = np.cumsum(np.frombuffer(one, np.uint8).astype(np.int64) - 128)
        fitting = np.flatnonzero(counts <= most)
        return int(fitting[-1]) + 1 if len(fitting) else 0

    return pd.Series([cut(one, most) for one, most in zip(steps, budget)])
