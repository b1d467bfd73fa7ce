"""Score documents by labelling each of their lines good or bad with a linear-chain random field."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of characters: other, lower case, upper case, digit, blank, sentence mark, symbol.
KINDS = 7


def _kinds() -> np.ndarray:
    kinds = np.zeros(0x10000, np.uint8)
    groups = {"Ll": 1, "Lo": 1, "Lm": 1, "Lu": 2, "Lt": 2, "Nd": 3, "Zs": 4, "Cc": 4}
    for code in range(0x10000):
        char, group = chr(code), unicodedata.category(chr(code))
        kinds[code] = 5 if char in ".,;:'\"()?-" else groups.get(group, 6 if group[0] in "PS" else 0)
    return kinds


KIND = _kinds()
FEATURES = 12


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and length of every non-empty line: shares of character kinds, word lengths and repeated words."""
    lines = [line for line in text.split("\n") if line.strip()]
    if not lines:
        return np.zeros((0, FEATURES)), np.zeros(0)
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KIND[np.minimum(codes, 0xFFFF)]
    sizes = np.array([len(line) for line in lines], float)
    starts = np.concatenate([[0], np.cumsum(sizes[:-1])]).astype(np.int64)
    shares = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) / sizes for k in range(1, KINDS)], axis=1)
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words], float)
    new = np.array([len(set(w)) for w in words]) / n_words
    rest = np.stack([np.log(sizes), sizes / n_words / 10, new, np.minimum(n_words, 8) / 8, (new < 0.5) * 1.0, np.ones(len(lines))], axis=1)
    return np.concatenate([shares, rest], axis=1), sizes


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it, zero at the ends."""
    none = np.zeros((1, FEATURES))
    return np.concatenate([features, np.concatenate([none, features[:-1]]), np.concatenate([features[1:], none])], axis=1)


@dataclass
class LineField:
    """Weights of the field: state scores from features, and scores of neighbouring label pairs."""

    weights: np.ndarray  # 3 * FEATURES
    moves: np.ndarray  # 2 x 2, from label to label

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: chance that each line is good, and each document's expected label pairs.

        ``scores`` is lines x documents, NaN below the last line of a document.
        """
        n, docs = scores.shape
        there = ~np.isnan(scores)
        emit = np.stack([np.zeros((n, docs)), np.where(there, scores, 0)], axis=2)
        emit = np.exp(emit - emit.max(axis=2, keepdims=True))
        move = np.exp(self.moves - self.moves.max())
        ahead, back = np.empty((n, docs, 2)), np.ones((n, docs, 2))
        ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
        for i in range(1, n):
            now = ahead[i - 1] @ move * emit[i]
            ahead[i] = np.where(there[i, :, None], now / now.sum(axis=1, keepdims=True), ahead[i - 1])
        for i in range(n - 2, -1, -1):
            now = (back[i + 1] * emit[i + 1]) @ move.T
            back[i] = np.where(there[i + 1, :, None], now / now.sum(axis=1, keepdims=True), 1.0)
        good = ahead * back
        good = good[:, :, 1] / good.sum(axis=2)
        pairs = ahead[:-1, :, :, None] * move * (emit[1:] * back[1:])[:, :, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        return good, (pairs * there[1:, :, None, None]).sum(axis=0)

    def document_scores(self, texts: list[str]) -> list[float]:
        """Share of each text, by length, that its lines' marginals call good; 0.5 without any line."""
        known = [line_features(text) for text in texts]
        out = np.full(len(texts), 0.5)
        order = sorted((i for i in range(len(texts)) if len(known[i][1])), key=lambda i: len(known[i][1]))
        part, width = [], 0
        for i in [*order, None]:
            if i is None or (part and (len(part) + 1) * len(known[i][1]) > 200_000):
                if part:
                    scores = np.full((width, len(part)), np.nan)
                    sizes = np.zeros((width, len(part)))
                    for k, j in enumerate(part):
                        features, lengths = known[j]
                        scores[: len(lengths), k] = with_neighbours(features) @ self.weights
                        sizes[: len(lengths), k] = lengths
                    good, _ = self.marginals(scores)
                    out[part] = (good * sizes).sum(axis=0) / sizes.sum(axis=0)
                part = []
            if i is not None:
                part.append(i)
                width = len(known[i][1])
        return np.clip(out, 0, 1).tolist()


def fit(texts: list[str], labels: list[int], turns: int = 60, rate: float = 0.3, decay: float = 1e-5) -> LineField:
    """Fit the field to documents whose lines all carry the document's label, by gradient steps on the likelihood.

    Both labels weigh the same in total. Without documents, or with one label only, every line is as
    likely good as that label says.
    """
    rows = [(with_neighbours(f), y) for (f, _), y in ((line_features(t), y) for t, y in zip(texts, labels)) if len(f)]
    field = LineField(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    kinds = {y for _, y in rows}
    if len(kinds) < 2:
        field.weights[FEATURES - 1] = {0: -5.0, 1: 5.0}[kinds.pop()] if kinds else 0.0
        return field
    rows.sort(key=lambda row: len(row[0]))
    groups = []
    for k in range(0, len(rows), 256):
        part = rows[k : k + 256]
        cube = np.full((len(part[-1][0]), len(part), 3 * FEATURES), np.nan)
        for i, (features, _) in enumerate(part):
            cube[: len(features), i] = features
        y, there = np.array([y for _, y in part]), ~np.isnan(cube[:, :, 0])
        groups.append((cube, np.nan_to_num(cube).reshape(-1, 3 * FEATURES), there, y))
    share = np.mean([y for _, y in rows])
    step, speed = np.zeros(3 * FEATURES + 4), np.zeros(3 * FEATURES + 4)
    for turn in range(1, turns + 1):
        slope = np.zeros(3 * FEATURES + 4)
        for cube, flat, there, y in groups:
            good, pairs = field.marginals(cube @ field.weights)
            lines = there.sum(axis=0)
            weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)) / lines / len(rows)  # every document counts once
            slope[: 3 * FEATURES] += np.where(there, (y - good) * weight, 0).ravel() @ flat
            pairs = -pairs
            pairs[np.arange(len(y)), y, y] += lines - 1
            slope[3 * FEATURES :] += (pairs * weight[:, None, None]).sum(axis=0).ravel()
        slope -= decay * np.concatenate([field.weights, field.moves.ravel()])
        step = 0.9 * step + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        change = rate * (step / (1 - 0.9**turn)) / (np.sqrt(speed / (1 - 0.99**turn)) + 1e-8)
        field = LineField(field.weights + change[: 3 * FEATURES], field.moves + change[3 * FEATURES :].reshape(2, 2))
    return field


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, per_label: int = 500, longest: int = 50_000) -> LineField:
    """Fit the field to at most ``per_label`` documents of each label, chosen by hashed id, never held-out ones.

    Chosen documents of more than ``longest`` characters are left out, so the sample that the driver fits has a bounded size.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").filter(~held_out())
    key = F.xxhash64(F.lit("sample"), "doc_id")
    chosen = [known.filter(F.col("quality") == y).orderBy(key, "doc_id").limit(per_label).select("doc_id", "quality") for y in (0, 1)]
    sample = chosen[0].unionAll(chosen[1])
    # The sample has at most 2 * per_label rows of at most ``longest`` characters.
    rows = documents.select("doc_id", "text").filter(F.length("text") <= longest).join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").limit(2 * per_label).collect()
    return fit([row["text"] or "" for row in rows], [row["quality"] for row in rows])


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, per_label: int = 500) -> DataFrame:
    """Add ``score`` and ``predicted`` to the whole input row ``doc``.

    The field labels every line good or bad from its own and its neighbours' features. A
    document's score is the share of its text that the marginals call good, from 0 to 1;
    ``predicted`` is 1 from ``threshold`` on. Labels, language and source are no features.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``. Null, empty
    and blank texts score 0.5. Every input row gives one row. Labels that are null or neither 0 nor 1 are not used.
    """
    field = train(documents, labels, per_label)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([one for k in range(0, len(texts), 500) for one in field.document_scores([t or "" for t in texts[k : k + 500]])])

    scored = documents.select(F.struct("*").alias("doc"), score("text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))


def good_documents(documents: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The documents predicted good, columns unchanged."""
    return score_quality(documents, labels, **settings).filter("predicted = 1").select("doc.*")
