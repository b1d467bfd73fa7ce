"""Search embeddings by inner product through a learned partition."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldora.llm.shared import stored
from saldora.llm.vectors import matrix, usable

#: Candidates and queries that one task scores at a time.
CANDIDATES, QUERIES = 32768, 4096


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k`` rows of largest inner product, itself left out."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    k = min(k, len(vectors) - 1)
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(vectors), 0), int)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 12, slack: float = 1.1) -> np.ndarray:
    """Cut the neighbour graph into parts of nearly equal size that keep neighbours together.

    Starts from repeated halving along the direction of largest spread; then rows move to the part
    that holds most of their neighbours, largest gain first, while there is room.
    """
    part, groups = np.zeros(len(vectors), int), [np.arange(len(vectors))]
    while len(groups) < parts:
        rows = groups.pop(0)
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        direction = np.linalg.svd(centred, full_matrices=False)[2][0]
        order = rows[np.argsort(centred @ direction, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for number, rows in enumerate(groups):
        part[rows] = number
    room = int(np.ceil(len(vectors) / parts * slack))
    for _ in range(sweeps):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        wish = votes.argmax(axis=1)
        gain = votes[np.arange(len(vectors)), wish] - votes[np.arange(len(vectors)), part]
        held = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable"):
            if gain[row] <= 0:
                break
            if held[wish[row]] < room:
                held[part[row]] -= 1
                held[wish[row]] += 1
                part[row] = wish[row]
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A small network that gives each part's chance to hold a vector's neighbours."""

    layers: list[tuple[np.ndarray, np.ndarray]]
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        (a, b), (c, d) = self.layers
        return np.maximum(vectors @ a + b, 0) @ c + d


def train_router(vectors: np.ndarray, goal: np.ndarray, hidden: int = 128, turns: int = 120) -> Router:
    """Fit the network to ``goal``, the shares of each row's neighbours by part."""
    random = np.random.default_rng(3)
    weights = [random.normal(0, 1 / np.sqrt(vectors.shape[1]), (vectors.shape[1], hidden)), np.zeros(hidden),
               random.normal(0, 1 / np.sqrt(hidden), (hidden, goal.shape[1])), np.zeros(goal.shape[1])]
    step, speed = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    turn = 0
    for _ in range(turns):
        for rows in np.array_split(random.permutation(len(vectors)), max(1, len(vectors) // 1024)):
            turn += 1
            x, inner = vectors[rows], vectors[rows] @ weights[0] + weights[1]
            active = np.maximum(inner, 0)
            out = active @ weights[2] + weights[3]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            error = (out / out.sum(axis=1, keepdims=True) - goal[rows]) / len(rows)
            below = error @ weights[2].T * (inner > 0)
            for k, slope in enumerate((x.T @ below, below.sum(axis=0), active.T @ error, error.sum(axis=0))):
                slope = slope + 1e-4 * weights[k]
                step[k] = 0.9 * step[k] + 0.1 * slope
                speed[k] = 0.999 * speed[k] + 0.001 * slope**2
                weights[k] = weights[k] - 0.003 * step[k] / (1 - 0.9**turn) / (np.sqrt(speed[k] / (1 - 0.999**turn)) + 1e-9)
    return Router([(weights[0], weights[1]), (weights[2], weights[3])])


def learn_partition(sample: np.ndarray, parts: int, k: int, recall: float) -> Router:
    """Partition a sample's neighbour graph, fit the router, and choose how many parts a query visits.

    A quarter of the sample is kept out of the fit; the number of parts is the smallest with
    which those rows find the share ``recall`` of their true neighbours in the sample.
    """
    scale = np.abs(sample).max() or 1.0
    sample = sample / scale
    fitted = np.arange(len(sample)) % 4 != 3
    own = sample[fitted]
    graph = neighbour_graph(own, 10)
    part = balanced_parts(own, graph, parts)
    goal = np.full((len(own), parts), 1e-3)
    np.add.at(goal, (np.repeat(np.arange(len(own)), graph.shape[1]), part[graph].ravel()), 1.0)
    goal[np.arange(len(own)), part] += 3
    router = train_router(own, goal / goal.sum(axis=1, keepdims=True))
    router.layers[0] = (router.layers[0][0] / scale, router.layers[0][1])
    scores = router.scores(sample * scale)
    home, ranks = scores.argmax(axis=1), np.argsort(np.argsort(-scores, axis=1), axis=1)
    near = neighbour_graph(sample, k)[~fitted]
    needed = ranks[~fitted][np.arange(len(near))[:, None], home[near]].ravel()
    router.probes = int(np.quantile(needed, recall, method="higher")) + 1 if len(needed) else parts
    return router


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, sample_rows: int = 4096, parts: int = 16) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query, through a learned partition.

    A neighbour graph over at most ``sample_rows`` vectors (lowest hashed ids) is cut into balanced
    parts, and a small network learns which parts hold a vector's neighbours. Every vector is filed
    under its most probable part; a query visits its most probable parts, as many as reach ``recall``
    on kept-out sample rows, and is compared exactly with all vectors there. Parts and their
    queries are cut into blocks of bounded size.

    Both tables need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``
    (inner product in double precision), nearest first, ties to the smaller vec_id; never the
    query's own id. Vectors that are null, zero, or hold nulls or numbers that aren't finite take no
    part, nor do those of another length than most vectors of ``embeddings`` have. A query visits further parts while those so far hold ``k`` vectors or fewer. No vectors give no rows.
    """
    size = F.size("embedding")
    vectors = embeddings.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    asked = queries.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    schema = "query_id long, rank int, vec_id long, score double"
    common = vectors.groupBy(size.alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not common:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors, asked = vectors.filter(size == common["width"]), asked.filter(size == common["width"])
    taken = vectors.orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id").limit(sample_rows).select("embedding").collect()
    sample = np.array([row[0] for row in taken], float)
    router = learn_partition(sample, parts, k, recall) if len(sample) > 8 * parts else None

    def ranked(rows: pd.Series) -> np.ndarray:
        """Parts of each row, most probable first."""
        return np.argsort(-router.scores(np.stack(rows).astype(float)), axis=1) if router else np.zeros((len(rows), 1), int)

    @F.pandas_udf("int")
    def home(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(ranked(rows)[:, 0])

    filed = stored(vectors.withColumn("part", home("embedding")), "filed")
    held = np.zeros(parts, int)
    for part, n in filed.groupBy("part").count().collect():
        held[part] = n

    @F.pandas_udf("array<int>")
    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            order = ranked(rows)
            enough = (np.cumsum(held[order], axis=1) <= k).sum(axis=1) + 1
            yield pd.Series([best[: max(router.probes if router else 1, n)].tolist() for best, n in zip(order, enough)])

    visits = stored(asked.withColumn("part", F.explode(route("embedding"))), "visits")
    blocks = filed.groupBy("part").agg(F.ceil(F.count("*") / CANDIDATES).cast("int").alias("blocks"))
    turns = visits.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("turns"))
    plan = F.broadcast(blocks.join(turns, "part"))  # a row per part

    def dealt(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.join(plan, "part").select("part", mine.alias(own), every.alias(other), F.lit(asks).alias("asks"), "vec_id", "embedding")

    both = dealt(filed, False, "blocks", "turns").unionByName(dealt(visits, True, "turns", "blocks"))

    def score(rows: pa.Table) -> pa.Table:
        asks, ids, all_rows = rows["asks"].to_numpy(), rows["vec_id"].to_numpy(), matrix(rows["embedding"])
        ours, our_ids, theirs, their_ids = all_rows[asks], ids[asks], all_rows[~asks], ids[~asks]
        out = []
        for i in range(0, len(ours), 256):
            products = ours[i : i + 256] @ theirs.T
            for row, (query, products_of) in enumerate(zip(our_ids[i : i + 256], products)):
                products_of[their_ids == query] = -np.inf
                last = np.partition(products_of, -k)[-k] if len(products_of) > k else -np.inf
                at = np.flatnonzero((products_of >= last - 1e-9 * max(1.0, abs(last))) & (products_of > -np.inf))
                exact = (theirs[at] * ours[i + row]).sum(axis=1)
                order = np.lexsort((their_ids[at], -exact))[:k]
                out.append((np.full(len(order), query), their_ids[at][order], exact[order]))
        columns = [np.concatenate(c) if out else np.zeros(0) for c in (zip(*out) if out else ((), (), ()))]
        return pa.table({"query_id": columns[0].astype(np.int64), "vec_id": columns[1].astype(np.int64), "score": columns[2].astype(float)})

    found = both.groupBy("part", "blocks", "turns").applyInArrow(score, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
