"""Find near copies among embeddings with cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.llm.near_text import local_links
from saldora.llm.shared import components, stored

#: Vectors that one task holds at a time from each side of a comparison.
BLOCK = 2048
#: About as many top-level nodes are made over all labels at most; larger nodes are cut into more blocks.
MAX_NODES = 4096


def usable(vector: str) -> Column:
    """Whether a vector is not null, holds only finite numbers, and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix in double precision."""
    flat = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), dtype=float).reshape(len(flat), -1)


@dataclass
class Node:
    """A node of a cover tree: a centre, the rows it covers and how far the farthest of them lies."""

    centre: int
    rows: np.ndarray
    radius: float
    level: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """Nested levels of balls over unit vectors; the radius halves from level to level.

    A node's own centre is the first centre below it, and every further row farther than the
    level's radius from all centres so far becomes one, so each row lies in a ball of each level.
    A node stays whole if its balls would hold fewer than eight rows on average: comparing its rows
    is then cheaper than comparing balls.
    """

    def __init__(self, units: np.ndarray, leaf: int = 64):
        self.units, self.leaf = units, leaf
        rows = np.arange(len(units))
        self.root = Node(0, rows, float(self.distances(0, rows).max()), 2.0)
        self.split(self.root)

    def distances(self, centre: int, rows: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.units[rows] - self.units[centre], axis=1)

    def split(self, top: Node) -> None:
        waiting = [top]
        while waiting:
            node = waiting.pop()
            if len(node.rows) <= self.leaf or node.radius == 0:
                continue
            level = min(node.level / 2, max(node.radius / 2, 1e-9))
            near = self.distances(node.centre, node.rows)
            owner, centres = np.zeros(len(node.rows), int), [node.centre]
            while near[far := int(near.argmax())] > level and len(centres) * 8 <= len(near):
                centres.append(int(node.rows[far]))
                away = self.distances(centres[-1], node.rows)
                owner[away < near] = len(centres) - 1
                near = np.minimum(near, away)
            if near.max() > level:
                continue
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(len(centres) + 1))
            for centre, a, b in zip(centres, edges, edges[1:]):
                child = Node(centre, node.rows[order[a:b]], float(near[order[a:b]].max()), level)
                node.children.append(child)
                waiting.append(child)


def tree_links(left: CoverTree, right: CoverTree, threshold: float) -> np.ndarray:
    """Which rows of two trees have a cosine of at least ``threshold``, walking both trees together.

    A pair of nodes is dropped if its centres lie farther apart than both radii and the
    threshold's distance, and linked whole if even its farthest rows are near enough.
    """
    reach, slack = float(np.sqrt(max(0.0, 2 - 2 * threshold))), 1e-9
    linked = np.zeros((len(left.units), len(right.units)), bool)
    waiting = [([left.root], [right.root])]
    while waiting:
        ones, others = waiting.pop()
        gaps = left.units[[a.centre for a in ones]] @ right.units[[b.centre for b in others]].T
        gaps = np.sqrt(np.maximum(0, 2 - 2 * gaps))
        radii = np.array([a.radius for a in ones])[:, None] + np.array([b.radius for b in others])[None, :]
        whole = gaps + radii <= reach - 1e-6
        for i, j in np.argwhere(gaps <= radii + reach + 1e-6):
            a, b = ones[i], others[j]
            if whole[i, j]:
                linked[np.ix_(a.rows, b.rows)] = True
            elif not a.children and not b.children:
                linked[np.ix_(a.rows, b.rows)] = left.units[a.rows] @ right.units[b.rows].T >= threshold - slack / 1e3
            elif a.children and (not b.children or a.radius >= b.radius):
                waiting.append((a.children, b.children if b.children and b.radius * 2 > a.radius else [b]))
            else:
                waiting.append((a.children if a.children and a.radius * 2 > b.radius else [a], b.children))
    return linked


def near_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, and group what links connect.

    Equal vectors of a label are one class with a count. The rows of a label larger than a block
    go to the nearest of some centres: the top level of a cover tree. Pairs of these nodes whose covering
    radii rule out any link are dropped; the others are cut into blocks, and each pair of blocks is
    compared by walking two cover trees together. Links are counted there, not written out as pairs.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``. Returns one row per input row: ``vec_id``,
    ``n_links``, ``component_id`` (smallest vec_id that links lead to, itself included) and ``kept`` (vec_id =
    component_id). Vectors that are null, zero, hold nulls or numbers that aren't finite, or have
    no label link with nothing, as do vectors of different lengths. Rows that repeat a vec_id count as copies.
    """
    hashes = [F.xxhash64(F.lit(k), "embedding").alias(f"h{k}") for k in (1, 2)]
    rows = embeddings.select("vec_id", "label", "embedding", *hashes, (usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).alias("ok"))
    same = ["label", "h1", "h2"]
    classes = stored(
        rows.filter("ok").groupBy(*same).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("part", F.xxhash64("label", F.size("embedding"))), "vectors")

    links = stored(_compare_nodes(classes, threshold), "links")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    reached = components(links.select(F.col("rep").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "rep")
    found = classes.select(*same, "rep", "copies").join(counts, "rep", "left").join(reached, "rep", "left").select(
        *same, F.lit(True).alias("ok"), F.coalesce("component", "rep").alias("found"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    out = rows.drop("embedding").join(found, [*same, "ok"], "left")
    component = F.coalesce("found", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _compare_nodes(classes: DataFrame, threshold: float) -> DataFrame:
    """Per class its links and the smallest class it reaches, from each pair of blocks that may hold links."""
    total = classes.count()
    node_rows = max(BLOCK, -(-total // MAX_NODES))
    sizes = classes.groupBy("part").agg(F.count("*").alias("n")).filter(F.col("n") > node_rows)
    # A hash below rows-per-node's share makes a row a centre: about total / node_rows rows, at most MAX_NODES.
    chance = (F.xxhash64(F.lit("centre"), "rep").cast("double") / 2.0**64 + 0.5) * node_rows < 1
    centres: dict[int, np.ndarray] = {}
    for row in classes.filter(chance).join(F.broadcast(sizes), "part", "left_semi").orderBy("part", "rep").select("part", "embedding").toLocalIterator():
        centres.setdefault(row["part"], []).append(row["embedding"])
    centres = {part: (v := np.array(vectors, float)) / np.linalg.norm(v, axis=1, keepdims=True) for part, vectors in centres.items()}
    sent = classes.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("node int, gap double")
    def nearest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for parts, vectors in batches:
            node, gap = np.zeros(len(parts), int), np.full(len(parts), 2.0)
            for part in parts.unique():
                if (known := sent.value.get(part)) is not None:
                    at = np.flatnonzero(parts == part)
                    units = np.stack(vectors.iloc[at]).astype(float)
                    cosines = units @ known.T / np.linalg.norm(units, axis=1, keepdims=True)
                    node[at], gap[at] = cosines.argmax(axis=1), np.sqrt(np.maximum(0, 2 - 2 * cosines.max(axis=1)))
            yield pd.DataFrame({"node": node, "gap": gap})

    placed = stored(classes.withColumn("at", nearest("part", "embedding")).select("part", "rep", "copies", "embedding", "at.*"), "placed")
    nodes = placed.groupBy("part", "node").agg(F.max("gap").alias("radius"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))

    # Only labels with centres are collected, so there are about MAX_NODES rows at most.
    held: dict[int, list[tuple[int, float, int]]] = {}
    for row in nodes.join(F.broadcast(sizes), "part", "left_semi").select("part", "node", "radius", "blocks").toLocalIterator():
        held.setdefault(row["part"], []).append((row["node"], row["radius"], row["blocks"]))
    known = {part: tuple(map(np.array, zip(*rows))) for part, rows in held.items()}
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    @F.pandas_udf("array<struct<other: int, other_blocks: int>>")
    def met(part: pd.Series, node: pd.Series, radius: pd.Series, blocks: pd.Series) -> pd.Series:
        """Nodes whose rows may lie within reach of this one's."""
        out = []
        for p, n, r, b in zip(part, node, radius, blocks):
            if p in sent.value and p in known:
                others, radii, counts = known[p]
                near = np.linalg.norm(sent.value[p][others] - sent.value[p][n], axis=1) <= radii + r + reach
                out.append(list(zip(others[near].tolist(), counts[near].tolist())))
            else:
                out.append([(n, b)])
        return pd.Series(out)

    pairs = nodes.select("part", "node", "blocks", F.inline(met("part", "node", "radius", "blocks")))
    tiles = placed.drop("gap").join(pairs, ["part", "node"])
    tiles = tiles.withColumn("own", F.struct("node", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("block")))
    tiles = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))).withColumn("with", F.struct(F.col("other").alias("node"), "block"))
    tiles = tiles.select("part", F.least("own", "with").alias("p"), F.greatest("own", "with").alias("q"), (F.col("own") <= F.col("with")).alias("first"), "rep", "copies", "embedding")

    def compare(rows: pa.Table) -> pa.Table:
        alone = rows["p"][0] == rows["q"][0]
        rows = rows.sort_by([("first", "descending"), ("rep", "ascending")])
        units = matrix(rows["embedding"])
        units = units / np.linalg.norm(units, axis=1, keepdims=True)
        nodes, copies = rows["rep"].to_numpy(), rows["copies"].to_numpy()
        cut = len(nodes) if alone else int(np.sum(rows["first"].to_numpy()))
        linked = np.zeros((len(nodes), len(nodes)), bool)
        if 0 < cut and (alone or cut < len(nodes)):
            left = CoverTree(units[:cut])
            start = 0 if alone else cut
            linked[:cut, start:] = tree_links(left, left if alone else CoverTree(units[cut:]), threshold)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        found = linked.any(axis=1)
        linked, nodes = linked[np.ix_(found, found)], nodes[found]
        return pa.table({"rep": nodes, "links": linked @ copies[found], "low": local_links(linked, nodes) if len(nodes) else nodes})

    return tiles.groupBy("part", "p", "q").applyInArrow(compare, "rep long, links long, low long")
