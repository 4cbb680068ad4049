"""Nearest neighbours by low-dimensional stable projections in a kd-tree.

A projection with normally distributed coefficients keeps distances: the squared projected distance
over the squared true distance follows a chi-square distribution. Vectors are indexed by a kd-tree
over few projected dimensions. A query visits them by rising projected distance and computes true
distances, until the distribution says that a nearer vector would very likely have come already.

The top of the tree deals all vectors out to blocks that lie together. A query first visits the few blocks
nearest to it, then those others that the same test can't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.sources.tables import scratch_root

DIMENSIONS = 8
LEAF = 64
# Vectors that the top of the tree is fitted to; all vectors are dealt out by it.
FIT_ROWS = 100_000
# Blocks that each query visits first.
FIRST_BLOCKS = 2
# Vectors per block, and queries that visit a block together.
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000
# Chance that a true neighbour lies beyond the place where the search stops.
MISS = 0.01


def chi_square_cdf(x: np.ndarray) -> np.ndarray:
    """Chi-square distribution with `DIMENSIONS` (an even number) degrees of freedom."""
    half = np.minimum(x / 2, 700)
    term, total = np.ones_like(half), np.ones_like(half)
    for k in range(1, DIMENSIONS // 2):
        term = term * half / k
        total = total + term
    return 1 - np.exp(-half) * total


def projection(length: int, seed: int = 1) -> np.ndarray:
    """Normally distributed coefficients that project vectors of this length."""
    return np.random.default_rng(seed).standard_normal((length, DIMENSIONS))


def ruled_out(bound: np.ndarray, distance: float) -> np.ndarray:
    """Whether a vector within `distance` would very likely be projected nearer than each squared `bound`."""
    if distance == np.inf:
        return np.zeros(np.shape(bound), bool)
    if distance == 0:
        return bound > 0
    return (bound > 0) & (chi_square_cdf(bound / distance ** 2) >= 1 - MISS)


def squared_gaps(low: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Squared projected distance from a point to each box."""
    rounding = 1e-9 * (1 + np.abs(low))  # so that copies of the query are at distance 0
    return np.square(np.maximum(np.maximum(least - low, low - most) - rounding, 0)).sum(axis=1)


class TreeTop:
    """Upper levels of a kd-tree: 2**levels cells that hold about as many points each."""

    def __init__(self, points: np.ndarray, levels: int):
        self.levels = levels
        self.axis = np.zeros((1 << levels) - 1, int)
        self.cut = np.zeros((1 << levels) - 1)
        members = {0: points}
        for node in range(len(self.axis)):
            own = members.pop(node)
            if len(own):
                self.axis[node] = np.ptp(own, axis=0).argmax()
                self.cut[node] = np.median(own[:, self.axis[node]])
            above = own[:, self.axis[node]] > self.cut[node]
            members[2 * node + 1], members[2 * node + 2] = own[~above], own[above]

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)


class ProjectionTree:
    """Vectors in the leaves of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.matrix = projection(vectors.shape[1])
        low = vectors @ self.matrix
        leaves, open_ = [], [np.arange(len(ids))]
        while open_:
            rows = open_.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            axis = int(np.ptp(low[rows], axis=0).argmax())
            rows = rows[np.argpartition(low[rows, axis], len(rows) // 2)]
            open_ += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        self.ids, self.vectors, self.leaves = ids, vectors, leaves
        self.least = np.array([low[rows].min(axis=0) for rows in leaves])
        self.most = np.array([low[rows].max(axis=0) for rows in leaves])

    def search(self, query: np.ndarray, own: int, k: int, limit: float = np.inf) -> list[tuple[float, int]]:
        """The k nearest vectors but `own`: (distance, id), nearest first, ties to smaller ids.

        Vectors farther than `limit` need not be found.
        """
        bound = squared_gaps(query @ self.matrix, self.least, self.most)
        order = np.argsort(bound)
        ids, distances, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while at < len(order):
            if ruled_out(bound[order[at]], min(limit, distances[-1]) if len(ids) == k else limit):
                break
            rows = np.concatenate([self.leaves[leaf] for leaf in order[at:at + step]])
            rows = rows[self.ids[rows] != own]
            true = np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))
            ids, distances = np.append(ids, self.ids[rows]), np.append(distances, true)
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
            at, step = at + step, min(2 * step, 64)
        return list(zip(distances.tolist(), ids.tolist()))


def _projected(frame: pd.DataFrame) -> np.ndarray:
    low = np.zeros((len(frame), DIMENSIONS))
    lengths = frame["length"].to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        low[rows] = np.stack(frame["embedding"].iloc[rows]) @ projection(length)
    return low


def _in_blocks(candidates: DataFrame) -> tuple[DataFrame, pd.DataFrame]:
    """Vectors with the block that each belongs to, and the projected box of each block."""
    rows = candidates.count()
    levels = max(0, math.ceil(math.log2(max(rows, 1) / BLOCK_ROWS)))
    levels = min(levels, int(math.log2(FIT_ROWS / 16)))
    parts = max(1, rows // (BLOCK_ROWS << levels))  # blocks that share a cell, where the top has too few
    share = min(1.0, FIT_ROWS / max(rows, 1))
    place = lambda frames: (pd.DataFrame(_projected(f)) for f in frames if len(f))
    sample = candidates.filter(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1 << 30)) < int(share * (1 << 30))).mapInPandas(
        place, ", ".join(f"p{i} double" for i in range(DIMENSIONS))) if levels else None
    top = TreeTop(np.zeros((0, DIMENSIONS)) if sample is None else sample.toPandas().to_numpy(), levels)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                low = _projected(frame)
                yield frame.assign(block=top.cells(low) * parts + frame["vec_id"].to_numpy() % parts, low=list(low))

    dealt = candidates.mapInPandas(deal, "vec_id long, embedding array<double>, length int, block long, low array<double>")
    boxes = dealt.groupBy("length", "block").agg(
        *(f(F.col("low")[i]).alias(f"{name}{i}") for name, f in (("least", F.min), ("most", F.max)) for i in range(DIMENSIONS)))
    return dealt.drop("low"), boxes.orderBy("length", "block").toPandas()


def _routed(queries: DataFrame, boxes: pd.DataFrame, first: bool) -> DataFrame:
    """Each query with the blocks nearest to it, or with the others that may hold vectors within its `limit`."""
    by_length = {length: (own["block"].to_numpy(), *(own[[f"{name}{i}" for i in range(DIMENSIONS)]].to_numpy()
                                                     for name in ("least", "most")))
                 for length, own in boxes.groupby("length")}

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 256):
                part = frame.iloc[start:start + 256]
                visits = []
                for low, length, limit in zip(_projected(part), part["length"], part["limit"]):
                    blocks, least, most = by_length[length]
                    bound = squared_gaps(low, least, most)
                    order = np.argsort(bound, kind="stable")
                    rest = order[FIRST_BLOCKS:]
                    visits.append(blocks[order[:FIRST_BLOCKS] if first else rest[~ruled_out(bound[rest], limit)]])
                yield part.assign(block=visits).explode("block").dropna(subset=["block"]).astype({"block": "int64"})

    return queries.mapInPandas(route, "vec_id long, embedding array<double>, length int, limit double, block long")


def _visited(asked: DataFrame, dealt: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each block for each query that visits it: (query_id, vec_id, score)."""
    keys = ["length", "block", "part"]
    groups = asked.groupBy("length", "block").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("parts"))
    index = dealt.join(groups, ["length", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asked = asked.join(groups, ["length", "block"]).withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(7)), "parts").cast("int"))

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index) and len(queries):
            index = index.sort_values("vec_id", kind="stable")
            tree = ProjectionTree(index["vec_id"].to_numpy(), np.stack(index["embedding"]))
            for own, query, limit in zip(queries["vec_id"], queries["embedding"], queries["limit"]):
                found += [(own, vec, score) for score, vec in tree.search(query, own, k, limit)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return index.drop("parts").groupBy(*keys).cogroup(asked.drop("parts").groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each query, by Euclidean distance in double precision.

    `vectors` holds vec_id and embedding; other columns are ignored. Queries are the rows that meet
    `is_query`. Returns query_id, rank (from 1), vec_id and score (the distance), ties to the smaller
    vec_id. Null and zero vectors and those with null or non-finite components take no part, and
    vectors are only compared with others of their length. Repeated rows count once. Fewer candidates give
    fewer rows.

    Of equal vectors only the k + 1 smallest ids can be among the nearest, so the others are left out as
    candidates. The boxes of all blocks, 150 bytes for every `BLOCK_ROWS` vectors, are sent to every task.
    """
    scratch_root(vectors.sparkSession)
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    clean = lambda rows: rows.filter(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"), F.size("embedding").alias("length")
    ).dropDuplicates(["vec_id", "embedding"])
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = clean(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy").checkpoint()
    queries = clean(vectors.filter(is_query)).checkpoint()

    dealt, boxes = _in_blocks(candidates)
    near = _best(_visited(_routed(queries.withColumn("limit", F.lit(float("inf"))), boxes, True), dealt, k), k).checkpoint()
    limits = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("limit"))
    queries = queries.join(limits, "vec_id", "left").withColumn("limit", F.coalesce("limit", F.lit(float("inf"))))
    if len(boxes) > FIRST_BLOCKS:
        near = _best(near.drop("rank").unionByName(_visited(_routed(queries, boxes, False), dealt, k)), k)
    return near.select("query_id", "rank", "vec_id", "score")
