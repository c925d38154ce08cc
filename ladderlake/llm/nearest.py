"""Exact top-k search by inner product with a KD-tree for each shard.

Vectors are dealt to shards by a hash of their id. A shard splits its vectors at the median of the
widest dimension into a tree whose nodes keep tight bounding boxes. A query visits the nodes best
first by the largest inner product that a box allows, and stops when that falls below its kth score.
Each query first searches one shard; the kth score found there is a lower bound that it takes to all
other shards, so that most of their boxes are never opened.

Vectors that are null, or hold nulls or non-finite components, and rows with a null id take no part.
Vectors of unequal length are compared over their common components. Equal scores rank by smaller id.
"""

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from .frames import settled

LEAF = 256


def matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Rows of equal width, filled up with zeros."""
    width = max(width, max(map(len, vectors), default=0))
    if all(len(x) == width for x in vectors):
        return np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    for row, x in zip(out, vectors):
        row[:len(x)] = x
    return out


class KdTree:
    """Median splits down to leaves of at most `leaf` vectors; node 2k+1 and 2k+2 lie below node k."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF):
        self.low, self.high, self.rows = {}, {}, {}
        self.ids, self.points = ids, points
        todo = [(0, np.arange(len(ids)))]
        while todo:
            node, rows = todo.pop()
            held = points[rows]
            self.low[node], self.high[node] = low, high = held.min(axis=0), held.max(axis=0)
            spread = high - low
            if len(rows) <= leaf or not spread.any():
                self.rows[node] = rows
                continue
            order = rows[np.argpartition(held[:, spread.argmax()], len(rows) // 2)]
            todo += [(2 * node + 1, order[:len(rows) // 2]), (2 * node + 2, order[len(rows) // 2:])]

    def bound(self, node: int, query: np.ndarray) -> float:
        return float(np.maximum(query * self.low[node], query * self.high[node]).sum())

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """Up to k (score, -id), best first, of at least the score `least`."""
        found: list[tuple[int, int]] = []
        ahead = [(-self.bound(0, query), 0)]
        while ahead and -ahead[0][0] >= least:
            node = heapq.heappop(ahead)[1]
            if node not in self.rows:
                for below in (2 * node + 1, 2 * node + 2):
                    if (most := self.bound(below, query)) >= least:
                        heapq.heappush(ahead, (-most, below))
                continue
            rows = self.rows[node]
            scores = self.points[rows] @ query
            near = np.flatnonzero(scores >= least)
            found += [(int(s), -int(i)) for s, i in zip(scores[near], self.ids[rows[near]]) if i != query_id]
            if len(found) >= k:
                found = heapq.nlargest(k, found)
                least = max(least, found[-1][0])
        return sorted(found, reverse=True)[:k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 20_000, block_rows: int = 2_000) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k largest inner products for each query.

    `vectors` and `queries` are (vec_id, vector) with whole-numbered components; a query's own id is
    no candidate. Every block of queries meets every shard in a task of its own, so a task holds
    about `shard_rows` vectors and `block_rows` queries at any size.
    """
    shards, blocks = max(1, -(-vectors.count() // shard_rows)), max(1, -(-queries.count() // block_rows))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    held = vectors.select("vec_id", "vector", dealt(shards).alias("shard"), F.explode(every(blocks)).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), dealt(shards).alias("home"), F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"))

    def search(points: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(points) and len(asks):
            width = max(map(len, [*points["vector"], *asks["query"]]))
            tree = KdTree(points["vec_id"].to_numpy(), matrix(points["vector"], width))
            for i, query, least in zip(asks["query_id"], matrix(asks["query"], width), asks["least"]):
                out += [(i, -j, s) for s, j in tree.search(i, query, k, least)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    def searched(asks: DataFrame) -> DataFrame:
        return held.groupBy("shard", "block").cogroup(asks.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score long")

    at_home = settled(searched(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(float("-inf")))))
    kth = at_home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("least"))
    abroad = (asked.join(kth, "query_id", "left").fillna(float("-inf"), "least")
              .withColumn("shard", F.explode(F.array_except(every(shards), F.array("home")))))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return at_home.unionByName(searched(abroad)).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
