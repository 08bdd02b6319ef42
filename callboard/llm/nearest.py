"""Exact top-k search by inner product: a ball tree per shard, searched branch and bound.

Vectors are dealt into shards of bounded size. A shard's tree bounds the inner
product a query can reach in each ball; balls that cannot beat the query's
current k-th score are skipped. A first pass over one shard gives every query a
k-th score, which all shards then share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.rows import read_table, settle

K = 10
SHARD_ROWS = 16_384
QUERY_BLOCK = 4_096
LEAF_ROWS = 256
NOTHING = -int(np.iinfo(np.int64).max)


class BallTree:
    """Integer vectors in nested balls."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.center = vectors.mean(axis=0)
        apart = np.sqrt(((vectors - self.center) ** 2).sum(axis=1))
        self.radius = float(apart.max())
        self.parts: list[BallTree] = []
        if len(ids) > LEAF_ROWS and self.radius > 0:
            # split in half along the line between two vectors that lie far apart
            one = vectors[apart.argmax()]
            other = vectors[((vectors - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(vectors @ (other - one), kind="stable")
            half = len(order) // 2
            self.parts = [BallTree(ids[o], vectors[o]) for o in (order[:half], order[half:])]

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No vector in the ball has a larger inner product; the margin covers rounding."""
        return (queries @ self.center + norms * self.radius) * (1 + 1e-12 * np.sign(queries @ self.center)) + 1 + norms * self.radius * 1e-9


class Search:
    """The best ``k`` of a shard for a block of queries, with scores of at least ``floor`` each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.vectors, self.k, self.floor = ids, vectors, k, floor
        self.norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.scores = np.full((len(ids), k), NOTHING)
        self.found = np.zeros((len(ids), k), np.int64)

    def visit(self, tree: BallTree, queries: np.ndarray) -> None:
        """Search ``tree`` for the numbered queries, each entering its more promising half first."""
        least = np.maximum(self.scores[queries, -1], self.floor[queries])
        queries = queries[tree.bound(self.vectors[queries], self.norms[queries]) >= least]
        if not len(queries):
            return
        if not tree.parts:
            return self.compare(tree, queries)
        left, right = (t.bound(self.vectors[queries], self.norms[queries]) for t in tree.parts)
        first = left >= right
        self.visit(tree.parts[0], queries[first])
        self.visit(tree.parts[1], queries)
        self.visit(tree.parts[0], queries[~first])

    def compare(self, leaf: BallTree, queries: np.ndarray) -> None:
        scores = self.vectors[queries] @ leaf.vectors.T
        scores[leaf.ids[None, :] == self.ids[queries, None]] = NOTHING
        least = np.maximum(self.scores[queries, -1], self.floor[queries])
        better = (scores >= least[:, None]).any(axis=1)
        queries = queries[better]
        scores = np.concatenate([self.scores[queries], scores[better]], axis=1)
        ids = np.concatenate([self.found[queries], np.broadcast_to(leaf.ids, (len(queries), len(leaf.ids)))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[queries], self.found[queries] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def search_shard(points: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Hits ``(query_id, vec_id, score)`` of one shard for one block of queries."""
    hits = {"query_id": [], "vec_id": [], "score": []}
    if len(points) and len(queries):
        search = Search(queries["query_id"].to_numpy(), np.stack(queries["query"]), queries["floor"].to_numpy(), k)
        search.visit(BallTree(points["vec_id"].to_numpy(), np.stack(points["vector"])), np.arange(len(queries)))
        row, place = np.nonzero(search.scores > NOTHING)
        hits = {"query_id": search.ids[row], "vec_id": search.found[row, place], "score": search.scores[row, place]}
    return pd.DataFrame(hits, dtype="int64")


def usable(vector: Column) -> Column:
    """True for vectors without NULL or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def top_k(points: DataFrame, is_query: Column, k: int = K, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` best inner products of each query among all other rows of ``points (vec_id, vector)``.

    ``vector`` is an ARRAY<BIGINT>; only vectors of equal length are compared.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a
    query with fewer candidates gets fewer rows. Rows with a NULL id or vector
    take no part. Rows that repeat an id count once, the one with the smallest
    vector. Sums of products must fit a BIGINT.
    """
    rows = points.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = settle(rows.withColumn("size", F.size("vector")))
    sizes = rows.groupBy("size").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = rows.join(sizes, "size")
    shard = F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int")
    shards = dealt.select("size", shard.alias("shard"), "vec_id", "vector")
    asked = dealt.where(is_query).select(
        F.col("size").alias("length"), F.col("shards").alias("spread"), F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"), F.xxhash64("vec_id", F.lit(1)).alias("deal"))
    blocks = asked.count() // QUERY_BLOCK + 1
    asked = asked.withColumn("part", F.pmod("deal", F.lit(blocks)).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    shards = shards.select("*", every_block)

    def search(queries: DataFrame) -> DataFrame:
        return shards.groupBy("size", "shard", "block").cogroup(queries.groupBy("length", "home", "part")).applyInPandas(
            lambda p, q: search_shard(p, q, k), "query_id long, vec_id long, score long")

    first = asked.select("*", F.pmod("deal", "spread").cast("int").alias("home"), F.lit(NOTHING).alias("floor"))
    floors = search(first).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == k)
    second = asked.join(floors, "query_id", "left").select(
        "length", "part", "query_id", "query", F.coalesce("floor", F.lit(NOTHING)).alias("floor"),
        F.explode(F.sequence(F.lit(0), F.col("spread") - 1)).alias("home"))
    best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id")))
    ranked = search(second).groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.low")).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner product of components in 1024ths."""
    vectors = read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_k(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 100 == 0)
