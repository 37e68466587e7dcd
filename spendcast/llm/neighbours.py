"""Nearest neighbours by vantage-point trees, one per shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.llm.storage import stored


class Search:
    """A batch of queries walking the tree of one shard.

    Vectors get one more component that brings all to the same length, so the
    largest inner product is the smallest distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 count: int, relax: float, leaf: int = 128):
        self.ids, self.vectors, self.queries, self.query_ids = ids, vectors, queries, query_ids
        self.count, self.relax, self.leaf = count, relax, leaf
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = norms.max()
        self.points = np.column_stack([vectors, np.sqrt(self.longest - norms)])
        self.lengths = np.einsum("ij,ij->i", queries, queries)
        self.scores = np.full((len(queries), count), -np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)

    def visit(self, members: np.ndarray, asked: np.ndarray) -> None:
        """Offer the members to the queries, the nearer half of each node first."""
        if not len(asked):
            return
        if len(members) <= self.leaf:
            self.offer(members, asked)
            return
        middle = self.points[members[0]]
        away = np.linalg.norm(self.points[members] - middle, axis=1)
        order = np.argsort(away, kind="stable")
        half = len(order) // 2
        inner, outer = members[order[:half]], members[order[half:]]
        inner_edge, outer_edge = away[order[half - 1]], away[order[half]]
        from_middle = np.sqrt(np.maximum(
            0, self.lengths[asked] + self.longest - 2 * self.queries[asked] @ self.vectors[members[0]]))
        inside = from_middle <= (inner_edge + outer_edge) / 2
        self.visit(inner, asked[inside])
        self.visit(outer, asked[~inside])
        reach = np.sqrt(np.maximum(0, self.lengths[asked] + self.longest - 2 * self.scores[asked, -1])) + 1e-9
        self.visit(outer, asked[inside & ((outer_edge - from_middle) * self.relax <= reach)])
        self.visit(inner, asked[~inside & ((from_middle - inner_edge) * self.relax <= reach)])

    def offer(self, members: np.ndarray, asked: np.ndarray) -> None:
        scores = self.queries[asked] @ self.vectors[members].T
        ids = np.broadcast_to(self.ids[members], scores.shape)
        scores = np.where(ids == self.query_ids[asked, None], -np.inf, scores)
        scores, ids = np.hstack([self.scores[asked], scores]), np.hstack([self.found[asked], ids])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.count]
        self.scores[asked] = np.take_along_axis(scores, best, 1)
        self.found[asked] = np.take_along_axis(ids, best, 1)


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, relax: float = 1.1, per_shard: int = 8192,
            per_block: int = 2048) -> DataFrame:
    """The `count` rows of vectors (vec_id, embedding) with the largest inner product for each query row.

    Every shard builds its tree for one block of queries at a time, so a task
    holds a shard and a block, whatever the size of the table. A part of the
    tree is skipped when its least distance times `relax` exceeds that of the
    worst neighbour so far; 1 gives the exact result.

    Returns query_id, rank, vec_id, score; ties go to the smaller vec_id. Null
    ids and vectors that are null, zero or hold null or non-finite components
    take no part; vectors only meet those of their own length. Repeated rows count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = stored(
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asked"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct(), "vectors")
    rows, asked = usable.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = -(-rows // per_shard) or 1, -(-asked // per_block) or 1
    spread = F.xxhash64("vec_id", "embedding")
    base = usable.select(
        F.size("embedding").alias("width"), F.pmod(spread, F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "embedding")
    queries = usable.where("asked").select(
        F.size("embedding").alias("width"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(spread, F.lit(blocks)).cast("int").alias("block"), "vec_id", "embedding")

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = own.sort_values("vec_id")
        query_ids = wanted["vec_id"].to_numpy()
        walk = Search(own["vec_id"].to_numpy(), np.stack(own["embedding"]), np.stack(wanted["embedding"]),
                      query_ids, count, relax)
        walk.visit(np.arange(len(own)), np.arange(len(wanted)))
        found = pd.DataFrame({"query_id": np.repeat(query_ids, count), "vec_id": walk.found.ravel(),
                              "score": walk.scores.ravel()})
        return found[np.isfinite(found["score"])]

    keys = ["width", "shard", "block"]
    found = base.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
