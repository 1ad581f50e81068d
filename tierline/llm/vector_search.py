"""Exact top-k search by inner product with a k-d tree for each shard of the vectors.

Each node of a tree has a tight box around its vectors. The best score that a
box can hold bounds what a search can still find there, so a search visits boxes
best first and stops at the first one below its k-th score. Every query first
searches one shard; the k-th score it finds there goes along to all others.
"""

from __future__ import annotations

import functools
import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
_LEAF_ROWS = 256
_FOUND = "query_id long, vec_id long, score long"


class KdTree:
    """Median splits along the widest side of each box, down to leaves of a few hundred vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.arange(len(ids))
        self.low, self.high, self.rows, self.children = [], [], [], []
        waiting = [(0, len(ids))]
        while waiting:  # in breadth-first order, so children's numbers are known when their parent is made
            a, b = waiting.pop(0)
            box = vectors[self.order[a:b]]
            low, high = box.min(axis=0), box.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            self.rows.append((a, b))
            if b - a > _LEAF_ROWS and (high > low).any():
                middle = (b - a) // 2
                side = np.argpartition(box[:, int(np.argmax(high - low))], middle)
                self.order[a:b] = self.order[a:b][side]
                first = len(self.rows) + len(waiting)
                self.children.append((first, first + 1))
                waiting += [(a, a + middle), (a + middle, b)]
            else:
                self.children.append(())
        self.low, self.high = np.array(self.low, float), np.array(self.high, float)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a score that no vector in the node's box exceeds."""
        q = queries.astype(float)
        reach = np.maximum(np.abs(self.low), np.abs(self.high))
        rounding = 1 + 1e-12 * (np.abs(q) @ reach.T)
        return np.maximum(q, 0) @ self.high.T + np.minimum(q, 0) @ self.low.T + rounding

    def search(self, own_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """The k best (score, -id) that reach ``floor``, the query's own id left out."""
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            rows = self.order[slice(*self.rows[node])]
            scores = self.vectors[rows] @ query
            for i in np.flatnonzero(scores >= floor):
                found = (int(scores[i]), -int(self.ids[rows[i]]))
                if -found[1] == own_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def _search_shard(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(shard):
        tree = KdTree(shard["vec_id"].to_numpy(), np.stack(shard["vector"]))
        vectors = np.stack(queries["vector"])
        for own_id, query, bounds, floor in zip(queries["vec_id"], vectors, tree.bounds(vectors), queries["floor"]):
            found += [(own_id, -i, score) for score, i in tree.search(own_id, query, bounds, k, floor)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def quantised(vector: Column) -> Column:
    """Components as floor(256 * x); NULL for a vector with a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def search(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which rows
    are queries. Candidates are all rows with another ``vec_id``; ties go to the
    smaller one. Rows without an id or a usable vector take no part, and vectors
    are only compared with vectors of the same length. A repeated query row is
    one query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. The work is
    cut into blocks of queries against shards of vectors, each of bounded size.
    """
    scratch = Scratch(vectors.sparkSession, "vector-search")
    usable = vectors.select("vec_id", quantised(F.col("embedding")).alias("vector"), is_query.alias("is_query"))
    usable = scratch.keep(usable.where("vec_id IS NOT NULL AND vector IS NOT NULL").withColumn("size", F.size("vector")))
    n, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-n_queries // block_queries))
    spread = F.xxhash64("vec_id")
    # The same type as in the sequences below: cogroup does not cast its keys, and equal numbers of two types go to different tasks.
    shard = F.pmod(spread, F.lit(shards)).cast("int")
    block = F.pmod(spread, F.lit(blocks)).cast("int")
    corpus = usable.select("size", "vec_id", "vector", shard.alias("shard"))
    queries = usable.where("is_query").select("size", "vec_id", "vector", block.alias("block")).distinct()

    def searched(queries: DataFrame, cells: Column, blocks_of: Column) -> DataFrame:
        """Search the shards ``cells`` of each query; ``blocks_of`` are the blocks that meet a shard."""
        keys = ["size", "shard", "block"]
        left = queries.withColumn("shard", F.explode(cells))
        right = corpus.withColumn("block", F.explode(blocks_of))
        # Both sides come from one table; toDF gives each columns of its own.
        left, right = (side.toDF(*side.columns).groupBy(keys) for side in (left, right))
        return left.cogroup(right).applyInPandas(functools.partial(_search_shard, k=k), _FOUND)

    # A block's first shard has the block's number, modulo the number of shards.
    every_block, every_shard = F.sequence(F.lit(0), F.lit(blocks - 1)), F.sequence(F.lit(0), F.lit(shards - 1))
    first = F.col("block") % shards
    start = queries.withColumn("floor", F.lit(float("-inf")))
    found = scratch.keep(searched(start, F.array(first), F.filter(every_block, lambda b: b % shards == F.col("shard"))))
    if shards > 1:
        floors = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
        floors = floors.select(F.col("query_id").alias("vec_id"), F.when(F.col("n") >= k, F.col("least").cast("double")).alias("floor"))
        informed = queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
        others = F.filter(every_shard, lambda s: s != first)
        found = found.union(searched(informed, others, F.filter(every_block, lambda b: b % shards != F.col("shard"))))
    ranked = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))).alias("best"))
    top = ranked.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("rank", "hit"))
    return top.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.s")).alias("score"))


def vector_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every 50th vector of the ``embeddings`` table."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
