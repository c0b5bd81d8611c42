"""Exact top-k search without random access.

Each dimension of the vectors is a list sorted by value.  For a query, the lists
are read from their best end, all to the same depth.  What is seen of a vector
gives bounds of its score: for an unseen component, the list's last value read
is the best possible and the value at its far end the worst.  Reading stops for
a query when at most a few vectors can still reach its k-th lower bound; the
exact scores of those are then resolved.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is one group, so a task never holds more than two blocks.  Inside a group,
the bounds of all queries come from matrix products: a component beyond the
frontier is clipped to it.  The k best of each group meet in a final ranking.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.runtime import cut_lineage, read_table

#: Share of each list that is read before the first and every later look at the bounds.
DEPTHS = (0.125, 0.25, 0.5, 1.0)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors.to_pylist()):
        row[: len(vector)] = vector
    return out


def contenders(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int, few: int) -> list[np.ndarray]:
    """For each query, the vectors that can be among its k best.  ``own`` marks pairs that do not count."""
    lists = np.sort(vectors, 0)
    n = len(vectors)
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    found: list[np.ndarray] = [np.arange(0)] * len(queries)
    reading = np.arange(len(queries))
    for depth in DEPTHS:
        seen = min(n, int(np.ceil(depth * n)))
        top, bottom = lists[n - seen], lists[seen - 1]
        best = positive[reading] @ np.maximum(vectors, top).T + negative[reading] @ np.minimum(vectors, bottom).T
        worst = positive[reading] @ np.where(vectors >= top, vectors, lists[0]).T + negative[reading] @ np.where(vectors <= bottom, vectors, lists[-1]).T
        best[own[reading]], worst[own[reading]] = -np.inf, -np.inf
        bar = np.partition(worst, n - k, 1)[:, n - k] if n > k else np.full(len(reading), -np.inf)
        can = (best >= bar[:, None]) & ~own[reading]
        done = (can.sum(1) <= few) | (depth == 1.0)
        for row in np.flatnonzero(done):
            found[reading[row]] = np.flatnonzero(can[row])
        reading = reading[~done]
        if not len(reading):
            break
    return found


def best_of_blocks(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best vectors of one block for each query of another."""
    out: dict[str, list[int]] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and vectors.num_rows:
        width = max(max(map(len, t["vector"].to_pylist())) for t in (queries, vectors))
        q, v = matrix(queries["vector"], width), matrix(vectors["vector"], width)
        query_ids, ids = np.array(queries["id"]), np.array(vectors["id"])
        for row, some in enumerate(contenders(q, v, query_ids[:, None] == ids[None, :], k, 4 * k)):
            scores = v[some].astype(np.int64) @ q[row].astype(np.int64)
            order = np.lexsort((ids[some], -scores))[:k]
            out["query_id"] += [int(query_ids[row])] * len(order)
            out["vec_id"] += ids[some][order].tolist()
            out["score"] += scores[order].tolist()
    return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, query_block: int = 1024, vector_block: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query with vectors of other ids.

    Both inputs have ``id`` and ``vector`` (whole numbers, whose products must add up
    within 53 bits).  Ties go to the smaller id.  Shorter vectors count as if
    they ended in zeros.  Rows with equal ids are separate vectors; of queries with
    equal ids the largest vector is asked.  Rows without an id take no part.
    """
    queries = cut_lineage(queries.filter("id is not null").groupBy("id").agg(F.max("vector").alias("vector")))
    vectors = vectors.filter("id is not null")
    query_blocks = max(1, -(-queries.count() // query_block))
    vector_blocks = max(1, -(-vectors.count() // vector_block))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")
        return rows.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    left = dealt(queries, "q", query_blocks, "v", vector_blocks).groupBy("q", "v")
    right = dealt(vectors, "v", vector_blocks, "q", query_blocks).groupBy("q", "v")
    best = left.cogroup(right).applyInArrow(lambda a, b: best_of_blocks(a, b, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embedding: Column, scale: int = 1024) -> tuple[Column, Column]:
    """Components as floor(scale * x), and whether all of them are finite numbers."""
    infinite = F.lit(float("inf"))
    usable = embedding.isNotNull() & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite))
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)), usable


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest ``embeddings`` by inner product for every hundredth one."""
    rows = read_table(spark, tables, "embeddings")
    vector, usable = whole_vectors(F.col("embedding"))
    rows = rows.filter(usable).select(F.col("vec_id").alias("id"), vector.alias("vector"))
    return top_k(rows.filter("id % 100 = 0"), rows)
