"""Cluster vectors around centroids, each vector's nearest one found by the threshold algorithm.

For every dimension the centroids are listed in the order of their values.  From a
vector's own value, each list is walked outward, the nearer side first.  A centroid
that comes up gets its exact distance.  What no list has reached yet is at least as far
away as the sum of the squared steps to the lists' next entries, so the walk stops when
that sum exceeds the best exact distance.  It goes on at equality, as a centroid with a
smaller number may tie.

Components are whole numbers, so distances and means are exact and reruns agree whatever
the partitions.  Only the centroids and one sum for each of their components reach the
driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.runtime import read_table, run_folder

#: No component may be larger in size, so that squared distances of up to 256 dimensions fit into 64 bits.
LARGEST = 2**26
#: Farther than any centroid can be in one dimension.
BEYOND = 2**27 + 1


class CentroidLists:
    """For each dimension, the centroids' values in ascending order, with an end on both sides."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        k, width = centroids.shape
        order = np.argsort(centroids, 0, kind="stable").T
        ends = np.full((width, 1), 2 * BEYOND)
        self.values = np.hstack([-ends, np.take_along_axis(centroids.T, order, 1), ends])
        self.numbers = np.hstack([ends * 0, order, ends * 0])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
        k, width = self.centroids.shape
        dims = np.arange(width)
        above = np.stack([np.searchsorted(values[1:-1], x) for values, x in zip(self.values, vectors.T)], 1) + 1
        below = above - 1
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), k)
        seen = np.zeros((len(vectors), k), bool)
        walking = np.arange(len(vectors))
        for _ in range(k):
            x = vectors[walking]
            down, up = x - self.values[dims, below], self.values[dims, above] - x
            lower = down <= up
            met = np.zeros((len(walking), k), bool)
            met[np.arange(len(walking))[:, None], self.numbers[dims, np.where(lower, below, above)]] = True
            met &= ~seen[walking]
            seen[walking] |= met
            for c in np.flatnonzero(met.any(0)).tolist():
                rows = walking[met[:, c]]
                distance = ((vectors[rows] - self.centroids[c]) ** 2).sum(1)
                closer = (distance < best[rows]) | ((distance == best[rows]) & (c < number[rows]))
                best[rows[closer]], number[rows[closer]] = distance[closer], c
            below, above = below - lower, above + ~lower
            step = np.minimum(BEYOND, np.minimum(x - self.values[dims, below], self.values[dims, above] - x))
            on = (step**2).sum(1) <= best[walking]
            walking, below, above = walking[on], below[on], above[on]
            if not len(walking):
                break
        return number, best


def blocks(batches: Iterator[pa.RecordBatch], width: int, rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ``rows`` vectors, and their components as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, part["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of the mean of the vectors nearest to it; one without vectors stays."""
    lists = CentroidLists(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, rows in blocks(batches, centroids.shape[1]):
            number, _ = lists.nearest(rows)
            np.add.at(sums, number, rows)
            counts += np.bincount(number, minlength=len(counts))
        yield pa.RecordBatch.from_pydict({"number": np.arange(len(counts)), "sums": list(np.column_stack([counts, sums]))})

    parts = vectors.select("vector").mapInArrow(add, "number long, sums array<long>").select("number", F.posexplode("sums").alias("place", "part"))
    totals = {(r.number, r.place): int(r.total) for r in parts.groupBy("number", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()}
    after = centroids.copy()
    for c in range(len(centroids)):
        count = totals.get((c, 0), 0)
        if count:
            after[c] = [totals[c, place + 1] // count for place in range(centroids.shape[1])]
    return after


def cluster(vectors: DataFrame, first: Column, k: int = 16, rounds: int = 3) -> tuple[DataFrame, np.ndarray]:
    """(id, number, distance) of every row of ``vectors``, and the centroids.

    ``vectors`` has ``id`` and ``vector``: whole numbers of one length, none above
    ``LARGEST`` in size.  The ``k`` rows with the smallest values of ``first`` are the
    first centroids, in that order; with fewer rows there are fewer.  Each of the
    ``rounds`` moves the centroids to the means of their vectors.  Repeated rows count
    each time.  A table without rows has no centroids and gives no rows.
    """
    start = [r.vector for r in vectors.orderBy(first, "vector").limit(k).select("vector").collect()]
    if not start:
        return vectors.select("id", F.lit(0).alias("number"), F.lit(0).cast("long").alias("distance")), np.zeros((0, 0), np.int64)
    centroids = np.array(start, np.int64)
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    lists = CentroidLists(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in blocks(batches, centroids.shape[1]):
            number, distance = lists.nearest(rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(number.astype(np.int32)), pa.array(distance)], ["id", "number", "distance"])

    return vectors.select("id", "vector").mapInArrow(assign, "id long, number int, distance long"), centroids


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, width: int, scale: int) -> DataFrame:
    """(id, vector) with components floor(scale * x) of the rows that have ``width`` components.

    Rows with a null, infinite, not-a-number or too large component are left out.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.filter((F.size(vector_col) == width) & usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every 64-dimensional embedding: 16 centroids, moved three times, from a seeded choice of rows."""
    folder = run_folder(spark, "embedding_clusters")
    whole_vectors(read_table(spark, tables, "embeddings"), "vec_id", "embedding", 64, 64).write.parquet(f"{folder}/vectors")
    seeded = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    found, centroids = cluster(spark.read.parquet(f"{folder}/vectors"), seeded)
    found.write.parquet(f"{folder}/clusters")
    found = spark.read.parquet(f"{folder}/clusters")
    inertia = {r.number: int(r.total) for r in found.groupBy("number").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)],
        "number int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "number").select(
        F.col("id").alias("vec_id"), F.col("number").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
