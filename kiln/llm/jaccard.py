"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every two documents whose sets of distinct shingles have a similarity of at least
``percent`` / 100 are linked; the result is the connected component of each document.

1. Documents with equal sets become one *node*.
2. In a common order of all shingles, rare ones first, two similar sets share a
   shingle among the first ``n - ceil(n * percent / 100) + 1``.  These shingles
   deal the nodes into buckets, so few dissimilar documents meet.
   The first shingle that they share leaves both enough shingles after it.
3. Inside a bucket, a node is a point: the counts of its shingles in hash groups.
   Points lie in cells with bounding boxes.  The sum of coordinate minima bounds
   the overlap of a set with a whole cell, then with each point in the cells that
   are left, first in coarse groups and then in fine ones; pairs that survive are
   verified on the full sets.
4. A bucket is searched from a few of its nodes at a time, against nodes that are
   not in the same component yet.  A searched node leaves the bucket.  A group of
   thousands of near copies is so connected after a round or two, without listing
   its pairs, and no link between different components can be missed.

Frequencies for the order come from a fixed-size table of counters over all
documents; they affect the work, never the result.  Sets are compared by 64-bit
hashes of their shingles.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.rows import LOWER, as_bytes, slices
from kiln.runtime import cut_lineage, read_table, run_folder

#: Coordinates of a coarse point; fine points have one for every two to four shingles.
COARSE = 16
COUNTERS = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class Powers:
    """Powers of an odd number modulo 2 ** 64 and their inverses, as many as were needed so far."""

    def __init__(self, base: int):
        self.bases = [np.uint64(base), np.uint64(pow(base, -1, 2**64))]
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            self.tables = [np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(2 * n, b)])) for b in self.bases]
        return self.tables[0][:n], self.tables[1][:n]


POWERS = Powers(0xD1342543DE82EF95)
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word of ``data``, from running sums over its bytes."""
    letters = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff(BLANK[letters], prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    power, inverse = POWERS(len(letters) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * power[:-1], dtype=np.uint64)])
    return start, mixed((sums[end] - sums[start]) * inverse[start])


def shingles(texts: list[bytes], size: int, block: int = 1 << 20) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of all runs of ``size`` words.

    A shorter text is one shingle, an empty one has none.  About ``block`` bytes are worked on at a time.
    """
    first = 0
    while first < len(texts):
        last, held = first + 1, len(texts[first])
        while last < len(texts) and held + len(texts[last]) <= block:
            held += len(texts[last])
            last += 1
        start, hashes = word_hashes(b" ".join(texts[first:last]).translate(LOWER))
        runs = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
        for k in range(size):
            runs = runs * BASE + hashes[k : k + len(runs)]
        runs = mixed(runs)
        ends = np.cumsum([len(t) + 1 for t in texts[first:last]])
        low = 0
        for high in np.searchsorted(start, ends).tolist():
            if high - low >= size:
                found = np.sort(runs[low : high - size + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif high > low:
                few = np.array([high - low], np.uint64)
                for k in range(low, high):
                    few = few * BASE + hashes[k]
                yield mixed(few)
            else:
                yield np.zeros(0, np.uint64)
            low = high
        first = last


def node_of(found: np.ndarray) -> int:
    """A signed 64-bit name of a set, the same for equal sets."""
    return int(mixed(np.add.reduce(mixed(found + BASE), keepdims=True) + np.uint64(len(found)))[0].astype(np.int64))


def point_of(found: np.ndarray, groups: int | None = None) -> np.ndarray:
    """How many hashes fall into each of ``groups`` equal ranges, a power of two; by default a quarter to half as many as hashes."""
    bits = (groups.bit_length() if groups else max(5, len(found).bit_length() - 1)) - 1
    return np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)


def fine_bound(a: pd.Series, b: pd.Series) -> pd.Series:
    """The sum of coordinate minima of two fine points; the finer one is first added up to the other's ranges."""
    out = []
    for pair in zip(a, b):
        x, y = sorted((np.frombuffer(p, "<u4") for p in pair), key=len)
        out.append(int(np.minimum(x, y.reshape(len(x), -1).sum(1)).sum()))
    return pd.Series(out, dtype="int64")


def profiles(docs: DataFrame, size: int, folder: str) -> tuple[DataFrame, np.ndarray]:
    """(id, key, n, node, coarse, point) of every document, and the rarity level of each counter (0 for usual frequencies, then by powers of two)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, waiting = np.zeros(COUNTERS, np.int64), [], 0
        for batch in slices(batches):
            n, nodes, coarse, points = [], [], [], []
            for found in shingles(as_bytes(batch["text"]), size):
                n.append(len(found))
                nodes.append(node_of(found) if len(found) else None)
                coarse.append(point_of(found, COARSE))
                points.append(point_of(found).astype("<u4").tobytes())
                held.append(found)
                waiting += len(found)
            if waiting > COUNTERS:
                counts += counted(held)
                held, waiting = [], 0
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], pa.array(n, pa.int64()), pa.array(nodes, pa.int64()), pa.array(coarse, pa.list_(pa.int64())),
                 pa.array(points, pa.binary()), pa.nulls(len(n), pa.binary())], names)
        counts += counted(held)
        nothing = pa.nulls(1, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [nothing, nothing, pa.array([-1], pa.int64()), nothing, pa.nulls(1, pa.list_(pa.int64())), pa.nulls(1, pa.binary()), pa.array([packed(counts)])], names)

    names = ["id", "key", "n", "node", "coarse", "point", "counts"]
    docs.mapInArrow(read, "id long, key long, n long, node long, coarse array<long>, point binary, counts binary").write.parquet(f"{folder}/profiles")
    both = docs.sparkSession.read.parquet(f"{folder}/profiles")
    tables = both.filter("n < 0").select("counts")
    for parts in (64, 4):
        tables = tables.repartition(parts).mapInArrow(added, "counts binary")
    total = sum((unpacked(row[0]) for row in tables.toLocalIterator()), np.zeros(COUNTERS, np.int64))
    usual = total.mean()
    level = np.log2(np.maximum(1, (total - usual) / (2 + 3 * np.sqrt(usual))))
    return both.filter("n >= 0").drop("counts"), np.ceil(level).astype(np.uint8)


def counted(held: list[np.ndarray]) -> np.ndarray:
    """How many of the hashes fall to each counter."""
    every = np.concatenate([np.zeros(0, np.uint64), *held])
    return np.bincount((every & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)


def packed(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype("<i8").tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<i8")


def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One table of counters for all in a partition."""
    total = None
    for batch in batches:
        for data in batch["counts"]:
            total = unpacked(data.as_py()) if total is None else total + unpacked(data.as_py())
    if total is not None:
        yield pa.RecordBatch.from_pydict({"counts": [packed(total)]})


def bucket_members(docs: DataFrame, size: int, percent: int, level: np.ndarray, folder: str) -> DataFrame:
    """(bucket, node, rest): nodes that share one of their first shingles, and how many of each node's are not before it."""
    levels = docs.sparkSession.sparkContext.broadcast(level)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in slices(batches):
            keys, nodes, rest = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for found in shingles(as_bytes(batch["text"]), size):
                node = node_of(found) if len(found) else None
                if node is None or node in done:
                    continue
                done.add(node)
                rare = levels.value[(found & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                order = (rare << np.uint64(57)) | (found >> np.uint64(7))
                take = len(found) - (len(found) * percent + 99) // 100 + 1
                keys.append(np.sort(np.partition(order, take - 1)[:take]))
                nodes.append(np.full(take, node))
                rest.append(len(found) - np.arange(take))
            if len(done) > 1_000_000:
                done.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).astype(np.int64)), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(rest))], ["key", "node", "rest"])

    rows = docs.mapInArrow(first, "key long, node long, rest long")
    same = Window.partitionBy("key")
    shared = rows.select(
        "node", "rest", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"),
        F.bit_xor("node").over(same).alias("every"), F.count("node").over(same).alias("n"),
    ).filter("low <> high")
    # shingles with the same nodes make one bucket
    buckets = shared.groupBy(F.xxhash64("low", "high", "every", "n").alias("bucket"), "node").agg(F.max("rest").alias("rest"))
    buckets.write.parquet(f"{folder}/buckets")
    return docs.sparkSession.read.parquet(f"{folder}/buckets")


def full_sets(docs: DataFrame, profile: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of every node in ``nodes``, from one of its documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [f for f in shingles(as_bytes(batch["text"]), size) if len(f)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([node_of(f) for f in found], pa.int64()), pa.array([f.astype(np.int64) for f in found], pa.list_(pa.int64()))],
                ["node", "shingles"])

    chosen = profile.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("key").alias("key")).select("key")
    return docs.join(chosen, "key", "left_semi").dropDuplicates(["key"]).mapInArrow(read, "node long, shingles array<long>")


def may_link(n: Column, other_n: Column, overlap: Column, percent: int) -> Column:
    """Whether sets of these sizes with at most this overlap can be similar enough."""
    return overlap * (100 + percent) >= (n + other_n) * percent


def overlap_bound(point: Column, other: Column) -> Column:
    """The sum of coordinate minima: no fewer than the shingles that two sets share."""
    return F.aggregate(F.zip_with(point, other, lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda total, x: total + x)


def search(members: DataFrame, percent: int, starts: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that may be links, from up to ``starts`` nodes of each bucket to nodes of other components in it; and those starting nodes."""
    slot = F.pmod(F.xxhash64("node"), F.lit(starts))
    start = members.groupBy("bucket", slot.alias("slot")).agg(F.max(F.struct("degree", "node", "n", "rest", "coarse", "root")).alias("start"))
    cells = members.groupBy("bucket", "cell").agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("rest").alias("most_rest"),
        F.array(*[F.max(F.element_at("coarse", g + 1)) for g in range(COARSE)]).alias("corner"))
    a, least, most = F.col("start.n"), F.col("least_n"), F.col("most_n")
    near = start.join(cells, "bucket").filter(
        (most * 100 >= a * percent) & (a * 100 >= least * percent)
        & may_link(a, F.greatest(least, F.ceil(a * percent / 100)), F.least(
            F.col("start.rest"), F.col("most_rest"), overlap_bound(F.col("start.coarse"), F.col("corner"))), percent))
    pairs = near.select("bucket", "cell", "start").join(members, ["bucket", "cell"]).filter(
        (F.col("root") != F.col("start.root")) & may_link(
            a, F.col("n"), F.least(F.col("start.rest"), F.col("rest"), overlap_bound(F.col("start.coarse"), F.col("coarse"))), percent))
    pairs = pairs.select(F.least("node", "start.node").alias("a"), F.greatest("node", "start.node").alias("b")).distinct()
    return pairs, start.select("bucket", "start.node")


def beside(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both nodes, as ``a_value`` and ``b_value``."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("node").alias(side), F.col(column).alias(f"{side}_value")), side)
    return pairs


def verified(pairs: DataFrame, docs: DataFrame, profile: DataFrame, points: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The pairs whose sets are similar enough: bounded by their points first, then compared in full."""
    spark = pairs.sparkSession
    near = beside(pairs, points.select("node", F.struct("n", "point").alias("fine")), "fine")
    bound = F.pandas_udf(fine_bound, "long")("a_value.point", "b_value.point")
    bounded = near.filter(may_link(F.col("a_value.n"), F.col("b_value.n"), bound, percent))
    bounded.select("a", "b").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    full_sets(docs, profile, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), size).write.parquet(f"{folder}/sets")
    sets = beside(pairs, spark.read.parquet(f"{folder}/sets"), "shingles")
    shared = F.size(F.array_intersect("a_value", "b_value"))
    sets.filter(may_link(F.size("a_value"), F.size("b_value"), shared, percent)).select("a", "b").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach.

    Every node hands the smallest node it knows to its neighbours, first to the
    larger and then to the smaller ones, until each edge leads to a root.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before, step = None, 0
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = both.filter("other > node").join(least, "node").select(F.col("other").alias("node"), "root")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least.select("node", F.col("least").alias("root")).union(smaller).distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return edges
        before, step = now, step + 1


def row_key(id_col: str, text_col: str) -> Column:
    """A key of its own for each distinct id and text."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"), F.col(id_col).isNull())


def linked_nodes(docs: DataFrame, shingle: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(id, key, n, node) of every row of ``docs``; similar documents have the same ``node``, those without words none."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    profile, level = profiles(docs, shingle, folder)
    buckets = bucket_members(docs, shingle, percent, level, folder)

    points = profile.filter("n > 0").dropDuplicates(["node"]).drop("id", "key")
    above = [F.when(F.element_at("coarse", g + 1) * COARSE > F.col("n"), 2**g).otherwise(0) for g in range(3)]
    band = F.floor(F.log("n") / float(np.log(100 / percent)))
    places = points.select("node", "n", "coarse").withColumn("cell", band * 8 + sum(above))
    degrees = buckets.groupBy("node").agg(F.count("bucket").alias("degree"))
    members = buckets.join(places.join(degrees, "node"), "node").withColumn("root", F.col("node"))
    roots, starts, step = None, 1, 0
    while True:
        members.write.parquet(f"{folder}/members/{step}")
        members = spark.read.parquet(f"{folder}/members/{step}")
        several = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
        members = members.join(several.select("bucket"), "bucket", "left_semi")
        if members.isEmpty():
            break
        pairs, started = search(members, percent, starts)
        if not verified(pairs, docs, profile, points, shingle, percent, f"{folder}/search/{step}").isEmpty():
            links = spark.read.parquet(*[f"{folder}/search/{k}/links" for k in range(step + 1)])
            roots = components(links, f"{folder}/roots/{step}")
        members = members.join(started, ["bucket", "node"], "left_anti")
        if roots is not None:
            members = members.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        starts, step = starts * 16, step + 1

    if roots is not None:
        profile = profile.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node"))
    return profile.select("id", "key", "n", "node")


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached by links, null if no document
    of the group has one.  Texts that are null or have no words are linked with nothing.
    Rows with equal ids and different texts are different documents.
    """
    nodes = linked_nodes(docs, shingle, percent, id_col, text_col)
    first = nodes.groupBy("node").agg(F.min("id").alias("component_id"))
    return nodes.join(first, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows without an id come after those with one.  Of rows with equal ids and texts, any one
    stays.  Texts without words are no duplicates; all their rows stay.
    """
    nodes = cut_lineage(linked_nodes(docs, shingle, percent, id_col, text_col).filter("node is not null"))
    order = F.struct(F.col("id").isNull(), "id", "key")
    first = nodes.groupBy("node").agg(F.min(order).alias("first"))
    others = nodes.join(first, "node").filter(F.col("key") != F.col("first.key")).select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key")).join(others, "key", "left_anti")
    repeated = cut_lineage(nodes.groupBy("key").count().filter("count > 1").select("key"))
    if not repeated.isEmpty():
        alone = rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
        rows = rows.join(repeated, "key", "left_anti").unionByName(alone)
    return rows.select("row.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of every document: links from a similarity of 0.75 of five-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents"))
