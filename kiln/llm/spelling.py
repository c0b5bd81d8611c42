"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

All words form a trie, and all reversed words another.  Each node has a number, so a
word cut into a beginning and an end is a pair of numbers.  Words that differ in one
letter share the pair around that letter; a word that lacks a letter has, as a whole, the
pair that the longer one has around it.  Equal pairs therefore give exactly the
neighbours, without comparing any two words.

Words are dealt to tasks by ranges of their order, split at some of the words.  Nodes on
the way to these words belong to several ranges, and every task numbers them alike; all
others are numbered where they are first met.  Each word yields as many pairs as it has
letters, twice, and a pair is shared by no more words than there are letters, so no
group of words is held or listed in full.

Texts that are null or have no letters have no words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.rows import LOWER, as_bytes, slices, slices_of_bytes
from kiln.runtime import cut_lineage, run_folder

#: A to Z with their accented forms, as one run.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Numbers that each range of words has for its nodes.
ROOM = 1 << 40


def word_counts(docs: DataFrame, shortest: int, text_col: str) -> DataFrame:
    """(word, n): how often each run of at least ``shortest`` letters occurs, A to Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in slices_of_bytes(batches, 0):
            for text in as_bytes(batch.column(0)):
                seen.update(w for w in RUN.findall(text.translate(LOWER).decode()) if len(w) >= shortest)
            if len(seen) > 300_000:
                yield counted()
                seen.clear()
        yield counted()

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_letters(a: str, b: str) -> int:
    """Length of the common beginning."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


Path = tuple[str, list[int]]
ROOT: Path = ("", [0])


class TrieWalk:
    """Numbers the nodes on the way to each of some words, which come in order.

    ``low`` and ``high`` are words on both sides of them with their paths, whose nodes keep
    their numbers; all others are numbered from ``free``.
    """

    def __init__(self, free: int, low: Path = ROOT, high: Path = ROOT):
        self.free, self.last, self.high = free, low, high

    def path(self, word: str) -> list[int]:
        """The numbers of all nodes from the root to the end of ``word``."""
        known, nodes = max(((shared_letters(other, word), path) for other, path in (self.last, self.high)), key=lambda x: x[0])
        after = self.free + len(word) - known
        nodes = nodes[: known + 1] + list(range(self.free, after))
        self.free, self.last = after, (word, nodes)
        return nodes


class Ranges:
    """Ranges of a word order, split at ``starts``, with the paths of the words where they meet."""

    def __init__(self, starts: list[str]):
        self.starts = sorted(starts)
        walk = TrieWalk(1)
        self.ends = [ROOT, *((word, walk.path(word)) for word in self.starts), ROOT]

    def of(self, word: str) -> int:
        return bisect_right(self.starts, word)

    def walk(self, part: int) -> TrieWalk:
        return TrieWalk((part + 1) * ROOM, self.ends[part], self.ends[part + 1])


def in_order(words: DataFrame, key: Column, ranges: Ranges) -> DataFrame:
    """``words`` with their sorting ``key``, dealt by range (``part``) and sorted inside it."""
    part = F.pandas_udf(lambda keys: keys.map(ranges.of).astype("int32"), "int")
    return words.withColumn("key", key).withColumn("part", part("key")).repartition("part").sortWithinPartitions("part", "key")


def paths_of(batches: Iterator[pa.RecordBatch], ranges: Ranges) -> Iterator[tuple[pa.RecordBatch, list[list[int]]]]:
    """The node numbers of every key in a sorted partition, for at most 1,024 keys at a time."""
    at, walk = None, None
    for batch in slices(batches, 1024):
        found = []
        for part, key in zip(batch["part"].to_pylist(), batch["key"].to_pylist()):
            if part != at:
                at, walk = part, ranges.walk(part)
            found.append(walk.path(key))
        yield batch, found


def cut_pairs(words: DataFrame, range_words: int) -> DataFrame:
    """(before, after, kind, number, n, word): every way to cut each of the ``words`` in two.

    ``kind`` 0 cuts between two letters, 1 leaves out a letter, 2 leaves out the last one of
    equal letters in a row.  ``number`` follows the order of the words.  ``word`` stands in the
    first row of each word only.
    """
    parts = words.count() // range_words
    sample = words.filter(F.char_length("word") <= 64).orderBy(F.xxhash64("word")).limit(parts).select("word").collect()
    forward, backward = Ranges([r.word for r in sample]), Ranges([r.word[::-1] for r in sample])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, paths in paths_of(batches, backward):
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(paths, pa.list_(pa.int64()))], ["word", "n", "ends"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, place = None, 0
        for batch, paths in paths_of(batches, forward):
            rows, firsts = [], []
            for part, word, n, path, back in zip(*(batch[c].to_pylist() for c in ("part", "word", "n")), paths, batch["ends"].to_pylist()):
                at, place = part, place + 1 if part == at else 0
                path, back = np.array(path), np.array(back[::-1])
                last = np.fromiter((a != b for a, b in zip(word, word[1:] + "\n")), np.int64, len(word))
                kind = np.concatenate([np.zeros(len(path), np.int64), 1 + last])
                rows.append([np.concatenate([path, path[:-1]]), np.concatenate([back, back[1:]]), kind,
                             np.full(len(kind), part * ROOM + place), np.full(len(kind), n)])
                firsts += [word, *[None] * (len(kind) - 1)]
            columns = [pa.array(np.concatenate(c)) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(firsts, pa.string())], ["before", "after", "kind", "number", "n", "word"])

    reversed_words = in_order(words, F.reverse("word"), backward).mapInArrow(ends, "word string, n long, ends array<long>")
    return in_order(reversed_words, F.col("word"), forward).mapInArrow(pairs, "before long, after long, kind long, number long, n long, word string")


def near_words(words: DataFrame, folder: str, range_words: int = 100_000) -> DataFrame:
    """(number, word, n, n_near, near_n, near_number): how many of the ``words`` are near each, and the most frequent of them."""
    spark = words.sparkSession
    rows = cut_pairs(words, range_words)
    shared = Window.partitionBy("before", "after")
    ranked = shared.orderBy(F.desc("n"), "number").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.struct(F.col("n").alias("n"), (-F.col("number")).alias("number"))
    kind = F.col("kind")
    without, last, whole = (F.when(c, one) for c in (kind > 0, kind == 2, kind == 0))
    found = rows.withColumns({
        "replaced": F.count(without).over(shared) - 1, "first": F.first(without, True).over(ranked), "second": F.nth_value(without, 2, True).over(ranked),
        "longer": F.count(last).over(shared), "longest": F.first(last, True).over(ranked), "shorter": F.count(whole).over(shared), "short": F.first(whole, True).over(ranked)})
    other = F.when(F.col("first") == one, F.col("second")).otherwise(F.col("first"))
    count = F.when(kind == 0, F.col("longer")).otherwise(F.col("replaced") + F.when(kind == 2, F.col("shorter")).otherwise(0))
    best = F.when(kind == 0, F.col("longest")).otherwise(F.greatest(other, F.when(kind == 2, F.col("short"))))
    found.groupBy("number").agg(
        F.max("word").alias("word"), F.max("n").alias("n"), F.sum(count).alias("n_near"), F.max(best).alias("near"),
    ).select("number", "word", "n", "n_near", F.col("near.n").alias("near_n"), (-F.col("near.number")).alias("near_number")).write.parquet(f"{folder}/near")
    return spark.read.parquet(f"{folder}/near")


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root) of every row (word, form): the end of its chain of forms.

    Each step doubles the length of the way that has been followed.
    """
    ways = cut_lineage(links.select("word", F.col("form").alias("root")))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = cut_lineage(ways.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if ways.filter("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, factor: int = 5, text_col: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``docs``.

    Words have at least ``shortest`` letters and occur ``least`` times or more (``n``).  ``form``
    is the most frequent word that differs by one letter, if it is at least ``factor`` times as
    frequent; ties go to the first in code-point order.  ``root`` is the last of the forms of
    forms, or the word itself.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its variants")
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "spelling")
    word_counts(docs, shortest, text_col).filter(F.col("n") >= least).write.parquet(f"{folder}/words")
    near = near_words(spark.read.parquet(f"{folder}/words"), folder)
    form = near.select(F.col("number").alias("near_number"), F.col("word").alias("form"))
    linked = near.filter(F.col("near_n") >= F.col("n") * factor).join(form, "near_number").select("word", "form", F.col("near_n").alias("form_n"))
    linked.write.parquet(f"{folder}/forms")
    linked = spark.read.parquet(f"{folder}/forms")
    forms = linked.join(last_forms(linked), "word")
    return near.select("word", "n", "n_near").join(forms, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
