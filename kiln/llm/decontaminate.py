"""Find and remove benchmark passages in training documents.

Benchmark texts become a set of word windows (10 words; a shorter item is one
window of its own length) that is broadcast to the tasks.  Each task turns its
documents into word numbers, looks all windows up by a rolling hash, verifies the
hits word by word and marks every word inside a verified window.  The documents
are never shuffled.  The set is sent in blocks of at most ``block_windows``
windows.  A larger benchmark takes more passes, each over the written result of the
one before, so a task holds one block whatever the benchmark's size.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with
A to Z lower-cased.  A null text has no words and is never hit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.rows import LOWER, as_bytes, set_aside, slices
from kiln.runtime import cut_lineage, read_table

SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 text."""
    return text.translate(SPACED).split()


def rolling_hash(numbers: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` numbers."""
    n = len(numbers) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    if n > 0:
        for k in range(size):
            out = out * HASH_BASE + numbers[k : k + n]
    return out


class Windows:
    """The windows of benchmark items, by the numbers of their words."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            length = min(size, len(ids))
            for k in range(len(ids) - length + 1 if ids else 0):
                self.items[tuple(ids[k : k + length])].add(item)
        by_length = defaultdict(list)
        for window in self.items:
            by_length[len(window)].append(window)
        self.seen = {}
        for n, windows in by_length.items():
            self.seen[n] = np.zeros(1 << 20, bool)
            hashes = np.concatenate([rolling_hash(np.array(w, np.uint64), n) for w in windows])
            self.seen[n][(hashes & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(start, end) of every window that occurs in ``words``, in word positions, and the items hit."""
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        spans, items = [], set()
        for n, seen in self.seen.items():
            found = rolling_hash(ids, n)
            at = np.flatnonzero(seen[(found & np.uint64(0xFFFFF)).astype(np.int64)])
            for k in at.tolist():
                hit = self.items.get(tuple(ids[k : k + n].tolist()))
                if hit:
                    spans.append((k, k + n))
                    items |= hit
        return spans, items


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_windows: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of at most ``block_windows`` words, or one item."""
    block, held = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).distinct()
    for item, text in rows.toLocalIterator():
        size = len((text or "").split()) + 1
        if block and held + size > block_windows:
            yield block
            block, held = [], 0
        block.append((item or "", (text or "").encode()))
        held += size
    yield block


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_windows: int = 2_000_000,
    text_col: str = "text", item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (merged word positions, start and end) and ``hit_items`` to every document.

    Columns of ``docs`` with these names are replaced.  Without benchmark items
    nothing is hit.  ``keep`` names the columns of ``docs`` to return, all by default.
    """
    context = docs.sparkSession.sparkContext
    out = docs.drop("n_words", "hit_spans", "hit_items").withColumns({
        "n_words": F.lit(0).cast("long"),
        "hit_spans": F.expr("cast(array() as array<struct<start: long, end: long>>)"),
        "hit_items": F.expr("cast(array() as array<string>)"),
    })
    for k, block in enumerate(item_blocks(benchmark, item_id, item_text, block_windows)):
        if k:
            out = cut_lineage(out)
        scan = partial(scan_batches, block=context.broadcast((block, window)), text_col=text_col)
        out = out.mapInArrow(scan, out.schema)
    return out if keep is None else out.select(*keep, "n_words", "hit_spans", "hit_items")


_BUILT: dict[str, object] = {}


def scan_batches(batches: Iterator[pa.RecordBatch], block: Broadcast, text_col: str) -> Iterator[pa.RecordBatch]:
    """Add the hits of one block of items to each document's."""
    if block.value is not _BUILT.get("block"):
        _BUILT.update(block=block.value, windows=Windows(*block.value))
    windows = _BUILT["windows"]
    for batch in slices(batches):
        counts, spans, items = [], [], []
        for text, old, had in zip(as_bytes(batch[text_col]), batch["hit_spans"].to_pylist(), batch["hit_items"].to_pylist()):
            words = words_of(text)
            found, hit = windows.scan(words)
            counts.append(len(words))
            spans.append(merged([(s["start"], s["end"]) for s in old] + found))
            items.append(sorted({*had, *hit}))
        new = {"n_words": counts, "hit_spans": spans, "hit_items": items}
        yield pa.RecordBatch.from_arrays(
            [pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in batch.schema], schema=batch.schema
        )


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, or, with ``spans_only``, without the words inside windows."""
    text_col = options.get("text_col", "text")
    rows, back = set_aside(docs, text_col)
    marked = mark_contamination(rows, benchmark, **options)
    if not spans_only:
        return marked.filter(F.size("hit_spans") == 0).select(*back)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [cut_words(t, s) if s else t for t, s in zip(batch[text_col].to_pylist(), batch["hit_spans"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, f.type) if f.name == text_col else batch[f.name] for f in batch.schema], schema=batch.schema
            )

    return marked.mapInArrow(cut, marked.schema).select(*back)


def cut_words(text: str, spans: list[dict[str, int]]) -> str:
    """``text`` without the stretches from the first to the last word of each span."""
    places = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for span in spans:
        out.append(text[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return "".join(out) + text[at:]


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document lies inside word windows of the ``benchmark`` items, and of which items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, tables, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
