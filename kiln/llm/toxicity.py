"""Toxic documents by compression distance.

Two zstandard dictionaries are made from labelled texts.  One is ordinary text.
The other is the same text followed by what is typical of toxic documents: word
beginnings and parts that many toxic and hardly any ordinary documents use frequently.
Every window of a document is compressed with both.  Toxic wording makes the
second result shorter, and ordinary wording, which both dictionaries explain
equally well, cancels out.  A logistic model on the gains of all windows,
fitted to the labelled documents, sets the thresholds and gives the score.

The model is fitted on at most ``sample`` labelled documents of each class,
chosen by a hash of the id (twice as many ordinary ones).  Without both classes every score is 0.  A null or
empty text has no windows and scores as a document without any gain.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from heapq import nsmallest
from zlib import crc32

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.rows import free_name
from kiln.runtime import read_table

WINDOW = 128
LEVEL = 5
#: Gains in bytes from which a window counts as toxic, loosely to strictly.
THRESHOLDS = (2, 3, 5)


def frequent_parts(text: str, apart: int = 1000) -> set[bytes]:
    """Beginnings of words with the blank before them, and six-byte parts of words, that occur at least once every ``apart`` bytes."""
    found: Counter[bytes] = Counter()
    data = text.lower().encode()
    for word, n in Counter(data.split()).items():
        word = b" " + word
        for part in {word[:k] for k in range(5, 11)} | {word[k : k + 6] for k in range(1, len(word) - 5)}:
            found[part] += n
    return {part for part, n in found.items() if n * apart >= len(data)}


def one_of_each(texts: list[str]) -> list[str]:
    """``texts`` without those that share one of their three smallest word-triple hashes with an earlier one: most near copies."""
    seen: set[int] = set()
    out = []
    for text in texts:
        words = text.lower().split()
        least = nsmallest(3, {crc32(" ".join(words[k : k + 3]).encode()) for k in range(max(1, len(words) - 2))})
        if seen.isdisjoint(least):
            out.append(text)
        seen.update(least)
    return out


def typical_parts(toxic: list[str], ordinary: list[str], most_bytes: int = 1 << 14) -> list[bytes]:
    """Parts of words that far more of the toxic documents use frequently, the most telling first; none holds another.

    Copies of a document count once, or its rare words would look typical.
    """
    toxic, ordinary = one_of_each(toxic), one_of_each(ordinary)
    least = max(5, len(toxic) // 200)
    inside = Counter(part for text in toxic for part in frequent_parts(text))
    inside = {part: n for part, n in inside.items() if n >= least}
    outside = Counter(part for text in ordinary for part in frequent_parts(text) & inside.keys())
    share = {p: n / len(toxic) for p, n in inside.items() if n / len(toxic) > 20 * (outside[p] + 0.5) / max(1, len(ordinary))}
    found: list[bytes] = []
    held = 0
    for part in sorted(share, key=lambda p: (-share[p] * len(p), p)):
        if not any(part in other or other in part for other in found):
            held += len(part)
            if held > most_bytes:
                break
            found.append(part)
    return found


def excerpts(texts: list[str], size: int, block: int = 512) -> bytes:
    """``texts`` in a row, or evenly spread blocks of them if they take more than ``size`` bytes."""
    data = " ".join(texts).lower().encode()
    step = max(1.0, len(data) / size)
    return b"".join(data[int(k * step) : int(k * step) + block] for k in range(0, int(len(data) / step), block))


def without_parts(text: bytes, parts: list[bytes]) -> bytes:
    """``text`` without the words that hold one of ``parts``: ordinary text uses them now and then, too."""
    holds = re.compile(b"|".join(re.escape(part.strip()) for part in parts) or b"(?!)")
    return b"".join(word for word in re.findall(rb"\s*\S+", text) if not holds.search(word))


@dataclass
class ToxicityModel:
    """Dictionaries and the weights of the window gains."""

    ordinary: bytes
    toxic: bytes
    usual: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()

    def __post_init__(self):
        self.compressors = None

    def __getstate__(self):
        return self.__dict__ | {"compressors": None}

    def gains(self, text: str) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window."""
        if self.compressors is None:
            self.compressors = []
            for content in (self.ordinary, self.toxic):
                made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                made.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=made, write_content_size=False, write_dict_id=False).compress)
        plain, toxic = self.compressors
        data = text.lower().encode()
        windows = [data[k : k + WINDOW] for k in range(0, len(data), WINDOW)]
        return np.array([len(plain(w)) - len(toxic(w)) for w in windows], np.float64)

    def features(self, text: str) -> list[float]:
        """For each threshold, how surely more windows reach it than in ordinary text (log of a likelihood ratio)."""
        gains = self.gains(text)
        out = []
        for least, usual in zip(THRESHOLDS, self.usual):
            n, reached = len(gains), int((gains >= least).sum())
            share = reached / n if n else 0.0
            surplus = reached * np.log(share / usual) if share > usual else 0.0
            if usual < share < 1:
                surplus += (n - reached) * np.log((1 - share) / (1 - usual))
            out.append(float(np.log1p(surplus)))
        return out

    def score(self, text: str) -> float:
        """How likely the text is toxic, from 0 to 1."""
        if not len(self.weights):
            return 0.0
        x = np.dot([1.0, *self.features(text)], self.weights)
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights (constant first) of a ridge logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def fit_model(toxic: list[str], ordinary: list[str], odds: float | None = None, dictionary_bytes: int = 1 << 17) -> ToxicityModel:
    """A model from labelled texts.

    The dictionaries see every other ordinary text; usual gains and weights come
    from the rest.  ``odds`` of a toxic document, if given, replace those of the sample.
    """
    seen, unseen = ordinary[::2], ordinary[1::2]
    if not toxic or not unseen:
        return ToxicityModel(b"", b"")
    parts = typical_parts(toxic, seen)
    plain = without_parts(excerpts(seen, dictionary_bytes), parts) or b" " * 8
    model = ToxicityModel(plain, plain + b" " + b"".join(reversed(parts)))
    gains = np.concatenate([model.gains(t) for t in unseen])
    model.usual = tuple((float((gains >= least).sum()) + 1) / (len(gains) + 2) for least in THRESHOLDS)
    x = np.array([model.features(t) for t in toxic + unseen])
    weights = logistic(x, np.repeat([1.0, 0.0], [len(toxic), len(unseen)]))
    if odds:
        weights[0] += np.log(odds * len(unseen) / len(toxic))
    model.weights = tuple(weights)
    return model


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept for measuring: one in ``folds``, by a checksum of its id.  One without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = 2000, sample_bytes: int = 1 << 26) -> ToxicityModel:
    """Fit on labelled documents that are not held out: up to ``sample`` toxic and twice as many ordinary ones.

    Whole texts are used.  Of each class, they take at most ``sample_bytes`` together.
    """
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    toxic, ordinary = usable.filter("toxic = 1"), usable.filter("toxic = 0")
    chosen = toxic.orderBy(order).limit(sample).union(ordinary.orderBy(order).limit(2 * sample))
    texts = docs.select("doc_id", "text").filter("text is not null").join(chosen, "doc_id")
    upto = F.sum(F.octet_length("text")).over(Window.partitionBy("toxic").orderBy(order, "text"))
    rows = texts.withColumn("upto", upto).filter(F.col("upto") <= sample_bytes).orderBy(order, "text").select("toxic", "text").collect()
    odds = toxic.count() / max(1, ordinary.count())
    return fit_model([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic == 0], odds)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the score of every whole text; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        return texts.fillna("").map(shared.value.score).astype("float64")

    return docs.withColumn(score_col, score(F.col(text_col)))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose score is 0.5 or more."""
    score = free_name(docs)
    return score_toxicity(docs, fit_on_labels(docs, labels), score_col=score).filter(F.col(score) < 0.5).drop(score)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels`` outside a held-out fifth."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_on_labels(docs, read_table(spark, tables, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
