"""Language of a text by cross-parsing.

For each language, a suffix automaton of sample text accepts every string that
occurs in the sample.  A text is parsed greedily into the longest strings each
automaton accepts; the language that needs the fewest phrases for each character wins.

Automata are arrays, so a task steps through hundreds of pieces of its texts at once.
Only existing transitions take space, so every letter of every script is a symbol.  Pieces have a fixed length; each cut adds at most one phrase,
for every language alike.  The samples are bounded: ``excerpts`` parts of documents
and ``size`` characters for each language.

Texts that are null, empty or without a letter get ``und`` and the score 0.  If languages
tie, the first by name wins.  Without samples every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.runtime import read_table

PIECE = 512
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions (symbol to state) of each state of the automaton of all substrings."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at != -1 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at == -1:
            continue
        target = edges[at][symbol]
        if length[target] != length[at] + 1:
            copy = len(edges)
            edges.append(dict(edges[target]))
            length.append(length[at] + 1)
            link.append(link[target])
            link[target] = copy
            while at != -1 and edges[at].get(symbol) == target:
                edges[at][symbol] = copy
                at = link[at]
            target = copy
        link[new] = target
    return edges


def packed(edges: list[dict[int, int]], width: int) -> tuple[np.ndarray, list[int]]:
    """All transitions in one array, and the offset of each state in it.

    Row ``offset + symbol`` holds (offset, offset of the next state) if that state has the
    transition; other states' transitions fill the gaps.  No two states share an offset.
    """
    offsets, used, owner, low, size = [0] * len(edges), set(), {}, 0, 0
    for state in sorted(range(len(edges)), key=lambda k: -len(edges[k])):
        symbols = sorted(edges[state]) or [0]
        if len(symbols) != size:
            low, size = 0, len(symbols)
        while low in owner:
            low += 1
        at = max(low, symbols[0])
        while at - symbols[0] in used or any(at - symbols[0] + s in owner for s in symbols):
            at += 1
        low = max(low, at - 10)  # gaps that hardly anything fits are left
        offsets[state] = at - symbols[0]
        used.add(offsets[state])
        owner.update((offsets[state] + s, state) for s in edges[state])
    table = np.full((max(used, default=0) + width, 2), -1, np.int32)
    for place, state in owner.items():
        table[place] = offsets[state], offsets[edges[state][place - offsets[state]]]
    return table, offsets


@dataclass
class LanguageModel:
    """``codes`` number the characters (0: seen in no sample, 1: no letter, last: padding).

    ``table`` holds the transitions of all automata, ``first`` the state after each symbol at the start of a phrase.
    """

    languages: list[str]
    codes: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    first: np.ndarray

    def encode(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        return self.codes[points]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases for each text and language."""
        codes = [self.encode(t) for t in texts]
        pieces = np.array([-(-len(c) // PIECE) for c in codes], np.int64)
        stay = self.first.shape[1] - 1
        lanes = np.full((int(pieces.sum()), PIECE), stay, self.codes.dtype)
        first = np.concatenate([[0], np.cumsum(pieces)])
        for c, start in zip(codes, first):
            lanes.reshape(-1)[start * PIECE : start * PIECE + len(c)] = c
        lanes = np.ascontiguousarray(lanes.T)
        state = np.repeat(self.roots[:, None], lanes.shape[1], 1)
        count = np.zeros(state.shape, np.int64)
        for symbols in lanes:
            found = self.table[state + symbols]
            padding = symbols == stay
            ended = (found[..., 0] != state) & ~padding
            count += ended
            state = np.where(padding, state, np.where(ended, self.first[:, symbols], found[..., 1]))
        owner = np.repeat(np.arange(len(texts)), pieces)
        return np.array([np.bincount(owner, c, len(texts)) for c in count]).T + 1

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and how much fewer phrases it needs than the next one (0 to 1)."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        counts = self.phrases(texts)
        best = counts.argmin(1)
        ordered = np.sort(counts, 1)
        lead = 1 - ordered[:, 0] / ordered[:, 1] if counts.shape[1] > 1 else np.ones(len(texts))
        known = [any(map(str.isalpha, t)) for t in texts]
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], [float(x) if k else 0.0 for x, k in zip(lead, known)]


def fit_model(samples: dict[str, str]) -> LanguageModel:
    """Automata of one sample text for each language."""
    letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
    width = len(letters) + 3
    codes = np.array([0 if chr(p).isalpha() else 1 for p in range(0x110000)], np.min_scalar_type(width))
    codes[[ord(c) for c in letters]] = range(2, len(letters) + 2)
    model = LanguageModel(sorted(samples), codes, np.zeros((0, 2), np.int32), np.zeros(0, np.int32), np.zeros((0, width), np.int32))
    tables, before = [], 0
    for language in model.languages:
        edges = suffix_automaton(model.encode(samples[language]).tolist())
        table, offsets = packed(edges, width)
        tables.append(np.where(table >= 0, table + before, -1).astype(np.int32))
        root = offsets[0] + before
        first = np.full((1, width), root, np.int32)
        for symbol, target in edges[0].items():
            first[0, symbol] = offsets[target] + before
        model.roots, model.first = np.append(model.roots, np.int32(root)), np.concatenate([model.first, first])
        before += len(table)
    if tables:
        model.table = np.concatenate(tables)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: one in four, by a checksum of its id.  One without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame, excerpts: int = 60, size: int = 15_000) -> LanguageModel:
    """Fit on up to ``excerpts`` documents of each ``lang`` that are not held out.

    They share the ``size`` characters of a language's sample; what short texts leave over goes to the longer ones.
    Excerpts are cut from the middle of a text.
    """
    usable = docs.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.char_length("text") > 0))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id")))
    chosen = usable.select("lang", "doc_id").withColumn("place", place).filter(F.col("place") <= excerpts).select("doc_id")
    middle = F.greatest(F.lit(1), F.floor((F.char_length("text") - size) / 2) + 1).cast("int")
    cut = F.substring(F.col("text"), middle, F.lit(size)).alias("text")
    texts: dict[str, list[str]] = {}
    for row in usable.join(chosen, "doc_id", "left_semi").select("lang", cut).orderBy("lang", "text").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    return fit_model({lang: shared_out(found, size) for lang, found in texts.items()})


def shared_out(texts: list[str], size: int) -> str:
    """Excerpts of all ``texts``, about ``size`` characters together."""
    out: list[str] = []
    left = size
    for k, text in enumerate(sorted(texts, key=lambda t: (len(t), t))):
        share = left // (len(texts) - k)
        start = max(0, (len(text) - share) // 2)
        out.append(text[start : start + share])
        left -= len(out[-1])
    return " ".join(out)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``language`` (lang_pred, score) for every whole text; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        texts, found = texts.fillna("").tolist(), ([], [])
        for start in range(0, len(texts), 256):
            for all_values, values in zip(found, shared.value.predict(texts[start : start + 256])):
                all_values.extend(values)
        return pd.DataFrame({"lang_pred": pd.Series(found[0], dtype=object), "score": pd.Series(found[1], dtype="float64")})

    return docs.withColumn("language", F.pandas_udf(predict, "lang_pred string, score double")(F.col(text_col)))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the marked ones outside a held-out quarter."""
    docs = read_table(spark, tables, "documents")
    found = predict_language(docs.select("doc_id", "text"), fit_on_documents(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")
