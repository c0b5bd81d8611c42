"""Spelling variants, common lines and clusters against brute force.  All words and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import centroids, lines, spelling


def near(a: str, b: str) -> bool:
    """Whether the words differ by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_variants(texts, shortest, least, factor):
    words = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            words[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    words = {w: n for w, n in words.items() if len(w) >= shortest and n >= least}
    form, beside = {}, {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        beside[w] = len(others)
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= factor * n else None
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, beside[w], words.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize("range_words", [7, 100_000])
def test_variants_equal_brute_force(spark, range_words, monkeypatch):
    rng, texts = random.Random(5), []
    bases = ["".join(rng.choices("abé", k=rng.randrange(6, 9))) for _ in range(40)] + ["aaaaaaa", "Aaaaaaaa", "ÀÀbbbb", "ààbbbb"]
    for base in bases:
        texts += [base.upper() if base.isascii() else base] * rng.choice((5, 26, 130, 700))
        for _ in range(6):
            k, letter = rng.randrange(len(base)), rng.choice("abéz")
            texts += [rng.choice((base[:k] + letter + base[k:], base[:k] + base[k + 1 :], base[:k] + letter + base[k + 1 :]))] * rng.choice((3, 5, 6, 30))
    texts += ["x" * 5000, "x" * 5001] * 5 + [None, "", "12 !"]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    near_words = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words, folder: near_words(words, folder, range_words))
    assert sorted(tuple(r) for r in spelling.spelling_variants(docs).collect()) == brute_variants(texts, 6, 5, 5)


def test_variants_of_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0


def brute_lines(rows, least, shortest, keep_first):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    where = defaultdict(set)
    for i, text in sorted(set(rows), key=str):
        for place, line in enumerate((text or "").split("\n")):
            if len(key(line)) >= shortest:
                where[key(line)].add((i, text or ""))
    out = []
    for i, text in rows:
        kept = []
        for place, line in enumerate((text or "").split("\n")):
            common = len(where[key(line)]) >= least if len(key(line)) >= shortest else False
            first = common and keep_first and (i, text or "") == min(where[key(line)]) and key(line) not in map(key, kept)
            if not common or first:
                kept.append(line)
        out.append((i, "\n".join(kept)))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_equal_brute_force(spark, keep_first):
    rng = random.Random(9)
    common = ["All rights reserved", " subscribe NOW\t", "Été", "été", "", "  ", "x", "\x0bmenu"]
    rows = []
    for i in range(300):
        text = [rng.choice(common) if rng.random() < 0.3 else f"line {rng.randrange(4000)}" for _ in range(rng.randrange(1, 9))]
        rows.append((i, "\n".join(text)))
    rows += [(1000 + i, f"nine\n{i}") for i in range(9)] + [(2000 + i, f"TEN\n{i}") for i in range(10)]
    rows += [(3001, "")]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, _own0 string, line int")
    cut = lines.without_common_lines(docs, least=10, keep_first=keep_first)
    assert cut.columns == docs.columns and cut.filter("_own0 = 'kept' and line = 1").count() == len(rows)
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == sorted(brute_lines(rows, 10, 1, keep_first))


def test_lines_of_odd_rows(spark):
    rows = [(1, None), (1, None), (None, "a\nb"), (None, "a\nc"), (2, "a\n"), (2, "a\n"), (3, "\n".join(["a", "z"] * 50_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = lines.without_common_lines(docs, least=4, dropped_col="lost")
    # the repeated row is one document, so "a" has four
    assert sorted((str(r.doc_id), r.text, r.lost) for r in cut.collect() if r.doc_id != 3) == [
        ("1", None, 0), ("1", None, 0), ("2", "", 1), ("2", "", 1), ("None", "b", 1), ("None", "c", 1)]
    long = cut.filter("doc_id = 3").first()
    assert long.lost == 50_000 and long.text == "\n".join(["z"] * 50_000)
    assert lines.without_common_lines(docs.limit(0)).count() == 0


def brute_clusters(vectors, first, k, rounds):
    rows = np.array(vectors, np.int64)
    centers = [list(map(int, rows[i])) for i in first[:k]]

    def assign():
        distances = np.array([((rows - np.array(c)) ** 2).sum(1) for c in centers])
        return distances.argmin(0), distances.min(0)

    for _ in range(rounds):
        number, _ = assign()
        for c in range(len(centers)):
            own = rows[number == c]
            if len(own):
                centers[c] = [int(x) // len(own) for x in own.sum(0)]
    return assign(), centers


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-3, 4, (400, 5)), rng.integers(-60, 60, (100, 5)), np.full((20, 5), 7)]).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<int>")
    found, centers = centroids.cluster(rows, F.xxhash64("id"), k=9, rounds=3)
    first = [r.id for r in rows.orderBy(F.xxhash64("id")).collect()]
    (number, distance), want = brute_clusters(vectors, first, 9, 3)
    assert centers.tolist() == want
    assert sorted(tuple(r) for r in found.collect()) == list(zip(range(len(vectors)), number.tolist(), distance.tolist()))


def test_unusable_vectors_are_left_out(spark):
    infinite, nothing = float("inf"), float("nan")
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [nothing, 1.0]), (6, [-infinite, 1.0]), (7, [1e300, 0.0]), (8, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = centroids.whole_vectors(table, "vec_id", "embedding", 2, 64)
    assert [tuple(r) for r in whole.collect()] == [(1, [32, -1])]
    found, centers = centroids.cluster(whole, F.col("id"))
    assert [tuple(r) for r in found.collect()] == [(1, 0, 0)] and len(centers) == 1
    assert centroids.cluster(whole.limit(0), F.col("id"))[0].count() == 0


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_lines_on_odd_rows(spark, root_dir):
    tables = f"{root_dir}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    want = []
    for (i, text), (_, cut) in zip(rows, brute_lines(rows, 10, 1, False)):
        n, left = len((text or "").split("\n")), len(cut.split("\n"))
        want.append((i, n, n - left if cut else None, sha256(cut)))
    got = [(r.doc_id, r.n_lines, None if r.kept_sha256 == sha256("") else r.n_dropped, r.kept_sha256) for r in lines.document_lines(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_embedding_clusters_on_odd_rows(spark, root_dir):
    tables = f"{root_dir}/odd"
    rows = []
    for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect():
        x = r.embedding
        if x is not None and len(x) == 64 and None not in x and np.isfinite(x).all():
            rows.append((r.vec_id, np.floor(64 * np.array(x, np.float64)).astype(int).tolist()))
    order = sorted(range(len(rows)), key=lambda k: (sha256(f"1:{'' if rows[k][0] is None else rows[k][0]}"), rows[k][1]))
    (number, distance), centers = brute_clusters([v for _, v in rows], order, 16, 3)
    want = [(i, int(c), int(d), int(distance[number == c].sum()), int(distance.sum()), sha256(",".join(map(str, centers[c]))))
            for (i, _), c, d in zip(rows, number, distance)]
    assert sorted(map(tuple, centroids.embedding_clusters(spark, tables).collect()), key=str) == sorted(want, key=str)
