"""The registered corpus queries on whole tables with odd rows, each against a plain version or held-out rows."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from kiln.llm import decontaminate, jaccard, language, mixing, records, topk, toxicity, url_filter


@pytest.fixture(scope="module")
def tables(root_dir):
    return f"{root_dir}/odd"


@pytest.fixture(scope="module")
def read(spark, tables):
    return lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(*columns).collect()]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def same_rows(got, want):
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_neighbours(spark, tables, read):
    vectors = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in read("embeddings", "vec_id", "embedding")
               if v is not None and None not in v and np.isfinite(v).all()]
    want = []
    for q, a in vectors:
        if q % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)
            want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    same_rows(topk.embedding_neighbours(spark, tables).select("query_id", "rank", "vec_id", "score").collect(), want)


def test_source_mix(spark, tables, read):
    sizes, source_of, whole = {}, {}, defaultdict(int)
    for i, text, source in read("documents", "doc_id", "text", "source"):
        sizes[i], source_of[i] = len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source
        whole[source] += sizes[i]
    order = sorted(whole, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(order)}
    target, free, left = {}, set(order), sum(whole.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * whole[s]}
        if not over:
            target |= share
            break
        target |= {s: 3 * whole[s] for s in over}
        free -= over
        left -= sum(target[s] for s in over)
    found = mixing.source_mix(spark, tables).collect()
    taken = defaultdict(int)
    for r in found:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert (r.size, r.source_size) == (sizes[r.doc_id], whole[source]) and r.target == pytest.approx(target[source])
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    assert len(found) == len(sizes)
    longest = max(sizes.values())
    assert all(abs(taken[s] - target[s]) <= longest for s in order)
    same_rows(mixing.source_mix(spark, tables).collect(), map(tuple, found))


def test_page_rules(spark, tables, read):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    want = {}
    for i, url in read("pages", "page_id", "url"):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (lower(m[1]), m[2]) if m else ("", "")
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        want[i] = (host, path, max(fits, key=len, default=None))
    found = url_filter.page_verdicts(spark, tables).collect()
    assert len(found) == len(want) and {r.page_id: (r.host, r.path, r.rule) for r in found} == want
    assert all(r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block") for r in found)


def test_token_records(spark, tables, read):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for i, text in sorted(read("documents", "doc_id", "text"), key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    same_rows(records.document_token_records(spark, tables).select("doc_id", "start", "n_tokens", "ids_crc32").collect(), want)


def test_benchmark_windows(spark, tables, read):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in read("benchmark", "item_id", "text"):
        w = words(text)
        for k in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[k : k + 10])].add(str(item))
    lengths, want = {len(w) for w in windows}, []
    for i, text in read("documents", "doc_id", "text"):
        w, hit, items = words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    items |= windows[tuple(w[k : k + n])]
        want.append((i, len(w), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    same_rows(decontaminate.benchmark_contamination(spark, tables).collect(), want)
    assert any(r[-1] for r in want)


def test_near_duplicate_components(spark, tables, read):
    docs, holders = {}, defaultdict(set)
    for i, text in read("documents", "doc_id", "text"):
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        docs[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        for shingle in docs[i]:
            holders[shingle].add(i)
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in {pair for some in holders.values() for pair in combinations(sorted(some), 2)}:
        if 100 * len(docs[a] & docs[b]) >= 75 * len(docs[a] | docs[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    want = [(i, len(s), find(i)) for i, s in docs.items()]
    same_rows(jaccard.document_near_duplicates(spark, tables).select("doc_id", "n_shingles", "component_id").collect(), want)


def test_toxicity_and_language_of_held_out_documents(spark, root_dir):
    tables = f"{root_dir}/sf0.01"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    found = toxicity.document_toxicity(spark, tables).collect()
    assert len(found) == len(docs)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    ordinary = [r.predicted for r in found if r.held_out and toxic.get(r.doc_id) == 0]
    assert sum(ordinary) <= 0.05 * len(ordinary)
    found = language.document_languages(spark, tables).collect()
    assert len(found) == len(docs)
    right = []
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        text, lang = docs[r.doc_id].text, docs[r.doc_id].lang
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        if r.held_out and lang and r.lang_pred != "und":
            right.append(r.lang_pred == lang)
    assert sum(right) >= 0.97 * len(right)


def test_pipeline(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, tables).checkpoint()
        assert kept.columns == docs.columns
        assert kept.subtract(before).isEmpty(), name
        if name == "near_duplicates":
            assert kept.filter("text is not null").count() == jaccard.near_duplicates(kept).filter("n_shingles > 0").select("component_id").distinct().count() + kept.filter(r"text rlike '^\\s*$'").count()
        if name == "benchmark_decontamination":
            hit = decontaminate.mark_contamination(before, spark.read.parquet(f"{tables}/benchmark.parquet"), keep=["doc_id"]).filter("size(hit_spans) > 0")
            assert kept.count() + hit.count() == before.count() and hit.count() > 0
    found = corpus_pipeline.run(spark, tables)
    assert found.count() == kept.count() and found.select("doc_id").subtract(kept.select("doc_id")).isEmpty()
