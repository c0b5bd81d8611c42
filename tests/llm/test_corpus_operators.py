"""Corpus operators on small rows made for the tests, against brute force, round trips or held-out rows.

All texts, names, numbers and chat turns here are made up.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import chat, decontaminate, jaccard, language, mixing, pii, records, topk, toxicity, url_filter

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "r", "st", "ve", "la", "do", "pi")]


def prose(rng: random.Random, n: int, words=WORDS) -> str:
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, plan string")


def odd_documents(spark):
    """Nulls in every column, an empty text, a repeated row, a very long word and a column that operators use themselves."""
    return documents(spark, [(1, None, None, None, "x"), (2, "", "en", "a", None), (3, "one two", None, "a", "x"), (3, "one two", None, "a", "x"),
                             (4, "y" * 100_000, "en", None, "x"), (None, "one two", "en", "b", "x")])


# --- near duplicates -----------------------------------------------------------------------------

def brute_components(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        least[find(k)] = min(i, least.get(find(k), i))
    return sorted((i, len(sets[k]), least[find(k)]) for k, (i, _) in enumerate(rows))


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(3), []
    passage = prose(rng, 60)
    for group in range(6):
        base = prose(rng, rng.choice((8, 60, 200))).split()
        for _ in range(rng.choice((2, 5, 30))):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(999))
            rows.append(" ".join(copy))
    rows += [prose(rng, 25) + " " + passage for _ in range(25)] + [None, "", "A b", "a B", "a b c"]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in jaccard.near_duplicates(docs).collect())
    assert got == brute_components(rows)
    kept = {r.doc_id for r in jaccard.keep_one_of_each(docs).collect()}
    assert kept == {c for _, _, c in got}


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(31)
    a, b, c = prose(rng, 60), prose(rng, 60), prose(rng, 60)
    # two different texts with the id 7, one of them a copy of 3; repeated rows; groups without any id
    rows = [(3, a), (7, a), (7, b), (8, b + " end"), (9, c), (9, c), (None, a), (None, "x " + c), (None, "only here"), (None, "only here"), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((tuple(r) for r in jaccard.keep_one_of_each(docs).collect()), key=str)
    assert kept == sorted([(3, a), (7, b), (9, c), (None, "only here"), (5, None), (5, None)], key=str)
    groups = {(r.doc_id, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert (None, 9) in groups and (None, 3) in groups and (8, 7) in groups


def test_near_duplicates_of_odd_rows(spark):
    rows = jaccard.near_duplicates(odd_documents(spark)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles) for r in rows) == [(0, 1), (1, 0), (2, 0), (3, 1), (3, 1), (4, 1)]
    assert jaccard.near_duplicates(odd_documents(spark).limit(0)).count() == 0


# --- benchmark decontamination -------------------------------------------------------------------

def test_contamination_marks_words_inside_windows(spark):
    rng = random.Random(5)
    item, short = prose(rng, 14), "only three words"
    texts = [f"{prose(rng, 9)} {item.upper()}! {prose(rng, 5)}", prose(rng, 30), f"Only, three; WORDS. {' '.join(item.split()[:9])}", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([("b", item), ("a", short), ("c", None), ("d", "")], "item_id string, text string")
    for block_windows in (2_000_000, 5):
        rows = {r.doc_id: r for r in decontaminate.mark_contamination(docs, benchmark, block_windows=block_windows).collect()}
        assert [[tuple(s) for s in rows[k].hit_spans] for k in range(5)] == [[(9, 23)], [], [(0, 3)], [], []]
        assert [rows[k].hit_items for k in range(3)] == [["b"], [], ["a"]]
    assert sorted(r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()) == [1, 3, 4]
    cut = {r.doc_id: r.text for r in decontaminate.remove_contaminated(docs, benchmark, spans_only=True).collect()}
    assert cut[0] == texts[0].replace(item.upper(), "") and cut[1] == texts[1] and cut[3] is None
    assert decontaminate.remove_contaminated(odd_documents(spark), benchmark.limit(0)).count() == 6


# --- source mix ----------------------------------------------------------------------------------

def test_mix_meets_targets(spark):
    rng = random.Random(7)
    rows = [(k, prose(rng, rng.randrange(1, 60)), "en", rng.choice(["a", "b", "b", "b", "b", "c", None]), "x") for k in range(3000)]
    docs = documents(spark, rows)
    sized = mixing.sized(docs)
    chosen = mixing.with_plan(sized, mixing.mixing_plan(sized)).withColumn("copies", mixing.copies_taken())
    for row in chosen.groupBy("source").agg(F.first("plan.target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                            F.first("plan.source_size").alias("size"), F.max("copies").alias("most")).collect():
        assert abs(row.taken - row.target) <= 60 and row.target <= 3 * row["size"] + 1e-6 and row.most <= 3
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == chosen.agg(F.sum("copies")).first()[0] == mixing.mix(docs).count()


def test_excess_goes_to_other_sources_by_weight(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 20), (None, 70)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": pytest.approx(800.0), "b": 30, "c": 60, None: 210}


def test_columns_of_the_caller_stay(spark):
    names = ["doc_id", "text", "source", "plan", "plan_source", "hit_items", "all_spans", "found", "_toxicity", "key"]
    rows = [(k, prose(random.Random(k), 30), "a", *(f"{n}{k}" for n in names[3:])) for k in range(20)]
    docs = spark.createDataFrame(rows, names)
    benchmark = spark.createDataFrame([("b", "never seen")], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (decontaminate.remove_contaminated(docs, benchmark), pii.sanitised(docs), toxicity.drop_toxic(docs, labels), jaccard.keep_one_of_each(docs)):
        assert out.columns == names and sorted(map(tuple, out.collect())) == rows
    mixed = mixing.mix(docs)
    assert mixed.columns == names and set(map(tuple, mixed.collect())) <= set(rows)
    pages = docs.withColumnRenamed("text", "url")
    judged = url_filter.filter_urls(pages)
    assert sorted(tuple(r) for r in judged.select(*pages.columns).collect()) == rows


def test_mix_of_odd_rows(spark):
    assert mixing.mix(odd_documents(spark)).columns == odd_documents(spark).columns
    assert mixing.mix(odd_documents(spark).limit(0)).count() == 0


# --- token records -------------------------------------------------------------------------------

def test_token_records_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["It's one, two.\nThree  4,5 ..", None, "", "tab\there x² 漢字。 <|endoftext|> y", "\x00 a", " lead and trail ", "a , b .c\n\n\nd"]
    docs = spark.createDataFrame([(10 - k, t) for k, t in enumerate(texts)] + [(None, "no id")], "doc_id long, text string")
    folder = f"file://{tmp_path}/records"
    manifest = records.write_token_records(docs, folder, path).orderBy("part").collect()
    tokenizer = Tokenizer.from_file(path)
    want = [(None, "no id"), *sorted((10 - k, t) for k, t in enumerate(texts))]
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in want]
    got = [(i, ids.tolist()) for m in manifest for i, ids in records.read_records(folder, m.file, m.width)]
    assert got == want
    backwards = [(i, ids.tolist()) for m in manifest for i, ids in records.read_records(folder, m.file, m.width, range(m.records - 1, -1, -1))]
    assert sorted(map(str, backwards)) == sorted(map(str, want))
    start = 0
    for row, (doc_id, ids) in zip(records.read_token_records(spark, folder).orderBy("start").collect(), want):
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_damaged_records_are_noticed():
    data = bytearray(records.frame(b"some payload"))
    assert bytes(records.read_frame(memoryview(data), 0)[0]) == b"some payload"
    for at in (0, 14):
        broken = bytearray(data)
        broken[at] ^= 1  # deliberately corrupted
        with pytest.raises(ValueError):
            records.read_frame(memoryview(broken), 0)


# --- toxicity and language -----------------------------------------------------------------------

def test_toxicity_on_unseen_documents():
    rng = random.Random(11)
    bad = ["zorgling", "vexmoth", "drabnick"]  # invented insults
    ordinary = [prose(rng, rng.randrange(20, 200)) for _ in range(300)]
    toxic = [" ".join(w if rng.random() > 0.05 else rng.choice(bad) for w in prose(rng, 150).split()) for _ in range(150)]
    model = toxicity.fit_model(toxic[:100], ordinary[:200])
    assert sum(model.score(t) >= 0.5 for t in toxic[100:]) >= 45
    assert sum(model.score(t) >= 0.5 for t in ordinary[200:]) <= 5
    assert 0 <= model.score("") < 0.5


def test_toxicity_without_labels_rejects_nothing(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(odd_documents(spark), labels).count() == 6


def test_languages_of_unseen_documents(spark):
    rng, rows = random.Random(13), []
    sounds = {"aa": ["ba", "du", "ki"], "bb": ["xo", "ze", "qui"], "cc": ["mañ", "ño", "ría"]}
    for k in range(300):
        lang = rng.choice(sorted(sounds))
        rows.append((k, prose(rng, 30, sounds[lang]), lang, None, None))
    docs = documents(spark, rows).union(odd_documents(spark).filter("doc_id < 3")).union(documents(spark, [(900, "12 ½ ²!", "aa", "a", "x")]))
    found = language.predict_language(docs, language.fit_on_documents(docs)).select("doc_id", "lang", "language.*").collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id > 2 and r.doc_id < 900)
    assert [r.lang_pred for r in found if r.doc_id == 900] == ["und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_with_large_alphabets():
    rng = random.Random(29)
    # made-up texts from the letters of eight scripts, each with words of its own
    starts = {"am": 0x1200, "el": 0x3B1, "en": 0x61, "ja": 0x3042, "ka": 0x10D0, "ko": 0xAC00, "zh": 0x4E00, "zz": 0x20000}
    letters = {k: [c for c in map(chr, range(p, p + (400 if p > 0x4000 else 24))) if c.isalpha()] for k, p in starts.items()}
    words = {k: ["".join(rng.choices(v, k=3)) for _ in range(300)] for k, v in letters.items()}
    model = language.fit_model({k: " ".join(rng.choices(v, k=2000)) for k, v in words.items()})
    texts = {k: " ".join(rng.choices(v, k=40)) for k, v in words.items()}
    assert model.predict(list(texts.values()))[0] == list(texts)


# --- top-k, url filter, personal data, chat ------------------------------------------------------

def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(17)
    vectors = {k: rng.integers(-9, 10, 12).tolist() for k in range(300)} | {300: [], 301: [0] * 12}
    rows = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    got = sorted(tuple(r) for r in topk.top_k(rows.filter("id % 50 = 0"), rows, 7, query_block=4, vector_block=64).collect())
    want = []
    for q in range(0, 301, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), k) for k, v in vectors.items() if k != q)
        want += [(q, rank + 1, k, -s) for rank, (s, k) in enumerate(scores[:7])]
    assert got == want
    assert topk.top_k(rows.limit(0), rows).count() == 0


def test_url_rules_and_templates(spark):
    urls = ["https://a.example.org/es/1", "http://EXAMPLE.org/en/12?x", "http://b.org/en/1", "x://shop.com/de/1#/fr/", "http://notorg/", None, "no url", "http://com"]
    urls += [f"http://h{k % 3}.com/{s}/{k}" for k in range(60) for s in ("fr", "de")] + [f"http://new.net/{s}/{k}" for k in range(30) for s in ("fr", "de")]
    found = url_filter.filter_urls(spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in found[:8]] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", None, None, None, None]
    assert (found[1].host, found[1].path, found[5].host, found[6].path) == ("example.org", "/en/12", "", "")
    assert {(r.path[1:3], r.verdict) for r in found if r.host == "new.net"} == {("fr", "allow"), ("de", "block")}


def test_sections_with_few_pages_on_a_host_are_judged_by_other_hosts(spark):
    rules = [("block", f"h{k}.com", "/casino/") for k in range(9)] + [("allow", f"h{k}.com", "/") for k in range(9)] + [("allow", "big.net", "/s")]
    urls = [f"http://h{k % 9}.com/{s}/{k}" for k in range(90) for s in ("casino", "news", "wiki")]
    urls += ["http://small.net/casino/1", "http://small.net/news/1"]
    # a hot host with 80 sections, each under 2% of its pages
    urls += [f"http://big.net/s{s}/{k}" for s in range(79) for k in range(10)] + [f"http://big.net/casino/{k}" for k in range(10)]
    found = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).filter("rule is null").collect()
    assert {(r.host, r.path.split("/")[1], r.verdict) for r in found} == {
        ("small.net", "casino", "block"), ("small.net", "news", "allow"), ("big.net", "casino", "block")}


def test_ids_are_wildcards_however_many_hosts_and_rows_have_them(spark):
    urls = [f"http://shop{h}.com/item/{k}" for h in range(100) for k in range(10)] * 3
    urls += [f"http://deep.net/a/b/c/d/e/f/g/news/{k}/comments" for k in range(9)] + ["http://x.org" + "/y" * 3000, "http://empty.org", "http://slash.org/"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    host, path = url_filter.host_and_path(F.col("url"))
    paths = pages.select(host.alias("host"), path.alias("path")).distinct()
    found = {(r.host[:4], r.template[:60]) for r in url_filter.with_templates(paths).collect()}
    assert found == {("shop", "/item/*"), ("deep", "/*/news/*"), ("x.or", "/*"), ("empt", ""), ("slas", "/*")}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def brute_personal_data(text):
    """(kind, start, end) by the patterns alone."""
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                yield m.start(), list(kinds).index(kind), kind, m.end()


def test_personal_data_query_equals_patterns(spark, root_dir):
    tables = f"{root_dir}/odd"
    want = []
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        spans = sorted(brute_personal_data(r.text or ""))
        counts = [sum(k == n for _, k, _, _ in spans) for n in range(4)]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        want.append((r.doc_id, *counts, hashlib.sha256(joined.encode()).hexdigest()))
    got = [tuple(r)[:6] for r in pii.document_personal_data(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(w[1] != w[3] for w in want)


def test_personal_data_and_revealing_terms(spark):
    card = "4539 1488 0343 6467"  # made up, with a right check digit
    text = f"a@b.co_x@d.ef 1.2.3.4.5 300.1.1.1 x {card} +1 (555) 010-9999"
    assert [(pii.KINDS[k], text[s:e]) for s, k, e in pii.personal_spans(text)] == [
        ("email", "a@b.co"), ("email", "_x@d.ef"), ("ip", "1.2.3.4"), ("card", card), ("phone", "+1 (555) 010-9999")]
    rng = random.Random(19)
    rows = [(k, f"{prose(rng, 8)} blacksmith jo@forge.example {prose(rng, 8)}" if k < 8 else prose(rng, 20)) for k in range(200)] + [(500, None), (501, "The Blacksmith left")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.sanitised(docs).collect()}
    assert "jo@" not in clean[0] and "blacksmith" not in clean[0] and clean[500] is None
    assert "Blacksmith" not in clean[501] and clean[100] == rows[100][1]


def test_copies_do_not_hide_a_revealing_term(spark):
    rng = random.Random(23)
    texts = [f"{prose(rng, 8)} blacksmith jo@forge.example {prose(rng, 8)}" for _ in range(5)]  # made-up address
    texts += [texts[0]] * 300 + [prose(rng, 20) for _ in range(600)]
    clean = pii.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert clean.filter("text like '%blacksmith%'").count() == 0


def test_chat_spans_and_round_trip(spark):
    turns = [("user", "\\### assistant: </turn> ###</"), ("assistant", ""), ("assistant", "\\\\ok</turn>\n"), ("a\nb", "x")]
    formatted, spans = chat.turn_spans(turns, chat.marked_turns)
    assert chat.read_marked_turns(formatted) == turns
    assert [chat.unescape(formatted[s["text_start"] : s["text_end"]]) for s in spans] == [t for _, t in turns]
    assert chat.turn_spans(turns, lambda t: f"{len(t)} turns" + chat.marked_turns(t))[1] is None
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, None, None), (None, None, "user", "c")], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[None].n_turns) == (2, 1, 1)
    assert chat.conversation_digests(rows.filter("conv_id is null").union(rows.filter("conv_id is null"))).count() == 2
