"""Find personal data, and terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Their values
are the protected entities.  A term near an entity may reveal it even where the entity
itself is removed.  How strongly it does follows from how often both occur, in all
documents: the mutual information of term and entity, as a share of the information
that the entity itself carries.  Terms above a first threshold are generalised to a
placeholder, above a second one removed.

Copies say nothing new, so joint occurrences count distinct surroundings, and documents
count once for each distinct text.
Candidate terms reach the tasks as a bit table of fixed size; the exact terms are joined
to what passes it.  Positions are in characters, ends exclusive.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.rows import as_text, set_aside, slices
from kiln.runtime import read_table, run_folder

KINDS = ("email", "ip", "card", "phone", "generalised", "removed")
BITS = 1 << 20
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits is matched from its first digit, or not at all.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, in time linear in the text: each is sought around an ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data, in order; ``kind`` is a position in ``KINDS``."""
    found = [(start, 0, end) for start, end in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def near_terms(text: str, spans: list[tuple[int, int, int]], words: int) -> Iterator[tuple[int, str, int]]:
    """(entity, term, surroundings) for the words on both sides of each span; entity and surroundings are checksums."""
    places = [m.span() for m in WORD.finditer(text)] if spans else []
    for start, kind, end in spans:
        before, after = bisect_right(places, start, key=itemgetter(1)), bisect_left(places, end, key=itemgetter(0))
        around = [text[a:b].lower() for a, b in places[max(0, before - words) : before] + places[after : after + words]]
        entity = zlib.crc32(text[start:end].encode(), kind)
        place = zlib.crc32(" ".join(around).encode("utf-8", "surrogatepass"))
        for term in set(around):
            yield entity, term, place


def bit_of(term: str) -> int:
    return zlib.crc32(term.encode("utf-8", "surrogatepass")) % BITS


def bit_table(bits: DataFrame) -> Broadcast:
    """A table of ``BITS`` flags, set at all values of the only column."""
    flags = np.zeros(BITS, bool)
    flags[[row[0] for row in bits.distinct().collect()]] = True
    return bits.sparkSession.sparkContext.broadcast(flags)


def term_table(terms: DataFrame) -> Broadcast:
    """The flags of all ``term`` values, at their checksums."""
    return bit_table(terms.select((F.crc32("term") % BITS).cast("int")))


def detect(docs: DataFrame, words: int, folder: str) -> DataFrame:
    """(id, text_hash, spans, near) of every row: its personal data and the terms beside it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, near = [], []
            for text in as_text(batch["text"]):
                spans = personal_spans(text)
                found.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
                near.append([{"entity": e, "term": t, "place": p} for e, t, p in near_terms(text, spans, words)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array(found, SPANS), pa.array(near, pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string()), ("place", pa.int64())])))],
                ["id", "text_hash", "spans", "near"])

    kinds = "spans array<struct<start: long, kind: long, end: long>>, near array<struct<entity: long, term: string, place: long>>"
    docs.mapInArrow(read, f"id long, text_hash long, {kinds}").write.parquet(f"{folder}/found")
    return docs.sparkSession.read.parquet(f"{folder}/found")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))


def documents_with(docs: DataFrame, terms: DataFrame, copies: DataFrame) -> DataFrame:
    """(term, documents): how many distinct texts of ``docs`` hold each of the ``terms``.

    ``copies`` has the ``text_hash`` of every text that occurs more than once.  Only for
    these, terms travel with the hash of their text, to be counted once.
    """
    wanted = term_table(terms)
    copied = bit_table(copies.select(F.pmod("text_hash", F.lit(BITS)).cast("int")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bool] = {}
        done: set[int] = set()
        for batch in batches:
            seen: Counter[tuple[str, int | None]] = Counter()
            for text, text_hash in zip(as_text(batch["text"]), batch["text_hash"].to_pylist()):
                owner = text_hash if copied.value[text_hash % BITS] else None
                if owner is not None:
                    if owner in done:
                        continue
                    if len(done) > 500_000:
                        done.clear()
                    done.add(owner)
                for term in set(WORD.findall(text.lower())):
                    if term not in known:
                        if len(known) > 500_000:
                            known.clear()
                        known[term] = bool(wanted.value[bit_of(term)])
                    if known[term]:
                        seen[term, owner] += 1
            names, owners = zip(*seen) if seen else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(owners, pa.int64()), pa.array(seen.values(), pa.int64())], ["term", "owner", "documents"])

    found = docs.select("text", "text_hash").mapInArrow(count, "term string, owner long, documents long")
    once = F.when(F.col("owner").isNull(), F.sum("documents")).otherwise(1)
    counts = found.groupBy("term", "owner").agg(once.alias("documents")).groupBy("term").agg(F.sum("documents").alias("documents"))
    return counts.join(terms, "term", "left_semi")


def revealing_terms(docs: DataFrame, found: DataFrame, generalise: float, remove: float, support: int, folder: str) -> DataFrame:
    """(term, kind): terms that reveal some entity, and whether to generalise or to remove them."""
    spark = docs.sparkSession
    near = found.select(F.explode("near").alias("near")).select("near.*").distinct()
    joint = near.groupBy("entity", "term").agg(F.count("place").alias("both")).filter(F.col("both") >= support)
    joint.write.parquet(f"{folder}/joint")
    joint = spark.read.parquet(f"{folder}/joint")
    entities = near.select("entity", "place").distinct().groupBy("entity").agg(F.count("place").alias("entity_n"))
    texts = found.groupBy("text_hash").count()
    total = float(max(2, texts.count()))
    copies = texts.filter("count > 1").select("text_hash")
    rows = joint.join(entities, "entity").join(documents_with(docs, joint.select("term").distinct(), copies), "term")
    carried = F.log(F.lit(total) / F.least(F.col("entity_n"), F.lit(total - 1)))
    disclosed = F.log(F.col("both") * total / (F.greatest("documents", "both") * F.col("entity_n"))) / carried
    worst = rows.groupBy("term").agg(F.max(disclosed).alias("disclosed")).filter(F.col("disclosed") >= generalise)
    worst.select("term", F.when(F.col("disclosed") >= remove, 5).otherwise(4).cast("long").alias("kind")).write.parquet(f"{folder}/terms")
    return spark.read.parquet(f"{folder}/terms")


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, text_hash, added): where the revealing ``terms`` stand in each row that holds any."""
    wanted = term_table(terms)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text_hash, text in zip(batch["id"].to_pylist(), batch["text_hash"].to_pylist(), as_text(batch["text"])):
                for m in WORD.finditer(text):
                    term = m[0].lower()
                    if wanted.value[bit_of(term)]:
                        rows.append((doc_id, text_hash, term, m.start(), m.end()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "text_hash", "term", "start", "end"])

    places = docs.mapInArrow(read, "id long, text_hash long, term string, start long, end long").join(terms, "term")
    return places.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))


def personal_data(
    docs: DataFrame, words: int = 5, generalise: float = 0.75, remove: float = 0.95, support: int = 3,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, text_hash, spans, all_spans) of every row: personal data, and that with the revealing terms.

    ``words`` on each side of an entity are its surroundings; a term needs ``support``
    different ones beside the same entity.  A null text is empty.
    """
    folder = run_folder(docs.sparkSession, "personal_data")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    found = detect(docs, words, folder)
    terms = revealing_terms(docs, found, generalise, remove, support, folder)
    found = found.drop("near")
    if terms.isEmpty():
        return found.withColumn("all_spans", F.col("spans"))
    added = term_spans(docs, terms).withColumnsRenamed({"id": "of_id", "text_hash": "of_text"})
    both = found.join(added, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text")), "left")
    every = F.array_sort(F.concat("spans", F.coalesce("added", F.expr("cast(array() as array<struct<start: long, kind: long, end: long>>)"))))
    return both.select("id", "text_hash", "spans", every.alias("all_spans"))


def sanitise(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by the name of its kind in brackets; removed terms leave nothing."""
    out, at = [], 0
    for start, kind, end in sorted(spans):
        if end > at:
            out += [text[at : max(at, start)], "" if KINDS[kind] == "removed" else f"[{KINDS[kind]}]"]
            at = end
    return "".join(out) + text[at:]


def sanitised(docs: DataFrame, **options) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) with personal data and revealing terms taken out of the texts."""
    found = personal_data(docs, **options).select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "all_spans").distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash"))

    def clean(texts, spans):
        return texts.combine(spans, lambda t, s: None if t is None else sanitise(t, [(x["start"], x["kind"], x["end"]) for x in s]))

    rows, back = set_aside(docs, "doc_id", "text")
    return rows.join(found, same, "left").withColumn("text", F.pandas_udf(clean, "string")("text", "all_spans")).select(*back)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data, and of the terms that reveal it, in every document."""
    found = personal_data(read_table(spark, tables, "documents").select("doc_id", "text"))

    def listed(spans: str):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, (s["kind"] + 1).cast("int")), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(F.col("id").alias("doc_id"), *map(count, range(4)), F.sha2(listed("spans"), 256).alias("base_sha256"), listed("all_spans").alias("spans"))
