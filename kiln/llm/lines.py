"""Remove lines that many documents share.

Every line is reduced to a hash of its text without outer white space and capitals.
Hashes that occur often enough to matter are dealt to tasks by ranges of (hash,
document) and sorted by document and position.  In that order the first occurrence in
each document is all that counts, and a line that a third of all documents hold is
spread over many ranges.

Texts are not moved to decide this.  The result is a bitmap for each document that loses
lines, compressed to the gaps between them.  Hashes have 64 bits: of 10^12 lines, about
five would be taken for one of 10^8 common ones.

A null text is empty, and an empty text is one empty line.  Rows with equal ids and texts
are one document; rows without an id are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.rows import free_name
from kiln.runtime import cut_lineage, read_table, run_folder

BLANK = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_bitmaps(
    docs: DataFrame, least: int = 10, shortest: int = 1, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, text_hash, n_dropped, gaps) for each document that loses lines.

    ``gaps`` is its bitmap: how many lines it keeps before each line that it loses; it keeps
    all later ones.  Lines of at least ``shortest`` characters that stand in ``least``
    documents or more are dropped everywhere, or, with ``keep_first``, everywhere but at
    their first place by id and position.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "common_lines")
    text = F.col(text_col).cast("string")
    lines = docs.select(F.col(id_col).cast("long").alias("id"), text_hash(text).alias("text_hash"), F.posexplode(lines_of(text)).alias("position", "line"))
    lines = lines.withColumn("line", ascii_lower(F.btrim(F.col("line"), F.lit(BLANK)))).filter(F.char_length("line") >= shortest)
    lines.select(F.xxhash64("line").alias("hash"), "id", "text_hash", "position").write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    # a line of many documents has at least as many places
    frequent = cut_lineage(lines.groupBy("hash").agg(F.count("position").alias("n")).filter(F.col("n") >= least).select("hash"))
    order = ["hash", "id", "text_hash"]
    lines.join(frequent, "hash", "left_semi").repartitionByRange(*order).sortWithinPartitions(*order, "position").write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")
    place = F.struct("id", "text_hash", "position")
    firsts = ordered.groupBy(*order).agg(F.min("position").alias("position"))
    common = firsts.groupBy("hash").agg(F.count("position").alias("documents"), F.min(place).alias("first"))
    dropped = ordered.join(cut_lineage(common.filter(F.col("documents") >= least)), "hash")
    if keep_first:
        dropped = dropped.filter(~place.eqNullSafe(F.col("first")))
    places = dropped.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("position")).alias("places"))
    before = F.concat(F.array(F.lit(-1)), "places")
    gaps = F.filter(F.zip_with("places", before, lambda at, last: at - last - 1), lambda gap: gap.isNotNull())
    places.select("id", "text_hash", F.size("places").alias("n_dropped"), gaps.alias("gaps")).write.parquet(f"{folder}/bitmaps")
    return spark.read.parquet(f"{folder}/bitmaps")


def kept_text(text: Column, gaps: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps."""
    keep = F.flatten(F.transform(gaps, lambda gap: F.concat(F.array_repeat(F.lit(True), gap), F.array(F.lit(False)))))
    return F.array_join(F.zip_with(lines_of(text), keep, lambda line, kept: F.when(F.coalesce(kept, F.lit(True)), line)), "\n")


def without_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", dropped_col: str | None = None, **options
) -> DataFrame:
    """``docs`` with their common lines taken out of the texts (see ``line_bitmaps`` for the options).

    All other columns stay, and so does a text that loses nothing.  ``dropped_col`` names a
    column to add, with the number of lines lost.
    """
    found = free_name(docs)
    bitmaps = line_bitmaps(docs, id_col=id_col, text_col=text_col, **options).select(F.struct("*").alias(found))
    same = F.col(id_col).cast("long").eqNullSafe(F.col(f"{found}.id")) & (text_hash(F.col(text_col)) == F.col(f"{found}.text_hash"))
    cut = F.when(F.col(found).isNull(), F.col(text_col)).otherwise(kept_text(F.col(text_col), F.col(f"{found}.gaps")))
    out = docs.join(bitmaps, same, "left").withColumn(text_col, cut)
    if dropped_col:
        out = out.withColumn(dropped_col, F.coalesce(F.col(f"{found}.n_dropped"), F.lit(0)).cast("long"))
    return out.drop(found)


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that ten or more documents share: line counts and a digest of what is left."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"))
    cut = without_common_lines(docs, dropped_col="n_dropped")
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
