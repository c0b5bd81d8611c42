"""From a crawled corpus to token records: drop toxic documents, near copies and benchmark leaks, mix the sources, encode.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps,
with the columns of ``documents``; the last one returns where each document lies
in the binary token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm import decontaminate, jaccard, mixing, records, toxicity
from kiln.runtime import read_table, run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that compression distance to labelled texts does not find toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, tables, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by similar five-word shingles."""
    return jaccard.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no ten-word window of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents left out, kept or repeated so that each source has its share of words."""
    return mixing.mix(docs)


def token_records(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each document lies in the token files, read back from them."""
    return records.token_record_digest(spark, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("benchmark_decontamination", without_benchmark),
    ("source_mix", mixed_sources),
    ("token_records", token_records),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the workspace and read again by the next stage."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
