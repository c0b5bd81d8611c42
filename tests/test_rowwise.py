"""Functions of single rows over Arrow columns."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from kiln.functions.rowwise import row_function


def test_values_and_nulls(spark):
    rows = spark.createDataFrame([(k, ["a"] * k if k % 3 else None, k + 1) for k in range(300)], "k int, words array<string>, n int")
    joined = row_function(lambda words, n: None if words is None else "".join(words) + str(n), pa.string(), rows=7)
    found = {r.k: r.text for r in rows.select("k", joined("words", "n").alias("text")).collect()}
    assert found == {k: "a" * k + str(k + 1) if k % 3 else None for k in range(300)}


def test_few_values_are_python_objects_at_a_time():
    texts = pa.array(["x" * 10_000] * 2000)
    tracemalloc.start()
    lengths = row_function(len, pa.int64()).func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lengths.to_pylist() == [10_000] * 2000
    assert peak < 5_000_000
