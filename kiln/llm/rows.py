"""Helpers for Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A to Z become a to z; every other byte of UTF-8 text stays.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null is empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def as_text(column: pa.Array) -> list[str]:
    """Python strings of a string column; null is empty."""
    return pc.fill_null(column, "").to_pylist()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task works on few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def slices_of_bytes(batches: Iterator[pa.RecordBatch], column: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in ``column`` take about ``most`` bytes, or one text."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(total // most)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


class Memo(dict):
    """``fn(key)`` for each key, remembered until ``limit`` keys are held."""

    def __init__(self, fn: Callable[[Any], Any], limit: int = 1_000_000):
        self.fn, self.limit = fn, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.fn(key)
        return value


def free_name(*tables: DataFrame) -> str:
    """A column name that none of the ``tables`` has."""
    taken = {c.lower() for table in tables for c in table.columns}
    return next(name for k in range(len(taken) + 1) if (name := f"_own{k}") not in taken)


def set_aside(table: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The ``used`` columns of ``table`` with all others in one struct, and the columns that bring the table back.

    Operators can so add columns of any name beside those of the caller.
    """
    name = free_name(table)
    others = [F.col(f"`{c}`") for c in table.columns if c not in used]
    back = [F.col(f"`{c}`" if c in used else f"{name}.`{c}`").alias(c) for c in table.columns]
    return table.select(*(F.col(f"`{c}`") for c in dict.fromkeys(used)), F.struct(*others, F.lit(True).alias(name)).alias(name)), back
