"""Seeded, partition-independent randomness.

A row's random draw is a hash of the seed and the row key, never ``rand()``:
the draw then does not depend on partitioning, task retries or row order, and
any SQL engine with ``md5`` can reproduce it.  The integer is the first 15 hex
digits (60 bits) of ``md5(seed || ':' || key)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SCALE = float(2**HASH_BITS)


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """60-bit non-negative integer from the seed and the key columns."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append(F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("\u0000")))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Uniform draw on [0, 1) from the seed and the key columns."""
    return seeded_hash(seed, *keys) / F.lit(HASH_SCALE)


def hash_sql(seed: int | str, key_sql: str) -> str:
    """The same 60-bit integer as :func:`seeded_hash` in DuckDB SQL (one key)."""
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 15)) AS BIGINT)"
