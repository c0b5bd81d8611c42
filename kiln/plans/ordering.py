"""Global order without a single-partition window.

A window with an ``orderBy`` but no (or a very coarse) ``partitionBy`` sends
every row of a partition key to one task.  Ranks, running counts and random
positions are therefore computed in two levels:

1. every row gets a *bucket* that is a monotone function of the sort key
   (top bits of a uniform hash, or approximate quantile ranges of a score);
2. per-bucket totals form a small table (at most ``buckets`` rows per group)
   whose running sums give each bucket's offset;
3. a window partitioned by (group, bucket) adds the position inside the bucket.

The small offsets table is joined back by an ordinary equi-join; adaptive
execution turns it into a broadcast join when its measured size is below the
broadcast threshold and keeps a shuffle join otherwise.  Callers collapse ties
to one row per distinct sort value first, so a hot value cannot overload a
bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.hashing import HASH_BITS, seeded_hash

DEFAULT_SCORE_BUCKETS = 1024
DEFAULT_HASH_BUCKET_BITS = 16


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def count_below(df: DataFrame, bounds_col: str, value_col: str, n_bounds: int, out_col: str) -> DataFrame:
    """Number of elements of the ascending array ``bounds_col`` strictly below ``value_col``.

    A binary search folded over the ``log2(n)`` step sizes in one expression,
    so it costs a handful of comparisons per row instead of a scan of the array.
    """
    steps = []
    step = 1
    while step <= n_bounds:
        steps.append(step)
        step *= 2
    bounds = F.col(bounds_col)
    value = F.col(value_col)

    def advance(pos: Column, st: Column) -> Column:
        cand = pos + st
        ok = (cand <= F.lit(n_bounds)) & (F.element_at(bounds, cand) < value)
        return F.when(F.coalesce(ok, F.lit(False)), cand).otherwise(pos)

    search = F.aggregate(F.array(*[F.lit(s) for s in reversed(steps)]), F.lit(0), advance)
    return df.withColumn(out_col, search)


def even_fractions(n: int) -> Column:
    """The array 1/n, 2/n, ..., (n-1)/n as a single array literal (one plan node, cheap to analyse)."""
    return F.lit(np.arange(1, n, dtype=np.float64) / float(n))


def quantile_buckets(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    n_buckets: int = DEFAULT_SCORE_BUCKETS,
    accuracy: int = 10000,
    out_col: str = "_bucket",
) -> DataFrame:
    """Add a bucket 0..n_buckets-1 that is non-decreasing in ``value_col`` within each group.

    Bucket boundaries are approximate quantiles (a mergeable sketch, so the
    statistics pass has partial aggregation); equal values always share a bucket.
    """
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value_col), even_fractions(n_buckets), accuracy).alias("_bounds")
    )
    if group_cols:
        joined = df.join(bounds, list(group_cols), "inner")
    else:
        # one row of n_buckets - 1 doubles: a proven size bound, joined on a constant key
        joined = df.withColumn("_one", F.lit(1)).join(
            F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one", "inner"
        ).drop("_one")
    out = count_below(joined, "_bounds", value_col, n_buckets - 1, out_col)
    return out.drop("_bounds")


def cumulative_before(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sums: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """For each row, the sums of ``sums`` over the rows strictly before it within its group.

    "Before" is the order of (bucket_cols, order_cols), ascending or descending.
    The buckets must be monotone in the order and the rows unique in
    (group_cols, order_cols).
    """
    g = list(group_cols)
    b = list(bucket_cols)
    tmp = df.withColumns({f"_w_{n}": e for n, e in sums.items()})

    def direction(c: Column) -> Column:
        return c.desc() if descending else c.asc()

    totals = tmp.groupBy(*g, *b).agg(*[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in sums])
    w_bucket = Window.partitionBy(*g).orderBy(*[direction(F.col(c)) for c in b]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *g, *b, *[F.coalesce(F.sum(f"_t_{n}").over(w_bucket), F.lit(0)).alias(f"_o_{n}") for n in sums]
    )
    joined = tmp.join(offsets, g + b, "inner")
    w_row = Window.partitionBy(*g, *b).orderBy(*[direction(c) for c in _cols(order_cols)]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = joined.withColumns(
        {n: F.col(f"_o_{n}") + F.coalesce(F.sum(f"_w_{n}").over(w_row), F.lit(0)) for n in sums}
    )
    return out.drop(*[f"_w_{n}" for n in sums], *[f"_o_{n}" for n in sums])


def random_positions(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int | str,
    group_cols: Sequence[str] = (),
    pos_col: str = "_pos",
    bucket_bits: int = DEFAULT_HASH_BUCKET_BITS,
) -> DataFrame:
    """0-based position of each row in a random order fixed by the seed and the key.

    Every permutation is equally likely (up to 60-bit hash collisions, broken by
    the key), and the result depends only on the seed and the set of keys.
    The hash's top bits are the buckets, so they are uniform by construction.
    """
    h = seeded_hash(seed, *key_cols)
    tmp = df.withColumn("_h", h).withColumn("_hb", F.shiftright(F.col("_h"), HASH_BITS - bucket_bits))
    out = cumulative_before(tmp, group_cols, ["_hb"], ["_h", *key_cols], {pos_col: F.lit(1).cast("long")})
    return out.drop("_h", "_hb")


def distinct_value_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    counts: Mapping[str, Column] | None = None,
    descending: bool = True,
    n_buckets: int = DEFAULT_SCORE_BUCKETS,
) -> DataFrame:
    """One row per (group, distinct value) with counts and the counts of strictly earlier values.

    Output columns: group columns, ``value_col``, ``n_at`` (rows with this
    value), ``n_before`` (rows with a strictly higher value when descending),
    ``d_before`` (distinct values strictly before), and for each entry of
    ``counts`` both ``<name>`` (sum at this value) and ``<name>_before``.
    Ties collapse before any window, so a value held by a third of all rows is
    one row here.
    """
    counts = dict(counts or {})
    aggs = [F.count(F.lit(1)).alias("n_at")] + [F.sum(e).alias(n) for n, e in counts.items()]
    distinct = df.groupBy(*group_cols, value_col).agg(*aggs)
    bucketed = quantile_buckets(distinct, value_col, group_cols, n_buckets=n_buckets)
    sums = {"n_before": F.col("n_at"), "d_before": F.lit(1).cast("long")}
    sums.update({f"{n}_before": F.col(n) for n in counts})
    out = cumulative_before(bucketed, group_cols, ["_bucket"], [value_col], sums, descending=descending)
    return out.drop("_bucket")


def series_positions(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    pos_col: str = "pos",
    size_col: str = "n",
    n_buckets: int = DEFAULT_SCORE_BUCKETS,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """0-based position of each row within its series (ordered by ``order_col`` then ``tie_cols``) and the series length.

    Rows must be unique in (key_cols, order_col, tie_cols).  Positions come
    from bucket offsets plus a window inside (key, bucket), so a series
    holding a third of all rows, or a table with no series key at all, is
    still ranked by many tasks.
    """
    k = list(key_cols)
    numeric = df.withColumn("_ordv", _as_double(F.col(order_col), df.schema[order_col].dataType))
    bucketed = quantile_buckets(numeric, "_ordv", k, n_buckets=n_buckets)
    ranked = cumulative_before(bucketed, k, ["_bucket"], [order_col, *tie_cols], {pos_col: F.lit(1).cast("long")})
    sizes = ranked.groupBy(*k).agg(F.count(F.lit(1)).alias(size_col))
    if k:
        joined = ranked.join(sizes, k, "inner")
    else:
        # a one-row table, broadcast on a constant key
        joined = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(sizes.withColumn("_one", F.lit(1))), "_one").drop("_one")
    return joined.drop("_ordv", "_bucket")


def _as_double(c: Column, dtype) -> Column:
    """A double that is monotone in the value, for bucket boundaries."""
    from pyspark.sql import types as T

    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double") if isinstance(dtype, T.TimestampType) else F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c
        ).cast("double")
    if isinstance(dtype, T.DateType):
        return F.datediff(c, F.lit("1970-01-01")).cast("double")
    return c.cast("double")
