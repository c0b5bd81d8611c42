"""Column-level table operators: renaming, dropping, selecting by position, clamping, ordered appends."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def upper_case_names(df: DataFrame) -> DataFrame:
    """Every column name upper-cased; raises when two names collide."""
    names = [c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"upper-casing makes column names collide: {df.columns}")
    return df.toDF(*names)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns; names that are absent are ignored."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def select_positions(df: DataFrame, ranges: Sequence[int | tuple[int, int]]) -> DataFrame:
    """Select columns by 0-based position or half-open (start, stop) ranges; ranges may overlap."""
    picked: list[str] = []
    for r in ranges:
        idx = [r] if isinstance(r, int) else list(range(*r))
        for i in idx:
            name = df.columns[i]
            if name not in picked:
                picked.append(name)
    return df.select(*picked)


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Values below ``lo`` become ``lo`` and above ``hi`` become ``hi``; NULL stays NULL."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def ordered_append(first: DataFrame, second: DataFrame, segment_col: str = "segment", names: tuple[str, str] = ("history", "new")) -> DataFrame:
    """Rows of ``first`` then ``second`` (by name), tagged with the segment they came from."""
    return first.withColumn(segment_col, F.lit(names[0])).unionByName(second.withColumn(segment_col, F.lit(names[1])), allowMissingColumns=True)


def last_n_per_series(df: DataFrame, key_cols: Sequence[str], order_col: str, n: int) -> DataFrame:
    """The last ``n`` rows of each series; the window is per series key, whose length is bounded by its time span."""
    w = Window.partitionBy(*key_cols).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
