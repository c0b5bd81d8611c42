"""Time-series operators: seasonal gap filling, calendar resampling and supervised windows.

Series are long tables ``(key..., position or time, value...)``.  Windows are
always partitioned by the series key; where the key alone could be large (one
meter's minute readings) the partition also includes the time of day, so a
partition holds one value per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seasonal_fill(df: DataFrame, key_cols: Sequence[str], ts_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Fill a NULL value at ``ts`` with the value at exactly ``ts - 1 day``, after that one was filled.

    Gaps chain back day by day through consecutive days that have a reading at
    the same time of day; a missing reading breaks the chain, and nothing wraps
    around from the end.  Partitions are (key, time of day), so each holds at
    most one row per day whatever the series length.
    """
    k = list(key_cols)
    day_no = F.datediff(F.to_date(F.col(ts_col)), F.lit("1970-01-01"))
    tod = F.timestamp_diff("MICROSECOND", F.to_date(F.col(ts_col)).cast("timestamp_ntz"), F.col(ts_col))
    tmp = df.withColumns({"_day": day_no, "_tod": tod})
    w_slot = Window.partitionBy(*k, "_tod").orderBy("_day")
    tmp = tmp.withColumn("_run", F.col("_day") - F.row_number().over(w_slot))
    w_run = Window.partitionBy(*k, "_tod", "_run").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    filled = tmp.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w_run) for c in value_cols})
    return filled.drop("_day", "_tod", "_run")


def calendar_days(df: DataFrame, key_cols: Sequence[str], day_col: str) -> DataFrame:
    """Every day from each key's first to last day, inclusive."""
    k = list(key_cols)
    span = df.groupBy(*k).agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    return span.select(*k, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(day_col))


def daily_sums(df: DataFrame, key_cols: Sequence[str], ts_col: str, value_cols: Sequence[str], count_col: str = "n_readings") -> DataFrame:
    """Per key and calendar day: the sum of each value (NULLs ignored, 0 when none) and the row count.

    Days between a key's first and last reading with no rows appear with zeros.
    """
    k = list(key_cols)
    daily = df.groupBy(*k, F.to_date(ts_col).alias("day")).agg(
        *[F.sum(c).alias(c) for c in value_cols], F.count(F.lit(1)).alias(count_col)
    )
    days = calendar_days(daily, k, "day")
    out = days.join(daily, k + ["day"], "left")
    return out.select(
        *k, "day", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in value_cols], F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)
    )


def positions(df: DataFrame, key_cols: Sequence[str], order_col: str, out_col: str = "t") -> DataFrame:
    """0-based position within each series and the series length ``n``."""
    w = Window.partitionBy(*key_cols).orderBy(order_col)
    return df.withColumns(
        {out_col: (F.row_number().over(w) - 1).cast("int"), "n": F.count(F.lit(1)).over(Window.partitionBy(*key_cols)).cast("int")}
    )


def framed_list(value: Column, key_cols: Sequence[str], order_col: str, start: int, end: int) -> Column:
    """Values of rows ``start..end`` relative to the current row, in order (shorter near the ends)."""
    w = Window.partitionBy(*key_cols).orderBy(order_col).rowsBetween(start, end)
    return F.collect_list(value).over(w)


def framed_avg(value: Column, key_cols: Sequence[str], order_col: str, start: int, end: int) -> Column:
    """Mean over rows ``start..end`` relative to the current row; NULL unless the whole frame exists."""
    w = Window.partitionBy(*key_cols).orderBy(order_col).rowsBetween(start, end)
    return F.when(F.count(F.lit(1)).over(w) == (end - start + 1), F.avg(value).over(w))


def lag_value(value: Column, key_cols: Sequence[str], order_col: str, k: int) -> Column:
    return F.lag(value, k).over(Window.partitionBy(*key_cols).orderBy(order_col))


def week_start_sunday(day: Column) -> Column:
    """The Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def ordered_values(day_col: str, value_col: str) -> Column:
    """Aggregate: the values sorted by day."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(day_col).alias("d"), F.col(value_col).alias("v")))), lambda s: s["v"])
