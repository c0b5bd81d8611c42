"""Population scoring: prior correction, score ranks, percentiles, quantile bins, decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.plans.ordering import count_below, cumulative_before, distinct_value_ranks, even_fractions


def prior_corrected(p: Column, train_prior: float, population_prior: float, digits: int = 6) -> Column:
    """Re-weight a class-1 probability from the training prior to the population prior.

    ``a = p * prior / train``, ``b = (1 - p) * (1 - prior) / (1 - train)``,
    result ``a / (a + b)`` rounded half away from zero.  NaN gives NULL.
    """
    a = p * F.lit(population_prior / train_prior)
    b = (F.lit(1.0) - p) * F.lit((1.0 - population_prior) / (1.0 - train_prior))
    return F.when(~F.isnan(p), F.round(a / (a + b), digits))


def descending_ranks(df: DataFrame, group_cols: Sequence[str], score_col: str = "score") -> DataFrame:
    """Add ``rank`` (1 + rows with a strictly higher score in the group) and ``n`` (group size).

    Ties collapse to one row per distinct score before ranking; the result is
    joined back to the rows on (group, score).
    """
    g = list(group_cols)
    ranks = distinct_value_ranks(df, g, score_col, descending=True).select(
        *g, score_col, (F.col("n_before") + 1).alias("rank")
    )
    sizes = df.groupBy(*g).agg(F.count(F.lit(1)).alias("n"))
    return join_on_group(df.join(ranks, g + [score_col], "inner"), sizes, g)


def join_on_group(df: DataFrame, per_group: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Attach per-group values; without group columns the one-row table is broadcast on a constant key."""
    g = list(group_cols)
    if g:
        return df.join(per_group, g, "inner")
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(per_group.withColumn("_one", F.lit(1))), "_one").drop("_one")


def percentile_from_rank(rank: Column, n: Column) -> Column:
    """``ceil(100 * rank / n)`` in exact integer arithmetic."""
    return ((rank * 100 + n - 1) / n).cast("long").cast("int")


def quantile_bin_from_rank(rank: Column, n: Column, bins: int = 100) -> Column:
    """``max(1, ceil(bins * (rank - 1) / (n - 1)))`` in integers; a group of one row is bin 1."""
    num = (rank - 1) * bins
    ceil_div = F.floor((num + n - 2) / (n - 1))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div.cast("int"))).cast("int")


def decision(
    score: Column,
    bin_col: Column | None,
    class_probs: Column | None,
    score_cutoff: float | None = None,
    percentile_cutoff: int | None = 20,
) -> Column:
    """Hard 0/1 decision: score cutoff if set, else top percentile bins, else the more probable class."""
    if score_cutoff is not None:
        return (score >= F.lit(score_cutoff)).cast("int")
    if percentile_cutoff is not None and bin_col is not None:
        return (bin_col <= F.lit(percentile_cutoff)).cast("int")
    p1 = F.try_element_at(class_probs, F.lit(2))
    p0 = F.try_element_at(class_probs, F.lit(1))
    return F.coalesce((p1 > p0).cast("int"), F.lit(0))


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str = "score",
    rank_error: float = 0.001,
    accuracy: int = 100000,
) -> DataFrame:
    """Percentiles from an approximate rank within ``rank_error * n`` of the exact one.

    Boundaries are ``2 / rank_error`` approximate quantiles per group (a
    mergeable sketch); each row's rank is 1 + the rows in strictly higher
    buckets.  There is no per-score shuffle: one statistics pass, one bucket
    count pass and a join to a table of at most ``2 / rank_error + 1`` rows per
    group.  Equal scores share a bucket, so they share a percentile.
    """
    g = list(group_cols)
    n_buckets = int(round(2.0 / rank_error))
    bounds = df.groupBy(*g).agg(
        F.percentile_approx(F.col(score_col), even_fractions(n_buckets), accuracy).alias("_bounds"), F.count(F.lit(1)).alias("n")
    )
    rows = count_below(df.join(bounds, g, "inner"), "_bounds", score_col, n_buckets - 1, "_bucket").drop("_bounds")
    higher = cumulative_before(
        rows.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_cnt")),
        g,
        ["_bucket"],
        [F.col("_bucket")],
        {"_higher": F.col("_cnt")},
        descending=True,
    ).select(*g, "_bucket", "_higher")
    out = rows.join(higher, g + ["_bucket"], "inner")
    rank = F.col("_higher") + 1
    return out.withColumn("pctile", percentile_from_rank(rank, F.col("n"))).drop("_bucket", "_higher")


def group_window(group_cols: Sequence[str]) -> Window:
    """A window over a whole group, for group-level values on small per-group tables."""
    return Window.partitionBy(*group_cols)
