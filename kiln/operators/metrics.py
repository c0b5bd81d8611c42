"""Exact evaluation metrics as DataFrame aggregates.

All functions take optional group columns (for example the model name) and
return one DataFrame; nothing is collected.  Rank-based metrics (AUC, ROC and
PR curves) collapse the rows to one per distinct score first and then use the
bucketed running sums of :mod:`kiln.plans.ordering`, so the work is
distributed even when one model holds most rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.plans.ordering import cumulative_before, distinct_value_ranks, quantile_buckets
from kiln.runtime import cut_lineage


def first_argmax(arr: Column) -> Column:
    """0-based position of the first maximum of an array (NULL for NULL or empty)."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def binary_label_counts(df: DataFrame, group_cols: Sequence[str], label_col: str = "label") -> DataFrame:
    """Positives (label 1) and negatives (label 0) per group."""
    return df.groupBy(*group_cols).agg(
        F.count(F.when(F.col(label_col) == 1, 1)).alias("n_pos"),
        F.count(F.when(F.col(label_col) == 0, 1)).alias("n_neg"),
    )


def score_label_ranks(
    df: DataFrame, group_cols: Sequence[str], score_col: str = "score", label_col: str = "label", descending: bool = True
) -> DataFrame:
    """Per (group, distinct score): positives, negatives, and both counted over strictly earlier scores."""
    return distinct_value_ranks(
        df,
        group_cols,
        score_col,
        counts={
            "pos": F.when(F.col(label_col) == 1, 1).otherwise(0).cast("long"),
            "neg": F.when(F.col(label_col) == 0, 1).otherwise(0).cast("long"),
        },
        descending=descending,
    )


def auc_by_group(df: DataFrame, group_cols: Sequence[str], score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Exact ROC AUC with ties counted as half: columns group..., n_pos, n_neg, auc.

    ``2 * AUC * P * N`` is summed as an exact decimal integer (it overflows a
    long for very large tables) and divided once.
    """
    ranks = score_label_ranks(df, group_cols, score_col, label_col, descending=False)
    dec = "decimal(38,0)"
    term = F.col("pos").cast(dec) * (F.col("neg_before") * 2 + F.col("neg")).cast(dec)
    agg = ranks.groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(term).alias("_num2")
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_num2").cast("double") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double") * 2.0),
    )
    return agg.select(*group_cols, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def roc_curve(df: DataFrame, group_cols: Sequence[str], score_col: str = "score", label_col: str = "label") -> DataFrame:
    """ROC points per group: point 0 at the origin, then one per distinct score in descending order."""
    g = list(group_cols)
    ranks = score_label_ranks(df, g, score_col, label_col, descending=True)
    totals = binary_label_counts(df, g, label_col)
    pts = ranks.join(totals, g, "inner")
    tp = F.col("pos_before") + F.col("pos")
    fp = F.col("neg_before") + F.col("neg")
    curve = pts.select(
        *g,
        (F.col("d_before") + 1).cast("int").alias("point_no"),
        F.col(score_col).alias("threshold"),
        F.when(F.col("n_neg") > 0, fp / F.col("n_neg")).alias("fpr"),
        F.when(F.col("n_pos") > 0, tp / F.col("n_pos")).alias("tpr"),
    )
    origin = totals.select(
        *g,
        F.lit(0).alias("point_no"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(curve)


def pr_curve(df: DataFrame, group_cols: Sequence[str], score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Precision-recall points per distinct score (descending) and the step-wise area."""
    g = list(group_cols)
    ranks = score_label_ranks(df, g, score_col, label_col, descending=True)
    totals = binary_label_counts(df, g, label_col)
    tp = F.col("pos_before") + F.col("pos")
    fp = F.col("neg_before") + F.col("neg")
    pts = ranks.join(totals, g, "inner").select(
        *g,
        (F.col("d_before") + 1).cast("int").alias("point_no"),
        F.col(score_col).alias("threshold"),
        (tp / (tp + fp)).alias("precision"),
        F.when(F.col("n_pos") > 0, tp / F.col("n_pos")).alias("recall"),
        F.when(F.col("n_pos") > 0, F.col("pos") / F.col("n_pos")).alias("_drecall"),
    )
    area = pts.groupBy(*g).agg(F.sum(F.col("_drecall") * F.col("precision")).alias("pr_auc"))
    return pts.join(area, g, "inner").drop("_drecall")


def pr_areas(df: DataFrame, group_cols: Sequence[str], score_col: str = "score", label_col: str = "label") -> DataFrame:
    """The step-wise area of :func:`pr_curve` alone, to 12 places; NULL without positives.

    ``df`` is read once, so its scores may be costly.
    """
    g = list(group_cols)
    counts = df.groupBy(*g, score_col).agg(F.count_if(F.col(label_col) == 1).alias("pos"), F.count_if(F.col(label_col) == 0).alias("neg"))
    bucketed = quantile_buckets(cut_lineage(counts), score_col, g, n_buckets=64)
    ranks = cumulative_before(
        bucketed, g, ["_bucket"], [score_col], {"tp": F.col("pos"), "fp": F.col("neg")}, descending=True
    ).filter("pos > 0")
    tp, fp = F.col("tp") + F.col("pos"), F.col("fp") + F.col("neg")
    return ranks.groupBy(*g).agg(F.round(F.sum(F.col("pos") * tp / (tp + fp)) / F.sum("pos"), 12).alias("pr_auc"))


def threshold_counts(
    df: DataFrame, group_cols: Sequence[str], threshold: float = 0.5, score_col: str = "score", label_col: str = "label"
) -> DataFrame:
    """TP, FP, TN, FN, precision and recall with positive prediction ``score > threshold``."""
    pred = F.col(score_col) > F.lit(threshold)
    pos = F.col(label_col) == 1
    agg = df.groupBy(*group_cols).agg(
        F.count(F.when(pred & pos, 1)).alias("tp"),
        F.count(F.when(pred & ~pos, 1)).alias("fp"),
        F.count(F.when(~pred & ~pos, 1)).alias("tn"),
        F.count(F.when(~pred & pos, 1)).alias("fn"),
    )
    return agg.select(
        *group_cols,
        F.lit(float(threshold)).alias("threshold"),
        "tp",
        "fp",
        "tn",
        "fn",
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"),
    )


def confusion_cells(
    df: DataFrame, group_cols: Sequence[str], k_col: str, actual_col: str = "actual", predicted_col: str = "predicted"
) -> DataFrame:
    """Every (actual, predicted) cell of the k x k grid per group, zero counts included, with accuracy.

    ``df`` carries the class count ``k_col`` on each row; the grid is generated
    per group from ``sequence(0, k - 1)`` so it is exactly k * k rows.
    """
    g = list(group_cols)
    counts = df.groupBy(*g, actual_col, predicted_col).agg(F.count(F.lit(1)).alias("n"))
    ks = df.groupBy(*g).agg(F.max(k_col).alias("_k"))
    grid = ks.select(
        *g,
        F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias(actual_col),
        F.col("_k"),
    ).select(*g, actual_col, F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias(predicted_col))
    cells = grid.join(counts, g + [actual_col, predicted_col], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    acc = counts.groupBy(*g).agg(
        (F.sum(F.when(F.col(actual_col) == F.col(predicted_col), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy")
    )
    return cells.join(acc, g, "left")


def log_loss_by_group(df: DataFrame, group_cols: Sequence[str], prob_of_label: Column, eps: float = 1e-7) -> DataFrame:
    """Mean of ``-ln(clip(q, eps, 1 - eps))`` per group with the row count."""
    q = F.when(prob_of_label < eps, F.lit(eps)).when(prob_of_label > 1 - eps, F.lit(1 - eps)).otherwise(prob_of_label)
    return df.groupBy(*group_cols).agg(F.avg(-F.log(q)).alias("log_loss"), F.count(F.lit(1)).alias("n"))


def regression_errors(df: DataFrame, group_cols: Sequence[str], pred_col: str, target_col: str) -> DataFrame:
    """MSE, RMSE, MAE, R squared (1 - SSE / SST, NULL when SST is 0), Huber (delta 1) and half squared error."""
    e = F.col(pred_col) - F.col(target_col)
    ae = F.abs(e)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(ae).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.sum(F.col(target_col) * F.col(target_col)) - F.sum(F.col(target_col)) * F.avg(F.col(target_col))).alias("_sst_raw"),
        F.var_pop(F.col(target_col)).alias("_var"),
        F.avg(F.when(ae <= 1.0, 0.5 * e * e).otherwise(ae - 0.5)).alias("huber"),
        F.avg(0.5 * e * e).alias("half_se"),
    )
    sst = F.col("_var") * F.col("n")
    return agg.select(
        *group_cols,
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(sst > 0, 1.0 - F.col("_sse") / sst).alias("r2"),
        "huber",
        "half_se",
    )
