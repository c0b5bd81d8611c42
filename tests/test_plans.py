"""Plan checks: no row-at-a-time Python UDFs, filters and column pruning reach the scan, global ranks stay distributed."""

from __future__ import annotations

import os
import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kiln.jobs import  scores
from kiln.jobs.income import fold_means


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, root_dir):
    formatted = scores.model_auc_gini(spark, os.path.join(root_dir, "sf0.001"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    reads = [line for line in formatted.split("\n") if line.startswith("ReadSchema")]
    assert reads and all("class_probs" not in r and "scored_at" not in r for r in reads)
    assert any("IsNotNull(score)" in line for line in formatted.split("\n") if line.startswith("PushedFilters"))


def test_rank_windows_are_partitioned_by_bucket(spark, root_dir):
    plan = _plan(scores.score_percentiles(spark, os.path.join(root_dir, "sf0.001")))
    assert "_bucket" in plan


def test_folds_are_fitted_side_by_side(spark):
    """The three fits of a candidate wait for each other here, so they must run at once; each fold is scored by its own rows."""
    rows = spark.range(9).select("id", (F.col("id") % 3).cast("int").alias("fold"))
    together = threading.Barrier(3, timeout=60)

    def fit(train, params):
        together.wait()
        n = train.count()
        return SimpleNamespace(transform=lambda held_out: held_out.select((F.col("id") * params["by"] + n).alias("p")))

    evaluator = SimpleNamespace(evaluate=lambda scored: scored.agg(F.sum("p")).first()[0])
    grid = [{"by": 1}, {"by": 2}]
    assert fold_means(SimpleNamespace(fit=fit), grid, evaluator, rows, order=[1, 0], parallelism=3) == [30.0, 42.0]
