"""Labelled engine-sensor sequences: loading with quarantine, and a whole-sequence classifier."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import models as M
from kiln.runtime import cut_lineage, read_table, workspace

LENGTH = 500


def load_runs(raw: DataFrame, zero_class: int = 1, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """(runs, quarantine): label ``zero_class`` is target 0, every other label 1; incomplete runs quarantined."""
    distinct = raw.dropDuplicates(["run_id"])
    bad = F.exists("readings", lambda x: x.isNull() | F.isnan(x))
    reason = F.when(F.size("readings") != length, F.lit(f"not {length} readings")).when(bad, F.lit("NULL or NaN reading"))
    tagged = distinct.withColumn("reason", reason)
    runs = tagged.filter(F.col("reason").isNull()).select(
        "run_id", "split", F.when(F.col("label") == zero_class, 0).otherwise(1).cast("int").alias("target"), "readings"
    )
    return runs, tagged.filter(F.col("reason").isNotNull())


SENSOR_RUNS_LOAD_SQL = """
SELECT run_id, split, CAST(CASE WHEN label = 1 THEN 0 ELSE 1 END AS INTEGER) AS target, readings
FROM (SELECT DISTINCT ON (run_id) * FROM sensor_runs)
WHERE len(readings) = 500 AND NOT list_bool_or(list_transform(readings, lambda x: x IS NULL OR isnan(x)))
"""


def sensor_runs_load(spark: SparkSession, root: str) -> DataFrame:
    """Complete 500-reading runs with a 0/1 target; the rest written to a quarantine with the reason."""
    runs, quarantine = load_runs(read_table(spark, root, "sensor_runs"))
    quarantine.write.mode("overwrite").parquet(workspace(spark, "sensor_quarantine"))
    return runs


def sensor_run_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees on the 500 readings of training runs; accuracy, confusion counts, AUC and Gini on test runs."""
    runs, _ = load_runs(read_table(spark, root, "sensor_runs"))
    data = cut_lineage(runs.select("run_id", "split", F.col("target").alias("label"), array_to_vector("readings").alias("features")))
    model = GBTClassifier(maxIter=40, maxDepth=3, stepSize=0.2, seed=42).fit(data.filter(F.col("split") == "train"))
    model.write().overwrite().save(workspace(spark, "sensor_gbt"))
    scored = model.transform(data.filter(F.col("split") == "test")).select("label", M.class1_probability("probability").alias("p"))
    return M.binary_metric_rows(scored, "p", "label")
