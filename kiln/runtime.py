"""Session-level helpers: table access, the shared output folder and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.kiln.workspace"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder.  Only in
    local mode, where every task runs on this machine, is a private temporary
    folder created when the setting is absent.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="kiln-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for tables, side outputs and saved models written by the jobs.

    ``spark.kiln.workspace`` wins; otherwise a ``kiln`` folder inside the configured checkpoint
    folder is used, so that outputs land on the same shared storage and later sessions find them.
    """
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        checkpoint_dir(spark)
        base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        base = f"{base.rstrip('/')}/kiln"
    return "/".join([base.rstrip("/"), *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the workspace."""
    return workspace(spark, job, uuid.uuid4().hex[:12])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and continue from it.

    Used before iterative work (model fitting, repeated scans) so that a lost
    executor recomputes from the checkpoint rather than from the raw scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


RUN = "written_by"


def publish(table: DataFrame, path: str, *by: str, append: bool = False) -> DataFrame:
    """Write ``table`` partitioned by ``by`` and return its rows as they were written, computed once.

    Partitions that it has rows for are replaced (or added to, with ``append``); others stay.
    Rows are dealt by partition first, so that each has few files, and large ones are split.
    The column ``written_by`` tells the rows of this run from those of others.
    """
    run = uuid.uuid4().hex
    rows = table.withColumn(RUN, F.lit(run)).hint("rebalance", *[F.col(c) for c in by])
    mode = "append" if append else "overwrite"
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    written = table.sparkSession.read.schema(rows.schema).parquet(path)
    return written.filter(F.col(RUN) == run).select(table.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage the cluster uses (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
