"""Published tables are returned as written; clusters are a fixed point."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from kiln.jobs import reviews
from kiln.runtime import publish


def test_publishing_replaces_only_its_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "a", "2024-01"), (2, "b", "2024-02"), (3, None, None)], "x long, y string, month string")
    assert sorted(map(tuple, publish(first, path, "month").collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    second = spark.createDataFrame([(9, "c", "2024-02")], first.schema)
    again = publish(second, path, "month")
    assert again.schema == first.schema and [tuple(r) for r in again.collect()] == [(9, "c", "2024-02")]
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 3, 9]
    publish(second, path, "month", append=True)
    assert spark.read.parquet(path).count() == 4


def test_clusters_are_a_fixed_point(spark, root_dir):
    tables = os.path.join(root_dir, "odd")
    found = reviews.review_clusters(spark, tables).join(reviews.doc_vectors(spark, tables), "review_id").toPandas()
    x, cluster = np.stack(found.mean_vec), found.cluster.to_numpy()
    assert set(cluster) == set(range(5))
    centers = np.stack([x[cluster == c].mean(0) for c in range(5)])
    squares = ((x[:, None] - centers) ** 2).sum(2)
    assert (squares[np.arange(len(x)), cluster] <= squares.min(1) + 1e-9).all()
    firsts = found.groupby("cluster").review_id.min()
    assert list(firsts) == sorted(firsts) and (found.groupby("cluster").size() == found.groupby("cluster").cluster_size.first()).all()


def test_empty_clusters_restart_at_the_farthest_row(spark):
    rows = spark.createDataFrame([(k, [float(k // 5), 0.0]) for k in range(20)], "review_id long, features array<double>")
    found, _ = reviews.fixed_point_clusters(rows, np.array([[0.0, 0.0], [900.0, 0.0], [901.0, 0.0], [902.0, 0.0]]))
    assert found.groupBy("cluster").agg(F.count("review_id").alias("n")).filter("n = 5").count() == 4
