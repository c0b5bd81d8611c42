"""Laws of the splits, encoders and scoring jobs on the small tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from kiln.jobs import persons, scores


def _odd(root_dir):
    return os.path.join(root_dir, "odd")


def test_exact_split_sizes_disjoint_and_complete(spark, root_dir):
    out = persons.person_exact_split(spark, _odd(root_dir)).collect()
    n = len(out)
    ids = [r["record_id"] for r in out]
    assert len(set(ids)) == n
    counts = {s: sum(1 for r in out if r["segment"] == s) for s in ("train", "validation", "test")}
    n_test = math.ceil(0.2 * n)
    assert counts["test"] == n_test
    assert counts["validation"] == math.ceil(0.2 * (n - n_test))


def test_kfold_sizes_differ_by_at_most_one(spark, root_dir):
    out = persons.person_kfold_assign(spark, _odd(root_dir)).groupBy("fold").count().orderBy("fold").collect()
    sizes = [r["count"] for r in out]
    assert max(sizes) - min(sizes) <= 1
    assert sizes == sorted(sizes, reverse=True)


def test_holdout_rounds_half_to_even(spark, root_dir):
    out = persons.person_sample_holdout(spark, _odd(root_dir)).collect()
    n = len(out)
    assert sum(1 for r in out if r["segment"] == "validation") == round(0.2 * n)


def test_bernoulli_split_is_stable_per_record(spark, root_dir):
    a = {r["record_id"]: r["is_train"] for r in persons.person_bernoulli_split(spark, _odd(root_dir)).collect()}
    b = {r["record_id"]: r["is_train"] for r in persons.person_bernoulli_split(spark, _odd(root_dir)).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.75 < share < 0.95


def test_training_batches_cover_every_record_each_epoch(spark, root_dir):
    out = persons.training_batches_export(spark, _odd(root_dir))
    per_epoch = out.groupBy("epoch").agg(F.countDistinct("record_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    assert len({(r["d"], r["n"]) for r in per_epoch}) == 1
    sizes = out.groupBy("epoch", "batch_id").count().collect()
    assert sum(1 for r in sizes if r["count"] != 32) <= 3


def test_approximate_percentiles_within_one(spark, root_dir):
    exact = scores.score_percentiles(spark, _odd(root_dir)).select("score_id", F.col("pctile").alias("e"))
    approx = scores.score_bins_approximate(spark, _odd(root_dir)).select("score_id", F.col("pctile").alias("a"))
    worst = exact.join(approx, "score_id").agg(F.max(F.abs(F.col("e") - F.col("a")))).first()[0]
    assert worst <= 1


def test_score_percentiles_survive_repartitioning(spark, root_dir):
    a = scores.score_percentiles(spark, _odd(root_dir)).select("score_id", "pctile")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = scores.score_percentiles(spark, _odd(root_dir)).select("score_id", "pctile")
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_random_fourier_features_approximate_the_kernel(spark):
    import numpy as np

    from kiln.jobs.persons import random_fourier_features

    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 8))
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "id int, x array<double>")
    z = {r["id"]: np.asarray(r["rff"]) for r in random_fourier_features(df, "x", "rff", seed=11, dim=2000, gamma=0.1).collect()}
    errs = []
    for i in range(60):
        for j in range(i + 1, 60):
            k = math.exp(-0.1 * float(((pts[i] - pts[j]) ** 2).sum()))
            errs.append(abs(float(z[i] @ z[j]) - k))
    assert sum(e <= 0.1 for e in errs) / len(errs) >= 0.99
