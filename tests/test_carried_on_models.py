"""Models that go on from saved ones, and networks from weight files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from kiln.jobs import networks, persons, retrain
from kiln.operators.metrics import pr_curve
from kiln.operators.prep import binary_target


def test_no_added_trees_change_nothing(spark):
    rows = spark.range(1000).select(F.array(1 - F.col("id") / 1000, F.col("id") / 1000).alias("p"))
    from pyspark.ml.functions import array_to_vector

    rows = rows.select(array_to_vector("p").alias("probability"), F.col("p")[1].alias("start"))
    assert rows.filter(retrain.continued_probability(0, 0.5) != F.col("start")).count() == 0


def test_network_scores(spark, root_dir):
    tables = os.path.join(root_dir, "odd")
    features = {r.record_id: np.array(r.features) for r in persons.person_feature_matrix(spark, tables).collect()}
    found = networks.external_network_scoring(spark, tables).collect()
    assert len(found) == len(features)
    w = networks.sample_weights()
    for r in found:
        hidden = [max(0, sum(x * w["W1"][i][j] for i, x in enumerate(features[r.record_id])) + w["b1"][j]) for j in range(64)]
        a, b = (sum(h * w["W2"][j][c] for j, h in enumerate(hidden)) for c in range(2))
        assert r.probs == pytest.approx([1 / (1 + np.exp(b - a)), 1 / (1 + np.exp(a - b))]) and r.prediction == int(r.probs[1] > r.probs[0])


def test_networks_stay_finite_and_check_their_shapes():
    w = networks.sample_weights()
    x = np.random.default_rng(1).normal(size=(20, 16))
    usual = networks.TwoLayers(**w).probabilities(x)
    assert networks.TwoLayers(**{**w, "b2": w["b2"] + 5}).probabilities(x) == pytest.approx(usual)
    large = networks.TwoLayers(**{**w, "W2": w["W2"] * 1e6}).probabilities(x)
    assert np.isfinite(large).all() and large.sum(1) == pytest.approx(np.ones(20))
    with pytest.raises(ValueError):
        networks.TwoLayers(**{**w, "b1": w["b1"][:-1]})
    with pytest.raises(ValueError):
        networks.TwoLayers(**w).probabilities(x[:, :-1])
