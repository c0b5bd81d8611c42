"""Score records with a network that was trained elsewhere, from its weight file."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.jobs import persons
from kiln.runtime import run_folder

INPUTS, HIDDEN, CLASSES = 16, 64, 2


class TwoLayers:
    """A hidden layer without its negative values, then class probabilities.  Shapes that don't fit raise."""

    def __init__(self, W1, b1, W2, b2):
        self.W1, self.b1, self.W2, self.b2 = (np.asarray(x, np.float64) for x in (W1, b1, W2, b2))
        if [x.ndim for x in (self.W1, self.b1, self.W2, self.b2)] != [2, 1, 2, 1] or self.W1.shape[1:] != self.b1.shape \
                or self.W2.shape != self.b1.shape + self.b2.shape:
            raise ValueError(f"weights of shapes {self.W1.shape}, {self.b1.shape}, {self.W2.shape} and {self.b2.shape} don't fit each other")

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if features.shape[1] != len(self.W1):
            raise ValueError(f"{features.shape[1]} features, but weights for {len(self.W1)}")
        out = np.maximum(features @ self.W1 + self.b1, 0) @ self.W2 + self.b2
        odds = np.exp(out - out.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def write_weights(spark: SparkSession, path: str, **weights: np.ndarray) -> None:
    """One JSON object with a (nested) list for each of W1, b1, W2 and b2."""
    text = json.dumps({name: np.asarray(values).tolist() for name, values in weights.items()})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def read_weights(spark: SparkSession, path: str) -> TwoLayers:
    return TwoLayers(**json.loads(spark.read.text(path, wholetext=True).filter("trim(value) <> ''").first()[0]))


def sample_weights() -> dict[str, np.ndarray]:
    """Weights by a rule, for use where no trained network is at hand."""
    i, j, c = np.arange(INPUTS)[:, None], np.arange(HIDDEN), np.arange(CLASSES)
    return {"W1": ((31 * i + 17 * j) % 23 - 11) / 100, "b1": (j % 5 - 2) / 10, "W2": ((13 * j[:, None] + 7 * c) % 19 - 9) / 100, "b2": c * 0.0}


def apply_network(rows: DataFrame, network: TwoLayers, features_col: str = "features") -> DataFrame:
    """Add ``probs`` and ``prediction``, the first class of the highest probability."""
    @F.pandas_udf("array<double>")
    def probabilities(features: pd.Series) -> pd.Series:
        return pd.Series(list(network.probabilities(np.stack(features.to_numpy()))) if len(features) else [], dtype=object)

    scored = rows.withColumn("probs", probabilities(features_col))
    return scored.withColumn("prediction", (F.array_position("probs", F.array_max("probs")) - 1).cast("int"))


def external_network_scoring(spark: SparkSession, root: str, weights: str | None = None) -> DataFrame:
    """Class probabilities of every person record from the network in the file ``weights``.

    Without a file, one with ``sample_weights`` is written and used.
    """
    if weights is None:
        weights = run_folder(spark, "network_weights")
        write_weights(spark, weights, **sample_weights())
    network = read_weights(spark, weights)
    return apply_network(persons.person_feature_matrix(spark, root), network).select("record_id", "probs", "prediction")
