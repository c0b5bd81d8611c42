"""Payment history, model comparison and population drift equal SQL, on tables with odd rows and on rows made for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from kiln.jobs import card_history, monitoring
from oracle import assert_same

NOON = dt.datetime(2024, 5, 1, 12)


@pytest.mark.parametrize("module,name,sql", [
    (card_history, "card_history_features", card_history.CARD_HISTORY_FEATURES_SQL),
    (monitoring, "model_challenger_test", monitoring.MODEL_CHALLENGER_TEST_SQL),
    (monitoring, "scoring_population_drift", monitoring.SCORING_POPULATION_DRIFT_SQL),
])
def test_matches_sql(spark, root_dir, module, name, sql):
    tables = os.path.join(root_dir, "odd")
    assert_same(getattr(module, name)(spark, tables), sql, tables)


def test_history_of_busy_cards_and_merchants(spark, tmp_path):
    rng = random.Random(3)
    # few cards and merchants, many payments at the same instant and exactly a day apart
    rows = [(k, rng.randrange(3), rng.randrange(2), NOON + dt.timedelta(hours=12 * rng.randrange(12), microseconds=rng.choice((0, 0, 1))),
             rng.choice((None, float("nan"), 0.1, 0.2, 70.0)), NOON) for k in range(300)]
    payments = spark.createDataFrame(rows, "txn_id long, card_id long, merchant_id long, txn_ts timestamp_ntz, amount double, received_at timestamp_ntz")
    payments.coalesce(1).toPandas().to_parquet(tmp_path / "card_txns.parquet")
    assert_same(card_history.payment_history(payments), card_history.CARD_HISTORY_FEATURES_SQL, str(tmp_path))
    assert card_history.payment_history(payments.limit(0)).count() == 0


def compared(spark, rows):
    scores = spark.createDataFrame(rows, "model_name string, record_id long, label int, score double")
    return [tuple(r) for r in monitoring.compare_rankings(scores).collect()]


def test_models_that_cannot_be_told_apart(spark):
    one_class = [(m, k, 1, k / 9) for m in "ab" for k in range(5)]
    assert compared(spark, one_class) == [("a", "b", 5, 0, None, None, None, None, None)]
    equal = [(m, k, k % 2, k / 9) for m in "ab" for k in range(8)]
    assert compared(spark, equal) == [("a", "b", 4, 4, 0.625, 0.625, 0.0, None, None)]
    single = [(m, k, int(k == 0), k / 9) for m in "ab" for k in range(4)]
    assert compared(spark, single) == [("a", "b", 1, 3, 0.0, 0.0, None, None, None)]
    assert compared(spark, [("a", 1, 1, 0.5), ("b", 2, 1, 0.5)]) == []


def test_a_better_model_is_named(spark):
    rng = random.Random(4)
    rows = [row for k in range(200) for row in (("good", k, k % 2, k % 2 + rng.random()), ("blind", k, k % 2, rng.random()))]
    assert [r[-1] for r in compared(spark, rows)] == ["good"]


def test_drift_without_values(spark):
    columns = "day date, age double, job string"
    day = dt.date(2024, 5, 1)
    population = spark.createDataFrame([(day, None, "x"), (day, float("nan"), None)], columns)
    training = spark.createDataFrame([(None, 3.0, "y"), (None, 4.0, "x")], columns)

    def drift(a, b):
        return sorted(tuple(r)[1:] for r in monitoring.population_drift(a, b, "day", ["age"], ["job"]).collect())

    assert drift(training, population) == [("age", 2, 0, 0.0, 1.0, None), ("job", 2, 1, 0.0, 0.5, 0.5)]
    assert drift(training.limit(0), population) == [("age", 0, 0, None, 1.0, None), ("job", 0, 1, None, 0.5, None)]
    assert drift(training, population.limit(0)) == []
