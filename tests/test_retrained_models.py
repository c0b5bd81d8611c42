"""Refitted models: what reaches the fit, what is saved, and how good they are on rows they have not seen."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.jobs import meter, persons, retrain
from kiln.runtime import path_exists, workspace


@pytest.fixture(scope="module")
def tables(root_dir):
    return os.path.join(root_dir, "sf0.01")


def test_tiers_of_later_records(spark, tables):
    scored = retrain.tier_softmax_retrain(spark, tables)
    later = persons.distinct_persons(spark, tables).filter(F.col("snapshot_date") >= persons.TRAIN_BEFORE)
    rows = scored.join(retrain.known_tiers(spark, tables), "record_id", "left").toPandas()
    assert len(rows) == later.count() and rows.record_id.is_unique
    probs = np.stack(rows.probs)
    assert np.allclose(probs.sum(1), 1) and (probs.argmax(1) == rows.prediction).all()
    known = rows.tier.notna().to_numpy()
    areas = []
    for tier in range(probs.shape[1]):
        yes, no = probs[known & (rows.tier == tier), tier], probs[known & (rows.tier != tier), tier]
        areas.append((yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2)
    assert np.mean(areas) >= 0.6


def test_one_income_model_a_month(spark, tables):
    report = {r.build_month: r for r in retrain.income_monthly_retrain(spark, tables).collect()}
    rows = persons.distinct_persons(spark, tables).select(F.date_format("snapshot_date", "yyyyMM").alias("m"), F.trim("income").startswith("<=50K").alias("low")).toPandas()
    assert sorted(report) == sorted(rows.m.unique())[1:]
    for month, row in report.items():
        earlier = rows[rows.m < month]
        assert (row.n_train, row.n_scored) == (len(earlier), (rows.m == month).sum()) and row.prior_train == pytest.approx(1 - earlier.low.mean())
        assert row.auc >= 0.65 and path_exists(spark, workspace(spark, "income_monthly", month, "metadata"))


def test_next_week_of_each_meter(spark, tables):
    found = meter.meter_next_week_forecast(spark, tables).toPandas()
    daily = meter.daily_power(spark, tables).select("meter_id", "day", "x").toPandas()
    power = {(m, d): x for m, d, x in zip(daily.meter_id, daily.day, daily.x)}
    ends = daily.groupby("meter_id").day.agg(["max", "size"])
    assert len(found) == 7 * ((ends["size"] >= 7).sum() + (ends["size"] >= 14).sum()) and np.isfinite(found.forecast).all()
    last = found[found.week == "last"]
    assert (last.actual == [power[m, d] for m, d in zip(last.meter_id, last.day)]).all() and found[found.week == "next"].actual.isna().all()
    naive = np.array([power[m, d - np.timedelta64(7, "D").astype(object)] for m, d in zip(last.meter_id, last.day)])
    assert ((last.forecast - last.actual) ** 2).mean() <= 1.44 * ((naive - last.actual) ** 2).mean()
