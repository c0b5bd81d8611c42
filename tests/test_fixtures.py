"""Hand-sized cases with known answers, including the odd ones (ties, gaps, NULLs, unknown words)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kiln.jobs.meter import first_validation_day
from kiln.sources import meter as src
from kiln.sources.meter import measure_value
from kiln.jobs import meter, reviews, scores
from kiln.operators import metrics, prep, scoring, timeseries
from kiln.plans.ordering import distinct_value_ranks, random_positions, series_positions


def test_percentile_ties_take_the_lowest_rank(spark):
    df = spark.createDataFrame([(1, 0.9), (2, 0.8), (3, 0.8), (4, 0.1)], "id int, score double").withColumn("g", F.lit("m"))
    out = scoring.descending_ranks(df, ["g"]).withColumn("pct", scoring.percentile_from_rank(F.col("rank"), F.col("n")))
    got = {r["id"]: r["pct"] for r in out.collect()}
    assert got == {1: 25, 2: 50, 3: 50, 4: 100}


def test_integer_percentile_avoids_floating_point_error(spark):
    row = spark.range(1).select(scoring.percentile_from_rank(F.lit(7), F.lit(100)).alias("p")).first()
    assert row["p"] == 7
    assert math.ceil(7 / 100 * 100) == 8  # the floating-point form is one too high


def test_quantile_bins_single_row_and_ties(spark):
    df = spark.createDataFrame([("a", 1, 0.5), ("b", 1, 0.7), ("b", 2, 0.7), ("b", 3, 0.1)], "g string, id int, score double")
    out = scoring.descending_ranks(df, ["g"]).withColumn("bin", scoring.quantile_bin_from_rank(F.col("rank"), F.col("n")))
    got = {(r["g"], r["id"]): r["bin"] for r in out.collect()}
    assert got[("a", 1)] == 1
    assert got[("b", 1)] == got[("b", 2)] == 1
    assert got[("b", 3)] == 100


def test_prior_correction_fixture(spark):
    row = spark.range(1).select(scoring.prior_corrected(F.lit(0.8), 0.5, 0.1).alias("c")).first()
    assert row["c"] == pytest.approx(0.307692)


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double").withColumn("g", F.lit(1))
    row = metrics.auc_by_group(df, ["g"]).first()
    assert row["auc"] == pytest.approx(0.875)
    assert 2 * row["auc"] - 1 == pytest.approx(0.75)


def test_auc_unchanged_by_a_shift(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, 0.2)], "label int, score double").withColumn("g", F.lit(1))
    a = metrics.auc_by_group(df, ["g"]).first()["auc"]
    b = metrics.auc_by_group(df.withColumn("score", F.col("score") + 3.0), ["g"]).first()["auc"]
    assert a == pytest.approx(b)


def test_confusion_accuracy_fixture(spark):
    rows = [(0, 0)] * 475 + [(0, 1)] * 164 + [(1, 0)] * 139 + [(1, 1)] * 542
    df = spark.createDataFrame(rows, "actual int, predicted int").withColumn("m", F.lit("x")).withColumn("k", F.lit(2))
    cells = metrics.confusion_cells(df, ["m"], "k").collect()
    assert len(cells) == 4
    assert cells[0]["accuracy"] == pytest.approx(0.770455, abs=1e-6)


def test_population_zscore_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    model = prep.PopulationScaler(inputCols=["x", "c"]).fit(df)
    got = sorted(r["x"] for r in model.transform(df).collect())
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert {r["c"] for r in model.transform(df).collect()} == {0.0}


def test_resample_fills_empty_days_with_zero(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 10), 1.0), (1, dt.datetime(2024, 1, 3, 9), 2.0)], "meter_id int, ts timestamp_ntz, v double"
    )
    out = timeseries.daily_sums(df, ["meter_id"], "ts", ["v"]).orderBy("day").collect()
    assert [r["v"] for r in out] == [1.0, 0.0, 2.0]
    assert [r["n_readings"] for r in out] == [1, 0, 1]


def test_seasonal_fill_chains_and_does_not_wrap(spark):
    # period of one day, one reading per day at the same time: NULL, 2, 3, NULL, NULL, then a missing day, then NULL
    days = [(1, None), (2, 2.0), (3, 3.0), (4, None), (5, None), (7, None)]
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, d, 12), v) for d, v in days], "meter_id int, ts timestamp_ntz, v double")
    out = {r["ts"].day: r["v"] for r in timeseries.seasonal_fill(df, ["meter_id"], "ts", ["v"]).collect()}
    assert out == {1: None, 2: 2.0, 3: 3.0, 4: 3.0, 5: 3.0, 7: None}


def test_lookback_and_seq2seq_windows(spark):
    daily = spark.createDataFrame([(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(7)], "meter_id int, day date, x double")
    daily = timeseries.positions(daily, ["meter_id"], "day")
    pairs = meter.lookback_pairs(daily, lookback=2).orderBy("target_day").collect()
    assert [(list(r["inputs"]), r["target"]) for r in pairs][:3] == [([0.0, 1.0], 2.0), ([1.0, 2.0], 3.0), ([2.0, 3.0], 4.0)]
    blocks = meter.seq2seq_blocks(daily, length=3).orderBy("block_no").collect()
    assert [(list(b["inputs"]), list(b["targets"])) for b in blocks] == [([0.0, 1.0, 2.0], [1.0, 2.0, 3.0]), ([3.0, 4.0, 5.0], [4.0, 5.0, 6.0])]


def test_differenced_and_smoothed_forecasts(spark):
    daily = spark.createDataFrame([(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(12)], "meter_id int, day date, x double")
    daily = timeseries.positions(daily, ["meter_id"], "day")
    out = meter.seasonal_baselines(daily, split=8 / 12, window=2, period=4, diff_window=2, smooth=2)
    got = {r["method"]: r["mae"] for r in out.collect()}
    # x[t] = t, validation t >= 8: naive is off by 1, the differenced forecast of x[8] is 8 and the smoothed one 6.5
    assert got["naive"] == pytest.approx(1.0)
    assert got["differenced"] == pytest.approx(0.0)
    assert got["smoothed"] == pytest.approx(1.5)


def test_measures_are_decimal_numbers(spark):
    raw = [(" 1.5",), ("-2",), ("1e3",), (".5",), ("NaN",), ("1d",), ("2.5f",), ("Infinity",), ("?",), ("",), (None,)]
    rows = spark.createDataFrame(raw, "t string").select(measure_value(F.col("t")).alias("x")).collect()
    assert [r.x for r in rows] == [1.5, -2.0, 1000.0, 0.5] + [None] * 7


def test_backtest_split_counts_days_exactly(spark):
    for n, first in ((90, 63), (170, 119), (180, 126), (330, 231), (91, 63)):
        day = spark.createDataFrame([(n,)], "n int").select(first_validation_day(F.col("n"), 0.7).alias("t")).first()
        assert day.t == first


def test_padding_rules(spark):
    df = spark.createDataFrame([([1, 2, 3],)], "ids array<int>")
    row = df.select(
        reviews.pad_sequences(F.col("ids"), 5).alias("a"), reviews.pad_sequences(F.col("ids"), 2).alias("b"),
        reviews.pad_sequences(F.col("ids"), 5, padding="pre").alias("c"), reviews.pad_sequences(F.col("ids"), 2, truncating="post").alias("d"),
    ).first()
    assert list(row["a"]) == [1, 2, 3, 0, 0]
    assert list(row["b"]) == [2, 3]
    assert list(row["c"]) == [0, 0, 1, 2, 3]
    assert list(row["d"]) == [1, 2]


def test_random_positions_are_a_permutation(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    pos = [r["_pos"] for r in random_positions(df, ["k"], seed=7).collect()]
    assert sorted(pos) == list(range(1000))
    again = {r["k"]: r["_pos"] for r in random_positions(df.repartition(7), ["k"], seed=7).collect()}
    first = {r["k"]: r["_pos"] for r in random_positions(df, ["k"], seed=7).collect()}
    assert again == first


def test_series_positions_match_a_plain_window(spark):
    df = spark.range(3000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 10007).cast("double").alias("v"))
    got = {(r["g"], r["v"]): r["pos"] for r in series_positions(df, ["g"], "v").collect()}
    from pyspark.sql import Window

    want = {(r["g"], r["v"]): r["p"] for r in df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy("v")) - 1).collect()}
    assert got == want


def test_distinct_value_ranks_collapse_a_hot_value(spark):
    df = spark.createDataFrame([(0.5,)] * 500 + [(0.9,), (0.1,)], "score double").withColumn("g", F.lit(1))
    got = {r["score"]: (r["n_at"], r["n_before"]) for r in distinct_value_ranks(df, ["g"], "score").collect()}
    assert got == {0.9: (1, 0), 0.5: (500, 1), 0.1: (1, 501)}


def test_array_functions(spark):
    from kiln.functions import arrays

    df = spark.createDataFrame([([1.0, 3.0, 3.0, -2.0],)], "a array<double>")
    row = df.select(
        arrays.argmax(F.col("a")).alias("am"),
        arrays.relu(F.col("a")).alias("r"),
        arrays.softmax(F.col("a")).alias("s"),
        arrays.rescale(F.col("a"), 2.0).alias("h"),
        arrays.affine(F.col("a"), [[1, 0, 0, 0], [0, 1, 1, 1]], [0.5, 0.0]).alias("w"),
        arrays.reshape(F.col("a"), 3).alias("rs"),
    ).first()
    assert row["am"] == 1
    assert list(row["r"]) == [1.0, 3.0, 3.0, 0.0]
    assert sum(row["s"]) == pytest.approx(1.0)
    assert list(row["h"]) == [0.5, 1.5, 1.5, -1.0]
    assert list(row["w"]) == [1.5, 4.0]
    assert [list(x) for x in row["rs"]] == [[1.0, 3.0, 3.0], [-2.0]]


def test_column_operators(spark):
    from kiln.operators import columns

    df = spark.createDataFrame([(1, 2.0, -9.0)], "a int, b double, c double")
    assert columns.upper_case_names(df).columns == ["A", "B", "C"]
    assert columns.drop_columns(df, ["b", "missing"]).columns == ["a", "c"]
    assert columns.select_positions(df, [(0, 2), 1, 2]).columns == ["a", "b", "c"]
    row = df.select(columns.clamp(F.col("c"), -5.0, 5.0).alias("x"), columns.clamp(F.lit(None).cast("double"), -5.0, 5.0).alias("y")).first()
    assert row["x"] == -5.0 and row["y"] is None
    with pytest.raises(ValueError):
        columns.upper_case_names(spark.createDataFrame([(1, 2)], "a int, A int"))


def test_join_codes_match_fitted_codes(spark):
    df = spark.createDataFrame([(1, " b"), (2, " a"), (3, " b"), (4, "?")], "id int, cat string")
    model = prep.OrdinalEncoder(inputCols=["cat"], outputCols=["cat_code"]).fit(df.filter("id < 4"))
    fitted = {r["id"]: r["cat_code"] for r in model.transform(df).collect()}
    vocab = prep.ordinal_vocabularies(df.filter("id < 4"), ["cat"])
    joined = {r["id"]: r["cat_code"] for r in prep.ordinal_codes_by_join(df, ["cat"], vocab).collect()}
    assert fitted == joined == {1: 1, 2: 0, 3: 1, 4: 2}


def test_merge_takes_files_that_land_later_once(spark, tmp_path):
    def land(folder, rows):
        raw = spark.createDataFrame(
            [(1, "1/1/2024", time, power, *["1"] * 6, dt.datetime(2024, 1, 1, hour)) for time, power, hour in rows], src.RAW_SCHEMA
        )
        raw.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{folder}")

    def merged(folder):
        out = meter.merge_landed_files(spark, f"{tmp_path}/{folder}", f"{tmp_path}/tables/{folder}")
        return {(r.ts.hour, r.global_active_power, r.first_received_at.hour) for r in out.collect()}

    land("a", [("01:00:00", "2.0", 5), ("02:00:00", "3.0", 5)])
    assert merged("a") == {(1, 2.0, 5), (2, 3.0, 5)}
    # the same arrival day again: an earlier delivery, a repeated one and a new reading
    land("a", [("01:00:00", "1.5", 4), ("02:00:00", "9.0", 6), ("03:00:00", "4.0", 5)])
    assert merged("a") == merged("a") == {(1, 1.5, 4), (2, 3.0, 5), (3, 4.0, 5)}
    assert spark.read.parquet(f"{tmp_path}/tables/a/merged_files").count() == 2
    land("b", [("01:00:00", "7.0", 5)])
    assert merged("b") == {(1, 7.0, 5)}
