"""Household meter jobs: ingest, upsert merge, seasonal gap fill, daily totals, windows and backtests.

The chain is raw readings -> typed de-duplicated readings -> filled readings
-> daily totals per meter.  Minute-level work is partitioned by (meter, time of
day) or (meter, ts); everything after the daily resample is partitioned by
meter, whose daily series is bounded by the calendar span, not the data volume.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import timeseries as ts
from kiln.runtime import cut_lineage, path_exists, publish, read_table, workspace
from kiln.sources import meter as src

MEASURES = src.MEASURES
FILLED = MEASURES + ["sub_metering_4"]
KEY = ["meter_id"]


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_readings")


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings, one per (meter_id, ts)."""
    good, _ = src.ingest_readings(raw_readings(spark, root))
    return good


# --- ingest and merge ---------------------------------------------------------------------------

_DRE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"
_TRE = r"^\s*(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?\s*$"


def _measure_sql(m: str) -> str:
    t = f"regexp_replace({m}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {t} IN ('?', '') THEN NULL ELSE TRY_CAST({t} AS DOUBLE) END AS {m}"


TYPED_READINGS_SQL = f"""
typed AS (
  SELECT meter_id,
         CASE WHEN regexp_matches(reading_date, '{_DRE}') AND regexp_matches(reading_time, '{_TRE}')
              AND CAST(regexp_extract(reading_time, '{_TRE}', 1) AS INT) < 24
              AND CAST(regexp_extract(reading_time, '{_TRE}', 2) AS INT) < 60
              AND CAST(regexp_extract(reading_time, '{_TRE}', 3) AS INT) < 60
         THEN try(make_timestamp(CAST(regexp_extract(reading_date, '{_DRE}', 3) AS BIGINT),
                                 CAST(regexp_extract(reading_date, '{_DRE}', 2) AS BIGINT),
                                 CAST(regexp_extract(reading_date, '{_DRE}', 1) AS BIGINT),
                                 CAST(regexp_extract(reading_time, '{_TRE}', 1) AS BIGINT),
                                 CAST(regexp_extract(reading_time, '{_TRE}', 2) AS BIGINT),
                                 CAST(regexp_extract(reading_time, '{_TRE}', 3) || regexp_extract(reading_time, '{_TRE}', 4) AS DOUBLE)))
         END AS ts,
         {', '.join(_measure_sql(m) for m in MEASURES)},
         received_at
  FROM meter_readings),
ingested AS (
  SELECT meter_id, ts, CAST(ts AS DATE) AS reading_day,
         {', '.join(f'arg_min_null({m}, ROW(received_at, {m} IS NULL, -{m})) AS {m}' for m in MEASURES)},
         min(received_at) AS first_received_at
  FROM typed WHERE ts IS NOT NULL GROUP BY meter_id, ts)
"""

METER_READINGS_MERGE_SQL = "WITH " + TYPED_READINGS_SQL + f"""
SELECT meter_id, ts, {', '.join(MEASURES)}, first_received_at FROM ingested
"""

METER_INGEST_SQL = "WITH " + TYPED_READINGS_SQL + "SELECT * FROM ingested"


def meter_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed, de-duplicated readings written as a table partitioned by day; unparseable rows quarantined.

    Re-running replaces the days it writes.
    """
    good, quarantine = src.ingest_readings(raw_readings(spark, root))
    quarantine.write.mode("overwrite").parquet(workspace(spark, "meter_quarantine"))
    return publish(good, workspace(spark, "meter_readings_typed"), "reading_day")


MERGED_FILES = "merge string, since timestamp, path string, modified timestamp"


def merge_landed_files(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Upsert the raw files at ``source`` that were not merged before into the table keyed by (meter_id, ts).

    Each merge writes the typed rows of the new files once, to its own folder, and then
    records those files; a merge that was stopped has no record, so the next one takes its
    files again.  Reading keeps the earliest delivery of each key over all recorded merges,
    so the result does not depend on which files came together.  If a merged file has been
    rewritten in place, all files are merged anew and earlier merges no longer count.
    """
    raw = spark.read.parquet(source)
    src.check_raw_schema(raw)
    # only names and times: the contents column is not read
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    landed = {r.path: r.modificationTime for r in files.select("path", "modificationTime").collect()}
    log, rows = f"{table}/merged_files", f"{table}/readings"
    done = spark.read.schema(MERGED_FILES).parquet(log).collect() if path_exists(spark, log) else []
    since = max((r.since for r in done), default=None)
    done = [r for r in done if r.since == since]
    known = {r.path: r.modified for r in done}
    rewritten = any(known.get(path, modified) != modified for path, modified in landed.items())
    if rewritten or since is None:
        since, done, known = dt.datetime.now(), [], {}
    new = [path for path in landed if path not in known]
    merges = {r.merge for r in done}
    if new:
        merge = uuid.uuid4().hex
        src.typed_readings(src.with_reading_ts(spark.read.schema(raw.schema).parquet(*new))).write.parquet(f"{rows}/{merge}")
        spark.createDataFrame([(merge, since, path, landed[path]) for path in new], MERGED_FILES).write.mode("append").parquet(log)
        merges.add(merge)
    return src.first_deliveries(spark.read.parquet(*[f"{rows}/{merge}" for merge in sorted(merges)]))


def meter_readings_merge(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings that landed since the last merge, upserted into the typed table on (meter_id, ts)."""
    source = f"{root.rstrip('/')}/meter_readings.parquet"
    table = workspace(spark, "meter_merge", hashlib.sha256(source.encode()).hexdigest()[:16])
    return merge_landed_files(spark, source, table).select("meter_id", "ts", *MEASURES, "first_received_at")


# --- gap fill and daily totals -------------------------------------------------------------------

def filled_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with each NULL measure filled from the same meter one day earlier (chained)."""
    filled = ts.seasonal_fill(readings(spark, root), KEY, "ts", MEASURES)
    rem = F.col("global_active_power") * 1000.0 / 60.0 - (
        F.col("sub_metering_1") + F.col("sub_metering_2") + F.col("sub_metering_3")
    )
    return filled.select("meter_id", "ts", *MEASURES, rem.alias("sub_metering_4"))


FILLED_READINGS_SQL = TYPED_READINGS_SQL + """,
slots AS (SELECT *, date_diff('day', DATE '1970-01-01', CAST(ts AS DATE)) AS dn,
                 epoch_us(ts) - epoch_us(CAST(CAST(ts AS DATE) AS TIMESTAMP)) AS tod FROM ingested),
runs AS (SELECT *, dn - row_number() OVER (PARTITION BY meter_id, tod ORDER BY dn) AS run FROM slots),
filled AS (SELECT meter_id, ts, """ + ", ".join(
    f"last_value({m} IGNORE NULLS) OVER (PARTITION BY meter_id, tod, run ORDER BY dn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {m}"
    for m in MEASURES
) + """ FROM runs),
gapfilled AS (SELECT *, global_active_power * 1000.0 / 60.0 - (sub_metering_1 + sub_metering_2 + sub_metering_3) AS sub_metering_4
              FROM filled)
"""

METER_SEASONAL_GAP_FILL_SQL = "WITH " + FILLED_READINGS_SQL + "SELECT * FROM gapfilled"


def meter_seasonal_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing measures filled from one day earlier, chained, plus the unmetered remainder sub_metering_4."""
    return filled_readings(spark, root)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and calendar day, the sums of the filled measures; days without readings are zero."""
    return ts.daily_sums(filled_readings(spark, root), KEY, "ts", FILLED)


DAILY_TOTALS_SQL = FILLED_READINGS_SQL + """,
span AS (SELECT meter_id, min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM gapfilled GROUP BY 1),
cal AS (SELECT meter_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
sums AS (SELECT meter_id, CAST(ts AS DATE) AS day, """ + ", ".join(f"sum({m}) AS {m}" for m in FILLED) + """,
                count(*) AS n_readings FROM gapfilled GROUP BY 1, 2),
daily AS (SELECT c.meter_id, c.day, """ + ", ".join(f"coalesce(s.{m}, 0.0) AS {m}" for m in FILLED) + """,
                 CAST(coalesce(s.n_readings, 0) AS BIGINT) AS n_readings
          FROM cal c LEFT JOIN sums s USING (meter_id, day))
"""

METER_DAILY_TOTALS_SQL = "WITH " + DAILY_TOTALS_SQL + "SELECT * FROM daily"


def meter_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Filled readings resampled to calendar days per meter, written partitioned by day."""
    return publish(daily_totals(spark, root), workspace(spark, "meter_daily_totals"), "day")


def daily_power(spark: SparkSession, root: str) -> DataFrame:
    """(meter_id, day, x, t, n): daily active-power totals with 0-based day position and series length."""
    d = daily_totals(spark, root).select("meter_id", "day", F.col("global_active_power").alias("x"))
    return ts.positions(d, KEY, "day")


# --- weekly blocks and 7-in / 7-out samples --------------------------------------------------------

def weekly_blocks(daily: DataFrame) -> DataFrame:
    """Whole Sunday-to-Saturday weeks per meter with the seven daily totals, numbered in time order."""
    wk = daily.withColumn("week_start", ts.week_start_sunday(F.col("day")))
    weeks = wk.groupBy("meter_id", "week_start").agg(
        F.count(F.lit(1)).alias("_n"), ts.ordered_values("day", "x").alias("daily_power")
    ).filter(F.col("_n") == 7)
    w = Window.partitionBy("meter_id").orderBy("week_start")
    return weeks.select("meter_id", "week_start", (F.row_number().over(w) - 1).cast("int").alias("block_no"), "daily_power")


DAILY_POWER_SQL = DAILY_TOTALS_SQL + """,
dp AS (SELECT meter_id, day, global_active_power AS x,
              CAST(row_number() OVER (PARTITION BY meter_id ORDER BY day) - 1 AS INTEGER) AS t,
              CAST(count(*) OVER (PARTITION BY meter_id) AS INTEGER) AS n FROM daily)
"""

WEEKS_SQL = DAILY_POWER_SQL + """,
wk AS (SELECT meter_id, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week_start, day, x FROM dp),
weeks AS (SELECT meter_id, week_start, list(x ORDER BY day) AS daily_power FROM wk GROUP BY 1, 2 HAVING count(*) = 7),
blocks AS (SELECT meter_id, week_start, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY week_start) - 1 AS INTEGER) AS block_no,
                  daily_power FROM weeks)
"""

METER_WEEKLY_BLOCKS_SQL = "WITH " + WEEKS_SQL + "SELECT * FROM blocks"


def meter_weekly_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's daily power totals cut into whole Sunday-to-Saturday weeks."""
    return weekly_blocks(daily_power(spark, root))


def supervised_pairs(daily: DataFrame, n_input: int = 7, n_out: int = 7) -> DataFrame:
    """Anchor days with ``n_input`` previous days as inputs and ``n_out`` days from the anchor as targets."""
    inputs = ts.framed_list(F.col("x"), KEY, "day", -n_input, -1)
    targets = ts.framed_list(F.col("x"), KEY, "day", 0, n_out - 1)
    framed = daily.select("meter_id", F.col("day").alias("anchor_day"), inputs.alias("inputs"), targets.alias("targets"))
    return framed.filter((F.size("inputs") == n_input) & (F.size("targets") == n_out))


METER_SUPERVISED_PAIRS_SQL = "WITH " + DAILY_POWER_SQL + """,
pairs AS (SELECT meter_id, day AS anchor_day,
                 list(x) OVER (PARTITION BY meter_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS inputs,
                 list(x) OVER (PARTITION BY meter_id ORDER BY day ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS targets FROM dp)
SELECT * FROM pairs WHERE len(inputs) = 7 AND len(targets) = 7
"""


def meter_supervised_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Seven input days and the next seven days as targets, sliding one day at a time per meter."""
    return supervised_pairs(daily_power(spark, root))


def test_weeks(blocks: DataFrame, n_test: int = 4) -> DataFrame:
    """Blocks with ``is_test``: the last ``n_test`` whole weeks, or all but the first when there are that few."""
    n = F.count(F.lit(1)).over(Window.partitionBy("meter_id"))
    return blocks.withColumn(
        "is_test", F.when(n > n_test, F.col("block_no") >= n - n_test).otherwise(F.col("block_no") >= 1)
    ).withColumn("_weeks", n)


def horizon_rmse(cells: DataFrame) -> DataFrame:
    """RMSE per meter and horizon 1..7 and overall (horizon NULL) from (meter_id, week, horizon, err) cells."""
    per_h = cells.groupBy("meter_id", "horizon").agg(
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"), F.countDistinct("week_start").cast("int").alias("n_weeks")
    )
    overall = cells.groupBy("meter_id").agg(
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"), F.countDistinct("week_start").cast("int").alias("n_weeks")
    ).select("meter_id", F.lit(None).cast("int").alias("horizon"), "rmse", "n_weeks")
    return per_h.select("meter_id", F.col("horizon").cast("int"), "rmse", "n_weeks").unionByName(overall)


def naive_weekly_cells(blocks: DataFrame) -> DataFrame:
    """Errors of the persistence forecast (last week's seven days) on each test week."""
    marked = test_weeks(blocks)
    prev = F.lag("daily_power").over(Window.partitionBy("meter_id").orderBy("block_no"))
    withf = marked.withColumn("forecast", prev).filter(F.col("is_test") & (F.col("_weeks") >= 2))
    return withf.select(
        "meter_id",
        "week_start",
        F.posexplode(F.arrays_zip("daily_power", "forecast")).alias("h0", "z"),
    ).select("meter_id", "week_start", (F.col("h0") + 1).alias("horizon"), (F.col("z.forecast") - F.col("z.daily_power")).alias("err"))


METER_WEEKLY_NAIVE_BACKTEST_SQL = "WITH " + WEEKS_SQL + """,
marked AS (SELECT *, count(*) OVER (PARTITION BY meter_id) AS nw,
                  lag(daily_power) OVER (PARTITION BY meter_id ORDER BY block_no) AS forecast FROM blocks),
tw AS (SELECT * FROM marked WHERE nw >= 2 AND CASE WHEN nw > 4 THEN block_no >= nw - 4 ELSE block_no >= 1 END),
cells AS (SELECT meter_id, week_start, h AS horizon, forecast[h] - daily_power[h] AS err
          FROM tw, range(1, 8) r(h))
SELECT meter_id, CAST(horizon AS INTEGER) AS horizon, sqrt(avg(err * err)) AS rmse, CAST(count(DISTINCT week_start) AS INTEGER) AS n_weeks
FROM cells GROUP BY meter_id, horizon
UNION ALL
SELECT meter_id, NULL, sqrt(avg(err * err)), CAST(count(DISTINCT week_start) AS INTEGER) FROM cells GROUP BY meter_id
"""


def meter_weekly_naive_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward backtest of the weekly persistence forecast, RMSE per forecast day and overall per meter."""
    return horizon_rmse(naive_weekly_cells(weekly_blocks(daily_power(spark, root))))


def meter_weekly_learned_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One linear model per horizon, fitted once on training weeks of all meters, forecasting each test week.

    Training samples are 7-in / 7-out pairs whose targets end before the
    meter's first test week; test weeks are forecast from the seven actual
    days before them.  The fitted models are saved with their parameters.
    """
    daily = daily_power(spark, root).cache()
    blocks = test_weeks(weekly_blocks(daily)).filter(F.col("_weeks") >= 2)
    first_test = blocks.filter("is_test").groupBy("meter_id").agg(F.min("week_start").alias("first_test"))
    pairs = supervised_pairs(daily).join(first_test, "meter_id", "inner")
    train = pairs.filter(F.date_add(F.col("anchor_day"), 6) < F.col("first_test"))
    test = pairs.join(blocks.filter("is_test").select("meter_id", F.col("week_start").alias("anchor_day")), ["meter_id", "anchor_day"])
    assembler = VectorAssembler(inputCols=[f"i{k}" for k in range(7)], outputCol="features")

    def explode_inputs(df: DataFrame) -> DataFrame:
        return df.select("*", *[F.col("inputs")[k].alias(f"i{k}") for k in range(7)])

    train_x = cut_lineage(assembler.transform(explode_inputs(train)))
    test_x = assembler.transform(explode_inputs(test))
    out_dir = workspace(spark, "meter_weekly_models")
    preds = []
    for h in range(7):
        lr = LinearRegression(featuresCol="features", labelCol=f"y{h}", predictionCol=f"p{h}", regParam=0.0, solver="normal")
        model = lr.fit(train_x.withColumn(f"y{h}", F.col("targets")[h]))
        model.write().overwrite().save(f"{out_dir}/horizon_{h + 1}")
        preds.append(model)
    scored = test_x
    for h, model in enumerate(preds):
        scored = model.transform(scored)
    cells = scored.select(
        "meter_id",
        F.col("anchor_day").alias("week_start"),
        F.posexplode(F.arrays_zip(F.col("targets").alias("y"), F.array(*[F.col(f"p{h}") for h in range(7)]).alias("p"))).alias("h0", "z"),
    ).select("meter_id", "week_start", (F.col("h0") + 1).alias("horizon"), (F.col("z.p") - F.col("z.y")).alias("err"))
    return horizon_rmse(cells)


def week_inputs(daily: DataFrame) -> DataFrame:
    """(meter_id, week, first_day, inputs, actuals): the seven totals before the week after a meter's last day ('next'), and before its last seven days ('last')."""
    recent = daily.filter(F.col("t") >= F.col("n") - 14).groupBy("meter_id").agg(F.max("day").alias("last_day"), ts.ordered_values("day", "x").alias("x"))
    size = F.size("x")
    none = F.lit(None).cast("array<double>")
    following = recent.filter(size >= 7).select(
        "meter_id", F.lit("next").alias("week"), F.date_add("last_day", 1).alias("first_day"), F.slice("x", -7, 7).alias("inputs"), none.alias("actuals"))
    known = recent.filter(size == 14).select(
        "meter_id", F.lit("last").alias("week"), F.date_sub("last_day", 6).alias("first_day"), F.slice("x", 1, 7).alias("inputs"), F.slice("x", 8, 7).alias("actuals"))
    return following.union(known)


def meter_next_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily power of each meter for the seven days after its last reading, and for its last seven days as a check.

    The forecasts come from the saved models of the weekly learned forecast, which is run only
    if there are none yet, and are written as a table.
    """
    folder = workspace(spark, "meter_weekly_models")
    if not path_exists(spark, f"{folder}/horizon_7"):
        meter_weekly_learned_forecast(spark, root)
    rows = week_inputs(daily_power(spark, root)).withColumn("features", array_to_vector("inputs"))
    for h in range(7):
        rows = LinearRegressionModel.load(f"{folder}/horizon_{h + 1}").setPredictionCol(f"p{h}").transform(rows)
    days = rows.select("meter_id", "week", "first_day", "actuals", F.posexplode(F.array(*[f"p{h}" for h in range(7)])).alias("k", "forecast"))
    out = workspace(spark, "meter_next_week")
    days.select("meter_id", "week", F.expr("date_add(first_day, k)").alias("day"), "forecast", F.get("actuals", F.col("k")).alias("actual")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- one-step baselines on daily series ------------------------------------------------------------

def first_validation_day(n: F.Column, split: float) -> F.Column:
    """floor(split * n), counted in thousandths so that no day is lost to rounding."""
    return F.floor(n.cast("long") * round(1000 * split) / 1000)


def seasonal_baselines(daily: DataFrame, split: float = 0.7, window: int = 30, period: int = 7, diff_window: int = 14, smooth: int = 3) -> DataFrame:
    """MAE of naive, moving-average, differenced and smoothed-differenced one-step forecasts per meter."""
    x = F.col("x")
    d = F.when(F.col("t") < period, F.lit(0.0)).otherwise(x - ts.lag_value(x, KEY, "day", period))
    base = daily.withColumn("d", d)
    fc = base.select(
        "meter_id",
        "t",
        "n",
        "x",
        ts.lag_value(x, KEY, "day", 1).alias("naive"),
        ts.framed_avg(x, KEY, "day", -window, -1).alias("moving_average"),
        (ts.framed_avg(F.col("d"), KEY, "day", -diff_window, -1) + ts.lag_value(x, KEY, "day", period)).alias("differenced"),
        (ts.framed_avg(F.col("d"), KEY, "day", -diff_window, -1) + ts.framed_avg(x, KEY, "day", -period - smooth, -period - 1)).alias(
            "smoothed"
        ),
    )
    valid = fc.filter(F.col("t") >= first_validation_day(F.col("n"), split))
    methods = ["naive", "moving_average", "differenced", "smoothed"]
    long = valid.select(
        "meter_id", "x", F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("f")) for m in methods])).alias("m")
    ).select("meter_id", "x", "m.method", "m.f")
    return (
        long.filter(F.col("f").isNotNull())
        .groupBy("meter_id", "method")
        .agg(F.avg(F.abs(F.col("f") - F.col("x"))).alias("mae"), F.count(F.lit(1)).alias("n"))
    )


DAILY_SEASONAL_BASELINES_SQL = "WITH " + DAILY_POWER_SQL + """,
dd AS (SELECT *, CASE WHEN t < 7 THEN 0.0 ELSE x - lag(x, 7) OVER (PARTITION BY meter_id ORDER BY day) END AS d FROM dp),
fc AS (SELECT meter_id, t, n, x,
              lag(x, 1) OVER w AS naive,
              CASE WHEN t >= 30 THEN avg(x) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS moving_average,
              CASE WHEN t >= 14 THEN avg(d) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) + lag(x, 7) OVER w END AS differenced,
              CASE WHEN t >= 14 THEN avg(d) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
                                     + avg(x) OVER (w ROWS BETWEEN 10 PRECEDING AND 8 PRECEDING) END AS smoothed
       FROM dd WINDOW w AS (PARTITION BY meter_id ORDER BY day)),
v AS (SELECT * FROM fc WHERE t >= floor(n * 0.7)),
l AS (SELECT meter_id, 'naive' AS method, naive AS f, x FROM v UNION ALL SELECT meter_id, 'moving_average', moving_average, x FROM v
      UNION ALL SELECT meter_id, 'differenced', differenced, x FROM v UNION ALL SELECT meter_id, 'smoothed', smoothed, x FROM v)
SELECT meter_id, method, avg(abs(f - x)) AS mae, count(*) AS n FROM l WHERE f IS NOT NULL GROUP BY 1, 2
"""


def daily_seasonal_baselines(spark: SparkSession, root: str) -> DataFrame:
    """One-step backtest of naive, moving-average, differenced and smoothed forecasts on daily power, by MAE."""
    return seasonal_baselines(daily_power(spark, root))


def lookback_pairs(daily: DataFrame, lookback: int = 30) -> DataFrame:
    """The previous ``lookback`` days as inputs and the day itself as target; complete windows only."""
    inputs = ts.framed_list(F.col("x"), KEY, "day", -lookback, -1)
    out = daily.select("meter_id", F.col("day").alias("target_day"), inputs.alias("inputs"), F.col("x").alias("target"))
    return out.filter(F.size("inputs") == lookback)


DAILY_LOOKBACK_PAIRS_SQL = "WITH " + DAILY_POWER_SQL + """,
p AS (SELECT meter_id, day AS target_day,
             list(x) OVER (PARTITION BY meter_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS inputs, x AS target FROM dp)
SELECT * FROM p WHERE len(inputs) = 30
"""


def daily_lookback_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Look-back pairs per meter: the previous 30 days as inputs, the day itself as target."""
    return lookback_pairs(daily_power(spark, root))


def seq2seq_blocks(daily: DataFrame, length: int = 30) -> DataFrame:
    """Blocks of ``length`` days every ``length`` days; the target is the input shifted forward by one day."""
    framed = ts.framed_list(F.col("x"), KEY, "day", 0, length)
    blocks = daily.select("meter_id", "t", "day", framed.alias("_v")).filter((F.col("t") % length == 0) & (F.size("_v") == length + 1))
    return blocks.select(
        "meter_id",
        (F.col("t") / length).cast("int").alias("block_no"),
        F.col("day").alias("start_day"),
        F.slice("_v", 1, length).alias("inputs"),
        F.slice("_v", 2, length).alias("targets"),
    )


DAILY_SEQ2SEQ_BLOCKS_SQL = "WITH " + DAILY_POWER_SQL + """,
f AS (SELECT meter_id, t, day, list(x) OVER (PARTITION BY meter_id ORDER BY day ROWS BETWEEN CURRENT ROW AND 30 FOLLOWING) AS v FROM dp)
SELECT meter_id, CAST(t // 30 AS INTEGER) AS block_no, day AS start_day, v[1:30] AS inputs, v[2:31] AS targets
FROM f WHERE t % 30 = 0 AND len(v) = 31
"""


def daily_seq2seq_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's daily power cut into 30-day sequence-to-sequence blocks."""
    return seq2seq_blocks(daily_power(spark, root))


def minmax_scaled(daily: DataFrame, train_share: float = 0.67) -> tuple[DataFrame, DataFrame]:
    """(rows, bounds): per-meter min-max scaling with bounds from the first ``floor(share * n)`` days."""
    seg = daily.withColumn("segment", F.when(F.col("t") < F.floor(F.col("n") * train_share), "train").otherwise("test"))
    bounds = seg.filter(F.col("segment") == "train").groupBy("meter_id").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    scaled = seg.join(bounds, "meter_id", "left").withColumn(
        "scaled", F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    )
    return scaled, bounds


def unscale(scaled: F.Column, lo: F.Column, hi: F.Column) -> F.Column:
    """Inverse of the min-max scaling."""
    return lo + scaled * (hi - lo)


DAILY_MINMAX_SCALE_SQL = "WITH " + DAILY_POWER_SQL + """,
s AS (SELECT *, CASE WHEN t < floor(n * 0.67) THEN 'train' ELSE 'test' END AS segment FROM dp),
b AS (SELECT meter_id, min(x) AS lo, max(x) AS hi FROM s WHERE segment = 'train' GROUP BY 1)
SELECT meter_id, day, segment, x AS value, CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS scaled
FROM s LEFT JOIN b USING (meter_id)
"""


def daily_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per-meter min-max scaling of daily power with training-day bounds; the bounds are stored for the inverse."""
    scaled, bounds = minmax_scaled(daily_power(spark, root))
    bounds.write.mode("overwrite").parquet(workspace(spark, "meter_minmax_bounds"))
    return scaled.select("meter_id", "day", "segment", F.col("x").alias("value"), "scaled")


def daily_lookback_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """One-step forecaster on scaled daily power with a one-day look-back; RMSE in original units per segment."""
    scaled, _ = minmax_scaled(daily_power(spark, root))
    prev = F.lag("scaled").over(Window.partitionBy("meter_id", "segment").orderBy("day"))
    pairs = scaled.withColumn("prev", prev).filter(F.col("prev").isNotNull())
    assembled = VectorAssembler(inputCols=["prev"], outputCol="features").transform(pairs)
    model = LinearRegression(featuresCol="features", labelCol="scaled", solver="normal").fit(assembled.filter(F.col("segment") == "train"))
    model.write().overwrite().save(workspace(spark, "meter_lookback_model"))
    pred = model.transform(assembled).withColumn("forecast", unscale(F.col("prediction"), F.col("lo"), F.col("hi")))
    return pred.groupBy("segment").agg(
        F.sqrt(F.avg((F.col("forecast") - F.col("x")) ** 2)).alias("rmse"), F.count(F.lit(1)).alias("n")
    )
