"""Household meter readings: typed parsing, de-duplication and quarantine.

Raw rows carry the date as ``d/m/yyyy`` text, the time as ``HH:MM:SS`` with an
optional fraction, and seven measures as text where ``?`` or empty text means
missing.  Repeated deliveries of a reading (same meter and time) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = [
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("reading_date", T.StringType()),
        T.StructField("reading_time", T.StringType()),
        *[T.StructField(m, T.StringType()) for m in MEASURES],
        T.StructField("received_at", T.TimestampType()),
    ]
)

DATE_RE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"
TIME_RE = r"^\s*(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?\s*$"


class RawSchemaError(ValueError):
    """The raw feed does not have the expected columns and types."""


def check_raw_schema(df: DataFrame) -> None:
    """Fail early when a column is missing or has another type than the raw feed's."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in RAW_SCHEMA.fields:
        if f.name not in have:
            raise RawSchemaError(f"missing column {f.name}")
        t = have[f.name]
        if f.name == "received_at":
            if not isinstance(t, (T.TimestampType, T.TimestampNTZType)):
                raise RawSchemaError(f"received_at is {t.simpleString()}, expected a timestamp")
        elif t != f.dataType:
            raise RawSchemaError(f"{f.name} is {t.simpleString()}, expected {f.dataType.simpleString()}")


def reading_ts(date_col: Column, time_col: Column) -> Column:
    """Timestamp without zone from day/month/year and hours:minutes:seconds[.fraction]; NULL if either does not parse.

    One pattern check per field, then plain splits on '/' and ':' (cheap
    single-character splits) instead of one regular-expression extract per part.
    """
    d = F.split(F.trim(date_col), "/")
    t = F.split(F.trim(time_col), ":")
    ok = date_col.rlike(DATE_RE) & time_col.rlike(TIME_RE)
    hh, mi = t[0].cast("int"), t[1].cast("int")
    seconds = t[2].cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(d[2].cast("int"), d[1].cast("int"), d[0].cast("int"), hh, mi, seconds)
    return F.when(ok, F.when((hh < 24) & (mi < 60) & (seconds < 60), ts))


DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def measure_value(raw: Column) -> Column:
    """Trimmed decimal text as a double; '?', empty or non-numeric text is NULL."""
    t = F.trim(raw, F.lit(" \t\n\r\f"))
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def with_reading_ts(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", reading_ts(F.col("reading_date"), F.col("reading_time")))


def typed_readings(raw_with_ts: DataFrame) -> DataFrame:
    """Typed rows, one per delivery, from raw rows whose ``ts`` parsed."""
    return raw_with_ts.filter(F.col("ts").isNotNull()).select(
        "meter_id",
        "ts",
        *[measure_value(F.col(m)).alias(m) for m in MEASURES],
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """One row per (meter_id, ts) holding the earliest delivery's measures and its received_at.

    Should two deliveries share the earliest received_at and disagree, each
    measure keeps a non-NULL value over NULL, then the larger value, so the
    result never depends on row order.
    """
    def earliest(m: str) -> Column:
        return F.min_by(F.col(m), F.struct(F.col("received_at"), F.col(m).isNull(), -F.col(m)))

    best = parsed.groupBy("meter_id", "ts").agg(
        *[earliest(m).alias(m) for m in MEASURES], F.min("received_at").alias("first_received_at")
    )
    return best.select("meter_id", "ts", F.to_date("ts").alias("reading_day"), *MEASURES, "first_received_at")


def ingest_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine): typed de-duplicated readings and the raw rows whose date or time does not parse."""
    check_raw_schema(raw)
    with_ts = with_reading_ts(raw)
    quarantine = with_ts.filter(F.col("ts").isNull()).drop("ts").withColumn(
        "reason", F.lit("date or time does not parse")
    )
    return first_deliveries(typed_readings(with_ts)), quarantine
