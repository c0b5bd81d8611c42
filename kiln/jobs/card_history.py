"""What a card and a merchant did in the day before a payment, as features of that payment.

A payment counts for others of its key from just after its own time until a day later.
Its values are added at the start of that stretch and taken away at the end, so one
running sum serves all payments.  The sums run inside (key, day): a stretch
touches two days at most, and a card or merchant that holds a third of all payments is
spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.jobs.fraud import distinct_payments
from kiln.runtime import cut_lineage

#: Microseconds of a day.
DAY = 24 * 3600 * 10**6
#: Sums of amounts are exact to this scale, whatever their order.
MONEY = "decimal(28,12)"

CARD_HISTORY_FEATURES_SQL = """
WITH p AS (
  SELECT txn_id, d.card_id, d.merchant_id, d.txn_ts, CASE WHEN isnan(d.amount) THEN NULL ELSE d.amount END AS amount
  FROM (SELECT txn_id, arg_min(t, received_at) AS d FROM card_txns t GROUP BY txn_id)),
c AS (
  SELECT a.txn_id, count(b.txn_id) AS card_n, coalesce(sum(b.amount), 0.0) AS card_amount
  FROM p a LEFT JOIN p b ON b.card_id = a.card_id AND b.txn_ts >= a.txn_ts - INTERVAL 24 HOUR AND b.txn_ts < a.txn_ts GROUP BY a.txn_id),
g AS (
  SELECT a.txn_id, epoch_us(a.txn_ts) - max(epoch_us(b.txn_ts)) AS gap
  FROM p a LEFT JOIN p b ON b.card_id = a.card_id AND b.txn_ts < a.txn_ts GROUP BY a.txn_id, a.txn_ts),
m AS (
  SELECT a.txn_id, count(b.txn_id) AS merchant_n, count(DISTINCT b.card_id) AS merchant_cards
  FROM p a LEFT JOIN p b ON b.merchant_id = a.merchant_id AND b.txn_ts >= a.txn_ts - INTERVAL 24 HOUR AND b.txn_ts < a.txn_ts GROUP BY a.txn_id)
SELECT txn_id, card_n, card_amount, gap / 1000000.0 AS card_gap_s, merchant_n, merchant_cards
FROM c JOIN g USING (txn_id) JOIN m USING (txn_id)
"""


def sums_before(rows: DataFrame, key: str, stretches: list[tuple[Column, dict[str, Column]]]) -> DataFrame:
    """Add sums over the rows of the same ``key`` whose stretch holds a row's own time ``at``.

    Each of the ``stretches`` has an end, at most a day after ``at``, and the values to sum by
    name; the start itself lies outside.  ``latest`` is the time of the last earlier row on the
    same or the previous ``day``, or null.
    """
    values = {name: value for _, some in stretches for name, value in some.items()}

    def change(time: Column, amounts: dict[str, Column], own: bool = False) -> Column:
        """Values to add from ``time`` on; a row's own change carries the row."""
        added = [amounts.get(name, F.when(F.lit(False), value)).alias(name) for name, value in values.items()]
        return F.struct(time.alias("time"), F.when(F.lit(own), time).alias("start"), *added, F.when(F.lit(own), F.struct("*")).alias("row"))

    changes = [change(F.col("at"), values, own=True)] + [change(end, {name: -value for name, value in some.items()}) for end, some in stretches]
    events = rows.select(F.col(key).alias("key"), F.explode(F.array("day", F.col("day") + 1)).alias("in_day"), F.array(*changes).alias("changes"))
    events = events.select("key", "in_day", F.inline("changes")).filter(F.col("time") < (F.col("in_day") + 1) * DAY)
    earlier = Window.partitionBy("key", "in_day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    summed = events.select(
        "row", "in_day", F.max("start").over(earlier).alias("latest"), *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in values])
    return summed.filter(F.col("row.day") == F.col("in_day")).select("row.*", "latest", *values)


def payment_history(payments: DataFrame) -> DataFrame:
    """One row for each of the ``payments`` (unique ``txn_id``): the day before it on its card and at its merchant.

    Payments at the same instant do not count for each other.  A missing amount adds nothing,
    but its payment counts.  ``card_gap_s`` is the time since the card's last earlier payment.
    """
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("txn_ts").cast("timestamp_ntz"))
    amount = F.when(~F.isnan("amount"), F.col("amount").cast(MONEY))
    rows = payments.select("txn_id", "card_id", "merchant_id", at.alias("at"), F.coalesce(amount, F.lit(0).cast(MONEY)).alias("amount"))
    rows = cut_lineage(rows.withColumn("day", F.floor(F.col("at") / DAY)))
    one, day_later = F.lit(1).cast("long"), F.col("at") + DAY

    # a card counts once for a merchant: each of its payments until the next one there
    pair = ["merchant_id", "card_id", "day"]
    tomorrow = rows.groupBy("merchant_id", "card_id", (F.col("day") - 1).alias("day")).agg(F.min("at").alias("tomorrow"))
    again = F.lead("at").over(Window.partitionBy(*pair).orderBy("at", "txn_id"))
    cards = rows.withColumn("again", again).join(tomorrow, pair, "left").withColumn("until", F.least(F.coalesce("again", "tomorrow"), day_later))
    merchants = sums_before(cards.drop("again", "tomorrow"), "merchant_id", [(day_later, {"merchant_n": one}), (F.col("until"), {"merchant_cards": one})])

    known = sums_before(merchants.drop("latest"), "card_id", [(day_later, {"card_n": one, "card_amount": F.col("amount")})])
    days = rows.groupBy("card_id", "day").agg(F.max("at").alias("last"))
    days = days.select("card_id", "day", F.lag("last").over(Window.partitionBy("card_id").orderBy("day")).alias("last"))
    gap = F.col("at") - F.coalesce("latest", "last")
    return known.join(days, ["card_id", "day"], "left").select(
        "txn_id", "card_n", F.col("card_amount").cast("double").alias("card_amount"), (gap / 1e6).alias("card_gap_s"), "merchant_n", "merchant_cards")


def card_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Every card payment with what its card and its merchant did in the 24 hours before."""
    return payment_history(distinct_payments(spark, root))
