"""Watching models in use: is a challenger truly better, and has the population moved away from the training records?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.jobs import persons
from kiln.jobs.scores import labelled_binary, stored_scores
from kiln.plans.ordering import distinct_value_ranks
from kiln.runtime import cut_lineage, read_table

#: |z| above which a difference is taken for real.
SIGNIFICANT = 1.96
DRIFT_NUMBERS = ["age", "education_num", "capital_gain", "hours_per_week"]
DRIFT_CATEGORIES = ["marital_status", "occupation"]

MODEL_CHALLENGER_TEST_SQL = """
WITH one AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
s AS (SELECT DISTINCT ON (model_name, record_id) * FROM one ORDER BY model_name, record_id, scored_at DESC, score_id DESC),
p AS (SELECT a.model_name AS model_a, b.model_name AS model_b, a.record_id, a.label, a.score AS x, b.score AS y
      FROM s a JOIN s b ON a.record_id = b.record_id AND a.label = b.label AND a.model_name < b.model_name),
u AS (SELECT p.model_a, p.model_b, p.record_id, p.label,
             avg(CASE WHEN p.x = o.x THEN 0.5 WHEN (p.x > o.x) = (p.label = 1) THEN 1.0 ELSE 0.0 END) AS share_a,
             avg(CASE WHEN p.y = o.y THEN 0.5 WHEN (p.y > o.y) = (p.label = 1) THEN 1.0 ELSE 0.0 END) AS share_b
      FROM p LEFT JOIN p o ON o.model_a = p.model_a AND o.model_b = p.model_b AND o.label <> p.label GROUP BY ALL),
t AS (SELECT model_a, model_b, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
             avg(share_a) FILTER (label = 1) AS auc_a, avg(share_b) FILTER (label = 1) AS auc_b,
             var_samp(share_a - share_b) FILTER (label = 1) AS var_p, var_samp(share_a - share_b) FILTER (label = 0) AS var_q
      FROM u GROUP BY ALL),
e AS (SELECT *, sqrt(var_p / n_pos + var_q / n_neg) AS std_error FROM t),
z AS (SELECT *, (auc_a - auc_b) / nullif(std_error, 0) AS z FROM e)
SELECT model_a, model_b, n_pos, n_neg, CASE WHEN n_neg > 0 THEN auc_a END AS auc_a, CASE WHEN n_neg > 0 THEN auc_b END AS auc_b, std_error, z,
       CASE WHEN abs(z) > 1.96 THEN CASE WHEN auc_a > auc_b THEN model_a ELSE model_b END END AS better
FROM z
"""


def latest_scores(rows: DataFrame) -> DataFrame:
    """(model_name, record_id, label, score): what each model last said about each record."""
    last = F.max_by(F.struct("label", "score"), F.struct("scored_at", "score_id")).alias("last")
    return rows.groupBy("model_name", "record_id").agg(last).select("model_name", "record_id", "last.*")


def compare_rankings(scores: DataFrame) -> DataFrame:
    """For each two models, their AUC on the records that both scored, and whether the difference may be chance.

    ``scores`` has one row for a model and record.  The standard error follows from how far
    the two models disagree about the share of opposite records that each record is ranked
    right against.  These shares come from ranks, so no two records are compared, and
    records with equal scores are counted together.
    """
    def side(name: str) -> DataFrame:
        return scores.select("record_id", "label", F.col("model_name").alias(f"model_{name}"), F.col("score").alias(f"score_{name}"))

    models = ["model_a", "model_b"]
    both = side("a").join(side("b"), ["record_id", "label"]).filter("model_a < model_b")
    both = cut_lineage(both.groupBy(*models, "label", "score_a", "score_b").agg(F.count("record_id").alias("n")))
    single = both.select(*models, "label", "n", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"])))
    counts = {name: F.when(F.col("label") == label, F.col("n")).otherwise(0) for name, label in (("pos", 1), ("neg", 0))}
    ranks = cut_lineage(distinct_value_ranks(single, [*models, "side"], "score", counts, descending=False))

    def right(s: str) -> DataFrame:
        """Twice the number of negatives below and of positives below each score, ties half."""
        below = [(F.col(f"{name}_before") * 2 + F.col(name)).alias(f"{name}_{s}") for name in ("pos", "neg")]
        return ranks.filter(F.col("side") == s).select(*models, F.col("score").alias(f"score_{s}"), *below)

    rows = both.join(right("a"), [*models, "score_a"]).join(right("b"), [*models, "score_b"])
    positive = F.col("label") == 1
    rows = rows.withColumns({f"u_{s}": F.when(positive, F.col(f"neg_{s}")).otherwise(F.col(f"pos_{s}")) for s in "ab"})
    rows = rows.withColumn("d", F.col("u_a") - F.col("u_b"))
    exact = "decimal(38,0)"
    n, d = F.col("n").cast(exact), F.col("d").cast(exact)
    sums = []
    for name, own in (("pos", positive), ("neg", F.col("label") == 0)):
        sums += [F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias(f"n_{name}"), F.sum(F.when(own, n * d)).cast("double").alias(f"d_{name}"),
                 F.sum(F.when(own, n * d * d)).cast("double").alias(f"dd_{name}"), (F.min(F.when(own, d)) == F.max(F.when(own, d))).alias(f"same_{name}")]
    wins = [F.sum(F.when(positive, n * F.col(f"u_{s}").cast(exact))).cast("double").alias(f"wins_{s}") for s in "ab"]
    total = rows.groupBy(*models).agg(*sums, *wins)

    def variance(name: str, other: str) -> Column:
        """Of the mean difference between both models' shares over the records of one label."""
        n, d, opposite = F.col(f"n_{name}"), F.col(f"d_{name}"), F.col(f"n_{other}") * 2.0
        spread = F.when(F.col(f"same_{name}"), 0.0).otherwise((F.col(f"dd_{name}") - d * d / n) / F.nullif(n - 1, F.lit(0)))
        return F.when((n > 1) & (opposite > 0), spread / F.nullif(opposite * opposite, F.lit(0.0)) / n)

    pairs = F.nullif(F.col("n_pos").cast("double") * F.col("n_neg") * 2, F.lit(0.0))
    total = total.withColumns({"auc_a": F.col("wins_a") / pairs, "auc_b": F.col("wins_b") / pairs, "std_error": F.sqrt(variance("pos", "neg") + variance("neg", "pos"))})
    total = total.withColumn("z", (F.col("auc_a") - F.col("auc_b")) / F.nullif("std_error", F.lit(0.0)))
    better = F.when(F.abs("z") > SIGNIFICANT, F.when(F.col("z") > 0, F.col("model_a")).otherwise(F.col("model_b")))
    return total.select(*models, "n_pos", "n_neg", "auc_a", "auc_b", "std_error", "z", better.alias("better"))


def model_challenger_test(spark: SparkSession, root: str) -> DataFrame:
    """Which of two binary models ranks outcomes better on the records both scored, if either does."""
    return compare_rankings(latest_scores(stored_scores(spark, root, labelled_binary())))


def _drift_sql() -> str:
    def long(source: str, date: str) -> str:
        parts = [f"SELECT {date} AS snapshot_date, '{c}' AS feature, CASE WHEN NOT isnan({c}) THEN {c} END AS x, NULL AS v FROM {source}" for c in DRIFT_NUMBERS]
        parts += [f"SELECT {date}, '{c}', NULL, {c} FROM {source}" for c in DRIFT_CATEGORIES]
        return " UNION ALL ".join(parts)

    return f"""
WITH before AS (SELECT DISTINCT ON (record_id) * FROM persons WHERE snapshot_date < DATE '2024-03-01'), population AS ({persons.POPULATION_FEATURE_JOIN_SQL}),
t AS ({long('before', 'NULL')}), p AS ({long('population', 'snapshot_date')}),
sizes AS (SELECT feature, count(*) AS n, count(x) + count(v) AS present FROM t GROUP BY ALL),
rows AS (SELECT snapshot_date, feature, count(*) AS n, count(x) + count(v) AS present FROM p GROUP BY ALL),
points AS (SELECT DISTINCT r.snapshot_date, r.feature, b.x, b.v FROM rows r JOIN (SELECT * FROM t UNION ALL SELECT * FROM p) b USING (feature) WHERE b.x IS NOT NULL OR b.v IS NOT NULL),
shares AS (SELECT o.*, (SELECT count(*) FROM t WHERE t.feature = o.feature AND (t.x <= o.x OR t.v = o.v)) AS below_t,
                  (SELECT count(*) FROM p WHERE p.feature = o.feature AND p.snapshot_date = o.snapshot_date AND (p.x <= o.x OR p.v = o.v)) AS below_p FROM points o)
SELECT r.snapshot_date, r.feature, coalesce(s.present, 0) AS n_training, r.present AS n_population, 1 - s.present / s.n AS missing_training,
       1 - r.present / r.n AS missing_population,
       (SELECT CASE WHEN r.present > 0 AND s.present > 0 THEN CASE WHEN count(h.x) > 0 THEN max(abs(below_t / s.present - below_p / r.present))
               ELSE sum(abs(below_t / s.present - below_p / r.present)) / 2 END END
        FROM shares h WHERE h.snapshot_date = r.snapshot_date AND h.feature = r.feature) AS shift
FROM rows r LEFT JOIN sizes s USING (feature)
"""


SCORING_POPULATION_DRIFT_SQL = _drift_sql()


def value_counts(rows: DataFrame, by: str, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """(by, feature, number, text, n): how often each value occurs; both null if it is missing or not a number."""
    values = [F.struct(F.lit(c).alias("feature"), F.when(~F.isnan(c), F.col(c).cast("double")).alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in categories]
    return rows.select(by, F.inline(F.array(*values))).groupBy(by, "feature", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def population_drift(training: DataFrame, population: DataFrame, by: str, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """How far each feature of each group ``by`` of ``population`` has moved away from ``training``.

    ``shift`` goes from 0, the same distribution, to 1.  For numbers it is the largest
    difference between the shares of values up to any point, for categories half the sum of
    the differences between the shares of each value.  It is null if a side has no value.
    Rows are counted by value first; only the distinct training values are repeated for every group.
    """
    seen = cut_lineage(value_counts(population, by, numbers, categories))
    groups = seen.select(by).distinct().agg(F.collect_list(by)).first()[0]
    key = [by, "feature", "number", "text"]
    fitted = value_counts(training.withColumn(by, F.lit(None)), by, numbers, categories)
    fitted = fitted.withColumn(by, F.explode(F.lit(groups).cast(seen.select(F.array(by)).schema[0].dataType))) if groups else fitted.limit(0)
    zero = F.lit(0).cast("long")
    both = seen.select(*key, zero.alias("t"), F.col("n").alias("p")).unionByName(fitted.select(F.col(by).cast(seen.schema[by].dataType).alias(by), *key[1:], F.col("n").alias("t"), zero.alias("p")))
    both = cut_lineage(both.groupBy(*key).agg(F.sum("t").alias("t"), F.sum("p").alias("p")))

    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = both.groupBy(by, "feature").agg(*[
        F.coalesce(F.sum(F.when(some, F.col(c))), F.lit(0)).alias(name) for name, c, some in
        (("n_training", "t", present), ("n_population", "p", present), ("all_t", "t", F.lit(True)), ("all_p", "p", F.lit(True)))])
    sizes = cut_lineage(sizes.filter("all_p > 0"))
    ranked = distinct_value_ranks(both.filter("number is not null"), [by, "feature"], "number", {"t": F.col("t"), "p": F.col("p")}, descending=False)
    upto = ranked.select(by, "feature", (F.col("t_before") + F.col("t")).alias("t"), (F.col("p_before") + F.col("p")).alias("p"), F.lit(True).alias("ordered"))
    shares = upto.unionByName(both.filter("text is not null").select(by, "feature", "t", "p", F.lit(False).alias("ordered"))).join(sizes, [by, "feature"])
    apart = F.abs(F.col("t") / F.col("n_training") - F.col("p") / F.col("n_population"))
    shifts = shares.filter("n_training > 0 and n_population > 0").groupBy(by, "feature").agg(F.when(F.first("ordered"), F.max(apart)).otherwise(F.sum(apart) / 2).alias("shift"))

    def missing(n: str, whole: str) -> Column:
        return (F.col(whole) - F.col(n)) / F.nullif(whole, F.lit(0))

    return sizes.join(shifts, [by, "feature"], "left").select(
        by, "feature", "n_training", "n_population", missing("n_training", "all_t").alias("missing_training"), missing("n_population", "all_p").alias("missing_population"), "shift")


def scoring_population_drift(spark: SparkSession, root: str) -> DataFrame:
    """For every day's scoring population, how far each feature has moved from the records that models are fitted on."""
    records = persons.distinct_persons(spark, root)
    population = persons.feature_join(read_table(spark, root, "score_requests"), persons.snapshot_table(records), DRIFT_NUMBERS + DRIFT_CATEGORIES)
    return population_drift(records.filter(persons.is_train_snapshot()), population, "snapshot_date", DRIFT_NUMBERS, DRIFT_CATEGORIES)
