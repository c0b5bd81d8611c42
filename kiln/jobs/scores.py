"""Jobs over stored model scores: ranks, bins, decisions, evaluation and the published score table.

Input table ``model_scores`` holds one row per scored record and model; rows
equal in ``score_id`` are copies and count once.  Binary models carry
``score`` (probability of class 1); multiclass models leave it NULL and carry
``class_probs`` only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators import metrics, scoring
from kiln.runtime import publish, read_table, workspace

TRAIN_PRIOR = 0.24
POPULATION_PRIOR = 0.10


def stored_scores(spark: SparkSession, root: str, condition: Column | None = None) -> DataFrame:
    """``model_scores`` with repeated deliveries removed (one row per score_id).

    Rows equal in score_id are copies, so a row filter gives the same result
    before or after de-duplication; applying it first lets it reach the scan
    and shrinks the de-duplication shuffle.
    """
    df = read_table(spark, root, "model_scores")
    if condition is not None:
        df = df.filter(condition)
    return df.dropDuplicates(["score_id"])


def valid_binary() -> Column:
    """Rows of binary models whose score is neither NULL nor NaN."""
    return F.col("score").isNotNull() & ~F.isnan("score")


def labelled_binary() -> Column:
    return valid_binary() & F.col("label").isNotNull()


def valid_binary_scores(df: DataFrame) -> DataFrame:
    return df.filter(valid_binary())


def labelled_binary_scores(df: DataFrame) -> DataFrame:
    return df.filter(labelled_binary())


def with_predicted_class(df: DataFrame) -> DataFrame:
    """Binary rows predict 1 when score > 0.5; multiclass rows take the first arg-max of class_probs.

    Adds ``predicted`` and ``k`` (2 for binary rows, the class_probs length
    otherwise) and drops rows that cannot be predicted (NaN score, NULL probs).
    """
    binary = F.col("score").isNotNull()
    kept = df.filter(
        (binary & ~F.isnan("score")) | (~binary & F.col("class_probs").isNotNull())
    )
    return kept.withColumns(
        {
            "predicted": F.when(binary, (F.col("score") > 0.5).cast("int")).otherwise(metrics.first_argmax(F.col("class_probs"))),
            "k": F.when(binary, F.lit(2)).otherwise(F.size("class_probs")),
        }
    )


# --- ranks and bins -------------------------------------------------------------------------

SCORE_PERCENTILES_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) score_id, model_name, score FROM model_scores
           WHERE score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score DESC) AS rnk,
             count(*) OVER (PARTITION BY model_name) AS n FROM s)
SELECT score_id, model_name, score, CAST(rnk AS BIGINT) AS rank,
       CAST((100 * rnk + n - 1) // n AS INTEGER) AS pctile FROM r
"""


def score_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentile 1..100 of each stored score within its model, 1 being best, ties taking the lowest rank."""
    ranked = scoring.descending_ranks(stored_scores(spark, root, valid_binary()), ["model_name"])
    return ranked.select(
        "score_id",
        "model_name",
        "score",
        F.col("rank").cast("long").alias("rank"),
        scoring.percentile_from_rank(F.col("rank"), F.col("n")).alias("pctile"),
    )


SCORE_QUANTILE_BINS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) score_id, model_name, score FROM model_scores
           WHERE score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score DESC) AS rnk,
             count(*) OVER (PARTITION BY model_name) AS n FROM s)
SELECT score_id, model_name, score,
       CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (100 * (rnk - 1) + n - 2) // (n - 1)) END AS INTEGER) AS bin
FROM r
"""


def score_bins(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``bin``: 100 quantile bins of the score within each group, bin 1 highest, ties shared."""
    ranked = scoring.descending_ranks(df, group_cols)
    return ranked.withColumn("bin", scoring.quantile_bin_from_rank(F.col("rank"), F.col("n"))).drop("rank", "n")


def score_quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Hundred quantile bins of each model's stored scores, bin 1 holding the highest scores."""
    binned = score_bins(stored_scores(spark, root, valid_binary()), ["model_name"])
    return binned.select("score_id", "model_name", "score", "bin")


SCORE_PRIOR_CORRECTION_SQL = f"""
WITH s AS (SELECT DISTINCT ON (score_id) score_id, model_name, record_id, score FROM model_scores
           WHERE score IS NOT NULL)
SELECT score_id, model_name, record_id, score,
       CASE WHEN isnan(score) THEN NULL ELSE
         round((score * {POPULATION_PRIOR} / {TRAIN_PRIOR}) /
               ((score * {POPULATION_PRIOR} / {TRAIN_PRIOR}) + (1 - score) * (1 - {POPULATION_PRIOR}) / (1 - {TRAIN_PRIOR})), 6)
       END AS corrected
FROM s
"""


def score_prior_correction(spark: SparkSession, root: str) -> DataFrame:
    """Binary probabilities re-weighted from the training prior (0.24) to the population prior (0.10)."""
    df = stored_scores(spark, root, F.col("score").isNotNull())
    return df.select(
        "score_id",
        "model_name",
        "record_id",
        "score",
        scoring.prior_corrected(F.col("score"), TRAIN_PRIOR, POPULATION_PRIOR).alias("corrected"),
    )


SCORE_DECISIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) score_id, model_name, score FROM model_scores
           WHERE score IS NOT NULL AND NOT isnan(score)),
r AS (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score DESC) AS rnk,
             count(*) OVER (PARTITION BY model_name) AS n FROM s),
b AS (SELECT score_id, model_name,
             CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (100 * (rnk - 1) + n - 2) // (n - 1)) END AS INTEGER) AS bin
      FROM r)
SELECT score_id, model_name, bin, CAST(bin <= 20 AS INTEGER) AS decision FROM b
"""


def score_decisions(
    spark: SparkSession, root: str, score_cutoff: float | None = None, percentile_cutoff: int | None = 20
) -> DataFrame:
    """Hard decision per stored score: score cutoff if set, else the top percentile bins, else the likelier class."""
    binned = score_bins(stored_scores(spark, root, valid_binary()), ["model_name"])
    dec = scoring.decision(F.col("score"), F.col("bin"), F.col("class_probs"), score_cutoff, percentile_cutoff)
    return binned.select("score_id", "model_name", "bin", dec.alias("decision"))


def score_bins_approximate(spark: SparkSession, root: str, rank_error: float = 0.001) -> DataFrame:
    """Percentiles per model from quantile sketches, for score tables too large for an exact rank."""
    df = stored_scores(spark, root, valid_binary())
    out = scoring.approximate_percentiles(df, ["model_name"], "score", rank_error=rank_error)
    return out.select("score_id", "model_name", "score", "pctile")


# --- evaluation -------------------------------------------------------------------------------

MODEL_ACCURACY_CONFUSION_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE label IS NOT NULL),
p AS (SELECT model_name, label AS actual,
             CASE WHEN score IS NOT NULL THEN CAST(score > 0.5 AS INTEGER)
                  ELSE CAST(list_position(class_probs, list_max(class_probs)) - 1 AS INTEGER) END AS predicted,
             CASE WHEN score IS NOT NULL THEN 2 ELSE len(class_probs) END AS k
      FROM s WHERE (score IS NOT NULL AND NOT isnan(score)) OR (score IS NULL AND class_probs IS NOT NULL)),
ks AS (SELECT model_name, max(k) AS k FROM p GROUP BY 1),
grid AS (SELECT model_name, a.a AS actual, b.b AS predicted FROM ks,
         LATERAL (SELECT unnest(range(0, k)) AS a) a, LATERAL (SELECT unnest(range(0, k)) AS b) b),
c AS (SELECT model_name, actual, predicted, count(*) AS n FROM p GROUP BY 1, 2, 3),
acc AS (SELECT model_name, sum(CASE WHEN actual = predicted THEN n ELSE 0 END) / sum(n) AS accuracy FROM c GROUP BY 1)
SELECT g.model_name, CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n, acc.accuracy
FROM grid g LEFT JOIN c USING (model_name, actual, predicted) LEFT JOIN acc USING (model_name)
"""


def model_accuracy_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix with every cell, zeros included, and accuracy per model."""
    df = with_predicted_class(stored_scores(spark, root, F.col("label").isNotNull()))
    df = df.withColumn("actual", F.col("label"))
    cells = metrics.confusion_cells(df, ["model_name"], "k")
    return cells.select("model_name", "actual", "predicted", "n", "accuracy")


MODEL_THRESHOLD_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores
           WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT model_name,
             count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS tn,
             count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn FROM s GROUP BY 1)
SELECT model_name, 0.5::DOUBLE AS threshold, tp, fp, tn, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c
"""


def model_threshold_counts(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """TP, FP, TN, FN, precision and recall at a probability threshold, per binary model."""
    df = stored_scores(spark, root, labelled_binary())
    return metrics.threshold_counts(df, ["model_name"], threshold)


_DISTINCT_SCORE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) model_name, label, score FROM model_scores
           WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY 1, 2),
t AS (SELECT model_name, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY 1),
r AS (SELECT c.*, t.P, t.N,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             row_number() OVER w AS point_no,
             coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score ASC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM c JOIN t USING (model_name)
      WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

MODEL_ROC_CURVE_SQL = _DISTINCT_SCORE_COUNTS_SQL + """
SELECT model_name, 0 AS point_no, NULL::DOUBLE AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT model_name, CAST(point_no AS INTEGER), score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END FROM r
"""


def model_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve per binary model: rates at every distinct score, from the origin."""
    return metrics.roc_curve(stored_scores(spark, root, labelled_binary()), ["model_name"])


MODEL_AUC_GINI_SQL = _DISTINCT_SCORE_COUNTS_SQL + """,
a AS (SELECT model_name, CAST(max(P) AS BIGINT) AS n_pos, CAST(max(N) AS BIGINT) AS n_neg,
             sum(pos * (2 * neg_below + neg)) AS num2 FROM r GROUP BY 1)
SELECT model_name, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN CAST(num2 AS DOUBLE) / (2.0 * n_pos * n_neg) END AS auc,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN 2 * (CAST(num2 AS DOUBLE) / (2.0 * n_pos * n_neg)) - 1 END AS gini
FROM a
"""


def model_auc_gini(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC with ties as half, and Gini, per binary model."""
    auc = metrics.auc_by_group(stored_scores(spark, root, labelled_binary()), ["model_name"])
    return auc.withColumn("gini", 2 * F.col("auc") - 1)


MODEL_PR_CURVE_SQL = _DISTINCT_SCORE_COUNTS_SQL + """,
p AS (SELECT model_name, CAST(point_no AS INTEGER) AS point_no, score AS threshold, tp / (tp + fp) AS precision,
             CASE WHEN P > 0 THEN tp / P END AS recall, CASE WHEN P > 0 THEN pos / P END AS drec FROM r)
SELECT model_name, point_no, threshold, precision, recall,
       sum(drec * precision) OVER (PARTITION BY model_name) AS pr_auc FROM p
"""


def model_pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall curve at every distinct score and its step-wise area, per binary model."""
    return metrics.pr_curve(stored_scores(spark, root, labelled_binary()), ["model_name"])


def class_probability_rows(df: DataFrame) -> DataFrame:
    """One row per (score row, class): the class's probability and whether it is the true class."""
    base = df.filter(F.col("label").isNotNull() & F.col("class_probs").isNotNull())
    return base.select("model_name", "label", F.posexplode("class_probs").alias("class", "prob")).select(
        "model_name", F.col("class").cast("int"), "prob", (F.col("label") == F.col("class")).cast("int").alias("is_pos")
    )


def ovr_auc(df: DataFrame) -> DataFrame:
    """One-versus-rest AUC per (model, class) and the class mean (class NULL)."""
    per_class = metrics.auc_by_group(class_probability_rows(df), ["model_name", "class"], "prob", "is_pos").select(
        "model_name", "class", "auc"
    )
    mean = per_class.groupBy("model_name").agg(F.avg("auc").alias("auc")).select(
        "model_name", F.lit(None).cast("int").alias("class"), "auc"
    )
    return per_class.unionByName(mean).withColumn("gini", 2 * F.col("auc") - 1)


MODEL_MULTICLASS_OVR_AUC_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE label IS NOT NULL AND class_probs IS NOT NULL),
e AS (SELECT model_name, CAST(generate_subscripts(class_probs, 1) - 1 AS INTEGER) AS class,
             unnest(class_probs) AS prob, label FROM s),
c AS (SELECT model_name, class, prob, count(*) FILTER (WHERE label = class) AS pos,
             count(*) FILTER (WHERE label <> class) AS neg FROM e GROUP BY 1, 2, 3),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, class ORDER BY prob
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c),
a AS (SELECT model_name, class, sum(pos) AS P, sum(neg) AS N, sum(pos * (2 * neg_below + neg)) AS num2
      FROM r GROUP BY 1, 2),
pc AS (SELECT model_name, class, CASE WHEN P > 0 AND N > 0 THEN CAST(num2 AS DOUBLE) / (2.0 * P * N) END AS auc FROM a),
u AS (SELECT * FROM pc UNION ALL SELECT model_name, NULL, avg(auc) FROM pc GROUP BY 1)
SELECT model_name, class, auc, 2 * auc - 1 AS gini FROM u
"""


def model_multiclass_ovr_auc(spark: SparkSession, root: str) -> DataFrame:
    """One-versus-rest AUC and Gini per class from stored class probabilities, and their mean, per model."""
    return ovr_auc(stored_scores(spark, root))


MODEL_LOG_LOSS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE label IS NOT NULL AND class_probs IS NOT NULL),
q AS (SELECT model_name, class_probs[label + 1] AS q FROM s)
SELECT model_name, avg(-ln(CASE WHEN q < 1e-7 THEN 1e-7 WHEN q > 1 - 1e-7 THEN 1 - 1e-7 ELSE q END)) AS log_loss,
       count(*) AS n FROM q GROUP BY 1
"""


def model_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy of the stored probability of the true class, clipped to [1e-7, 1 - 1e-7]."""
    df = stored_scores(spark, root, F.col("label").isNotNull() & F.col("class_probs").isNotNull())
    q = F.try_element_at(F.col("class_probs"), (F.col("label") + 1).cast("int"))
    return metrics.log_loss_by_group(df, ["model_name"], q)


def model_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model: accuracy, every confusion cell, AUC and Gini, as (model, metric, value) rows."""
    scores = stored_scores(spark, root, F.col("label").isNotNull()).cache()
    cells = metrics.confusion_cells(with_predicted_class(scores).withColumn("actual", F.col("label")), ["model_name"], "k")
    cm = cells.select(
        "model_name",
        F.format_string("cm_%d_%d", F.col("actual"), F.col("predicted")).alias("metric"),
        F.col("n").cast("double").alias("value"),
    )
    acc = cells.groupBy("model_name").agg(F.first("accuracy").alias("value")).select(
        "model_name", F.lit("accuracy").alias("metric"), "value"
    )
    binary_models = scores.filter(F.col("score").isNotNull()).select("model_name").distinct()
    bin_auc = metrics.auc_by_group(labelled_binary_scores(scores), ["model_name"]).select("model_name", "auc")
    multi_auc = (
        ovr_auc(scores.join(binary_models, "model_name", "left_anti"))
        .filter(F.col("class").isNull())
        .select("model_name", "auc")
    )
    aucs = bin_auc.unionByName(multi_auc)
    auc_rows = aucs.select("model_name", F.lit("auc").alias("metric"), F.col("auc").alias("value")).unionByName(
        aucs.select("model_name", F.lit("gini").alias("metric"), (2 * F.col("auc") - 1).alias("value"))
    )
    return acc.unionByName(cm).unionByName(auc_rows)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Binary models ranked by AUC, with Gini, accuracy and log loss alongside."""
    df = stored_scores(spark, root, labelled_binary()).cache()
    auc = metrics.auc_by_group(df, ["model_name"]).select("model_name", "auc")
    eps = 1e-7
    q = F.when(F.col("score") < eps, eps).when(F.col("score") > 1 - eps, 1 - eps).otherwise(F.col("score"))
    row_loss = F.when(F.col("label") == 1, -F.log(q)).otherwise(-F.log(1 - q))
    other = df.groupBy("model_name").agg(
        F.avg(((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(row_loss).alias("log_loss"),
    )
    board = auc.join(other, "model_name", "inner")
    # The board has one row per model, so a window over the whole board is a bounded table.
    by_auc = Window.orderBy(F.col("auc").desc_nulls_last())
    return board.select(
        F.when(F.col("auc").isNotNull(), F.rank().over(by_auc)).cast("int").alias("rank"),
        "model_name",
        "auc",
        (2 * F.col("auc") - 1).alias("gini"),
        "accuracy",
        "log_loss",
    )


MODEL_LEADERBOARD_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores
           WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
c AS (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c),
a AS (SELECT model_name, sum(pos) AS P, sum(neg) AS N, sum(pos * (2 * neg_below + neg)) AS num2 FROM r GROUP BY 1),
au AS (SELECT model_name, CASE WHEN P > 0 AND N > 0 THEN CAST(num2 AS DOUBLE) / (2.0 * P * N) END AS auc FROM a),
o AS (SELECT model_name, avg(CAST(CAST(score > 0.5 AS INTEGER) = label AS DOUBLE)) AS accuracy,
             avg(CASE WHEN label = 1 THEN -ln(least(greatest(score, 1e-7), 1 - 1e-7))
                      ELSE -ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)) END) AS log_loss FROM s GROUP BY 1)
SELECT CASE WHEN auc IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM au b WHERE b.auc > au.auc) AS INTEGER) END AS rank,
       model_name, auc, 2 * auc - 1 AS gini, accuracy, log_loss
FROM au JOIN o USING (model_name)
"""


def persons_by_record(spark: SparkSession, root: str) -> DataFrame:
    """Person records, one per record_id."""
    return read_table(spark, root, "persons").dropDuplicates(["record_id"])


MODEL_AUC_BY_SNAPSHOT_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) model_name, record_id, label, score FROM model_scores
           WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)),
p AS (SELECT DISTINCT ON (record_id) record_id, snapshot_date FROM persons),
j AS (SELECT s.*, p.snapshot_date FROM s JOIN p USING (record_id)),
c AS (SELECT model_name, snapshot_date, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM j GROUP BY 1, 2, 3),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, snapshot_date ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c),
a AS (SELECT model_name, snapshot_date, sum(pos) AS P, sum(neg) AS N, sum(pos * (2 * neg_below + neg)) AS num2
      FROM r GROUP BY 1, 2)
SELECT model_name, snapshot_date, CAST(P AS BIGINT) AS n_pos, CAST(N AS BIGINT) AS n_neg,
       CASE WHEN P > 0 AND N > 0 THEN CAST(num2 AS DOUBLE) / (2.0 * P * N) END AS auc FROM a
"""


def model_auc_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """AUC of each binary model per monthly snapshot of the scored persons."""
    scores = stored_scores(spark, root, labelled_binary())
    persons = persons_by_record(spark, root).select("record_id", "snapshot_date")
    joined = scores.join(persons, "record_id", "inner")
    return metrics.auc_by_group(joined, ["model_name", "snapshot_date"])


# --- the published score table ---------------------------------------------------------------

SCORE_TABLE_COLUMNS = ["DATA_DT", "CUSTOMER_ID", "ACCOUNT_ID", "MODEL_NAME", "SCORE", "PCTILE", "PREDICT", "PROCESSED_DTTM"]


def score_table_rows(
    scored: DataFrame,
    processed_at: _dt.datetime,
    percentile_cutoff: int = 20,
    date_col: str = "snapshot_date",
    customer_col: str = "customer_id",
    account_col: str = "account_id",
    customer_name: str = "CUSTOMER_ID",
    account_name: str = "ACCOUNT_ID",
) -> DataFrame:
    """Score-table rows from scored records: bins within (model, date) and the top-bins decision."""
    binned = score_bins(scored, ["model_name", date_col])
    return binned.select(
        F.col(date_col).alias("DATA_DT"),
        F.col(customer_col).alias(customer_name),
        F.col(account_col).alias(account_name),
        F.col("model_name").alias("MODEL_NAME"),
        F.col("score").alias("SCORE"),
        F.col("bin").alias("PCTILE"),
        (F.col("bin") <= percentile_cutoff).cast("int").alias("PREDICT"),
        F.lit(processed_at).cast("timestamp_ntz").alias("PROCESSED_DTTM"),
        *[c for c in scored.columns if c == "score_id"],
    )


def score_table_publish(
    spark: SparkSession, root: str, processed_at: _dt.datetime | None = None, percentile_cutoff: int = 20
) -> DataFrame:
    """Publish the score table of stored binary scores, partitioned by DATA_DT and MODEL_NAME."""
    processed_at = processed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    scores = stored_scores(spark, root, valid_binary()).select("score_id", "model_name", "record_id", "score")
    persons = persons_by_record(spark, root).select("record_id", "customer_id", "account_id", "snapshot_date")
    rows = score_table_rows(scores.join(persons, "record_id", "inner"), processed_at, percentile_cutoff)
    rows = rows.withColumnRenamed("score_id", "SCORE_ID")
    return publish(rows, workspace(spark, "score_table"), "DATA_DT", "MODEL_NAME")
