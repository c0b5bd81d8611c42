"""Income models on person records: training, evaluation, bundles, population scoring and model selection.

All models are MLlib estimators.  Preparation is fitted on training rows only
and saved with the model, so scoring elsewhere applies exactly the same codes
and statistics.
"""

from __future__ import annotations

import datetime as _dt
import math
import random
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.jobs import persons as P
from kiln.operators import models as M
from kiln.operators import prep
from kiln.operators.scoring import descending_ranks, percentile_from_rank, prior_corrected, quantile_bin_from_rank
from kiln.runtime import cut_lineage, path_exists, publish, read_table, workspace

MODEL_NAME = "income_gbt"
MODEL_VERSION = "1"
POPULATION_PRIOR = 0.10
CAT_UP = [c.upper() for c in P.CATEGORICAL]
NUM_UP = [c.upper() for c in P.MEASURES]
SEED = 42


def upper_case_columns(df: DataFrame) -> DataFrame:
    """All column names upper-cased; a collision raises."""
    names = [c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"upper-casing makes column names collide: {df.columns}")
    return df.toDF(*names)


def gbt_preparation(gbt: GBTClassifier | None = None) -> Pipeline:
    """Impute, ordinal-encode (unseen values get the vocabulary size), assemble, then boosted trees.

    Features with at most 64 distinct training values are marked categorical,
    so the trees split nominal codes by sets of values rather than by order.
    """
    gbt = gbt or GBTClassifier(labelCol="LABEL", featuresCol="FEATURES", maxIter=40, maxDepth=4, maxBins=128, seed=SEED)
    return Pipeline(
        stages=[
            prep.ConstantImputer(textCols=CAT_UP, numberCols=NUM_UP),
            prep.OrdinalEncoder(inputCols=CAT_UP, outputCols=[f"{c}_CODE" for c in CAT_UP], handleUnknown="size"),
            VectorAssembler(inputCols=NUM_UP + [f"{c}_CODE" for c in CAT_UP], outputCol="RAW_FEATURES"),
            VectorIndexer(inputCol="RAW_FEATURES", outputCol="FEATURES", maxCategories=64, handleInvalid="keep"),
            gbt,
        ]
    )


def labelled_persons(spark: SparkSession, root: str) -> DataFrame:
    df = P.distinct_persons(spark, root)
    return df.withColumn("label", prep.binary_target(F.col("income"))).withColumn(
        "is_train", P.bernoulli_flag("record_id", SEED, 0.85)
    )


def bundle_path(spark: SparkSession) -> str:
    return workspace(spark, "income_gbt_bundle")


def train_income_bundle(spark: SparkSession, root: str) -> tuple[PipelineModel, dict, DataFrame]:
    """Fit preparation and boosted trees on the training side of the 85/15 split and save them as a bundle."""
    data = cut_lineage(upper_case_columns(labelled_persons(spark, root)))
    train = data.filter("IS_TRAIN")
    model = gbt_preparation().fit(train)
    prior = train.agg(F.avg("LABEL")).first()[0]
    meta = {
        "name": MODEL_NAME,
        "version": MODEL_VERSION,
        "key": "RECORD_ID",
        "features": NUM_UP + CAT_UP,
        "train_prior": float(prior),
        "trained_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds"),
    }
    M.save_bundle(spark, model, bundle_path(spark), meta)
    return model, meta, data


def income_gbt_train_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """The census job: label, prepare, split 85/15, fit boosted trees, and report hold-out metrics."""
    model, _, data = train_income_bundle(spark, root)
    holdout = model.transform(data.filter(~F.col("IS_TRAIN"))).select(
        "RECORD_ID", "LABEL", M.class1_probability("probability").alias("p")
    )
    holdout.write.mode("overwrite").parquet(workspace(spark, "income_gbt_holdout_scores"))
    return M.binary_metric_rows(holdout, "p", "LABEL")


def ensure_bundle(spark: SparkSession, root: str) -> tuple[PipelineModel, dict]:
    if path_exists(spark, bundle_path(spark) + "/metadata"):
        return M.load_bundle(spark, bundle_path(spark))
    model, meta, _ = train_income_bundle(spark, root)
    return model, meta


def model_bundle_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Score every record with the saved bundle and with the same bundle reloaded in a new session."""
    model, meta, _ = train_income_bundle(spark, root)
    other = spark.newSession()
    reloaded, meta2 = M.load_bundle(other, bundle_path(spark))
    if meta2 != meta:
        raise RuntimeError("reloaded bundle metadata differs from what was saved")
    data = upper_case_columns(P.distinct_persons(spark, root))
    a = model.transform(data).select("RECORD_ID", M.class1_probability("probability").alias("score_original"))
    b = reloaded.transform(upper_case_columns(P.distinct_persons(other, root))).select(
        "RECORD_ID", M.class1_probability("probability").alias("score_reloaded")
    )
    reloaded_path = workspace(spark, "income_bundle_reloaded_scores")
    b.write.mode("overwrite").parquet(reloaded_path)
    return a.join(spark.read.parquet(reloaded_path), "RECORD_ID").withColumnRenamed("RECORD_ID", "record_id")


def population_scoring_run(spark: SparkSession, root: str, processed_at: _dt.datetime | None = None) -> DataFrame:
    """Score a request population with the saved bundle and append the run to the score table by DATA_DT."""
    processed_at = processed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    model, meta = ensure_bundle(spark, root)
    requests = read_table(spark, root, "score_requests")
    snaps = P.person_snapshots(spark, root)
    keyed = requests.filter(F.col("customer_id").isNotNull())
    matched = keyed.join(snaps.drop("account_id"), ["customer_id", "snapshot_date"], "inner")
    unscored = requests.filter(F.col("customer_id").isNull()).withColumn("reason", F.lit("customer_id is NULL")).unionByName(
        keyed.join(snaps.select("customer_id", "snapshot_date"), ["customer_id", "snapshot_date"], "left_anti").withColumn(
            "reason", F.lit("no person snapshot")
        )
    )
    unscored.write.mode("overwrite").parquet(workspace(spark, "population_unscored"))
    scored = model.transform(upper_case_columns(matched)).select(
        "REQUEST_ID",
        F.col("SNAPSHOT_DATE").alias("DATA_DT"),
        "CUSTOMER_ID",
        "ACCOUNT_ID",
        prior_corrected(M.class1_probability("probability"), meta["train_prior"], POPULATION_PRIOR).alias("score"),
    )
    ranked = descending_ranks(scored, [])
    out = ranked.select(
        "REQUEST_ID",
        "DATA_DT",
        "CUSTOMER_ID",
        "ACCOUNT_ID",
        F.lit(f"{meta['name']}_v{meta['version']}").alias("MODEL_NAME"),
        F.col("score").alias("SCORE"),
        percentile_from_rank(F.col("rank"), F.col("n")).alias("PCTILE"),
        (quantile_bin_from_rank(F.col("rank"), F.col("n")) <= 20).cast("int").alias("PREDICT"),
        F.lit(processed_at).cast("timestamp_ntz").alias("PROCESSED_DTTM"),
    )
    return publish(out, workspace(spark, "score_table_runs"), "DATA_DT", append=True)


# --- models on the standard feature matrix --------------------------------------------------------

def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    df = P.distinct_persons(spark, root)
    fm = P.feature_matrix(df, P.fitted_preparation(df))
    return cut_lineage(fm.withColumn("features", array_to_vector("features")))


def _scored(model, df: DataFrame) -> DataFrame:
    return model.transform(df).select("record_id", "label", M.class1_probability("probability").alias("probability"))


def income_weighted_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression weighted by instance_weight on the prepared features; later snapshots scored."""
    fm = feature_matrix(spark, root)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.001).fit(
        fm.filter("is_train")
    )
    model.write().overwrite().save(workspace(spark, "income_weighted_logistic"))
    scored = _scored(model, fm.filter(~F.col("is_train")))
    return scored.select("record_id", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def tree_and_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A decision tree and a random forest on the prepared features, compared on the later snapshot."""
    fm = feature_matrix(spark, root)
    train, test = fm.filter("is_train"), fm.filter(~F.col("is_train"))
    rows = None
    for name, est in (
        ("decision_tree", DecisionTreeClassifier(labelCol="label", maxDepth=6, maxBins=128, seed=SEED)),
        ("random_forest", RandomForestClassifier(labelCol="label", numTrees=60, maxDepth=8, maxBins=128, seed=SEED)),
    ):
        scored = _scored(est.fit(train), test)
        auc = M.auc_of(scored, "probability")
        acc = scored.agg(F.avg(((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double")).alias("a"), F.count(F.lit(1)).alias("n")).first()
        row = spark.createDataFrame([(name, acc["a"], auc, acc["n"])], "model string, accuracy double, auc double, n bigint")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def stacked_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees first; their prediction and class probabilities extend the features of a logistic second stage."""
    fm = feature_matrix(spark, root)
    first_est = GBTClassifier(labelCol="label", maxIter=30, maxDepth=4, maxBins=128, seed=SEED)
    first_est.setPredictionCol("first_pred").setProbabilityCol("first_prob").setRawPredictionCol("first_raw")
    first = first_est.fit(fm.filter("is_train"))
    stage1 = first.transform(fm)
    extended = VectorAssembler(inputCols=["features", "first_pred", "first_prob"], outputCol="stacked").transform(stage1)
    second = LogisticRegression(
        featuresCol="stacked", labelCol="label", maxIter=100, regParam=0.02, elasticNetParam=1.0
    ).fit(extended.filter("is_train"))
    out = second.transform(extended.filter(~F.col("is_train")))
    p = M.class1_probability("probability")
    return out.select(
        "record_id", M.class1_probability("first_prob").alias("first_probability"), p.alias("probability"), (p > 0.5).cast("int").alias("prediction")
    )


def early_stopping_boosted(spark: SparkSession, root: str, max_rounds: int = 200, patience: int = 10) -> DataFrame:
    """Boosted trees with a validation loss per round; growth stops 10 rounds after the best, which is saved.

    The per-round loss is one distributed pass (``evaluateEachIteration``);
    MLlib's log loss is twice the mean cross-entropy, so it is halved.  The
    saved model is refitted to the best round: boosting is sequential and
    seeded, so its trees are the first trees of the longer run.
    """
    fm = feature_matrix(spark, root).filter("is_train")
    fm = fm.withColumn("_fit", P.bernoulli_flag("record_id", SEED, 0.85))
    fit, val = fm.filter("_fit"), fm.filter(~F.col("_fit"))
    grown = 0
    losses: list[float] = []
    rounds = min(50, max_rounds)
    while True:
        gbt = GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=3, stepSize=0.1, maxBins=128, seed=SEED)
        model = gbt.fit(fit)
        losses = [x / 2.0 for x in model.evaluateEachIteration(val)]
        best, last = M.patience_stop(losses, patience)
        grown = rounds
        if last < rounds or rounds >= max_rounds:
            break
        rounds = min(max_rounds, rounds * 4)
    best, last = M.patience_stop(losses, patience)
    GBTClassifier(labelCol="label", maxIter=best, maxDepth=3, stepSize=0.1, maxBins=128, seed=SEED).fit(fit).write().overwrite().save(
        workspace(spark, "income_early_stopped")
    )
    rows = [(r, float(losses[r - 1]), r == best) for r in range(1, min(last, grown) + 1)]
    return spark.createDataFrame(rows, "round int, val_loss double, is_best boolean")


def income_feature_importance_top_k(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top twenty one-hot design features by boosted-tree importance, with the source attribute of each."""
    onehot = P.person_onehot_features(spark, root)
    labels = P.person_label_binary(spark, root)
    data = onehot.join(labels, "record_id").withColumn("features", array_to_vector("features"))
    model = GBTClassifier(labelCol="label", maxIter=30, maxDepth=4, seed=SEED).fit(data)
    names = P.onehot_feature_names(spark, root)
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    ranked = sorted(((names[i], float(imp[i]) / total) for i in range(len(names))), key=lambda t: (-t[1], t[0]))[:k]
    rows = [(i + 1, n, v, n.split("#", 1)[0]) for i, (n, v) in enumerate(ranked)]
    out = spark.createDataFrame(rows, "rank int, feature string, importance double, source string")
    sources: list[str] = []
    for _, _, _, s in rows:
        if s not in sources:
            sources.append(s)
    spark.createDataFrame([(i + 1, s) for i, s in enumerate(sources)], "position int, source string").write.mode("overwrite").parquet(
        workspace(spark, "income_top_feature_sources")
    )
    return out


# --- model selection -----------------------------------------------------------------------------

def _folds(spark: SparkSession, root: str) -> DataFrame:
    return P.person_kfold_assign(spark, root)


def fold_means(estimator, grid: list[dict], evaluator, rows: DataFrame, order: list[int], k: int = 3, parallelism: int = 8) -> list[float]:
    """Mean metric over the ``k`` folds of ``rows`` (column ``fold``) for each parameter map of ``grid``.

    The fits of all folds share one pool and start in the given ``order`` of the maps. With the longest first,
    short fits fill the end and no fold waits for the slowest fit of the one before.
    """

    def score(task: tuple[int, int]) -> float:
        i, fold = task
        model = estimator.fit(rows.filter(F.col("fold") != fold), grid[i])
        return evaluator.evaluate(model.transform(rows.filter(F.col("fold") == fold)))

    tasks = [(i, fold) for i in order for fold in range(k)]
    with ThreadPool(parallelism) as pool:
        metrics = dict(zip(tasks, pool.map(inheritable_thread_target(rows.sparkSession)(score), tasks, chunksize=1)))
    return [float(np.mean([metrics[i, fold] for fold in range(k)])) for i in range(len(grid))]


def hyperparameter_search_cv(spark: SparkSession, root: str, seed: int = SEED, n_candidates: int = 10) -> DataFrame:
    """Randomised search over boosted-tree depth, rounds and learning rate with three-fold cross-validation."""
    fm = feature_matrix(spark, root).filter("is_train").join(_folds(spark, root), "record_id")
    fm = fm.select("features", "label", "fold").cache()  # read by every fit
    rng = random.Random(seed)
    gbt = GBTClassifier(labelCol="label", maxBins=128, seed=seed)
    grid = []
    for _ in range(n_candidates):
        depth = rng.choice([3, 5, 7])
        iters = rng.randint(20, 100)
        lr = math.exp(rng.uniform(math.log(0.01), math.log(0.3)))
        grid.append({gbt.maxDepth: depth, gbt.maxIter: iters, gbt.stepSize: lr})
    evaluator = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="probability", metricName="areaUnderROC", numBins=0
    )
    longest_first = sorted(range(n_candidates), key=lambda i: -grid[i][gbt.maxDepth] * grid[i][gbt.maxIter])
    rows = []
    for i, (pm, auc) in enumerate(zip(grid, fold_means(gbt, grid, evaluator, fm, longest_first))):
        text = f"maxDepth={pm[gbt.maxDepth]}, maxIter={pm[gbt.maxIter]}, stepSize={pm[gbt.stepSize]:.6f}"
        rows.append((i, text, auc))
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order)}
    gbt.fit(fm, grid[order[0][0]]).write().overwrite().save(workspace(spark, "income_best_gbt"))
    fm.unpersist()
    return spark.createDataFrame([(i, t, a, ranks[i]) for i, t, a in rows], "candidate_no int, params string, mean_auc double, rank int")


def winner_bundle(spark: SparkSession, root: str, preparation: str, estimator) -> PipelineModel:
    """Preparation and model refitted on all training rows as one pipeline applied to raw person rows."""
    df = P.distinct_persons(spark, root)
    train = df.filter(P.is_train_snapshot())
    if preparation == "ordinal":
        prep_stages = list(P.fitted_preparation(df).stages)
    else:
        imputed = P.person_constant_impute(spark, root)
        codes = prep.OrdinalEncoder(inputCols=P.CATEGORICAL, outputCols=[f"_c_{c}" for c in P.CATEGORICAL]).fit(imputed)
        prep_stages = [
            prep.ConstantImputer(textCols=P.CATEGORICAL, numberCols=P.MEASURES + ["instance_weight"]),
            codes,
            prep.OneHotArrayAssembler(
                numberCols=P.ONEHOT_NUMERIC,
                codeCols=[f"_c_{c}" for c in P.CATEGORICAL],
                sizes=[len(v) for v in codes.getOrDefault(codes.labels)],
                outputCol="features",
            ),
            prep.BinaryTarget(inputCol="income", outputCol="label"),
        ]
    return Pipeline(stages=[*prep_stages, prep.ArrayToVector(inputCol="features", outputCol="features_vec"), estimator]).fit(train)


def candidate_model_search(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Four model families on ordinal-coded and on one-hot features, scored by 3-fold mean AUC; the winner is saved."""
    train_ids = P.distinct_persons(spark, root).filter(P.is_train_snapshot()).select("record_id")
    ordinal = feature_matrix(spark, root).filter("is_train").select("record_id", "label", F.col("features").alias("ordinal"))
    onehot = P.person_onehot_features(spark, root).select("record_id", array_to_vector("features").alias("onehot"))
    data = cut_lineage(ordinal.join(onehot, "record_id").join(train_ids, "record_id").join(_folds(spark, root), "record_id"))
    families = {
        "logistic_regression": lambda fc: LogisticRegression(featuresCol=fc, labelCol="label", maxIter=50, regParam=0.01),
        "decision_tree": lambda fc: DecisionTreeClassifier(featuresCol=fc, labelCol="label", maxDepth=6, maxBins=128, seed=seed),
        "random_forest": lambda fc: RandomForestClassifier(featuresCol=fc, labelCol="label", numTrees=30, maxDepth=6, maxBins=128, seed=seed),
        "boosted_trees": lambda fc: GBTClassifier(featuresCol=fc, labelCol="label", maxIter=20, maxDepth=4, maxBins=128, seed=seed),
    }
    evaluator = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="probability", metricName="areaUnderROC", numBins=0
    )
    results = []
    for prep_name in ("ordinal", "onehot"):
        for fam, make in families.items():
            est = make(prep_name)
            cv = CrossValidator(estimator=est, estimatorParamMaps=ParamGridBuilder().build(), evaluator=evaluator, foldCol="fold", parallelism=8)
            auc = cv.fit(data).avgMetrics[0]
            results.append((f"{prep_name}+{fam}", float(auc), prep_name, fam))
    order = sorted(results, key=lambda r: (-r[1], r[0]))
    winner = order[0]
    bundle = winner_bundle(spark, root, winner[2], families[winner[3]]("features_vec"))
    M.save_bundle(
        spark,
        bundle,
        workspace(spark, "income_candidate_winner"),
        {"name": f"income_{winner[0]}", "version": MODEL_VERSION, "key": "record_id", "preparation": winner[2], "mean_auc": winner[1]},
    )
    ranks = {r[0]: i + 1 for i, r in enumerate(order)}
    return spark.createDataFrame([(c, a, ranks[c]) for c, a, _, _ in results], "candidate string, mean_auc double, rank int")
