"""Models that are fitted again as new person records arrive: one a month, and the tiers of customers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.jobs import income, persons
from kiln.jobs.scores import stored_scores
from kiln.operators import models, prep
from kiln.runtime import cut_lineage, run_folder, workspace

TIER_MODEL = "tier_softmax_v1"


def income_monthly_retrain(spark: SparkSession, root: str) -> DataFrame:
    """For each month but the first: a model fitted on all earlier months, saved as that month's version, and its AUC on the month.

    Preparation and model are fitted afresh, so nothing of the scored month or later reaches them.
    """
    rows = persons.distinct_persons(spark, root).withColumn("label", prep.binary_target(F.col("income")))
    rows = cut_lineage(income.upper_case_columns(rows.withColumn("build_month", F.date_format("snapshot_date", "yyyyMM"))))
    months = sorted(r[0] for r in rows.select("BUILD_MONTH").distinct().collect())
    report = []
    for month in months[1:]:
        train = rows.filter(F.col("BUILD_MONTH") < month)
        n_train, prior = train.agg(F.count("LABEL"), F.avg("LABEL")).first()
        forest = RandomForestClassifier(labelCol="LABEL", featuresCol="FEATURES", numTrees=50, maxDepth=8, maxBins=128, seed=income.SEED)
        model = income.gbt_preparation(forest).fit(train)
        about = {"name": "income_forest", "version": month, "build_month": month, "key": "RECORD_ID", "features": income.NUM_UP + income.CAT_UP, "train_prior": float(prior)}
        models.save_bundle(spark, model, workspace(spark, "income_monthly", month), about)
        scored = cut_lineage(model.transform(rows.filter(F.col("BUILD_MONTH") == month)).select("LABEL", models.class1_probability("probability").alias("p")))
        auc = models.auc_of(scored, "p", "LABEL")
        report.append((month, n_train, scored.count(), float(prior), None if auc is None else float(auc)))
    return spark.createDataFrame(report, "build_month string, n_train long, n_scored long, prior_train double, auc double")


def continued_probability(added: int, step: float) -> Column:
    """The boosted model's probability with its log odds moved by ``added`` trees; without any it stays as it is."""
    start = models.class1_probability("probability")
    moved = sum((F.col(f"added_{k}") for k in range(added)), F.lit(0.0)) * step
    return start / (start + (1 - start) * F.exp(-moved))


def add_trees(saved: PipelineModel, rows: DataFrame, trees: int, step: float) -> PipelineModel:
    """``saved`` followed by trees that each correct what it and the trees before leave of the labels of ``rows``.

    The trees order the codes of categories, since ``rows`` may hold some that ``saved`` has not seen.
    """
    stages = list(saved.stages)
    seen = cut_lineage(saved.transform(rows))
    for k in range(trees):
        left = seen.withColumn("left", F.col("LABEL") - continued_probability(k, step))
        tree = DecisionTreeRegressor(
            labelCol="left", featuresCol="RAW_FEATURES", predictionCol=f"added_{k}", maxDepth=3, maxBins=128, minInstancesPerNode=20, seed=income.SEED).fit(left)
        seen = cut_lineage(tree.transform(seen))
        stages.append(tree)
    return PipelineModel(stages)


def income_trees_continue(spark: SparkSession, root: str, trees: int = 5, step: float = 0.5) -> DataFrame:
    """Probabilities of all records after the second month: by the first month's model, and by the same with trees added for the second.

    Both are saved as versions of their own, and the second starts from the saved first one.
    With fewer than three months there is nothing to score.
    """
    rows = persons.distinct_persons(spark, root).withColumn("label", prep.binary_target(F.col("income")))
    rows = cut_lineage(income.upper_case_columns(rows.withColumn("build_month", F.date_format("snapshot_date", "yyyyMM"))))
    months = sorted(r[0] for r in rows.select("BUILD_MONTH").distinct().collect())
    if len(months) < 3:
        return spark.createDataFrame([], "record_id long, start_probability double, continued_probability double")
    folder = run_folder(spark, "income_trees")
    about = {"name": "income_trees", "key": "RECORD_ID", "features": income.NUM_UP + income.CAT_UP, "step": step}
    start = income.gbt_preparation().fit(rows.filter(F.col("BUILD_MONTH") == months[0]))
    models.save_bundle(spark, start, f"{folder}/{months[0]}", {**about, "version": months[0], "added": 0})

    saved, _ = models.load_bundle(spark, f"{folder}/{months[0]}")
    continued = add_trees(saved, rows.filter(F.col("BUILD_MONTH") == months[1]), trees, step)
    models.save_bundle(spark, continued, f"{folder}/{months[1]}", {**about, "version": months[1], "added": trees})
    scored = continued.transform(rows.filter(F.col("BUILD_MONTH") > months[1]))
    return scored.select(
        F.col("RECORD_ID").alias("record_id"), models.class1_probability("probability").alias("start_probability"),
        continued_probability(trees, step).alias("continued_probability"))


def known_tiers(spark: SparkSession, root: str) -> DataFrame:
    """(record_id, tier) of the records whose stored labels agree."""
    stored = stored_scores(spark, root, (F.col("model_name") == TIER_MODEL) & F.col("label").isNotNull())
    tiers = stored.groupBy("record_id").agg(F.min("label").alias("tier"), F.max("label").alias("other"))
    return tiers.filter(F.col("tier") == F.col("other")).select("record_id", "tier")


def tier_softmax_retrain(spark: SparkSession, root: str, before: dt.date = persons.TRAIN_BEFORE) -> DataFrame:
    """Probability of each tier for every record from ``before`` on, by a softmax regression on the earlier labelled ones.

    The model is saved with its list of tiers.
    """
    rows = persons.distinct_persons(spark, root)
    matrix = persons.feature_matrix(rows, persons.fitted_preparation(rows)).withColumn("features", array_to_vector("features"))
    dated = matrix.join(rows.select("record_id", "snapshot_date"), "record_id").select("record_id", "snapshot_date", "features")
    train = cut_lineage(dated.filter(F.col("snapshot_date") < before).join(known_tiers(spark, root), "record_id"))
    tiers = sorted(r.tier for r in train.select("tier").distinct().collect())
    place = F.array_position(F.array(*map(F.lit, tiers)), F.col("tier")) - 1
    model = LogisticRegression(labelCol="place", family="multinomial", regParam=0.001, maxIter=100).fit(train.withColumn("place", place.cast("double")))
    folder = workspace(spark, "tier_softmax_model")
    model.write().overwrite().save(f"{folder}/model")
    spark.createDataFrame(list(enumerate(tiers)), "place int, tier int").write.mode("overwrite").parquet(f"{folder}/tiers")
    scored = model.transform(dated.filter(F.col("snapshot_date") >= before)).select("record_id", vector_to_array("probability").alias("probs"))
    best = F.array_position("probs", F.array_max("probs")).cast("int")
    return scored.select("record_id", "probs", F.element_at(F.array(*map(F.lit, tiers)), best).cast("int").alias("prediction"))
