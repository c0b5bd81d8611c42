"""Person-record preparation jobs: labels, imputation, encoders, scalers, splits and keyed tables.

``persons`` holds census-style records, one per customer and monthly
snapshot; rows equal in ``record_id`` are copies.  Categorical values keep
their leading space and ``' ?'`` is a category, not a gap.
"""

from __future__ import annotations

import datetime as _dt
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.hashing import seeded_uniform
from kiln.operators import prep
from kiln.operators.scoring import prior_corrected, quantile_bin_from_rank, descending_ranks
from kiln.plans.ordering import random_positions
from kiln.runtime import read_table, workspace

CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "gender", "native_country"]
MEASURES = [
    "age",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "wage_per_hour",
    "dividends_from_stocks",
    "weeks_worked_in_year",
]
ZSCORE_COLUMNS = MEASURES + ["instance_weight"]
ONEHOT_NUMERIC = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
KEYS = ["record_id", "customer_id", "account_id", "snapshot_date"]
TRAIN_BEFORE = _dt.date(2024, 3, 1)
DEFAULT_SEED = 42


def distinct_persons(spark: SparkSession, root: str) -> DataFrame:
    """``persons`` with one row per record_id (repeated deliveries are copies)."""
    return read_table(spark, root, "persons").dropDuplicates(["record_id"])


# --- labels and imputation ------------------------------------------------------------------

PERSON_LABEL_BINARY_SQL = r"""
SELECT DISTINCT ON (record_id) record_id,
       CAST(CASE WHEN regexp_replace(regexp_replace(income, '^\s+|\s+$', '', 'g'), '\.$', '') = '<=50K'
            THEN 0 ELSE 1 END AS INTEGER) AS label
FROM persons
"""


def person_label_binary(spark: SparkSession, root: str) -> DataFrame:
    """Binary income target: the low-income label is 0, every other value (NULL included) is 1."""
    df = distinct_persons(spark, root)
    return df.select("record_id", prep.binary_target(F.col("income")).alias("label"))


def _impute_sql_select(cols: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in cols:
        if kind == "string":
            parts.append(f"coalesce({name}, 'NA') AS {name}")
        elif kind == "double":
            parts.append(f"CASE WHEN {name} IS NULL OR isnan({name}) THEN 0.0 ELSE {name} END AS {name}")
        else:
            parts.append(name)
    return ", ".join(parts)


_PERSON_COLUMNS = [
    ("record_id", "key"),
    ("customer_id", "key"),
    ("account_id", "key"),
    ("snapshot_date", "key"),
    ("age", "double"),
    ("workclass", "string"),
    ("education", "string"),
    ("education_num", "double"),
    ("marital_status", "string"),
    ("occupation", "string"),
    ("relationship", "string"),
    ("race", "string"),
    ("gender", "string"),
    ("capital_gain", "double"),
    ("capital_loss", "double"),
    ("hours_per_week", "double"),
    ("native_country", "string"),
    ("wage_per_hour", "double"),
    ("dividends_from_stocks", "double"),
    ("weeks_worked_in_year", "double"),
    ("instance_weight", "double"),
    ("income", "string"),
]

PERSON_CONSTANT_IMPUTE_SQL = f"""
SELECT {_impute_sql_select(_PERSON_COLUMNS)} FROM (SELECT DISTINCT ON (record_id) * FROM persons)
"""


def person_constant_impute(spark: SparkSession, root: str) -> DataFrame:
    """Constant imputation: NULL text becomes 'NA', NULL or NaN numbers become 0; keys pass unchanged."""
    df = distinct_persons(spark, root)
    imputer = prep.ConstantImputer(
        textCols=prep.string_columns(df, exclude=KEYS), numberCols=prep.double_columns(df, exclude=KEYS)
    )
    return imputer.transform(df)


def imputed_persons(spark: SparkSession, root: str) -> DataFrame:
    return person_constant_impute(spark, root)


# --- encoders ---------------------------------------------------------------------------------

def _vocab_sql(cols: list[str], source: str) -> str:
    unions = " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS value FROM {source}" for c in cols)
    return (
        f"vocab AS (SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY CAST(value AS BLOB)) - 1 AS INTEGER) AS code "
        f"FROM (SELECT DISTINCT col, value FROM ({unions}) WHERE value IS NOT NULL))"
    )


def _code_joins(cols: list[str], alias: str, suffix: str, unknown_size: bool) -> tuple[str, str]:
    selects, joins = [], []
    for i, c in enumerate(cols):
        v = f"v{i}"
        if unknown_size:
            selects.append(
                f"CAST(coalesce({v}.code, (SELECT count(*) FROM vocab WHERE col = '{c}')) AS INTEGER) AS {c}{suffix}"
            )
        else:
            selects.append(f"{v}.code AS {c}{suffix}")
        joins.append(f"LEFT JOIN vocab {v} ON {v}.col = '{c}' AND {v}.value = {alias}.{c}")
    return ", ".join(selects), " ".join(joins)


_IMPUTED = "(SELECT DISTINCT ON (record_id) record_id, snapshot_date, " + ", ".join(
    f"coalesce({c}, 'NA') AS {c}" for c in CATEGORICAL
) + ", " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in MEASURES + ["instance_weight"]
) + ", income FROM persons)"

_sel, _joins = _code_joins(CATEGORICAL, "p", "_code", False)
PERSON_ORDINAL_ENCODE_SQL = f"""
WITH imp AS {_IMPUTED}, {_vocab_sql(CATEGORICAL, 'imp')}
SELECT p.record_id, {_sel} FROM imp p {_joins}
"""


def person_ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each categorical attribute as a 0-based code in code-point order of its distinct values.

    The vocabulary table (column, value, code) is written next to the run and joined, whatever its size.
    """
    df = imputed_persons(spark, root)
    path = workspace(spark, "person_ordinal_vocabulary")
    prep.ordinal_vocabularies(df, CATEGORICAL).write.mode("overwrite").parquet(path)
    coded = prep.ordinal_codes_by_join(df, CATEGORICAL, spark.read.parquet(path), unknown_size=False)
    return coded.select("record_id", *[f"{c}_code" for c in CATEGORICAL])


def person_frequency_lookup(spark: SparkSession, root: str, max_tokens: int = 5) -> DataFrame:
    """Frequency-ranked ids per categorical attribute, at most ``max_tokens`` ids with 0 as out-of-vocabulary."""
    df = distinct_persons(spark, root)
    model = prep.FrequencyEncoder(
        inputCols=CATEGORICAL, outputCols=[f"{c}_id" for c in CATEGORICAL], maxTokens=max_tokens
    ).fit(df)
    return model.transform(df).select("record_id", *[f"{c}_id" for c in CATEGORICAL])


def _freq_sql(cols: list[str], k: int) -> str:
    unions = " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS value FROM p" for c in cols)
    sel = ", ".join(f"CAST(coalesce(f{i}.id, 0) AS INTEGER) AS {c}_id" for i, c in enumerate(cols))
    joins = " ".join(f"LEFT JOIN top f{i} ON f{i}.col = '{c}' AND f{i}.value = p.{c}" for i, c in enumerate(cols))
    return f"""
WITH p AS (SELECT DISTINCT ON (record_id) * FROM persons),
cnt AS (SELECT col, value, count(*) AS n FROM ({unions}) WHERE value IS NOT NULL GROUP BY 1, 2),
top AS (SELECT * FROM (SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY n DESC, CAST(value AS BLOB)) AS id
        FROM cnt) WHERE id <= {k - 1})
SELECT p.record_id, {sel} FROM p {joins}
"""


PERSON_FREQUENCY_LOOKUP_SQL = _freq_sql(CATEGORICAL, 5)


def person_onehot_features(spark: SparkSession, root: str) -> DataFrame:
    """Wide design vector: five numeric attributes, then one-hot blocks of the eight categoricals, no level dropped."""
    df = imputed_persons(spark, root)
    model = prep.OrdinalEncoder(inputCols=CATEGORICAL, outputCols=[f"_c_{c}" for c in CATEGORICAL]).fit(df)
    sizes = [len(v) for v in model.getOrDefault(model.labels)]
    coded = model.transform(df)
    numbers = F.array(*[F.col(c).cast("double") for c in ONEHOT_NUMERIC])
    blocks = prep.one_hot_blocks([F.col(f"_c_{c}") for c in CATEGORICAL], sizes)
    width = len(ONEHOT_NUMERIC) + sum(sizes)
    return coded.select("record_id", F.concat(numbers, blocks).alias("features"), F.lit(width).alias("width"))


def onehot_feature_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the one-hot design columns: numeric names, then ``column#value`` per slot."""
    df = imputed_persons(spark, root)
    model = prep.OrdinalEncoder(inputCols=CATEGORICAL).fit(df)
    names = list(ONEHOT_NUMERIC)
    for c, vocab in zip(CATEGORICAL, model.getOrDefault(model.labels)):
        names += [f"{c}#{v}" for v in vocab]
    return names


# --- scalers ----------------------------------------------------------------------------------

def _zscore_sql(cols: list[str]) -> str:
    stats = ", ".join(
        f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS m_{c}, "
        f"coalesce(nullif(stddev_pop(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0), 1) AS s_{c}"
        for c in cols
    )
    sel = ", ".join(f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END - m_{c}) / s_{c} AS {c}" for c in cols)
    return f"""
WITH p AS (SELECT DISTINCT ON (record_id) * FROM persons), st AS (SELECT {stats} FROM p)
SELECT record_id, {sel} FROM p, st
"""


PERSON_ZSCORE_SQL = _zscore_sql(ZSCORE_COLUMNS)


def person_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric attribute standardised with its mean and population deviation; gaps stay NULL."""
    df = distinct_persons(spark, root)
    model = prep.PopulationScaler(inputCols=ZSCORE_COLUMNS).fit(df)
    return model.transform(df).select("record_id", *ZSCORE_COLUMNS)


# --- the standard preparation -----------------------------------------------------------------

def preparation_pipeline() -> Pipeline:
    """Drop keys, impute constants, ordinal-encode categories, standardise numbers, assemble ``features``.

    Unseen categories get the vocabulary size as their code.
    """
    return Pipeline(
        stages=[
            prep.ConstantImputer(textCols=CATEGORICAL, numberCols=MEASURES + ["instance_weight"]),
            prep.OrdinalEncoder(inputCols=CATEGORICAL, outputCols=[f"{c}_code" for c in CATEGORICAL], handleUnknown="size"),
            prep.PopulationScaler(inputCols=MEASURES, outputCols=[f"{c}_z" for c in MEASURES]),
            prep.ArrayAssembler(inputCols=[f"{c}_z" for c in MEASURES] + [f"{c}_code" for c in CATEGORICAL], outputCol="features"),
            prep.BinaryTarget(inputCol="income", outputCol="label"),
        ]
    )


def is_train_snapshot(col: str = "snapshot_date") -> F.Column:
    return F.col(col) < F.lit(TRAIN_BEFORE)


def fitted_preparation(df: DataFrame) -> PipelineModel:
    return preparation_pipeline().fit(df.filter(is_train_snapshot()))


def feature_matrix(df: DataFrame, model: PipelineModel) -> DataFrame:
    out = model.transform(df)
    return out.select(
        "record_id",
        is_train_snapshot().alias("is_train"),
        "features",
        "label",
        F.col("instance_weight").cast("double").alias("weight"),
    )


def person_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Standard preparation fitted on snapshots before March 2024 and applied to every record.

    The fitted preparation is saved so it can be applied to new rows.
    """
    df = distinct_persons(spark, root)
    model = fitted_preparation(df)
    model.write().overwrite().save(workspace(spark, "person_preparation"))
    return feature_matrix(df, model)


def _feature_matrix_sql() -> str:
    tr = "(SELECT * FROM imp WHERE snapshot_date < DATE '2024-03-01')"
    stats = ", ".join(f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}" for c in MEASURES)
    sel_codes, joins = _code_joins(CATEGORICAL, "p", "_code", True)
    codes = ", ".join(f"CAST({c}_code AS DOUBLE)" for c in CATEGORICAL)
    nums = ", ".join(f"(p.{c} - m_{c}) / s_{c}" for c in MEASURES)
    return f"""
WITH imp AS {_IMPUTED}, {_vocab_sql(CATEGORICAL, tr)},
st AS (SELECT {stats} FROM {tr}),
coded AS (SELECT p.*, {sel_codes} FROM imp p {joins})
SELECT record_id, snapshot_date < DATE '2024-03-01' AS is_train,
       [{nums}, {codes}] AS features,
       CAST(CASE WHEN regexp_replace(regexp_replace(income, '^\\s+|\\s+$', '', 'g'), '\\.$', '') = '<=50K'
            THEN 0 ELSE 1 END AS INTEGER) AS label,
       instance_weight AS weight
FROM coded p, st
"""


PERSON_FEATURE_MATRIX_SQL = _feature_matrix_sql()


# --- splits -----------------------------------------------------------------------------------

def _with_count(df: DataFrame) -> DataFrame:
    n = df.groupBy().agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    # a one-row table broadcast on a constant key
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(n), "_one").drop("_one")


def exact_split(df: DataFrame, key: str, seed: int, test_fraction: float = 0.2, validation_fraction: float = 0.2) -> DataFrame:
    """Segments of exact sizes: ceil(f * n) test, then ceil(f * rest) validation, the rest train.

    Positions come from a seeded random permutation of the keys, so every
    subset of those sizes is equally likely and nothing depends on partitioning.
    """
    ranked = _with_count(random_positions(df, [key], seed))
    n_test = F.ceil(F.col("_n") * F.lit(test_fraction))
    n_val = F.ceil((F.col("_n") - n_test) * F.lit(validation_fraction))
    seg = (
        F.when(F.col("_pos") < n_test, "test")
        .when(F.col("_pos") < n_test + n_val, "validation")
        .otherwise("train")
    )
    return ranked.withColumn("segment", seg).drop("_pos", "_n")


def person_exact_split(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct records split at random into train, validation and test of exact nested 64/16/20 sizes."""
    df = distinct_persons(spark, root).select("record_id")
    return exact_split(df, "record_id", seed).select("record_id", "segment")


def bernoulli_flag(key: str, seed: int, p: float) -> F.Column:
    """True with probability ``p``, independently per key and fixed by the seed."""
    return seeded_uniform(seed, key) <= F.lit(p)


def person_bernoulli_split(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, p: float = 0.85) -> DataFrame:
    """Each record goes to train with probability 0.85, independently and reproducibly."""
    df = distinct_persons(spark, root).select("record_id")
    return df.select("record_id", bernoulli_flag("record_id", seed, p).alias("is_train"))


def kfold_assign(df: DataFrame, key: str, seed: int, k: int = 3) -> DataFrame:
    """Folds 0..k-1 from a random permutation: sizes differ by at most one, larger folds first."""
    return random_positions(df, [key], seed).withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_pos")


def person_kfold_assign(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, k: int = 3) -> DataFrame:
    """Distinct records assigned to three cross-validation folds at random."""
    return kfold_assign(distinct_persons(spark, root).select("record_id"), "record_id", seed, k).select("record_id", "fold")


def sample_holdout(df: DataFrame, key: str, seed: int, fraction: float = 0.2) -> DataFrame:
    """Exactly round-half-even(fraction * n) keys drawn as 'validation'; the complement is 'train'."""
    ranked = _with_count(random_positions(df, [key], seed))
    k = F.bround(F.col("_n") * F.lit(fraction), 0)
    return ranked.withColumn("segment", F.when(F.col("_pos") < k, "validation").otherwise("train")).drop("_pos", "_n")


def person_sample_holdout(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, fraction: float = 0.2) -> DataFrame:
    """A random fifth of distinct records held out for validation, the exact rest for training."""
    return sample_holdout(distinct_persons(spark, root).select("record_id"), "record_id", seed, fraction).select(
        "record_id", "segment"
    )


def training_batches(df: DataFrame, key: str, seed: int, epochs: int, batch_size: int) -> DataFrame:
    """Every row once per epoch in a fresh seeded order; position p goes to batch p div size, slot p mod size."""
    per_epoch = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    ranked = random_positions(per_epoch, ["epoch", key], seed, group_cols=["epoch"])
    return ranked.withColumns(
        {
            "epoch": F.col("epoch").cast("int"),
            "batch_id": F.floor(F.col("_pos") / batch_size).cast("int"),
            "slot": (F.col("_pos") % batch_size).cast("int"),
        }
    ).drop("_pos")


def training_batches_export(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, epochs: int = 3, batch_size: int = 32
) -> DataFrame:
    """Prepared training rows as shuffled fixed-size batches, a fresh shuffle per epoch, one folder per epoch."""
    df = distinct_persons(spark, root)
    matrix = feature_matrix(df, fitted_preparation(df)).filter("is_train")
    batches = training_batches(matrix, "record_id", seed, epochs, batch_size).select(
        "epoch", "batch_id", "slot", "record_id", "features", "label", "weight"
    )
    path = workspace(spark, "training_batches")
    ordered = batches.repartitionByRange("epoch", "batch_id", "slot").sortWithinPartitions("epoch", "batch_id", "slot")
    ordered.write.mode("overwrite").partitionBy("epoch").parquet(path)
    return spark.read.schema(batches.schema).parquet(path).select(batches.columns)


# --- keyed tables and the scoring population ---------------------------------------------------

PERSON_SNAPSHOT_COLUMNS = ["customer_id", "snapshot_date", "record_id", "account_id"] + [
    c for c, _ in _PERSON_COLUMNS if c not in KEYS
]


def snapshot_table(df: DataFrame) -> DataFrame:
    """One row per (customer_id, snapshot_date): the record with the largest record_id."""
    keyed = df.filter(F.col("customer_id").isNotNull() & F.col("snapshot_date").isNotNull())
    others = [c for c in PERSON_SNAPSHOT_COLUMNS if c not in ("customer_id", "snapshot_date")]
    best = keyed.groupBy("customer_id", "snapshot_date").agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col("record_id")).alias("_r")
    )
    return best.select("customer_id", "snapshot_date", *[F.col(f"_r.{c}").alias(c) for c in others])


class DuplicateKeyError(RuntimeError):
    """A table that must be keyed holds a key twice."""


def publish_keyed(df: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Write ``df`` to ``path`` after checking that ``keys`` are unique; return the published table."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"key {keys} repeats: {dup[0].asDict()}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


PERSON_SNAPSHOT_TABLE_SQL = f"""
SELECT {', '.join(PERSON_SNAPSHOT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY record_id DESC) AS rn
  FROM (SELECT DISTINCT ON (record_id) * FROM persons)
  WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL) WHERE rn = 1
"""


def person_snapshot_table(spark: SparkSession, root: str) -> DataFrame:
    """The person feature table keyed by (customer_id, snapshot_date), verified unique and written."""
    table = snapshot_table(distinct_persons(spark, root))
    return publish_keyed(table, ["customer_id", "snapshot_date"], workspace(spark, "person_snapshot_table"))


CHOSEN_FEATURES = ["age", "education_num", "capital_gain", "hours_per_week", "marital_status", "occupation"]


def feature_join(requests: DataFrame, snapshots: DataFrame, features: list[str]) -> DataFrame:
    """Match each request to the snapshot of the same customer and date; keep the chosen features only."""
    req = requests.filter(F.col("customer_id").isNotNull())
    snap = snapshots.select("customer_id", "snapshot_date", "record_id", *features)
    return req.join(snap, ["customer_id", "snapshot_date"], "inner").select(
        "request_id", "customer_id", "account_id", "snapshot_date", "brand", "record_id", *features
    )


POPULATION_FEATURE_JOIN_SQL = f"""
WITH snap AS ({PERSON_SNAPSHOT_TABLE_SQL})
SELECT r.request_id, r.customer_id, r.account_id, r.snapshot_date, r.brand, s.record_id,
       {', '.join('s.' + c for c in CHOSEN_FEATURES)}
FROM score_requests r JOIN snap s ON s.customer_id = r.customer_id AND s.snapshot_date = r.snapshot_date
"""


def person_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_table(distinct_persons(spark, root))


def population_feature_join(spark: SparkSession, root: str) -> DataFrame:
    """Features of the scoring population: each request matched to its customer's snapshot of that date."""
    requests = read_table(spark, root, "score_requests")
    return feature_join(requests, person_snapshots(spark, root), CHOSEN_FEATURES)


# --- fixed lookups and fixed-weight scores -----------------------------------------------------

INCOME_LABELS = [" <=50K", " >50K"]  # the raw income labels, id = position


class RejectedRowsError(RuntimeError):
    """Rows fell outside a fixed vocabulary; they were written to the rejects output."""


def fixed_label_lookup(
    df: DataFrame, col: str, labels: list[str], out_col: str, rejects_path: str | None, fail_on_reject: bool = True
) -> DataFrame:
    """Map ``col`` through a fixed label list compared exactly; other values are rejected.

    Rejected rows are written with their raw value to ``rejects_path``; with
    ``fail_on_reject`` the call raises :class:`RejectedRowsError` afterwards.
    """
    mapping = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(i))])
    coded = df.withColumn(out_col, F.element_at(mapping, F.col(col)).cast("int"))
    rejected = coded.filter(F.col(out_col).isNull())
    if rejects_path is not None:
        rejected.select(*[c for c in df.columns], F.lit("not in the label list").alias("reason")).write.mode(
            "overwrite"
        ).parquet(rejects_path)
        n_rejected = df.sparkSession.read.parquet(rejects_path).count()
        if n_rejected and fail_on_reject:
            raise RejectedRowsError(f"{n_rejected} rows have a {col} outside {labels}; see {rejects_path}")
    return coded.filter(F.col(out_col).isNotNull())


PERSON_FIXED_LABEL_LOOKUP_SQL = """
SELECT record_id, CAST(CASE income WHEN ' <=50K' THEN 0 WHEN ' >50K' THEN 1 END AS INTEGER) AS label_id
FROM (SELECT DISTINCT ON (record_id) * FROM persons) WHERE income IN (' <=50K', ' >50K')
"""


def person_fixed_label_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Raw income label to ids with the fixed list; records outside it go to the rejects output.

    The table's labels include variants with a trailing '.', so this job
    writes them as rejects and returns the accepted records; the strict
    library call raises instead.
    """
    df = distinct_persons(spark, root)
    out = fixed_label_lookup(df, "income", INCOME_LABELS, "label_id", workspace(spark, "person_label_rejects"), False)
    return out.select("record_id", "label_id")


FIXED_WEIGHTS = {"age": 0.6, "education_num": 0.9, "capital_gain": 0.4, "hours_per_week": 0.3, "weeks_worked_in_year": 0.2}
FIXED_BIAS = -1.1


def person_fixed_weight_score(spark: SparkSession, root: str) -> DataFrame:
    """Fixed logistic score on standardised attributes, prior-corrected, with the top fifth selected."""
    z = person_zscore(spark, root)
    lin = F.lit(FIXED_BIAS)
    for c, w in FIXED_WEIGHTS.items():
        lin = lin + F.lit(w) * F.coalesce(F.col(c), F.lit(0.0))
    scored = z.select("record_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-lin))).alias("p"))
    scored = scored.withColumn("score", prior_corrected(F.col("p"), 0.24, 0.10))
    ranked = descending_ranks(scored, [])
    return ranked.select(
        "record_id",
        "p",
        "score",
        quantile_bin_from_rank(F.col("rank"), F.col("n")).alias("bin"),
        (quantile_bin_from_rank(F.col("rank"), F.col("n")) <= 20).cast("int").alias("selected"),
    )


def _fixed_weight_sql() -> str:
    stats = ", ".join(
        f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS m_{c}, "
        f"coalesce(nullif(stddev_pop(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0), 1) AS s_{c}"
        for c in FIXED_WEIGHTS
    )
    lin = " + ".join(
        f"{w} * coalesce((CASE WHEN isnan({c}) THEN NULL ELSE {c} END - m_{c}) / s_{c}, 0.0)" for c, w in FIXED_WEIGHTS.items()
    )
    return f"""
WITH p AS (SELECT DISTINCT ON (record_id) * FROM persons), st AS (SELECT {stats} FROM p),
s AS (SELECT record_id, 1.0 / (1.0 + exp(-({FIXED_BIAS} + {lin}))) AS p FROM p, st),
c AS (SELECT record_id, p, round((p * 0.1 / 0.24) / ((p * 0.1 / 0.24) + (1 - p) * 0.9 / 0.76), 6) AS score FROM s),
r AS (SELECT *, rank() OVER (ORDER BY score DESC) AS rnk, count(*) OVER () AS n FROM c),
b AS (SELECT *, CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (100 * (rnk - 1) + n - 2) // (n - 1)) END AS INTEGER) AS bin FROM r)
SELECT record_id, p, score, bin, CAST(bin <= 20 AS INTEGER) AS selected FROM b
"""


PERSON_FIXED_WEIGHT_SCORE_SQL = _fixed_weight_sql()


# --- random Fourier features and category vectors ----------------------------------------------

def rff_parameters(seed: int, dim_in: int, dim_out: int, gamma: float) -> tuple[np.ndarray, np.ndarray]:
    """W (dim_out x dim_in, normal with variance 2 * gamma) and b (uniform on [0, 2 pi)), drawn once from the seed."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dim_out, dim_in))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dim_out)
    return w, b


def random_fourier_features(df: DataFrame, vector_col: str, out_col: str, seed: int, dim: int, gamma: float) -> DataFrame:
    """``sqrt(2 / D) * cos(W x + b)`` per row; Arrow batches go through one matrix product each."""
    from pyspark.sql.functions import pandas_udf

    sample = df.select(F.size(vector_col)).first()
    dim_in = int(sample[0]) if sample else 0
    w, b = rff_parameters(seed, dim_in, dim, gamma)
    scale = math.sqrt(2.0 / dim)

    @pandas_udf(T.ArrayType(T.DoubleType()))
    def rff(vectors: pd.Series) -> pd.Series:
        x = np.stack([np.asarray(v, dtype=float) for v in vectors]) if len(vectors) else np.zeros((0, dim_in))
        z = scale * np.cos(x @ w.T + b)
        return pd.Series(list(z))

    return df.withColumn(out_col, rff(F.col(vector_col)))


def person_random_fourier_features(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, dim: int = 2000, gamma: float = 0.1
) -> DataFrame:
    """Random Fourier features of the eight standardised measures (training statistics), approximating a Gaussian kernel."""
    df = distinct_persons(spark, root)
    model = fitted_preparation(df)
    z = model.transform(df).select(
        "record_id", F.array(*[F.coalesce(F.col(f"{c}_z"), F.lit(0.0)) for c in MEASURES]).alias("x")
    )
    return random_fourier_features(z, "x", "rff", seed, dim, gamma).select("record_id", "rff")


def category_vector_table(vocab: DataFrame, seed: int, width: int | None = None) -> DataFrame:
    """An initial vector per (column, value): seeded uniform entries in [-0.05, 0.05).

    The width is fixed, or ``floor(sqrt(k))`` for a column with k values.
    """
    sizes = vocab.groupBy("column").agg(F.count(F.lit(1)).alias("_k"))
    v = vocab.join(sizes, "column")
    w = F.lit(width) if width else F.greatest(F.lit(1), F.floor(F.sqrt(F.col("_k"))).cast("int"))
    v = v.withColumn("_w", w)
    vec = F.transform(
        F.sequence(F.lit(0), F.col("_w") - 1),
        lambda i: (seeded_uniform(seed, F.col("column"), F.col("value"), i) - F.lit(0.5)) * F.lit(0.1),
    )
    return v.select("column", "value", "code", vec.cast("array<float>").alias("vector"))


def embed_categories(df: DataFrame, key: str, cols: list[str], vectors: DataFrame) -> DataFrame:
    """Replace each categorical column by the vector of its value; unknown values get zeros."""
    long = df.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("p"))
    long = long.select(key, "p.column", "p.value")
    widths = vectors.groupBy("column").agg(F.max(F.size("vector")).alias("_w"))
    joined = long.join(vectors.select("column", "value", "vector"), ["column", "value"], "left").join(widths, "column", "left")
    filled = joined.withColumn(
        "vector", F.coalesce(F.col("vector"), F.array_repeat(F.lit(0.0).cast("float"), F.col("_w")))
    )
    wide = filled.groupBy(key).pivot("column", cols).agg(F.first("vector"))
    return wide.select(key, *[F.col(c).alias(f"{c}_vec") for c in cols])


def person_category_embedding_lookup(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each categorical attribute replaced by a dense vector of width floor(sqrt(k)) from a per-category table."""
    df = imputed_persons(spark, root)
    model = prep.OrdinalEncoder(inputCols=CATEGORICAL).fit(df.filter(is_train_snapshot()))
    vocab = spark.createDataFrame(model.vocabulary_rows(), "column string, value string, code int")
    vectors = category_vector_table(vocab, seed)
    vectors.write.mode("overwrite").parquet(workspace(spark, "person_category_vectors"))
    return embed_categories(df, "record_id", CATEGORICAL, vectors)


# --- delimited input ---------------------------------------------------------------------------

PERSONS_SCHEMA = T.StructType(
    [
        T.StructField(name, {"key": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}[kind], True)
        if name != "snapshot_date"
        else T.StructField(name, T.DateType(), True)
        for name, kind in _PERSON_COLUMNS
    ]
)


class MalformedLineError(RuntimeError):
    """A delimited line did not have the declared number of fields."""


def read_persons_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read person records from comma-separated text with the declared schema.

    Empty numeric, weight and target fields become 0 and empty text 'NA';
    empty key fields stay NULL; leading spaces are kept.  A line with the
    wrong number of fields fails the read (FAILFAST).
    """
    raw = (
        spark.read.schema(PERSONS_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    strings = [c for c, k in _PERSON_COLUMNS if k == "string"]
    doubles = [c for c, k in _PERSON_COLUMNS if k == "double"]
    return raw.withColumns(
        {**{c: F.coalesce(F.col(c), F.lit("NA")) for c in strings}, **{c: F.coalesce(F.col(c), F.lit(0.0)) for c in doubles}}
    )


def write_persons_csv(df: DataFrame, path: str) -> None:
    """Write person rows as quoted comma-separated text with a header; NULL is an empty field."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
