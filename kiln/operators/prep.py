"""Tabular preparation as persistable ``pyspark.ml`` stages.

Fitted statistics (means, divisors, vocabularies) live in stage params, so a
fitted ``PipelineModel`` can be saved, loaded on another cluster and applied to
new rows.  Every statistics pass is one aggregate over all columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fitted vocabularies travel with the model to every executor; larger ones belong in a join.
MAX_VOCABULARY = 1_000_000

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def double_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name not in exclude]


def missing_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(~F.isnan(c), c)


def fill_constant(df: DataFrame, string_cols: Sequence[str], numeric_cols: Sequence[str], text: str = "NA", number: float = 0.0) -> DataFrame:
    """NULL text becomes ``text``; NULL or NaN numbers become ``number``; all else passes unchanged."""
    repl = {c: F.coalesce(F.col(c), F.lit(text)) for c in string_cols}
    repl.update({c: F.coalesce(missing_to_null(F.col(c)), F.lit(number).cast(df.schema[c].dataType)) for c in numeric_cols})
    return df.withColumns(repl)


def binary_target(raw: Column, zero_value: str = "<=50K") -> Column:
    """0 when the trimmed label, less one trailing '.', equals ``zero_value``; 1 for everything else, NULL included."""
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    cleaned = F.regexp_replace(trimmed, r"\.$", "")
    return F.when(cleaned == F.lit(zero_value), F.lit(0)).otherwise(F.lit(1)).cast("int")


class _HasCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns", typeConverter=TypeConverters.toListString)
    outputCols = Param(Params._dummy(), "outputCols", "output columns", typeConverter=TypeConverters.toListString)

    def _outs(self) -> list[str]:
        ins = self.getOrDefault(self.inputCols)
        if self.isDefined(self.outputCols) and self.getOrDefault(self.outputCols):
            return self.getOrDefault(self.outputCols)
        return list(ins)


class ConstantImputer(Transformer, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill gaps with constants: text columns get ``textFill``, numeric columns ``numberFill`` (NaN too)."""

    textCols = Param(Params._dummy(), "textCols", "text columns", typeConverter=TypeConverters.toListString)
    numberCols = Param(Params._dummy(), "numberCols", "numeric columns", typeConverter=TypeConverters.toListString)
    textFill = Param(Params._dummy(), "textFill", "fill for text", typeConverter=TypeConverters.toString)
    numberFill = Param(Params._dummy(), "numberFill", "fill for numbers", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, textCols=None, numberCols=None, textFill="NA", numberFill=0.0):
        super().__init__()
        self._setDefault(textCols=[], numberCols=[], textFill="NA", numberFill=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_constant(
            dataset,
            self.getOrDefault(self.textCols),
            self.getOrDefault(self.numberCols),
            self.getOrDefault(self.textFill),
            self.getOrDefault(self.numberFill),
        )


class BinaryTarget(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Derive a 0/1 target: ``zeroValue`` (after trimming and one trailing '.') is 0, all else 1."""

    inputCol = Param(Params._dummy(), "inputCol", "raw label", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "target", typeConverter=TypeConverters.toString)
    zeroValue = Param(Params._dummy(), "zeroValue", "the class-0 label", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="income", outputCol="label", zeroValue="<=50K"):
        super().__init__()
        self._setDefault(inputCol="income", outputCol="label", zeroValue="<=50K")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOrDefault(self.outputCol),
            binary_target(F.col(self.getOrDefault(self.inputCol)), self.getOrDefault(self.zeroValue)),
        )


def population_stats(df: DataFrame, cols: Sequence[str]) -> tuple[list[float], list[float]]:
    """Means and population deviations over non-NULL, non-NaN values, one aggregate for all columns.

    The divisor is 1 for a constant column and the mean 0 for an all-missing one.
    """
    aggs = []
    for c in cols:
        v = missing_to_null(F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means, divisors = [], []
    for c in cols:
        m = row[f"m_{c}"]
        s = row[f"s_{c}"]
        means.append(float(m) if m is not None else 0.0)
        divisors.append(float(s) if s not in (None, 0.0) and s == s else 1.0)
    return means, divisors


class PopulationScalerModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Apply ``(x - mean) / divisor``; NULL and NaN stay NULL."""

    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.toListFloat)
    divisors = Param(Params._dummy(), "divisors", "training divisors", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, divisors=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ins = self.getOrDefault(self.inputCols)
        outs = self._outs()
        ms = self.getOrDefault(self.means)
        ds = self.getOrDefault(self.divisors)
        return dataset.withColumns(
            {o: (missing_to_null(F.col(i).cast("double")) - F.lit(m)) / F.lit(d) for i, o, m, d in zip(ins, outs, ms, ds)}
        )

    def stats(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.means), self.getOrDefault(self.divisors)))


class PopulationScaler(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Z-score with the population deviation (divide by n); a constant column is divided by 1.

    MLlib's ``StandardScaler`` uses the sample deviation and does not centre by
    default, so this estimator is used instead.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        ins = self.getOrDefault(self.inputCols)
        means, divisors = population_stats(dataset, ins)
        return PopulationScalerModel(inputCols=ins, outputCols=self._outs(), means=means, divisors=divisors)


class ArrayAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenate numeric columns, in the given order, into one ``array<double>`` column."""

    inputCols = Param(Params._dummy(), "inputCols", "input columns", typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = [F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)]
        return dataset.withColumn(self.getOrDefault(self.outputCol), F.array(*cols))


class MinMaxScalerModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """``(x - lo) / (hi - lo)``, 0 when ``hi == lo``; unseen rows may leave [0, 1]."""

    lows = Param(Params._dummy(), "lows", "training minima", typeConverter=TypeConverters.toListFloat)
    highs = Param(Params._dummy(), "highs", "training maxima", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, lows=None, highs=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = {}
        for i, o, lo, hi in zip(
            self.getOrDefault(self.inputCols), self._outs(), self.getOrDefault(self.lows), self.getOrDefault(self.highs)
        ):
            out[o] = F.lit(0.0) if hi == lo else (F.col(i) - F.lit(lo)) / F.lit(hi - lo)
        return dataset.withColumns(out)


def ordinal_vocabularies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, code): each column's distinct values sorted by code point, coded 0..k-1.

    One scan for all columns: the columns are unpivoted into (column, value)
    pairs and de-duplicated with partial aggregation before the per-column rank.
    """
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("p")
    ).select("p.column", "p.value")
    distinct = pairs.filter(F.col("value").isNotNull()).distinct()
    from pyspark.sql import Window

    # each column's vocabulary is a bounded categorical domain
    w = Window.partitionBy("column").orderBy(F.col("value").cast("binary"))
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def with_codes(df: DataFrame, column: str, output: str, values: Sequence[str], unknown: Column) -> DataFrame:
    """Add ``output``: the place of the column's value in ``values``, or ``unknown``.

    The values are joined as a small table, so a row costs one hash lookup however many there are.
    """
    value, code = f"_{output}_value", f"_{output}_code"
    table = df.sparkSession.createDataFrame(pa.table({value: pa.array(values, pa.string()), code: pa.array(range(len(values)), pa.int32())}))
    found = df.join(table, F.col(column).cast("string") == F.col(value), "left")
    return found.withColumn(output, F.coalesce(F.col(code), unknown)).drop(value, code)


class OrdinalEncoderModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Codes 0..k-1 from fitted vocabularies; ``handleUnknown``: 'size' (code k), 'null' or 'error'."""

    labels = Param(Params._dummy(), "labels", "vocabulary per column, in code order", typeConverter=TypeConverters.identity)
    handleUnknown = Param(Params._dummy(), "handleUnknown", "size, null or error", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, labels=None, handleUnknown="size"):
        super().__init__()
        self._setDefault(handleUnknown="size")
        self._set(**self._input_kwargs)

    def vocabulary_rows(self) -> list[tuple[str, str, int]]:
        return [
            (c, v, i)
            for c, vocab in zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.labels))
            for i, v in enumerate(vocab)
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mode = self.getOrDefault(self.handleUnknown)
        for c, o, vocab in zip(self.getOrDefault(self.inputCols), self._outs(), self.getOrDefault(self.labels)):
            unknown = F.lit(None).cast("int")
            if mode == "size":
                unknown = F.lit(len(vocab))
            elif mode == "error":
                unknown = F.raise_error(F.concat(F.lit(f"unknown value in {c}: "), F.col(c).cast("string"))).cast("int")
            dataset = with_codes(dataset, c, o, vocab, unknown)
        return dataset


class OrdinalEncoder(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Ordinal codes in code-point order of each column's distinct training values.

    The vocabulary pass scans all columns at once; only the vocabularies (the
    model's parameters) reach the driver.
    """

    handleUnknown = Param(Params._dummy(), "handleUnknown", "size, null or error", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, handleUnknown="size"):
        super().__init__()
        self._setDefault(handleUnknown="size")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        cols = self.getOrDefault(self.inputCols)
        vocab = ordinal_vocabularies(dataset, cols)
        size = vocab.count()
        if size > MAX_VOCABULARY:
            raise ValueError(
                f"{size} distinct categorical values exceed {MAX_VOCABULARY}; encode such a column with a join to "
                "ordinal_vocabularies() instead of a fitted lookup"
            )
        rows = vocab.collect()
        per = {c: [] for c in cols}
        for r in sorted(rows, key=lambda r: (r["column"], r["code"])):
            per[r["column"]].append(r["value"])
        return OrdinalEncoderModel(
            inputCols=cols, outputCols=self._outs(), labels=[per[c] for c in cols], handleUnknown=self.getOrDefault(self.handleUnknown)
        )


def frequency_vocabularies(df: DataFrame, cols: Sequence[str], max_tokens: int) -> DataFrame:
    """(column, value, id): the ``max_tokens - 1`` most frequent non-NULL values per column get ids 1..k.

    Ties in count go to the smaller value in code-point order; id 0 is left for
    everything else.  Counting is one partial aggregate over all columns.
    """
    from pyspark.sql import Window

    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("p")
    ).select("p.column", "p.value")
    counts = pairs.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # one row per distinct categorical value of each column: a bounded domain
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").cast("binary"))
    ranked = counts.withColumn("id", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("id") <= max_tokens - 1).select("column", "value", "id", "n")


class FrequencyEncoderModel(Model, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Ids from a frequency-ranked vocabulary; anything outside it, NULL included, is 0."""

    labels = Param(Params._dummy(), "labels", "vocabulary per column, id 1 first", typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, labels=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for c, o, vocab in zip(self.getOrDefault(self.inputCols), self._outs(), self.getOrDefault(self.labels)):
            dataset = with_codes(dataset, c, o, vocab, F.lit(-1)).withColumn(o, F.col(o) + 1)
        return dataset


class FrequencyEncoder(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Frequency-ranked lookup with at most ``maxTokens`` ids, id 0 being the out-of-vocabulary slot."""

    maxTokens = Param(Params._dummy(), "maxTokens", "ids including the OOV slot", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, maxTokens=5):
        super().__init__()
        self._setDefault(maxTokens=5)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FrequencyEncoderModel:
        cols = self.getOrDefault(self.inputCols)
        rows = frequency_vocabularies(dataset, cols, self.getOrDefault(self.maxTokens)).collect()
        per = {c: [] for c in cols}
        for r in sorted(rows, key=lambda r: (r["column"], r["id"])):
            per[r["column"]].append(r["value"])
        return FrequencyEncoderModel(inputCols=cols, outputCols=self._outs(), labels=[per[c] for c in cols])


def one_hot_blocks(codes: Sequence[Column], sizes: Sequence[int]) -> Column:
    """Concatenated one-hot blocks (no level dropped) for 0-based codes with the given vocabulary sizes."""
    blocks = []
    for code, k in zip(codes, sizes):
        blocks.append(F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i, code=code: F.when(i == code, 1.0).otherwise(0.0)))
    return F.concat(*blocks) if blocks else F.array().cast("array<double>")


class MinMaxScaler(Estimator, _HasCols, DefaultParamsReadable, DefaultParamsWritable):
    """Min-max bounds from the training rows; a constant column scales to 0."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MinMaxScalerModel:
        ins = self.getOrDefault(self.inputCols)
        row = dataset.agg(*[F.min(c).alias(f"lo_{c}") for c in ins], *[F.max(c).alias(f"hi_{c}") for c in ins]).first()
        return MinMaxScalerModel(
            inputCols=ins,
            outputCols=self._outs(),
            lows=[float(row[f"lo_{c}"] or 0.0) for c in ins],
            highs=[float(row[f"hi_{c}"] or 0.0) for c in ins],
        )


class OneHotArrayAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Numbers as they are, then one one-hot block per code column (no level dropped), as ``array<double>``."""

    numberCols = Param(Params._dummy(), "numberCols", "numeric columns", typeConverter=TypeConverters.toListString)
    codeCols = Param(Params._dummy(), "codeCols", "0-based code columns", typeConverter=TypeConverters.toListString)
    sizes = Param(Params._dummy(), "sizes", "vocabulary size per code column", typeConverter=TypeConverters.toListInt)
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, numberCols=None, codeCols=None, sizes=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numbers = F.array(*[F.col(c).cast("double") for c in self.getOrDefault(self.numberCols)])
        blocks = one_hot_blocks([F.col(c) for c in self.getOrDefault(self.codeCols)], self.getOrDefault(self.sizes))
        return dataset.withColumn(self.getOrDefault(self.outputCol), F.concat(numbers, blocks))


class ArrayToVector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """An ``array<double>`` column as an MLlib dense vector, for estimators."""

    inputCol = Param(Params._dummy(), "inputCol", "array column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="features", outputCol="features_vec"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="features_vec")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector

        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(F.col(self.getOrDefault(self.inputCol))))


def ordinal_codes_by_join(df: DataFrame, cols: Sequence[str], vocab: DataFrame, unknown_size: bool = True) -> DataFrame:
    """Ordinal codes through equi-joins to the (column, value, code) table, for vocabularies too large to broadcast.

    Unknown values get the column's vocabulary size (or NULL).
    """
    sizes = vocab.groupBy("column").agg(F.count(F.lit(1)).alias("_k"))
    out = df
    for c in cols:
        codes = vocab.filter(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = out.join(codes, c, "left")
        if unknown_size:
            k = sizes.filter(F.col("column") == c).select(F.col("_k").alias(f"_k_{c}"))
            out = out.withColumn("_one", F.lit(1)).join(F.broadcast(k.withColumn("_one", F.lit(1))), "_one", "left").drop("_one")
            out = out.withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.col(f"_k_{c}").cast("int"))).drop(f"_k_{c}")
    return out
