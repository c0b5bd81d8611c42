"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, but no more than
``max_copies`` times its own words; the excess goes to the other sources by
weight.  A document's expected number of copies follows from its source's target
(and from an optional relative preference within the source).  It gets the whole
part as certain copies.  The fraction is its inclusion probability for one more:
documents are ranked by random odds divided by inclusion odds, and the lowest
ranks are taken until the source's target is met.

Random numbers are hashes of a seed and the document id, so reruns agree, and the
choice for a document needs only its source's cut in that ranking.  The cuts come
from sums over narrow ranges of the ranking, then from the documents of the one
range where the target is met; no source's documents are ever in one task, and
texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.hashing import seeded_uniform
from kiln.llm.rows import set_aside
from kiln.runtime import cut_lineage, read_table

#: Ranges per factor e of the ranking value; a range holds at most 1/(4 * RANGES) of a source.
RANGES = 256
#: The cut of a source whose target takes another copy of every document.
ALL_RANGES = 2**62
WEIGHTS = (1.0, 2.0, 3.0)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = 3) -> DataFrame:
    """Add ``target`` to one row for each ``source`` with its ``source_size``.

    Weights go to sources in code-point order, null last, and repeat.  With the
    sources in order of the level at which they reach their limit, the first ones
    stop there and the rest share what is left by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    limited = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)).withColumn("limit", F.col("source_size") * max_copies)
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()

    def left(total: Column, part: Column) -> Column:
        return total - F.coalesce(part, F.lit(0))

    level = left(F.sum("source_size").over(everything), F.sum("limit").over(before)) / left(F.sum("weight").over(everything), F.sum("weight").over(before))
    stopped = limited.withColumn("stopped", F.col("limit") <= F.col("weight") * level)
    free = F.when(~F.col("stopped"), F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("stopped"), F.col("limit"))).over(everything), F.lit(0))
    target = F.when(F.col("stopped"), F.col("limit")).otherwise(F.col("weight") * rest / F.sum(free).over(everything))
    return stopped.select("source", "source_size", target.cast("double").alias("target"))


class Copies:
    """Columns that decide a document's copies; they need its source's row of the plan."""

    def __init__(self, seed: int, max_copies: int, key: Column, preference: Column):
        expected = F.least(F.lit(float(max_copies)), F.coalesce(preference * F.col("plan.target") / F.nullif(F.col("plan.preferred_size"), F.lit(0.0)), F.lit(0.0)))
        self.certain = F.floor(expected).cast("long")
        inclusion = F.greatest(F.lit(1e-9), expected - F.floor(expected))
        draw = (seeded_uniform(seed, key) * (2**60) + 0.5) / F.lit(float(2**60 + 1))
        value = F.log(draw / (1 - draw)) - F.log(inclusion / (1 - inclusion))
        #: Log of random odds over inclusion odds; null if the document has all the copies it may have.
        self.rank = F.when(self.certain < max_copies, F.round(value, 12))
        self.range = F.floor(self.rank * RANGES)


def mixing_plan(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = 3, seed: int = 17,
    id_col: str = "doc_id", preference: Column | None = None,
) -> DataFrame:
    """One row for each source of ``docs`` (columns ``source``, ``size`` and the id): its target and the cut in its ranking."""
    liked = F.lit(1.0) if preference is None else preference
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(liked * F.col("size")).alias("preferred_size"))
    plan = cut_lineage(source_targets(sizes, weights, max_copies).alias("t").join(
        sizes.select(F.col("source").alias("s"), "preferred_size"), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    copies = Copies(seed, max_copies, F.col(id_col), liked)
    ranked = with_plan(docs, plan).select("source", "plan.target", "size", copies.certain.alias("certain"), copies.rank.alias("rank"), copies.range.alias("range"))
    ranges = ranked.groupBy("source", "range").agg(
        F.sum(F.col("certain") * F.col("size")).alias("certain"), F.sum("size").alias("size"), F.first("target").alias("target"))
    by_source = Window.partitionBy("source")
    missing = F.col("target") - F.sum("certain").over(by_source)
    upto = F.sum(F.when(F.col("range").isNotNull(), F.col("size"))).over(by_source.orderBy(F.col("range").asc_nulls_last()))
    reached = ranges.select("source", "range", missing.alias("missing"), upto.alias("upto"), (upto - F.col("size")).alias("before"))
    met = cut_lineage(
        reached.filter(F.col("missing") < F.col("upto")).groupBy(F.col("source").alias("s"))
        .agg(F.min(F.struct("range", "missing", "before")).alias("met")).select("s", "met.*"))
    inside = ranked.select("source", "rank", F.col("range").alias("r"), "size").join(
        met, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))).drop("s")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    cuts = inside.withColumn("middle", F.col("before") + running - F.col("size") / 2).groupBy("source").agg(
        F.first("range").alias("cut_range"), F.max(F.when(F.col("middle") < F.col("missing"), F.col("rank"))).alias("cut_rank"))
    cuts = plan.join(cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    return cut_lineage(cuts.fillna({"cut_range": ALL_RANGES}))


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with their source's row of ``plan`` as the column ``plan``."""
    rows = plan.select(F.col("source").alias("plan_source"), F.struct("*").alias("plan"))
    return docs.drop("plan", "plan_source").join(rows, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def copies_taken(seed: int = 17, max_copies: int = 3, id_col: str = "doc_id", preference: Column | None = None) -> Column:
    """How many copies of a document beside its ``plan`` the mix takes."""
    c = Copies(seed, max_copies, F.col(id_col), F.lit(1.0) if preference is None else preference)
    cut = F.col("plan.cut_range")
    extra = (c.range < cut) | ((c.range == cut) & (c.rank <= F.col("plan.cut_rank")))
    return c.certain + F.coalesce(extra, F.lit(False)).cast("long")


def sized(docs: DataFrame) -> DataFrame:
    """The id, source and number of words of each document, counted once."""
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source`` and ``text``) as the mix takes them: left out, kept or repeated.  Columns stay.

    A null text has no words; of a source without any words nothing is taken.
    Rows with the same id are taken alike.
    """
    plan = mixing_plan(sized(docs), weights, max_copies, seed)
    rows, back = set_aside(docs, "doc_id", "source")
    copies = F.array_repeat(F.lit(0), copies_taken(seed, max_copies).cast("int"))
    return with_plan(rows, plan).withColumn("plan", F.explode(copies)).select(*back)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with weights 1, 2, 3 and at most three copies."""
    docs = sized(read_table(spark, tables, "documents"))
    chosen = with_plan(docs, mixing_plan(docs))
    return chosen.select("doc_id", "size", "plan.source_size", "plan.target", (F.col("size") * copies_taken()).alias("taken"))
