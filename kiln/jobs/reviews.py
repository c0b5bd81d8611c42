"""Review corpus jobs: loading, cleaning, tokenisation, word index, encoding, word vectors and classifiers.

Per-review work (cleaning, token splitting, id lookup, padding, pooling) is a
projection with no shuffle.  Corpus-level statistics (word counts, first
occurrences, vocabularies) are aggregates.  Lookup tables that reach the
executors as broadcast values are bounded by a parameter (the 1,000-word
index) or by a checked size (the subword vocabulary file).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import text as tx
from kiln.functions.rowwise import row_function
from kiln.plans.ordering import cumulative_before, quantile_buckets, series_positions
from kiln.runtime import cut_lineage, read_table, workspace

MAX_WORDS = 1000
SEQ_LEN = 100
VECTOR_DIM = 100
VOCAB_LIMIT = 2_000_000


def distinct_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews").dropDuplicates(["review_id"])


# --- corpus -----------------------------------------------------------------------------------

def labelled_corpus(reviews: DataFrame) -> DataFrame:
    """Labelled train and test reviews: 'neg' is 0 and 'pos' is 1; text unchanged."""
    keep = F.col("split").isin("train", "test") & F.col("polarity").isin("neg", "pos")
    return reviews.filter(keep).select(
        "review_id", "split", F.when(F.col("polarity") == "pos", 1).otherwise(0).cast("int").alias("label"), "text"
    )


REVIEW_CORPUS_LOAD_SQL = """
SELECT review_id, split, CAST(CASE WHEN polarity = 'pos' THEN 1 ELSE 0 END AS INTEGER) AS label, text
FROM (SELECT DISTINCT ON (review_id) * FROM reviews)
WHERE split IN ('train', 'test') AND polarity IN ('neg', 'pos')
"""


def review_corpus_load(spark: SparkSession, root: str) -> DataFrame:
    """The labelled corpus (neg 0, pos 1) written partitioned by split; left-out rows counted by split and polarity."""
    reviews = distinct_reviews(spark, root)
    keep = F.col("split").isin("train", "test") & F.col("polarity").isin("neg", "pos")
    reviews.filter(~keep | F.col("split").isNull() | F.col("polarity").isNull()).groupBy("split", "polarity").count().write.mode(
        "overwrite"
    ).parquet(workspace(spark, "review_left_out"))
    corpus = labelled_corpus(reviews)
    corpus.write.mode("overwrite").partitionBy("split").parquet(workspace(spark, "review_corpus"))
    return corpus


def corpus(spark: SparkSession, root: str) -> DataFrame:
    return labelled_corpus(distinct_reviews(spark, root))


# --- cleaning and tokenisation ------------------------------------------------------------------

def review_clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Review text with white-space characters as spaces and invisible control or format characters removed."""
    return distinct_reviews(spark, root).select("review_id", tx.clean_text(F.col("text")).alias("clean_text"))


def review_normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Review text with white space collapsed, compatibility forms decomposed, combining marks dropped, lower-cased."""
    return distinct_reviews(spark, root).select("review_id", tx.normalize_text(F.col("text")).alias("norm_text"))


def review_basic_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Basic tokens of every review: cleaned, CJK isolated, lower-cased without accents, punctuation split off."""
    return distinct_reviews(spark, root).select("review_id", tx.basic_tokens(F.col("text")).alias("tokens"))


# --- subword vocabulary and WordPiece -------------------------------------------------------------

def load_vocabulary(lines: DataFrame) -> DataFrame:
    """(token, id): each line stripped of white space; the last line of a repeated token wins."""
    stripped = lines.select(F.regexp_replace("token", r"^\s+|\s+$", "").alias("token"), F.col("line_no"))
    return stripped.groupBy("token").agg(F.max("line_no").alias("id"))


VOCAB_LOAD_SQL = r"""
SELECT regexp_replace(token, '^\s+|\s+$', '', 'g') AS token, max(line_no) AS id FROM vocab_lines GROUP BY 1
"""


def vocab_load(spark: SparkSession, root: str) -> DataFrame:
    """The subword vocabulary: stripped token and its 0-based line number, last duplicate winning."""
    return load_vocabulary(read_table(spark, root, "vocab_lines"))


def _bounded_vocabulary(vocab: DataFrame) -> dict[str, int]:
    """The vocabulary as a dict for broadcast, after checking its size."""
    n = vocab.count()
    if n > VOCAB_LIMIT:
        raise ValueError(f"vocabulary of {n} tokens exceeds the broadcast limit of {VOCAB_LIMIT}")
    return {r["token"]: int(r["id"]) for r in vocab.collect()}


_TREES: dict[int, tuple[tx.PieceTree, dict[str, list[str]]]] = {}


def piece_tree(vocab: Broadcast, unk: str) -> tuple[tx.PieceTree, dict[str, list[str]]]:
    """The prefix tree of a vocabulary and a memo of split words, built once in each Python worker."""
    key = hash((id(vocab.value), unk))
    if key not in _TREES:
        _TREES.clear()
        _TREES[key] = tx.PieceTree(vocab.value, unk), {}
    tree, memo = _TREES[key]
    if len(memo) > 50_000:
        memo.clear()
    return tree, memo


def wordpiece_column(spark: SparkSession, tokens: F.Column, vocab: dict[str, int], unk: str = "[UNK]") -> F.Column:
    """WordPiece pieces for an array of basic tokens, with a per-task memo of words already split."""
    bc = spark.sparkContext.broadcast(list(vocab))

    def split_words(words: Iterable[str] | None) -> list[str]:
        tree, memo = piece_tree(bc, unk)
        pieces: list[str] = []
        for word in () if words is None else words:
            got = memo.get(word)
            if got is None:
                got = memo[word] = tree.split(word)
            pieces.extend(got)
        return pieces

    return row_function(split_words, pa.list_(pa.string()))(tokens)


def wordpiece_tokens(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, int]]:
    vocab = _bounded_vocabulary(vocab_load(spark, root))
    reviews = distinct_reviews(spark, root)
    pieces = reviews.select("review_id", wordpiece_column(spark, tx.basic_tokens(F.col("text")), vocab).alias("pieces"))
    return pieces, vocab


def review_wordpiece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Full subword tokenisation: basic tokens, then greedy longest-match WordPiece, unknown words as [UNK]."""
    pieces, _ = wordpiece_tokens(spark, root)
    return pieces


class UnknownPieceError(RuntimeError):
    """A subword piece has no id in the vocabulary."""


def review_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Subword pieces of every review as vocabulary ids; a piece missing from the vocabulary fails the run."""
    pieces, vocab = wordpiece_tokens(spark, root)
    bc = spark.sparkContext.broadcast(vocab)

    def to_ids(words: Iterable[str]) -> list[int]:
        ids = bc.value
        for piece in words:
            if piece not in ids:
                raise UnknownPieceError(f"piece {piece!r} is not in the vocabulary")
        return [ids[piece] for piece in words]

    return pieces.select("review_id", row_function(to_ids, pa.list_(pa.int64()))("pieces").alias("ids"))


# --- word index and encoded sequences -------------------------------------------------------------

def word_index(train: DataFrame) -> DataFrame:
    """(word, index, count): words ranked by count, ties by first occurrence (review_id, then position).

    The rank is global over all distinct words; it uses bucket offsets
    (count, then quantile ranges of the first review) and a window inside
    each bucket, so no single task sees the whole vocabulary.
    """
    words = train.select("review_id", F.posexplode(tx.index_words(F.col("text"))).alias("pos", "word"))
    stats = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"), F.min(F.struct("review_id", "pos")).alias("_first")
    ).select("word", "count", F.col("_first.review_id").alias("_doc"), F.col("_first.pos").alias("_pos"))
    bucketed = quantile_buckets(stats.withColumn("_docv", F.col("_doc").cast("double")), "_docv", n_buckets=256).withColumn(
        "_negc", -F.col("count")
    )
    ranked = cumulative_before(bucketed, [], ["_negc", "_bucket"], ["_doc", "_pos"], {"_before": F.lit(1).cast("long")})
    return ranked.select("word", (F.col("_before") + 1).cast("int").alias("index"), F.col("count").cast("long"))


def _index_words_sql(col: str) -> str:
    return (
        "list_filter(string_split(regexp_replace(lower(" + col + "), '[!\"#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~\\t\\n]', ' ', 'g'), ' '), "
        "lambda x: x <> '')"
    )


REVIEW_WORD_INDEX_SQL = f"""
WITH c AS ({REVIEW_CORPUS_LOAD_SQL}),
w AS (SELECT review_id, generate_subscripts(ws, 1) AS pos, unnest(ws) AS word
      FROM (SELECT review_id, {_index_words_sql('text')} AS ws FROM c WHERE split = 'train')),
s AS (SELECT word, count(*) AS cnt, min(review_id * 1000000 + pos) AS first FROM w GROUP BY word)
SELECT word, CAST(row_number() OVER (ORDER BY cnt DESC, first) AS INTEGER) AS index, cnt AS count FROM s
"""


def review_word_index(spark: SparkSession, root: str) -> DataFrame:
    """The word index fitted on training reviews: rank by count, ties by first occurrence."""
    return word_index(corpus(spark, root).filter(F.col("split") == "train"))


def top_words(index: DataFrame, max_words: int = MAX_WORDS) -> dict[str, int]:
    """Words with index below ``max_words`` as a dict; at most ``max_words - 1`` entries by construction."""
    return {r["word"]: int(r["index"]) for r in index.filter(F.col("index") < max_words).collect()}


def encode_words(text: F.Column, vocab: dict[str, int]) -> F.Column:
    """Word ids of a text through a bounded word-to-id table; words without an id are dropped."""

    def ids(words: Iterable[str] | None) -> list[int]:
        return [] if words is None else [vocab[w] for w in words if w in vocab]

    return row_function(ids, pa.list_(pa.int32()))(tx.index_words(text))


def pad_sequences(ids: F.Column, length: int, padding: str = "post", truncating: str = "pre") -> F.Column:
    """Cut to ``length`` ids (keeping the last ones for 'pre') and pad with 0 at the end ('post') or start ('pre')."""
    n = F.size(ids)
    if truncating == "pre":
        cut = F.when(n > length, F.slice(ids, n - length + 1, length)).otherwise(ids)
    else:
        cut = F.slice(ids, 1, length)
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(length) - F.size(cut), F.lit(0)))
    return F.concat(cut, pad) if padding == "post" else F.concat(pad, cut)


def padded_sequences(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, int]]:
    docs = corpus(spark, root)
    vocab = top_words(word_index(docs.filter(F.col("split") == "train")))
    ids = docs.select("review_id", "split", "label", encode_words(F.col("text"), vocab).alias("_ids"))
    out = ids.select(
        "review_id", "split", "label", F.size("_ids").cast("int").alias("n_ids"), pad_sequences(F.col("_ids"), SEQ_LEN).cast("array<int>").alias("ids")
    )
    return out, vocab


REVIEW_PADDED_SEQUENCES_SQL = f"""
WITH idx AS ({REVIEW_WORD_INDEX_SQL}),
c AS ({REVIEW_CORPUS_LOAD_SQL}),
w AS (SELECT review_id, generate_subscripts(ws, 1) AS pos, unnest(ws) AS word
      FROM (SELECT review_id, {_index_words_sql('text')} AS ws FROM c)),
e AS (SELECT w.review_id, list(i.index ORDER BY w.pos) AS ids FROM w JOIN idx i ON i.word = w.word AND i.index < 1000 GROUP BY 1),
j AS (SELECT c.review_id, c.split, c.label, coalesce(e.ids, []) AS ids FROM c LEFT JOIN e USING (review_id))
SELECT review_id, split, label, CAST(len(ids) AS INTEGER) AS n_ids,
       CAST(CASE WHEN len(ids) >= 100 THEN ids[len(ids) - 99:] ELSE list_concat(ids, list_resize([0], 100 - len(ids), 0)) END AS INTEGER[]) AS ids
FROM j
"""


def review_padded_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled review as word ids below 1,000 from the training index, cut or padded to 100."""
    out, _ = padded_sequences(spark, root)
    return out


REVIEW_BINARY_TERM_MATRIX_SQL = f"""
WITH p AS ({REVIEW_PADDED_SEQUENCES_SQL.replace('SELECT review_id, split, label, CAST(len(ids) AS INTEGER) AS n_ids,', 'SELECT review_id, split, label, ids AS all_ids, CAST(len(ids) AS INTEGER) AS n_ids,')})
SELECT review_id, split, label, 1000 AS width, CAST(list_sort(list_distinct(all_ids)) AS INTEGER[]) AS present FROM p
"""


def review_binary_term_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Which of the most frequent training words (index below 1,000) each review contains."""
    docs = corpus(spark, root)
    vocab = top_words(word_index(docs.filter(F.col("split") == "train")))
    ids = encode_words(F.col("text"), vocab)
    return docs.select(
        "review_id", "split", "label", F.lit(MAX_WORDS).alias("width"), F.array_sort(F.array_distinct(ids)).cast("array<int>").alias("present")
    )


# --- pre-trained word vectors ----------------------------------------------------------------------

def valid_vectors(lines: DataFrame, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame]:
    """(vectors, rejects): the last valid line per word, and malformed lines with the reason."""
    has_nan = F.exists("vector", lambda x: F.isnan(x))
    reason = F.when(F.size("vector") != dim, F.lit(f"vector does not have {dim} values")).when(has_nan, F.lit("vector holds NaN"))
    tagged = lines.withColumn("reason", reason)
    rejects = tagged.filter(F.col("reason").isNotNull())
    good = tagged.filter(F.col("reason").isNull()).groupBy("word").agg(
        F.max_by(F.struct("line_no", "vector"), "line_no").alias("_b")
    )
    return good.select("word", F.col("_b.line_no").alias("line_no"), F.col("_b.vector").alias("vector")), rejects


WORD_VECTORS_LOAD_SQL = """
SELECT word, max(line_no) AS line_no, arg_max(vector, line_no) AS vector FROM word_vectors
WHERE len(vector) = 100 AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x))) GROUP BY word
"""


def word_vectors_load(spark: SparkSession, root: str) -> DataFrame:
    """Pre-trained word vectors: malformed lines rejected with a reason, the last valid line of a word kept."""
    good, rejects = valid_vectors(read_table(spark, root, "word_vectors"))
    rejects.write.mode("overwrite").parquet(workspace(spark, "word_vector_rejects"))
    return good


def embedding_rows(spark: SparkSession, index: DataFrame, vectors: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Row i is the vector of the word with index i (matched on the word), or zeros."""
    rows = spark.range(max_words).select(F.col("id").cast("int").alias("index"))
    words = index.filter(F.col("index") < max_words).select("index", "word")
    joined = rows.join(words, "index", "left").join(vectors.select("word", "vector"), "word", "left")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), VECTOR_DIM)
    return joined.select(
        "index",
        F.when(F.col("index") > 0, F.col("word")).alias("word"),
        (F.col("vector").isNotNull() & (F.col("index") > 0)).alias("found"),
        F.when((F.col("index") > 0) & F.col("vector").isNotNull(), F.col("vector")).otherwise(zeros).alias("vector"),
    )


def review_embedding_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The 1,000-row embedding matrix of the training word index: pre-trained vectors or zeros."""
    index = word_index(corpus(spark, root).filter(F.col("split") == "train"))
    vectors, _ = valid_vectors(read_table(spark, root, "word_vectors"))
    return embedding_rows(spark, index, vectors)


def doc_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Mean and max of the embedding rows over each review's 100 padded positions (padding included)."""
    seqs, _ = padded_sequences(spark, root)
    index = word_index(corpus(spark, root).filter(F.col("split") == "train"))
    vectors, _ = valid_vectors(read_table(spark, root, "word_vectors"))
    matrix_rows = embedding_rows(spark, index, vectors).collect()  # MAX_WORDS x VECTOR_DIM floats: bounded
    matrix = np.zeros((MAX_WORDS, VECTOR_DIM), dtype=np.float64)
    for r in matrix_rows:
        matrix[r["index"]] = np.asarray(r["vector"], dtype=np.float64)
    bc = spark.sparkContext.broadcast(matrix)

    def pool(ids: np.ndarray) -> dict[str, np.ndarray]:
        rows = bc.value[ids]
        return {"mean_vec": rows.mean(axis=0), "max_vec": rows.max(axis=0)}

    vector = pa.list_(pa.float64())
    pool_words = row_function(pool, pa.struct([("mean_vec", vector), ("max_vec", vector)]))
    pooled = seqs.select("review_id", "split", "label", pool_words("ids").alias("_p"))
    return pooled.select("review_id", "split", "label", "_p.mean_vec", "_p.max_vec")


def review_doc_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One mean and one max pooled word-vector per labelled review."""
    return doc_vectors(spark, root)


# --- classifiers and clusters ------------------------------------------------------------------------

def _score(model, df: DataFrame) -> DataFrame:
    pred = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return pred.select("review_id", "split", "label", p1.alias("probability"), (p1 > 0.5).cast("int").alias("prediction"))


def review_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on binary term rows of the 1,000-word training index; every labelled review scored."""
    docs = corpus(spark, root)
    index = word_index(docs.filter(F.col("split") == "train"))
    vocab = top_words(index)
    ordered = [w for w, _ in sorted(vocab.items(), key=lambda kv: kv[1])]
    binary_terms = CountVectorizerModel.from_vocabulary(ordered, inputCol="words", outputCol="features", binary=True)
    rows = cut_lineage(
        binary_terms.transform(docs.withColumn("words", tx.index_words(F.col("text")))).select("review_id", "split", "label", "features")
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100).fit(rows.filter("split = 'train'"))
    out = workspace(spark, "review_sentiment_model")
    model.write().overwrite().save(out + "/model")
    binary_terms.write().overwrite().save(out + "/terms")
    index.write.mode("overwrite").parquet(out + "/word_index")
    return _score(model, rows)


class WordIds(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """The first ``length`` word ids of a text, padded with 0.

    ``words`` are known by their places: the first has id 2, and every other word has id 1.
    """

    words = Param(Params._dummy(), "words", "known words", TypeConverters.toListString)
    length = Param(Params._dummy(), "length", "ids per text", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="text", outputCol="ids", words=None, length=SEQ_LEN):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="ids", words=[], length=SEQ_LEN)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known = {word: k + 2 for k, word in enumerate(self.getOrDefault("words"))}
        length = self.getOrDefault("length")

        ids = row_function(lambda words: [known.get(word, 1) for word in words], pa.list_(pa.int32()))
        first = F.slice(tx.index_words(F.coalesce(F.col(self.getInputCol()), F.lit(""))), 1, length)
        return dataset.withColumn(self.getOutputCol(), pad_sequences(ids(first), length).cast("array<int>"))


def review_new_text_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of all reviews that are not labelled training reviews, by a saved word index and classifier.

    Words outside the index share an id of their own, so none is dropped.  The encoder and the
    classifier are fitted on the labelled training reviews and saved as one pipeline; the
    reloaded pipeline scores.
    """
    reviews = distinct_reviews(spark, root)
    fitted_on = F.coalesce((F.col("split") == "train") & F.col("polarity").isin("neg", "pos"), F.lit(False))
    train = cut_lineage(labelled_corpus(reviews.filter(fitted_on)))
    vocab = top_words(word_index(train), MAX_WORDS - 1)
    stages = [
        WordIds(words=sorted(vocab, key=vocab.get)),
        SQLTransformer(statement="SELECT *, transform(ids, id -> string(id)) AS terms FROM __THIS__"),
        CountVectorizerModel.from_vocabulary([str(k) for k in range(MAX_WORDS)], inputCol="terms", outputCol="features", binary=True),
        LogisticRegression(regParam=0.01, maxIter=100),
    ]
    folder = workspace(spark, "review_text_pipeline")
    Pipeline(stages=stages).fit(train).write().overwrite().save(folder)
    scored = PipelineModel.load(folder).transform(reviews.filter(~fitted_on).select("review_id", "split", "text"))
    p = vector_to_array("probability")[1]
    unknown = F.size(F.filter("ids", lambda id: id == 1)).alias("n_unknown")
    return scored.select("review_id", "split", "ids", unknown, p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


def review_sentiment_from_word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A logistic head on frozen mean-pooled pre-trained word vectors."""
    docs = cut_lineage(doc_vectors(spark, root).withColumn("features", array_to_vector("mean_vec")))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200).fit(docs.filter("split = 'train'"))
    model.write().overwrite().save(workspace(spark, "review_vector_head"))
    return _score(model, docs)


def nearest_center(centers: np.ndarray):
    """A column function: the number of the nearest centre (the lower on ties) and the squared distance to it."""

    @F.pandas_udf("cluster int, distance double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors) if len(vectors) else np.zeros((0, centers.shape[1]))
        squares = np.stack([((x - c) ** 2).sum(1) for c in centers], 1)
        return pd.DataFrame({"cluster": squares.argmin(1).astype("int32"), "distance": squares.min(1)})

    return nearest


def fixed_point_clusters(docs: DataFrame, centers: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """(review_id, features, cluster, distance) after moving ``centers`` until no row of ``docs`` changes its cluster.

    An empty cluster restarts at the row farthest from its own centre.
    """
    before = None
    while True:
        near = nearest_center(centers)("features").alias("near")
        now = cut_lineage(docs.select("review_id", "features", near).select("review_id", "features", "near.*"))
        state = now.agg(F.bit_xor(F.xxhash64("review_id", "cluster")), F.count("cluster")).first()
        if state == before:
            return now, centers
        before = state
        means = now.groupBy("cluster").agg(F.array(*[F.avg(F.col("features")[i]) for i in range(centers.shape[1])]).alias("mean")).collect()
        centers = centers.copy()
        for row in means:
            centers[row.cluster] = row["mean"]
        empty = sorted(set(range(len(centers))) - {row.cluster for row in means})
        far = now.filter("distance > 0").dropDuplicates(["features"]).orderBy(F.desc("distance"), "review_id").limit(len(empty)).collect() if empty else []
        for cluster, row in zip(empty, far):
            centers[cluster] = row.features


def review_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """K-means of the reviews' mean vectors, iterated to a fixed point, with sizes and members in input order.

    MLlib's k-means gives the start; rounds then continue until no
    assignment changes, so every review sits at its nearest centroid and each
    centroid is its members' mean.  Clusters are renumbered by their smallest
    member review_id; the centroids are saved.  With fewer than ``k`` different vectors there are fewer clusters.
    """
    docs = cut_lineage(doc_vectors(spark, root).select("review_id", F.col("mean_vec").alias("features")))
    start = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(docs.withColumn("features", array_to_vector("features"))).clusterCenters()
    assigned, centers = fixed_point_clusters(docs, np.stack(start))
    spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, centroid array<double>").write.mode(
        "overwrite"
    ).parquet(workspace(spark, "review_centroids"))
    first = assigned.groupBy("cluster").agg(F.min("review_id").alias("_first"), F.count(F.lit(1)).alias("cluster_size"))
    # one row per cluster (k rows): a bounded table
    renum = first.withColumn("_new", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int"))
    out = assigned.join(renum, "cluster").select("review_id", F.col("_new").alias("cluster"), "cluster_size")
    ranked = series_positions(out, ["cluster"], "review_id", pos_col="_r", size_col="_m")
    return ranked.select("review_id", "cluster", "cluster_size", (F.col("_r") + 1).cast("long").alias("member_rank"))
