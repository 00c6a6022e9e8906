"""Exact and approximate top-k cosine search between two tables of vectors.

Scoring every query against every word is queries x words x dimensions work.
Rows are never paired one by one. Instead both sides are hashed into blocks; each
(query block, word block) pair meets in one ``cogroup().applyInArrow`` call,
where NumPy scores the block as one matrix product and keeps only a local top-k
per query. A window then merges the local lists. Block sizes bound the memory of
every task, whatever the table sizes, and no side is broadcast.

Ordering is exact and matches SQL: similarity rounded to six places,
descending, then word ascending by code point. The rounded similarity is
carried as an integer so the local and the final ordering agree bit for bit.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.functions.vectors import as_double

PLACES = 6  # similarity is ordered after rounding to six decimal places by default
CHUNK_CELLS = 1 << 20  # similarities held at once per task (about 8 MB of doubles)


def rounded_key(sim: np.ndarray, places: int = 6) -> np.ndarray:
    """Similarity rounded half away from zero to ``places`` decimals, as an integer count."""
    return (np.sign(sim) * np.floor(np.abs(sim) * (10.0 ** places) + 0.5)).astype(np.int64)


def cosine_matrix(queries: np.ndarray, words: np.ndarray, word_norms: np.ndarray | None = None) -> np.ndarray:
    """Cosine of every query row against every word row, in double; 0 when a norm is 0."""
    dots = queries @ words.T
    denom = np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(words, axis=1) if word_norms is None else word_norms)
    if denom.size and denom.min() > 0:  # much faster than with a condition
        return np.divide(dots, denom, out=dots)
    return np.divide(dots, denom, out=np.zeros_like(dots), where=denom > 0)


def top_k_block(
    query_vectors: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray] | None,
    word_vectors: np.ndarray,
    k: int,
    places: int = PLACES,
):
    """Local top-k of one block: yields (query row, word row, similarity, rounded key) arrays.

    Word rows must be in ascending order of their words; ties on the rounded similarity
    are then broken by position. ``excluded`` has pairs of a query row and a word row that
    are no answers, in ascending order of the query rows.
    """
    n_words = len(word_vectors)
    kk = min(k, n_words)
    if kk == 0 or len(query_vectors) == 0:
        return
    norms = np.linalg.norm(word_vectors, axis=1)
    chunk = max(16, CHUNK_CELLS // n_words)
    for start in range(0, len(query_vectors), chunk):
        stop = min(start + chunk, len(query_vectors))
        sim = cosine_matrix(query_vectors[start:stop], word_vectors, norms)
        if excluded is not None:
            here = slice(*np.searchsorted(excluded[0], [start, stop]))
            sim[excluded[0][here] - start, excluded[1][here]] = -np.inf
        # words that round to less than the k-th best can't be among the best
        least = _kth_best(sim, kk) - 2 * 10.0 ** -places
        rows, cols = np.divmod(np.flatnonzero(~(sim < least[:, None])), n_words)
        best = sim[rows, cols]
        rows, cols, best = (part[best != -np.inf] for part in (rows, cols, best))
        skey = rounded_key(best, places)
        order = np.lexsort((-(skey * n_words + (n_words - 1 - cols)), rows))
        rows = rows[order]
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < kk]
        rows = np.repeat(np.arange(stop - start), np.minimum(np.bincount(rows, minlength=stop - start), kk))
        yield rows + start, cols[order], best[order], skey[order]


def _kth_best(sim: np.ndarray, k: int) -> np.ndarray:
    """A similarity that at least ``k`` words of each row reach, close to the k-th best.

    It is the k-th best of the maxima of groups of words, so most words are read only once.
    """
    size = max(1, min(64, sim.shape[1] // (4 * k)))
    groups = sim.shape[1] // size
    maxima = np.fmax.reduce(sim[:, : size * groups].reshape(len(sim), size, groups), axis=1)
    maxima[np.isnan(maxima)] = -np.inf
    return np.partition(maxima, groups - k, axis=1)[:, groups - k]


def _matrix(column: pa.ChunkedArray, order: np.ndarray | None = None) -> np.ndarray:
    """Vectors of equal length as the rows of one matrix of doubles, in ``order`` if given."""
    place = np.arange(len(column))
    if order is not None:
        place[order] = np.arange(len(column))
    matrix, start = None, 0
    for part in column.chunks:  # one by one, so that the vectors are copied once only
        if len(part):
            values = part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
            if matrix is None:
                matrix = np.empty((len(column), values.shape[1]))
            matrix[place[start : start + len(part)]] = values
            start += len(part)
    return matrix


def _block_scorer(k: int, with_exclusions: bool, places: int = PLACES):
    def score(queries: pa.Table, words: pa.Table) -> pa.Table:
        parts = []
        if len(queries) and len(words):
            order = pc.sort_indices(words["_word"]).to_numpy()
            names, excluded = words["_word"].take(pa.array(order)), None
            if with_exclusions:
                lists = queries["_excl"].combine_chunks()
                at = pc.fill_null(pc.index_in(lists.flatten(), value_set=names), -1).to_numpy(zero_copy_only=False)
                row = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
                excluded = row[at >= 0], at[at >= 0]
            parts = list(top_k_block(_matrix(queries["_qvec"]), excluded, _matrix(words["_vec"], order), k, places))
        if not parts:
            return pa.table({"_key": queries["_key"][:0], "_word": pa.array([], pa.string()),
                             "_sim": pa.array([], pa.float64()), "_skey": pa.array([], pa.int64())})
        rows, cols, sim, skey = (np.concatenate(p) for p in zip(*parts))
        return pa.table({"_key": queries["_key"].take(pa.array(rows)), "_word": names.take(pa.array(cols)),
                         "_sim": sim, "_skey": skey})

    return score


def _candidate_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("_key", key_type),
            T.StructField("_word", T.StringType()),
            T.StructField("_sim", T.DoubleType()),
            T.StructField("_skey", T.LongType()),
        ]
    )


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Global top-k per key from local lists; the window keeps at most k rows per key."""
    w = Window.partitionBy("_key").orderBy(F.desc("_skey"), F.asc("_word"))
    return (
        candidates.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= k)
    )


def block_counts(n_queries: int, n_words: int, parallelism: int,
                 query_block: int, word_block: int) -> tuple[int, int]:
    """Numbers of query and word blocks.

    Word blocks bound the matrix held per task and query blocks the query rows
    per task. Every extra query block sends the whole word table once more, so
    query blocks are raised for parallelism (up to ``parallelism`` block pairs,
    at least 64 queries each) only when the word table is a single block,
    where that copy is small; a larger table gets its parallelism from its
    word blocks.
    """
    word_blocks = max(1, math.ceil(n_words / word_block))
    query_blocks = max(1, math.ceil(n_queries / query_block))
    if word_blocks == 1:
        query_blocks = max(query_blocks, min(parallelism, math.ceil(n_queries / 64)))
    return query_blocks, word_blocks


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    key: str = "query_id",
    query_vector: str = "query_vector",
    exclude: str | None = None,
    word: str = "word",
    vector: str = "vector",
    query_block: int = 16384,
    word_block: int = 65536,
    places: int = PLACES,
) -> DataFrame:
    """Exact k nearest words by cosine for every query vector.

    ``queries`` has a unique ``key`` column and an array ``query_vector``; an
    optional array<string> column ``exclude`` lists words that must not be
    returned for that query. ``vectors`` has ``word`` and ``vector``.

    Returns ``key, rank int (from 1), word, similarity double``. Similarity is
    computed in double and is 0 when either norm is 0. Ordering: similarity
    rounded to ``places`` decimals (six by default) descending, then word
    ascending; with 12 places the order is by the similarity itself.

    Every word row is sent to each query block and every query row to each
    word block, so the shuffle is about ``queries * words / word_block +
    words * queries / query_block`` vectors; the defaults keep a block near
    100 MB of vectors per side, and the similarity matrix is scored in chunks
    of about 8 MB.
    """
    spark = queries.sparkSession
    key_type = queries.schema[key].dataType
    q = queries.where(F.col(query_vector).isNotNull()).select(
        F.col(key).alias("_key"),
        as_double(query_vector).alias("_qvec"),
        *( [F.col(exclude).alias("_excl")] if exclude else [] ),
    )
    # a word without a vector cannot be scored; it is not part of the table
    w = vectors.where(F.col(vector).isNotNull()).select(F.col(word).alias("_word"), F.col(vector).alias("_vec"))
    n_queries = q.count()
    if n_queries == 0:
        return _empty_result(spark, key, key_type)
    n_words = w.count()
    query_blocks, word_blocks = block_counts(
        n_queries, n_words, spark.sparkContext.defaultParallelism, query_block, word_block
    )
    qb = q.withColumn("_qb", F.pmod(F.xxhash64("_key"), F.lit(query_blocks))).withColumn(
        "_wb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(word_blocks - 1).cast("long")))
    )
    wb = w.withColumn("_wb", F.pmod(F.xxhash64("_word"), F.lit(word_blocks))).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))
    )
    candidates = (
        qb.groupBy("_qb", "_wb")
        .cogroup(wb.groupBy("_qb", "_wb"))
        .applyInArrow(_block_scorer(k, exclude is not None, places), _candidate_schema(key_type))
    )
    return _finish(merge_top_k(candidates, k), key)


def _finish(ranked: DataFrame, key: str) -> DataFrame:
    return ranked.select(
        F.col("_key").alias(key),
        F.col("_rank").cast("int").alias("rank"),
        F.col("_word").alias("word"),
        F.col("_sim").alias("similarity"),
    )


def _empty_result(spark, key: str, key_type: T.DataType) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("rank", T.IntegerType()),
            T.StructField("word", T.StringType()),
            T.StructField("similarity", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([], schema)


def approximate_nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    key: str = "query_id",
    query_vector: str = "query_vector",
    exclude: str | None = None,
    word: str = "word",
    vector: str = "vector",
    lists: int | None = None,
    probes: int | None = None,
    block: int = 4096,
    query_block: int = 4096,
    seed: int = 42,
    places: int = PLACES,
) -> DataFrame:
    """Approximate k nearest words by cosine with an inverted-file index.

    Words are clustered into ``lists`` groups by Spark ML k-means with cosine
    distance (``sqrt(words)`` by default). Each query probes its ``probes``
    nearest centroids and is scored exactly against the words of those lists
    only, so the work is about ``probes / lists`` of an exact search. Each list
    is split into hash sub-blocks of about ``block`` words, and the queries
    probing it into sub-blocks of about ``query_block``, so a list holding a
    third of the vocabulary, or probed by most queries, still spreads over
    many bounded tasks. Zero vectors, which
    cosine k-means cannot place, form one extra list that every query probes.

    Returned similarities are exact cosines; only the candidate set is
    approximate. Same columns and ordering as :func:`nearest`. By default
    ``3 * sqrt(lists)`` lists are probed, a share that falls as tables grow.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = queries.sparkSession
    key_type = queries.schema[key].dataType
    w = vectors.where(F.col(vector).isNotNull()).select(F.col(word).alias("_word"), as_double(vector).alias("_vec"))
    n_words = w.count()
    if n_words == 0:
        return _empty_result(spark, key, key_type)
    lists = lists or max(1, int(round(math.sqrt(n_words))))
    probes = min(lists, probes or max(1, int(math.ceil(3 * math.sqrt(lists)))))
    nonzero = F.exists("_vec", lambda x: x != 0)
    trainable = w.where(nonzero).select("_word", "_vec", array_to_vector("_vec").alias("features"))
    model = KMeans(k=lists, seed=seed, maxIter=20, distanceMeasure="cosine", featuresCol="features",
                   predictionCol="_list").fit(trainable)
    # the centroid table has ``lists`` rows, a size fixed by the parameter
    centres = spark.createDataFrame(
        [(int(i), [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "word string, vector array<double>",
    ).select(F.col("word").cast("string").alias("word"), "vector")
    assigned = model.transform(trainable).select("_word", "_vec", F.col("_list").cast("long"))
    assigned = assigned.unionByName(
        w.where(~nonzero).select("_word", "_vec", F.lit(-1).cast("long").alias("_list"))
    )
    q = queries.where(F.col(query_vector).isNotNull()).select(
        F.col(key).alias("_key"),
        as_double(query_vector).alias("_qvec"),
        *([F.col(exclude).alias("_excl")] if exclude else []),
    )
    probe_lists = nearest(
        q.select("_key", "_qvec"), centres, k=probes, key="_key", query_vector="_qvec", places=12
    ).select("_key", F.col("word").cast("long").alias("_list"))
    probed = probe_lists.unionByName(q.select("_key", F.lit(-1).cast("long").alias("_list")))
    # per list (one row each): word sub-blocks, and query sub-blocks for lists many queries probe
    word_counts = assigned.groupBy("_list").agg(F.count(F.lit(1)).alias("_nw"))
    query_counts = probed.groupBy("_list").agg(F.count(F.lit(1)).alias("_nq"))
    sizes = word_counts.join(query_counts, "_list").select(
        "_list",
        F.ceil(F.col("_nw") / F.lit(block)).cast("long").alias("_wsubs"),
        F.ceil(F.col("_nq") / F.lit(query_block)).cast("long").alias("_qsubs"),
    )
    words = assigned.join(F.broadcast(sizes), "_list").select(
        "_word", "_vec", "_list",
        F.pmod(F.xxhash64("_word"), F.col("_wsubs")).alias("_ws"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_qsubs") - 1)).alias("_qs"),
    )
    qb = probed.join(F.broadcast(sizes), "_list").join(q, "_key").select(
        "_key", "_qvec", *(["_excl"] if exclude else []), "_list",
        F.pmod(F.xxhash64("_key"), F.col("_qsubs")).alias("_qs"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_wsubs") - 1)).alias("_ws"),
    )
    candidates = (
        qb.groupBy("_list", "_qs", "_ws")
        .cogroup(words.groupBy("_list", "_qs", "_ws"))
        .applyInArrow(_block_scorer(k, exclude is not None, places), _candidate_schema(key_type))
    )
    return _finish(merge_top_k(candidates, k), key)
