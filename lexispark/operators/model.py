"""Training of word vectors, and the model's word table.

Training is skip-gram with hierarchical softmax (:mod:`lexispark.operators.skipgram`).
Every query downstream reads the *word table* (``word, vector array<float>``), never
the model object, so searches stay distributed and the table can be checked with SQL.

Models are saved as folders that Spark ML's ``Word2VecModel`` can load. Loading one
brings all its vectors to the driver; :func:`saved_vectors` reads them as a table.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators.skipgram import fit_vectors, word_places
from lexispark.operators.text import vocabulary
from lexispark.session import fresh_dir

DEFAULTS = dict(vector_size=100, min_count=1, window_size=5, step_size=0.025, max_iter=1,
                num_partitions=8, seed=42)
BLOCK_TOKENS = 1_000_000  # tokens that one task trains on, at most about


@dataclass
class TrainedModel:
    path: str
    vocabulary_size: int
    train_seconds: float

    @cached_property
    def model(self) -> Word2VecModel:
        """The model as an object of Spark ML, with all its vectors on the driver."""
        return load_model(self.path)


def train(tokens: DataFrame, words: str = "words", vector_size: int = 100, min_count: int = 1,
          max_iter: int = 1, num_partitions: int = 1, seed: int = 42, window_size: int = 5,
          step_size: float = 0.025, path: str | None = None, overwrite: bool = False) -> TrainedModel:
    """Fit skip-gram vectors; each row of ``words`` is one sentence, however long.

    The model folder is written to ``path``, by default a new one; an existing folder is
    an error unless ``overwrite``. The text is trained in ``num_partitions`` blocks, or
    more if these were larger than ``BLOCK_TOKENS``. Always seeded: the same input,
    parameters, seed and partitioning give the same vectors. An empty vocabulary raises
    ``ValueError``.
    """
    spark = tokens.sparkSession
    work = fresh_dir(spark, "training")
    started = time.perf_counter()

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    # equal sentences of different partitions go to different blocks
    deal = F.xxhash64(words).bitwiseAND(F.lit(2**62 - 1)) + F.spark_partition_id()
    sentences = store(tokens.select(deal.alias("deal"), F.col(words).alias("words")), "sentences")
    counts = store(vocabulary(sentences, min_count=min_count), "counts")
    size, total = counts.agg(F.count(F.lit(1)), F.sum("count")).first()
    if not size:
        raise ValueError(f"empty vocabulary: no token occurs at least {min_count} times")
    vectors = fit_vectors(
        sentences, store(word_places(counts), "places"), total, vector_size, max_iter,
        max(num_partitions, math.ceil(total / BLOCK_TOKENS)), seed, window_size, step_size, store)
    path = path or f"{work}/model"
    settings = dict(inputCol=words, outputCol="_line_vector", vectorSize=vector_size, minCount=min_count, maxIter=max_iter,
                    numPartitions=num_partitions, seed=seed, windowSize=window_size, stepSize=step_size)
    _write_model(vectors, path, settings, overwrite)
    return TrainedModel(path, size, time.perf_counter() - started)


def _write_model(vectors: DataFrame, path: str, settings: dict, overwrite: bool) -> None:
    """Write a model folder as Spark ML does, from a table of vectors."""
    spark, mode = vectors.sparkSession, "overwrite" if overwrite else "error"
    about = {"class": "org.apache.spark.ml.feature.Word2VecModel", "timestamp": int(time.time() * 1000),
             "sparkVersion": spark.version, "uid": f"Word2Vec_{uuid.uuid4().hex[:12]}", "paramMap": settings, "defaultParamMap": {}}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.mode(mode).text(f"{path}/metadata")
    vectors.write.mode(mode).parquet(f"{path}/data")


def save_model(model: Word2VecModel, path: str, overwrite: bool = False) -> None:
    """Save the model folder; an existing folder is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> Word2VecModel:
    return Word2VecModel.load(path)


def saved_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The word table of a saved model, read without loading the model: ``word, vector array<float>``."""
    return spark.read.schema("word string, vector array<float>").parquet(f"{path}/data")


def word_vectors(model: Word2VecModel) -> DataFrame:
    """The model's word table: ``word string, vector array<float>``."""
    return model.getVectors().select(
        "word", vector_to_array("vector", "float32").alias("vector")
    )


def embed_texts(tokens: DataFrame, vectors: DataFrame, key: str, words: str = "words",
                dimension: int | None = None, block_tokens: int = 1_000_000) -> DataFrame:
    """Mean word vector of each row, as the model's line transform defines it.

    Sum, in double, the vectors of every token occurrence that is in the table,
    and divide by the number of *all* tokens, unknown ones included. A row with
    no tokens, or none known, gets a zero vector of ``dimension`` values
    (taken from the table when not given). Returns ``key, embedding array<double>``.

    Rows are hashed into blocks of about ``block_tokens`` tokens. A block gets the
    vector of each of its distinct words once, however often the word occurs.
    """
    if dimension is None:
        dimension = vectors.select(F.max(F.size("vector"))).first()[0] or 0
    total = tokens.agg(F.sum(F.size(words))).first()[0] or 0
    blocks = max(1, tokens.sparkSession.sparkContext.defaultParallelism, math.ceil(total / block_tokens))
    rows = tokens.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("_block"), F.col(key).alias("_key"),
                         F.col(words).alias("_words"))
    known = vectors.where(F.col("vector").isNotNull()).select(
        F.col("word").alias("_word"), F.col("vector").alias("_vector"))
    used = rows.select(F.col("_block").alias("_in"), F.explode("_words").alias("_word")).distinct().join(known, "_word")
    key_type = tokens.schema[key].dataType.simpleString()
    return (
        rows.groupBy("_block").cogroup(used.groupBy("_in"))
        .applyInArrow(_mean_vectors(dimension), f"_key {key_type}, embedding array<double>")
        .withColumnRenamed("_key", key)
    )


def _mean_vectors(dimension: int, step: int = 20_000):
    """Mean vectors of one block's rows; ``step`` tokens are looked up at a time."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def mean(rows: pa.Table, used: pa.Table) -> pa.Table:
        sums, counts = np.zeros((len(rows), dimension)), np.zeros(len(rows), dtype=np.int64)
        if len(rows):
            lists = rows["_words"].combine_chunks()
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(used) and counts.sum():
            vectors = used["_vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
            found = pc.index_in(lists.flatten(), value_set=used["_word"].combine_chunks())
            at = pc.fill_null(found, -1).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(rows)), counts)[at >= 0]
            at = at[at >= 0]
            for a in range(0, len(at), step):
                part = row[a : a + step]
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                sums[part[starts]] += np.add.reduceat(vectors[at[a : a + step]].astype(np.float64), starts)
        means = sums / np.maximum(counts, 1)[:, None]
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * dimension
        return pa.table({"_key": rows["_key"], "embedding": pa.ListArray.from_arrays(offsets, means.reshape(-1))})

    return mean
