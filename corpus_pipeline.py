"""From raw documents to packed training sequences, in four stages.

Each stage works on the documents that the one before has kept: those in a language
that is recognised, of good quality, and one of each class of near copies are packed
into token sequences. ``run`` writes what every stage returns to the shared folder and
reads it again for the next, so lost executors never send the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm import language, near_duplicates, packing, quality
from lexispark.llm.batches import small_batches
from lexispark.llm.jobs import tokenizer_definition
from lexispark.session import fresh_dir
from lexispark.sources.tables import read_table


def _unused_name(docs: DataFrame) -> str:
    """A column name that the documents don't have."""
    taken, name = {c.lower() for c in docs.columns}, "found"
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; texts without a letter go."""
    small_batches(spark)
    model, found = language.fit(docs), _unused_name(docs)
    return docs.withColumn(found, language.language_of(F.col("text"), model)).filter(F.col(found)["accepted"]).drop(found)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the importance model accepts."""
    small_batches(spark)
    model, found = quality.fit(docs, read_table(spark, data_dir, "labels")), _unused_name(docs)
    ratio = quality.log_ratio(F.col("text"), model.ratios)
    return docs.withColumn(found, ratio).filter(quality.accepts(F.col(found), model)).drop(found)


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of copies and near copies."""
    small_batches(spark)
    return near_duplicates.keep_one_of_each(docs, near_duplicates.near_duplicates(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 4096 tokens; ``ids`` holds the tokens of each piece."""
    small_batches(spark)
    return packing.pack(docs, tokenizer_definition("word_bpe_49k.json"), keep_ids=True, known_words=100_000)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_class),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
