"""Jobs over corpus text lines: cleaning, tokens, stop words and vocabulary sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions import text as tf
from lexispark.operators import text as ops
from lexispark.session import spread
from lexispark.sources.tables import read_table


def corpus_tokens(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    """``line_id, words`` for every corpus line; only the two columns are scanned."""
    lines = spread(read_table(spark, data_dir, "corpus_lines").select("line_id", "text"))
    return lines.select("line_id", tf.tokens("text", keep_empty=keep_empty).alias("words"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus line with every character but ASCII letters, digits, newline and period blanked."""
    lines = read_table(spark, data_dir, "corpus_lines").select("line_id", "text")
    return ops.clean_text(lines)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case tokens of each corpus line, empty strings dropped."""
    return corpus_tokens(spark, data_dir)


def tokenize_lines_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens as Spark ML's Tokenizer makes them, keeping empty tokens from repeated spaces."""
    return corpus_tokens(spark, data_dir, keep_empty=True)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each corpus line without Spark's default English stop words."""
    return ops.remove_stop_words(corpus_tokens(spark, data_dir)).select("line_id", "words")


def vocabulary_counts(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Occurrences of every token over the corpus, kept at ``min_count`` or more."""
    return ops.vocabulary(corpus_tokens(spark, data_dir), min_count=min_count)


def min_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size at minimum counts 3, 5, 8 and 10, to size a model before training."""
    return ops.min_count_sweep(corpus_tokens(spark, data_dir))


def approximate_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens (within a few percent) and the exact token total."""
    return ops.approximate_vocabulary_size(corpus_tokens(spark, data_dir))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document write's text split into lines at CRLF, CR or LF."""
    writes = read_table(spark, data_dir, "doc_writes").select("write_seq", "text")
    return ops.to_lines(writes, "write_seq").select(
        "write_seq", "line_no", F.col("text")
    )
