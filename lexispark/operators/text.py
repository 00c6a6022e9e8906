"""Text preparation: lines, cleaning, tokens, stop words and vocabulary counts.

These are projections and one aggregation; they compose into a single lazy
plan that the trainer consumes.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions import text as tf

SWEEP_THRESHOLDS = (3, 5, 8, 10)  # candidate minimum counts swept by default


def to_lines(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """One row per line of each document: ``key, line_no (0-based), text``.

    Lines end at CRLF, CR or LF; empty pieces are kept and an empty text is one
    empty line.
    """
    return docs.select(key, F.posexplode(tf.split_lines(text)).alias("line_no", "text")).select(
        key, F.col("line_no").cast("int").alias("line_no"), "text"
    )


def clean_text(lines: DataFrame, text: str = "text", ascii_only: bool = True) -> DataFrame:
    """Replace every code point but letters, digits, newline and period by a space.

    Only ASCII letters and digits count unless ``ascii_only`` is false.
    """
    return lines.withColumn(text, tf.clean_text(text, ascii_only))


def tokenize(lines: DataFrame, text: str = "text", keep_empty: bool = False, out: str = "words") -> DataFrame:
    """Add the token list ``out`` of each line (see :func:`lexispark.functions.text.tokens`)."""
    return lines.withColumn(out, tf.tokens(text, keep_empty=keep_empty))


def remove_stop_words(tokens: DataFrame, words: str = "words", stop_words=None, out: str | None = None) -> DataFrame:
    """Drop stop words, keeping order and repeats of the rest.

    Uses Spark ML's default English list unless ``stop_words`` is given.
    Matching is exact on the lower-case tokens, so ``the.`` is kept.
    """
    remover = StopWordsRemover(inputCol=words, outputCol=out or "_kept", caseSensitive=True)
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    result = remover.transform(tokens)
    if out is None:
        result = result.drop(words).withColumnRenamed("_kept", words)
    return result


def vocabulary(tokens: DataFrame, words: str = "words", min_count: int = 1) -> DataFrame:
    """Tokens seen at least ``min_count`` times: ``word, count``.

    The count runs as a partial aggregation on each partition before the
    shuffle, so a hot token costs one row per partition.
    """
    return (
        tokens.select(F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
    )


def min_count_sweep(tokens: DataFrame, thresholds=SWEEP_THRESHOLDS, words: str = "words") -> DataFrame:
    """Vocabulary size at each minimum count: ``min_count int, vocabulary_size bigint``.

    Counts once, then sums indicator columns, so each threshold costs nothing
    extra and the thresholds need no join.
    """
    counts = vocabulary(tokens, words, 1)
    sizes = counts.agg(
        *[F.count_if(F.col("count") >= t).alias(f"t{t}") for t in thresholds]
    )
    stacked = ", ".join(f"{int(t)}, t{t}" for t in thresholds)
    return sizes.selectExpr(f"stack({len(thresholds)}, {stacked}) as (min_count, vocabulary_size)").select(
        F.col("min_count").cast("int"), F.col("vocabulary_size").cast("bigint")
    )


def approximate_vocabulary_size(tokens: DataFrame, words: str = "words", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tokens with the exact token total.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps it
    well inside a 5% error while needing no shuffle of the tokens.
    """
    return tokens.select(F.explode(words).alias("w")).agg(
        F.approx_count_distinct("w", rsd).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )
