"""Which pages to add so that most open questions can be answered.

Pages are chosen one after another, each the one that answers most of what is still
open. Done literally that is one job per page. But a page that comes before all pages
with which it shares an open word keeps its place, whatever is chosen elsewhere: their
numbers only fall. So each round chooses all such pages at once, and the order of
choice is that of their numbers.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def choose_pages(spark: SparkSession, held: DataFrame, state_dir: str) -> DataFrame:
    """Pages in the order in which each answers the most lines still open.

    ``held`` has one row per page and open word on it: ``page_key, word, lines`` (how
    many lines ask for the word). Equal numbers go by ``page_key``. Every round is
    written under ``state_dir`` and drops the words that its pages answer.

    Returns ``page_key, answered_lines bigint, answered_words bigint``; sorted by
    ``answered_lines`` downwards, then ``page_key``, that is the order of choice.
    """
    path, chosen, number = f"{state_dir}/open=0", [], 0
    held.select("page_key", "word", "lines").write.parquet(path)
    while True:
        rows = spark.read.parquet(path)
        if rows.isEmpty():
            break
        worth = rows.groupBy("page_key").agg(F.sum("lines").alias("answers"), F.count(F.lit(1)).alias("words"))
        place = F.struct((-F.col("answers")).alias("less"), "page_key", "words")
        best = rows.join(worth, "page_key").groupBy("word").agg(F.min(place).alias("best")).select("word", "best.*")
        first = f"{state_dir}/best={number}"
        best.write.parquet(first)
        best = spark.read.parquet(first)
        # a page is chosen when it is the best one for each of its open words
        picked = f"{state_dir}/picked={number}"
        (best.groupBy("page_key", "less", "words").agg(F.count(F.lit(1)).alias("won")).where("won = words")
         .select("page_key", (-F.col("less")).alias("answered_lines"), F.col("words").alias("answered_words")).write.parquet(picked))
        chosen.append(picked)
        closed = best.join(spark.read.parquet(picked), "page_key", "left_semi").select("word")
        number += 1
        path = f"{state_dir}/open={number}"
        rows.join(closed, "word", "left_anti").write.parquet(path)
    log.info("pages chosen in %d rounds", number)
    schema = "page_key string, answered_lines bigint, answered_words bigint"
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)
