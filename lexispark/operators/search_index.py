"""A stored index of page words, which grows by the day and answers phrases as of any day.

Each day's pages are counted once: how often every word stands in every page, in files by
day and by hash of the word, and how many pages and words the day brought. A search reads
the files of its own words only. Document frequencies and mean length up to a day follow
from the counts, so scores as of that day are exactly those of an index built anew.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.functions import text as tf
from lexispark.operators.corpus import BM25_B, BM25_K1
from lexispark.sources.buckets import BUCKET, BucketTables

POSTINGS = "token string, page_key string, day int, times long, length long"
DAYS = "day int, pages long, words long"
FOUND = "day int, seed_pos long, page_key string, added int, score double, place long"
#: Days that one pass over the index answers for; more take further passes.
DAYS_AT_ONCE = 100


class SearchIndex:
    """Word counts of pages, kept by day and by ``buckets`` hash buckets of words."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 4):
        self.spark, self.buckets, self.tables = spark, buckets, BucketTables(spark, path)

    def add(self, pages: DataFrame, day: Column) -> None:
        """Count the words of ``page_key, text``. A day that is added again replaces itself."""
        words = pages.select("page_key", F.unix_date(day).alias("day"), tf.tokens("text").alias("words"))
        sized = words.withColumn("length", F.size("words").cast("long"))
        postings = (sized.select("page_key", "day", "length", F.explode("words").alias("token"))
                    .groupBy("day", "token", "page_key", "length").agg(F.count(F.lit(1)).alias("times"))
                    .withColumn(BUCKET, F.col("day") * self.buckets + self._word_bucket()))
        days = sized.groupBy("day").agg(F.count(F.lit(1)).alias("pages"), F.sum("length").alias("words"))
        # ranges follow the buckets, so a bucket has one file unless it is large
        self.tables.commit(replace={"postings": postings.repartitionByRange(BUCKET, "token").sortWithinPartitions(BUCKET, "token"),
                                    "days": days.withColumn(BUCKET, F.col("day")).coalesce(1)})

    def _word_bucket(self) -> Column:
        return F.pmod(F.xxhash64("token"), F.lit(self.buckets)).cast("int")

    def days(self) -> list[int]:
        """The days that brought pages, as days since 1970-01-01."""
        return sorted(self.tables.state()[1].get("days", {}))

    def search(self, phrases: DataFrame, days: list[int] | None = None, k: int = 10,
               phrase_block: int = 256, page_block: int = 4096) -> DataFrame:
        """The ``k`` best pages of every phrase as of each of some days (the last one by default).

        ``phrases`` has ``seed_pos, seed``. Returns ``day, seed_pos, rank, page_key, score, added``,
        the last being the day that brought the page. Pages are ranked by BM25 rounded to six
        places, then by key; a phrase without a known word has no rows.
        """
        known = self.days()
        days = known[-1:] if days is None else [d for d in days if known and d >= known[0]]
        found = self.spark.createDataFrame([], FOUND)
        for start in range(0, len(days), DAYS_AT_ONCE):
            found = found.unionByName(self._search(phrases, np.array(days[start : start + DAYS_AT_ONCE]), known, k, phrase_block, page_block))
        best = Window.partitionBy("day", "seed_pos").orderBy(F.desc("place"), "page_key")
        return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                .select("day", "seed_pos", "rank", "page_key", "score", "added"))

    def _search(self, phrases, days, known, k, phrase_block, page_block) -> DataFrame:
        terms = phrases.select(F.col("seed_pos").cast("long"), F.explode(F.array_distinct(tf.tokens("seed"))).alias("token")).distinct()
        words = terms.select("token").distinct()
        # at most as many numbers as there are buckets
        wanted = [r[0] for r in words.select(self._word_bucket()).distinct().collect()]
        last = int(days.max())
        postings = self.tables.read("postings", POSTINGS, [d * self.buckets + b for d in known if d <= last for b in wanted])
        postings = postings.join(words, "token", "left_semi")

        # one row per day that has pages
        sizes = self.tables.read("days", DAYS, [d for d in known if d <= last]).toPandas().sort_values("day")
        upto = np.searchsorted(sizes["day"].to_numpy(), days, side="right") - 1
        pages = sizes["pages"].cumsum().to_numpy()[upto].astype(float)
        mean = np.maximum(sizes["words"].cumsum().to_numpy()[upto] / pages, 1e-9)

        per_day = postings.groupBy("token", "day").agg(F.count(F.lit(1)).alias("n"))
        per_word = per_day.groupBy("token").agg(F.collect_list(F.struct("day", "n")).alias("held"))
        counts = phrases.agg(F.count(F.lit(1))).first()[0]
        page_blocks = max(1, math.ceil(pages[-1] / page_block))
        queries = (terms.join(per_word, "token")
                   .withColumn("q", F.pmod(F.xxhash64("seed_pos"), F.lit(max(1, math.ceil(counts / phrase_block))))))
        reach = queries.select(F.col("q").alias("to_q"), "token").distinct()
        left = queries.withColumn("p", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(page_blocks - 1).cast("long"))))
        right = postings.join(reach, "token").withColumn("to_p", F.pmod(F.xxhash64("page_key"), F.lit(page_blocks)))
        score = _score_block(days, pages, mean, k)
        return left.groupBy("q", "p").cogroup(right.groupBy("to_q", "to_p")).applyInPandas(score, FOUND)


def _score_block(days: np.ndarray, pages: np.ndarray, mean: np.ndarray, k: int):
    """Best pages of a block for every phrase of a block and every day, all days at once."""
    names = [field.split()[0] for field in FOUND.split(", ")]

    def weight_by_day(held) -> np.ndarray:
        """Inverse document frequency of a word as of every day."""
        n = sum(np.where(days >= h["day"], h["n"], 0) for h in held)
        return np.where(n > 0, np.log(1 + (pages - n + 0.5) / (n + 0.5)), 0.0)

    def score(terms: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(terms) and len(postings):
            keys, at = np.unique(postings["page_key"].to_numpy(dtype=object), return_inverse=True)
            added = np.zeros(len(keys), dtype=np.int64)
            added[at] = postings["day"]
            of_word = postings.assign(at=at).groupby("token").indices
            times, length = postings["times"].to_numpy(float), postings["length"].to_numpy(float)
            weights = {t.token: weight_by_day(t.held) for t in terms.drop_duplicates("token").itertuples()}
            for seed_pos, words in terms.sort_values(["seed_pos", "token"]).groupby("seed_pos")["token"]:
                rows = [of_word[w] for w in words if w in of_word]
                if not rows:
                    continue
                held, place = np.unique(at[np.concatenate(rows)], return_inverse=True)
                total, start = np.zeros((len(held), len(days))), 0
                for w in words:
                    if w in of_word:
                        r = of_word[w]
                        norm = BM25_K1 * (1 - BM25_B + BM25_B * length[r][:, None] / mean)
                        total[place[start : start + len(r)]] += weights[w] * times[r][:, None] * (BM25_K1 + 1) / (times[r][:, None] + norm)
                        start += len(r)
                total[added[held][:, None] > days] = 0
                rounded = np.floor(total * 1e6 + 0.5).astype(np.int64)
                # only pages that reach the k-th best score of a day are ranked
                least = np.partition(rounded, len(held) - k, axis=0)[len(held) - k] if len(held) > k else np.zeros(len(days))
                row, day = np.nonzero((rounded >= least) & (total > 0))
                order = np.lexsort((row, -rounded[row, day], day))  # keys are in order, so ties are settled
                row, day = row[order], day[order]
                best = np.arange(len(day)) - np.searchsorted(day, day) < k
                row, day = row[best], day[best]
                found.append((days[day], np.full(len(day), seed_pos), held[row], total[row, day], rounded[row, day]))
        if not found:
            return pd.DataFrame(columns=names)
        day, seed_pos, at, total, place = map(np.concatenate, zip(*found))
        return pd.DataFrame({"day": day, "seed_pos": seed_pos, "page_key": keys[at], "added": added[at], "score": total, "place": place})[names]

    return score
