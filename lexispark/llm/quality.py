"""Quality by importance resampling: how much likelier a text is in good than in raw text.

Both models are bags of hashed n-grams: one bucket table counts the target texts, one
all texts. N-grams are words, word pairs, and pairs of word shapes, where a shape is
the letter case of a word, the characters behind it and whether it repeats the word
before. The mean log ratio of a document's n-grams is its quality: text that repeats
itself, shouts or is littered with symbols has n-grams that the target hardly knows.

The classifier rejects what lies below a threshold fitted on labelled documents; of
the accepted ones a sample of any size is drawn without replacement, in proportion to
their importance weights, as the largest weights after adding Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import BYTE_CODES, Words, bounded_sample, broadcast_if_small, mix, text_slices
from lexispark.operators.ordering import with_position
from lexispark.session import fresh_dir

BUCKETS = 1 << 16
#: Count tables travel in this many parts, so that many tasks can add them up.
PARTS = 16
_SMALL = np.zeros(256, dtype=np.uint64)
_SMALL[ord("a") : ord("z") + 1] = 1


class Quality(NamedTuple):
    """Log ratio of every bucket, and the mean ratio from which documents are accepted."""

    ratios: np.ndarray
    threshold: float


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram, and the text it stands in."""
    words = Words(texts)
    hashes, text = words.hashes, words.documents()
    if not len(hashes):
        return np.zeros(0, dtype=np.int64), text
    data, starts = words.data, words.starts
    # the characters behind a word, up to three, and whether its second letter is small
    word = BYTE_CODES[data] != 0
    gaps = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    at = np.searchsorted(gaps, starts, side="right")
    end = np.append(gaps, len(data))[at]
    behind = np.zeros(len(starts), dtype=np.uint64)
    open_ = np.ones(len(starts), dtype=bool)
    for k in range(3):
        place = np.minimum(end + k, len(data) - 1)
        open_ &= (end + k < len(data)) & ~word[place]
        behind = behind * np.uint64(257) + np.where(open_, data[place], 0).astype(np.uint64)
    second = np.minimum(starts + 1, len(data) - 1)
    case = _SMALL[data[starts]] * np.uint64(2) + _SMALL[data[second]]
    joined = text[1:] == text[:-1]
    repeats = np.zeros(len(starts), dtype=np.uint64)
    repeats[1:] = joined & (hashes[1:] == hashes[:-1])
    shape = mix((behind * np.uint64(4) + case) * np.uint64(2) + repeats + np.uint64(1))
    pair = hashes[:-1] * np.uint64(3) + hashes[1:]
    shapes = shape[:-1] * np.uint64(5) + shape[1:]
    found = np.concatenate([hashes, shape, mix(pair[joined]), mix(shapes[joined])])
    return (found % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text, text[1:][joined], text[1:][joined]])


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; tasks count, then parts are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(ngrams(part)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(PARTS), pa.int32()), pa.array(list(total.reshape(PARTS, -1)), pa.list_(pa.int64()))],
            ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(BUCKETS // PARTS, dtype=np.int64), 0
        for batch in batches:
            part = batch.column("part")[0].as_py()
            for counts in batch.column("counts"):
                total += counts.values.to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([total], pa.list_(pa.int64()))], ["part", "counts"])

    schema = "part int, counts array<long>"
    parts = (docs.select(F.col("text").cast("string")).mapInArrow(count, schema)
             .groupBy("part").applyInArrow(add, schema).collect())
    total = np.zeros((PARTS, BUCKETS // PARTS), dtype=np.int64)
    for row in parts:
        total[row["part"]] = row["counts"]
    return total.reshape(-1)


def log_ratio(text: Column, ratios: np.ndarray) -> Column:
    """Mean log ratio of a text's n-grams; null where a text has no word."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in text_slices(batch):
                buckets, text = ngrams(part)
                n = np.bincount(text, minlength=len(part))
                total = np.bincount(text, weights=ratios[buckets], minlength=len(part))
                yield pa.array(total / np.maximum(n, 1), mask=n == 0)

    return score(text.cast("string"))


def best_threshold(good: np.ndarray, bad: np.ndarray, cost: int = 10) -> float:
    """Where to cut so that the share of good documents lost, ``cost`` times, and of bad ones kept is least.

    Shares don't depend on how many documents of each label there are, and a few wrong
    labels can't outweigh all bad documents. The cut lies in the middle of the widest gap
    that is as good.
    """
    if not len(good) or not len(bad):
        return -np.inf
    values = np.sort(np.concatenate([good, bad]))
    cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2])
    gaps = np.concatenate([[0], np.diff(values)])
    # both shares times both numbers of documents: whole numbers, so equal cuts are equal
    lost = np.searchsorted(np.sort(good), cuts) * cost * len(bad) + (len(bad) - np.searchsorted(np.sort(bad), cuts)) * len(good)
    best = np.flatnonzero(lost == lost.min())
    return float(cuts[best[np.argmax(gaps[best])]])


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 10_000) -> Quality:
    """Fit the models: the raw one on every text, the target on labelled good ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); about ``per_label``
    documents of each label are used, half of them for the threshold. Without
    labelled documents nothing is rejected.
    """
    raw = ngram_counts(docs)
    chosen = bounded_sample(labels.select("doc_id", "quality").distinct(), "quality", per_label)
    known = docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(2))
    target = ngram_counts(known.filter((F.col("quality") == 1) & (fold == 0)))
    if not target.sum():
        return Quality(np.zeros(BUCKETS), -np.inf)
    # a bucket that the target lacks is taken to hold a little of what the raw text has there
    raw_share = (raw + 1.0) / (raw.sum() + BUCKETS)
    prior = 0.01 * target.sum()
    ratios = np.log((target + prior * raw_share) / (target.sum() + prior)) - np.log(raw_share)
    scores = known.filter(fold == 1).select("quality", log_ratio(F.col("text"), ratios).alias("x")).dropna().toPandas()
    return Quality(ratios, best_threshold(*(scores.loc[scores["quality"] == q, "x"].to_numpy() for q in (1, 0))))


def score(docs: DataFrame, model: Quality) -> DataFrame:
    """``doc_id, log_ratio, accepted`` of every document.

    A null text and one without a letter or digit have no ratio and are rejected.
    Repeated rows are scored each for itself, other columns are ignored.
    """
    ratio = log_ratio(F.col("text"), model.ratios)
    return docs.select("doc_id", ratio.alias("log_ratio")).withColumn("accepted", accepts(F.col("log_ratio"), model))


def accepts(ratio: Column, model: Quality) -> Column:
    return F.coalesce(ratio >= F.lit(model.threshold), F.lit(False))


def sample(scored: DataFrame, share: float, scale: float = 10.0, seed: int = 0) -> DataFrame:
    """Mark a ``share`` of the accepted documents, drawn in proportion to importance.

    The importance weight is exp(``scale`` * log_ratio), the ratio of ``scale``
    n-grams of the document, so long texts have no advantage. Adds ``noisy_weight``
    (log weight plus Gumbel noise; null for rejected documents), ``draw`` (place in
    its order) and ``sampled``. The noise follows from ``doc_id`` and the seed, so
    a run can be repeated.
    """
    spark, path = scored.sparkSession, fresh_dir(scored.sparkSession, "scores")
    scored.write.parquet(path)  # texts are scored once, however often the scores are read
    scored = spark.read.parquet(path)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.when(F.col("accepted"), F.col("log_ratio") * scale - F.log(-F.log(uniform)))
    drawn = with_position(scored.withColumn("noisy_weight", noisy), [F.desc_nulls_last("noisy_weight"), F.col("doc_id")],
                          "draw", partitions=max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    size = int(share * scored.filter("accepted").count())
    return drawn.withColumn("sampled", F.col("accepted") & (F.col("draw") <= size))
