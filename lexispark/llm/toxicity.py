"""Toxicity scores from boosted trees over a few dense features of the text.

The features are the share of words in a lexicon of abuse, how many of those stand
close to a second-person word, and the rates of capitals, punctuation, exclamation
marks and disguised words (``st0pid``, ``s t o p``), which are read undisguised before
the lexicon is asked.

The lexicon is learned too: words, and beginnings of words for languages that join or
inflect them, that many toxic and hardly any other documents of the sample hold.
Lexicon, trees and calibration each see their own part of the labelled documents, and
an isotonic regression turns the margin of the trees into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import bounded_sample, broadcast_if_small, text_bytes, text_slices
from lexispark.llm.near_duplicates import least_shingles
from lexispark.session import shared_dir

#: Words that address the reader in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
EDGES = ".,;:!?\"'()[]{}<>|*#%&-_/\\…«»„“”¿¡"
#: Lengths of word beginnings that the lexicon may hold beside whole words.
BEGINNINGS = (4, 5, 6)
NEAR = 5

PLAIN, HIT, PERSON, DISGUISED, DISGUISED_HIT, LETTER = range(6)
FEATURES = ("hit_share", "hits", "hits_near_person", "capitals", "punctuation", "exclamations", "disguised")


class Toxicity(NamedTuple):
    """The fitted lexicon, trees and calibration; without trees every text scores ``prior``."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def read_word(raw: str) -> tuple[str, bool]:
    """A word without its punctuation, in small letters and undisguised; whether it was disguised."""
    word = raw.strip(EDGES).lower()
    if word.isalpha() or not any(c.isalpha() for c in word) or word[-1:].isdigit() and word.rstrip("0123456789").isalpha():
        return word, False
    plain = word.translate(DISGUISES)
    return plain, plain.isalpha()


def terms(word: str) -> list[str]:
    """What the lexicon may know of a word: itself and, marked by a hyphen, its beginnings."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


class WordCodes(dict):
    """The kind of every word as written, worked out once per word."""

    def __init__(self, lexicon: frozenset[str], max_words: int = 200_000):
        super().__init__()
        self.lexicon, self.max_words = lexicon, max_words

    def hit(self, word: str) -> bool:
        return not self.lexicon.isdisjoint(terms(word))

    def __missing__(self, raw: str) -> int:
        if len(self) > self.max_words:
            self.clear()
        word, disguised = read_word(raw)
        if len(word) == 1:
            code = LETTER
        elif self.hit(word):
            code = DISGUISED_HIT if disguised else HIT
        else:
            code = PERSON if word in SECOND_PERSON else DISGUISED if disguised else PLAIN
        self[raw] = code
        return code


def word_features(text: str, codes: WordCodes) -> tuple[float, float, float, float]:
    """Share and number of lexicon words, those near a second-person word, share of disguised ones."""
    words = text.split()
    kinds = bytes(map(codes.__getitem__, words))
    n = max(1, len(kinds))
    spelled, at = 0, kinds.find(bytes([LETTER] * 4))
    while at >= 0:  # a word written letter by letter
        end = at + 4
        while end < len(kinds) and kinds[end] == LETTER:
            end += 1
        spelled += codes.hit("".join(read_word(w)[0] for w in words[at:end]))
        at = kinds.find(bytes([LETTER] * 4), end)
    hits = kinds.count(HIT) + kinds.count(DISGUISED_HIT) + spelled
    disguised = kinds.count(DISGUISED) + kinds.count(DISGUISED_HIT) + spelled
    near = 0
    if hits and PERSON in kinds:
        kind = np.frombuffer(kinds, dtype=np.uint8)
        person = np.flatnonzero(kind == PERSON)
        where = np.flatnonzero((kind == HIT) | (kind == DISGUISED_HIT))
        after = np.searchsorted(person, where)
        gap = np.minimum(np.abs(person[np.minimum(after, len(person) - 1)] - where), np.abs(where - person[np.maximum(after - 1, 0)]))
        near = int((gap <= NEAR).sum())
    return hits / n, float(np.log1p(hits)), float(np.log1p(near)), disguised / n


def _kinds_of_bytes() -> np.ndarray:
    """Per byte: is it a capital, a letter, punctuation, an exclamation mark."""
    table = np.zeros((4, 256), dtype=np.int64)
    table[0, ord("A") : ord("Z") + 1] = 1
    table[1, [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
    table[2, [b for b in range(33, 127) if not chr(b).isalnum()]] = 1
    table[3, ord("!")] = 1
    return table


BYTE_KINDS = _kinds_of_bytes()


def features(text: Column, lexicon: frozenset[str]) -> Column:
    """The dense features of a text, in the order of ``FEATURES``; all 0 for a null or empty one."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = WordCodes(lexicon)
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                data, bounds = text_bytes(part)
                sums = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[bounds]) for kind in BYTE_KINDS]
                capital, letter, mark, exclamation = sums
                size = np.maximum(np.diff(bounds), 1)
                rates = np.stack([capital / np.maximum(letter, 1), mark / size, exclamation / size], axis=1).tolist()
                for text, rate in zip(part.to_pylist(), rates):
                    share, hits, near, disguised = word_features(text, codes)
                    rows.append([share, hits, near, *rate, disguised])
                yield pa.array(rows, pa.list_(pa.float64()))

    return measure(text.cast("string"))


def learn_lexicon(known: DataFrame, max_terms: int = 5_000, least_share: float = 0.01, ratio: float = 20.0) -> frozenset[str]:
    """Terms in at least ``least_share`` of the toxic documents and ``ratio`` times as often as in others.

    Of near copies about one counts, or the words of a toxic text that was copied
    often would all look telling.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {read_word(w)[0] for w in set((text or "").split())}
                found[toxic].update({t for w in words if len(w) > 2 for t in terms(w)})
        for toxic in (0, 1):
            items = list(found[toxic].items())
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in items], pa.string()), pa.array([toxic] * len(items), pa.int32()),
                 pa.array([n for _, n in items], pa.int64())], ["term", "toxic", "n"])

    known = (known.withColumn("least", least_shingles(F.col("text"))).select("text", "toxic", "least.*")
             .dropDuplicates(["toxic", "a"]).dropDuplicates(["toxic", "b"]).select("text", "toxic").checkpoint())
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return frozenset()
    total = known.mapInArrow(count, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("other"))
    telling = total.filter((F.col("toxic") >= max(3.0, least_share * toxic))
                           & (F.col("toxic") / toxic >= ratio * (F.col("other") + 0.5) / other))
    return frozenset(r["term"] for r in telling.orderBy(F.desc("toxic"), "term").limit(max_terms).collect())


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 4_000) -> Toxicity:
    """Fit on about ``per_label`` documents of each value of ``toxic`` (0 or 1) in ``labels``."""
    spark = docs.sparkSession
    shared_dir(spark)
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)").dropDuplicates(["doc_id"])
    chosen = broadcast_if_small(bounded_sample(marked, "toxic", per_label))
    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(10))
    known = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").select("text", "toxic", part.alias("part")).checkpoint()
    lexicon = learn_lexicon(known.filter("part < 5"))
    rows = known.filter("part >= 5").select("part", "toxic", features(F.col("text"), lexicon).alias("x")).collect()
    prior = sum(r["toxic"] for r in rows) / max(1, len(rows))
    if prior in (0, 1):
        return Toxicity(lexicon, None, None, prior)
    table = spark.createDataFrame(
        [(r["part"], float(r["toxic"]), r["x"]) for r in rows],
        "part int, label double, x array<double>").select("part", "label", array_to_vector("x").alias("features")).coalesce(1).cache()
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(table.filter("part < 8"))
    margins = trees.transform(table.filter("part >= 8")).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(margins) if not margins.isEmpty() else None
    table.unpersist()
    return Toxicity(lexicon, trees, calibration, prior)


def score(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id, score, predicted`` of every row: probability of being toxic, and 1 from 0.5 on.

    Null and empty texts are scored like any text, by features that are all 0.
    Repeated rows are scored each for itself; other columns are ignored.
    """
    if model.trees is None or model.calibration is None:
        scored = docs.select("doc_id", F.lit(model.prior).alias("score"))
    else:
        measured = docs.select("doc_id", array_to_vector(features(F.col("text"), model.lexicon)).alias("features"))
        margins = model.trees.transform(measured).select("doc_id", vector_to_array("rawPrediction")[1].alias("margin"))
        scored = model.calibration.transform(margins).select(
            "doc_id", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
