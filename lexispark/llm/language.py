"""Language identification by averaged subword embeddings and a linear softmax.

The subwords of a text are all runs of two to four bytes within its words (one space
on either side belongs to a word), hashed into a fixed number of buckets. Each bucket
has a small embedding; the mean embedding of a text goes through a linear softmax.
Both are trained together by stochastic gradient descent in NumPy on a bounded sample.

As everything before the softmax is linear, embeddings and output weights are
multiplied once after training, and a text costs one small table row per subword.
A held-back part of the sample sets the temperature of the probabilities and the
level below which a prediction is rejected. That level is not one of probability, which
only compares the learned languages with each other, but of how familiar the subwords are:
those of another language were rare in training, whereas a text that mixes learned
languages consists of frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import BYTE_CODES, bounded_sample, mix, text_bytes, text_slices

BUCKETS = 1 << 15
UNKNOWN = "und"
#: How far below the median the level lies, as a multiple of how far one held-back text in a hundred does.
ROOM_BELOW = 2.0
_CODES = BYTE_CODES.copy()
_CODES[ord("0") : ord("9") + 1] = 0  # digits tell nothing about the language
_SEPARATOR = np.uint64(0x5851F42D4C957F2D)


class LanguageModel(NamedTuple):
    """Scores of every subword bucket for every language, its log frequency in the last column, and how to read them."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float


def subwords(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length of subword: the buckets in text order, and how many each text has."""
    data, bounds = text_bytes(texts)
    codes = _CODES[data]
    letter = codes != 0
    codes[~letter] = _SEPARATOR
    out, rolled = [], codes
    for size in (2, 3, 4):
        n = max(0, len(data) - size + 1)
        rolled = rolled[:n] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 : size - 1 + n]
        if size == 2:
            keep = letter[:n] | letter[1 : 1 + n]
        else:  # separators may stand at either end only
            keep = letter[1 : 1 + n].copy()
            for k in range(2, size - 1):
                keep &= letter[k : k + n]
        for k in range(1, size):  # a subword never runs into the next text
            last = bounds[1:] - k
            keep[last[(last >= 0) & (last < n)]] = False
        before = np.concatenate([[0], np.cumsum(keep)])
        counts = np.diff(before[np.minimum(bounds, n)])
        out.append(((mix(rolled[keep]) & np.uint64(BUCKETS - 1)).astype(np.int32), counts))
    return out


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def mean_scores(texts: pa.Array, scores: np.ndarray) -> np.ndarray:
    """Mean of the table rows of each text's subwords; zero where it has none."""
    total, number = np.zeros((len(texts), scores.shape[1])), np.zeros(len(texts))
    for buckets, counts in subwords(texts):
        has = np.flatnonzero(counts)
        if len(has):
            starts = (np.cumsum(counts) - counts)[has]
            for k in range(scores.shape[1]):
                total[has, k] += np.add.reduceat(scores[:, k][buckets], starts)
            number += counts
    return total / np.maximum(number, 1)[:, None]


def _features(text: Column) -> Column:
    """Distinct buckets of each text and their share of its subwords."""

    @F.arrow_udf("buckets array<int>, shares array<float>")
    def count(batch: pa.Array) -> pa.Array:
        buckets, shares = [], []
        for part in text_slices(batch):
            for i in range(len(part)):
                found, often = np.unique(np.concatenate([b for b, _ in subwords(part.slice(i, 1))]), return_counts=True)
                buckets.append(found)
                shares.append((often / max(1, often.sum())).astype(np.float32))
        return pa.StructArray.from_arrays(
            [pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["buckets", "shares"])

    return count(text)


def train(examples: list[tuple[str, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 6,
          rate: float = 20.0, seed: int = 1) -> LanguageModel:
    """Train on ``(language, buckets, shares)``; every fifth example calibrates instead.

    With fewer than two languages every text with a letter gets the one there is.
    """
    languages = sorted({x[0] for x in examples})
    if len(languages) < 2:
        return LanguageModel(languages or [UNKNOWN], np.zeros((BUCKETS, 2), np.float32), np.zeros(1), 1.0, -np.inf)
    random = np.random.default_rng(seed)
    order = random.permutation(len(examples))
    held, used = order[::5], np.delete(order, np.s_[::5])
    embeddings = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    place = {x: i for i, x in enumerate(languages)}
    for epoch in range(epochs):
        now = rate * (1 - epoch / epochs)
        for i in random.permutation(used):
            language, buckets, shares = examples[i]
            mean = shares @ embeddings[buckets]
            error = _softmax((mean @ weights + bias)[None])[0]
            error[place[language]] -= 1
            back = weights @ error
            weights -= 0.05 * now * np.outer(mean, error)
            bias -= 0.001 * now * error
            embeddings[buckets] -= now * shares[:, None] * back
    often = np.zeros(BUCKETS)
    for i in used:
        often[examples[i][1]] += examples[i][2]
    embeddings[often == 0] = 0  # a subword that training never met says nothing
    scores = np.column_stack([embeddings @ weights, np.log((often + 1e-3) / often.sum())]).astype(np.float32)
    means = np.array([examples[i][2] @ scores[examples[i][1]] for i in held])
    raw, familiar = means[:, :-1] + bias, means[:, -1]
    truth = np.array([place[examples[i][0]] for i in held])
    fits = {t: -np.log(_softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in (0.25, 0.5, 1, 2, 4)}
    temperature = min(fits, key=fits.get)
    low, middle = np.quantile(familiar, [0.01, 0.5])
    least = float(middle - ROOM_BELOW * (middle - low))
    return LanguageModel(languages, scores, bias, float(temperature), least)


def fit(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Train on about ``per_language`` documents of each value of ``lang`` (null ones are left out)."""
    chosen = bounded_sample(docs.select("doc_id", "lang", "text").filter("text is not null"), "lang", per_language)
    rows = chosen.select(F.col("lang").cast("string"), _features(F.col("text").cast("string")).alias("x")).select("lang", "x.*")
    table = rows.toArrow()
    columns = [table["lang"].to_pylist(), *([np.asarray(x.values) for x in table[c]] for c in ("buckets", "shares"))]
    return train([x for x in zip(*columns) if len(x[1])])


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang_pred, score, accepted`` of a text.

    A null text, or one without any letter, is ``und`` with score 0 and rejected. Other
    texts always get a learned language; ``accepted`` is false where its subwords
    are too rare for a text in any of them.
    """

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            for part in text_slices(batch):
                means = mean_scores(part, model.scores)
                sure = _softmax((means[:, :-1] + model.bias) / model.temperature)
                known, best = _has_letter(part), sure.max(axis=1)
                yield pa.StructArray.from_arrays([
                    pa.array(np.where(known, names[sure.argmax(axis=1)], UNKNOWN), pa.string()),
                    pa.array(np.where(known, best, 0.0)), pa.array(known & (means[:, -1] >= model.least))],
                    ["lang_pred", "score", "accepted"])

    return predict(text.cast("string"))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` of every row; other columns are ignored."""
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")
