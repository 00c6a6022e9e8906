"""Ranked search against scores computed one by one. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lexispark.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id long, score string"


def words(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs, items, k=10):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    counts = [(i, c) for i, c in counts if c]
    total, held = sum(sum(c.values()) for _, c in counts), Counter(w for _, c in counts for w in c)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in words(text) if c[w])
            scores.append((-score, doc_id is None, doc_id or 0))
        best = [s for s in sorted(scores) if s[0] < 0][:k]
        out |= {(item_id, rank, None if null else doc_id, -score) for rank, (score, null, doc_id) in enumerate(best, 1)}
    return out


@pytest.fixture(scope="module")
def corpus():
    """Words of very different frequency, copies that tie, and some very long texts."""
    draw = random.Random(5)
    vocabulary = [f"{draw.choice(['w', 'Ä', 'W', '字'])}{i}" for i in range(300)]
    texts = [" ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=draw.choice([1, 9, 60, 2000]))) for _ in range(400)]
    texts[100:230] = [texts[100]] * 130
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 40])))) for i in range(30)]
    return texts, items + [(30, texts[100]), (31, None), (32, ""), (33, "unheard"), (34, "w1, W1; w1")]


@pytest.mark.parametrize("postings", [300, 4_000_000])
def test_search_equals_brute_force(spark, docs_of, odd_texts, corpus, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 4)
    texts, items = corpus
    texts = texts + odd_texts
    docs = docs_of(texts).union(spark.createDataFrame([(None, texts[100], "", "", ""), (7, texts[7], "", "", "")], docs_of([]).schema))
    rows = [*enumerate(texts), (None, texts[100]), (7, texts[7])]
    table = spark.createDataFrame([(*i, 1, "s") for i in [*items, items[0]]], ITEMS)
    got = ranked_search.search_documents(docs, table).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(rows, items)


def test_queries_in_several_passes_give_the_same(spark, docs_of, corpus, monkeypatch):
    texts, items = corpus
    monkeypatch.setattr(ranked_search, "PASS_BYTES", sum(len((t or "").encode()) for _, t in items) // 3)
    got = ranked_search.search_documents(docs_of(texts), spark.createDataFrame([(*i, 1, "s") for i in items], ITEMS), k=3).collect()
    assert {tuple(r) for r in got} == brute_force(list(enumerate(texts)), items, 3)


def test_reading_stops_early():
    """The first documents lead every list by far, so their scores are final before the lists are read to the end."""

    class Reads(np.ndarray):
        most = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Reads.most = max(Reads.most, min(key.stop, len(self)))
            return np.asarray(self)[key]

    gains = np.concatenate([np.full(5, 10**6), np.full(100_000, 1)])
    lists = [(np.arange(100_005).view(Reads), gains, 1) for _ in range(3)]
    at, scores = ranked_search.best_without_random_access(lists, 100_005, 5)
    assert at.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [3 * 10**6] * 5 and Reads.most < 10_000


def test_empty_tables(spark, docs_of):
    items = spark.createDataFrame([(1, "word", 1, "s")], ITEMS)
    assert ranked_search.search_documents(docs_of([]), items).count() == 0
    assert ranked_search.search_documents(docs_of(["word"]), items.limit(0)).count() == 0
    assert ranked_search.search_documents(docs_of([None, ""]), items).count() == 0
