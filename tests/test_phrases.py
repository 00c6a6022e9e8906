"""Phrases as single words, and the usage of words in two sources."""

import random
from collections import Counter

from lexispark.functions import text as tf
from lexispark.plans import model_jobs
from lexispark.session import fresh_dir
from lexispark.sources.tables import read_table

from .oracle import slug_text


def phrases_of(rows):
    words = Counter(w for row in rows for w in row)
    pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
    total = sum(words.values())
    return {(a, b): n for (a, b), n in pairs.items() if (n - 5) * total > 100 * words[a] * words[b]}


def joined(row, phrases):
    out, i = [], 0
    while i < len(row):
        size = 2 if tuple(row[i : i + 2]) in phrases else 1
        out.append("_".join(row[i : i + size]))
        i += size
    return out


def test_training_with_phrases(spark, mid_dir):
    out = fresh_dir(spark, "phrases")
    result = model_jobs.train_with_phrases(spark, mid_dir, out).collect()
    rows = [r.words for r in read_table(spark, mid_dir, "corpus_lines").select(tf.tokens("text").alias("words")).collect()]
    phrases = phrases_of(rows)
    assert {r.word: r["count"] for r in result} == Counter(w for row in rows for w in joined(row, phrases))
    assert {(r.word1, r.word2) for r in spark.read.parquet(f"{out}/phrases").collect()} == phrases.keys()
    assert all(len(r.vector) == 100 for r in result)


def test_usage_in_two_sources(spark, mid_dir):
    newest = {}
    for r in read_table(spark, mid_dir, "doc_writes").select("*", tf.tokens("text").alias("words")).orderBy("write_seq").collect():
        newest[slug_text(r.title)] = r
    counts = {name: Counter(w for r in newest.values() if r.source == name for w in r.words) for name in ("wiki", "news")}
    common = {w for w, n in counts["wiki"].items() if n >= 5 and counts["news"][w] >= 5}
    rows = model_jobs.compare_wiki_and_news_usage(spark, mid_dir).collect()
    assert {r.word: (r.wiki_count, r.news_count) for r in rows} == {w: (counts["wiki"][w], counts["news"][w]) for w in common}
    for r in rows:
        for near in (r.wiki_neighbours, r.news_neighbours):
            assert len(set(near)) == len(near) == min(10, len(common) - 1) and set(near) <= common - {r.word}
        assert r.shared_neighbours == len({*r.wiki_neighbours} & {*r.news_neighbours})
