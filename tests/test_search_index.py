"""The stored search index: growing by the day, repeated days, and scores of an index built anew."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lexispark.operators import corpus, search_index
from lexispark.operators.search_index import SearchIndex
from lexispark.plans import corpus_jobs
from lexispark.session import fresh_dir


def rows(found):
    return sorted((r.seed_pos, r["rank"], r.page_key, round(r.score, 6)) for r in found.collect())


def test_index_grown_by_the_day_equals_a_fresh_search(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/link_pages.parquet").select(
        "page_key", F.col("content").alias("text"), F.to_date(F.date_trunc("week", "fetched_at")).alias("day"))
    phrases = spark.read.parquet(f"{mid_dir}/crawl_seeds.parquet").filter("kind = 'search'").select("seed_pos", "seed")
    index = SearchIndex(spark, fresh_dir(spark, "index"))
    weeks = [r.day for r in pages.select("day").distinct().orderBy("day").collect()]
    for week in [*weeks, weeks[0]]:  # the first is added twice
        index.add(pages.filter(F.col("day") == week), F.col("day"))
    assert len(index.days()) == len(weeks) > 1
    assert rows(index.search(phrases, page_block=50, phrase_block=3)) == rows(corpus.search_pages(pages, phrases))
    first = pages.filter(F.col("day") == weeks[0])
    assert rows(index.search(phrases, index.days()[:1])) == rows(corpus.search_pages(first, phrases))


def test_alerts_of_a_later_run_add_to_those_before(spark, mid_dir):
    whole = sorted(map(tuple, corpus_jobs.search_alerts(spark, mid_dir).collect()))
    path, day = fresh_dir(spark, "alerts"), str(whole[len(whole) // 2][0])
    corpus_jobs.search_alerts(spark, mid_dir, path)
    assert sorted(map(tuple, corpus_jobs.search_alerts(spark, mid_dir, path, since=day).collect())) == whole


def test_empty_index_and_unknown_words(spark):
    index, phrases = SearchIndex(spark, fresh_dir(spark, "index")), spark.createDataFrame([(1, "word"), (2, "")], "seed_pos long, seed string")
    assert index.search(phrases).count() == 0
    index.add(spark.createDataFrame([("p", "other text"), ("q", "")], "page_key string, text string"), F.lit("2026-01-05").cast("date"))
    assert index.search(phrases).count() == 0


def test_pages_of_all_days_are_ranked_at_once(monkeypatch):
    rng = np.random.default_rng(4)
    days, held = np.arange(100, 130), [{"day": 100, "n": 40}, {"day": 110, "n": 60}]
    # few different scores, so that keys settle most ranks
    postings = pd.DataFrame({"token": "word", "page_key": [f"p{i:03}" for i in range(100)], "day": np.repeat([100, 110], [40, 60]),
                             "times": rng.integers(1, 4, 100), "length": 10})
    terms = pd.DataFrame({"seed_pos": [1, 2], "token": "word", "held": [held, held]})
    score = search_index._score_block(days, np.full(30, 500.0), np.full(30, 10.0), 5)
    made, frame = [], pd.DataFrame

    def counted(*args, **kwargs):
        made.append(1)
        return frame(*args, **kwargs)

    monkeypatch.setattr(search_index.pd, "DataFrame", counted)
    found = score(terms, postings)
    assert len(made) == 1
    for (day, _), rows_of_day in found.groupby(["day", "seed_pos"]):
        known = postings[postings["day"] <= day].sort_values(["times", "page_key"], ascending=[False, True])
        assert rows_of_day["page_key"].tolist() == known["page_key"].tolist()[:5]
    assert len(found) == 2 * 30 * 5
