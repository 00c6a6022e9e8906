"""Session crawls, search by meaning, query files, run times and training variants against plain-Python versions."""

import collections
import datetime as dt
import glob
import json
import re

import numpy as np
from pyspark.sql import functions as F

from lexispark.functions.text import tokens
from lexispark.operators import corpus, runs
from lexispark.plans import corpus_jobs, model_jobs
from lexispark.session import fresh_dir


def test_sessions_visit_what_one_crawl_visits(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/link_pages.parquet")
    seeds = spark.read.parquet(f"{mid_dir}/crawl_seeds.parquet")
    state = fresh_dir(spark, "sessions")
    assert corpus.crawl_in_sessions(spark, pages, seeds, state, max_sessions=1).count() == 10
    # what a session leaves that is stopped before its pages are complete
    pages.select("page_key").write.parquet(f"{state}/documents/number=2/attempt=stopped/part")
    rows = corpus.crawl_in_sessions(spark, pages, seeds, state).orderBy("crawl_order").collect()
    whole = corpus_jobs.crawl_order(spark, mid_dir).orderBy("crawl_order").collect()
    assert [(r.crawl_order, r.page_key, r.depth) for r in rows] == [(r.crawl_order, r.page_key, r.depth) for r in whole]
    sizes, left, budget = [], len(whole), 10
    while left > 0:
        sizes.append(min(left, budget))
        left, budget = left - budget, budget * 10
    assert [n for _, n in sorted(collections.Counter(r.session for r in rows).items())] == sizes
    assert corpus.crawl_in_sessions(spark, pages, seeds, state).count() == len(whole)


def test_documents_are_found_by_mean_vectors(spark, mid_dir):
    vectors = {r.word: np.array(r.vector, dtype=float) for r in spark.read.parquet(f"{mid_dir}/model_vectors.parquet").collect()}

    def mean(words):
        known = [vectors[w] for w in words if w in vectors]
        return np.mean(known, axis=0) if known else None

    def unit(v):
        return v / (np.linalg.norm(v) or 1.0)

    writes = spark.read.parquet(f"{mid_dir}/doc_writes.parquet").select("write_seq", "title", "text")
    stored = corpus.stored_documents(writes).select("slug", tokens("text").alias("words")).collect()
    documents = {r.slug: m if (m := mean(r.words)) is not None else np.zeros(100) for r in stored}
    want = {}
    for r in spark.read.parquet(f"{mid_dir}/crawl_seeds.parquet").filter("kind = 'search'").select("seed_pos", tokens("seed").alias("words")).collect():
        if (phrase := mean(r.words)) is not None:
            found = [(-round(float(unit(v) @ unit(phrase)), 6), slug) for slug, v in documents.items()]
            want[r.seed_pos] = [slug for _, slug in sorted(found)[:10]]
    got = {}
    for r in corpus_jobs.search_documents_by_meaning(spark, mid_dir).orderBy("seed_pos", "rank").collect():
        got.setdefault(r.seed_pos, []).append(r.slug)
    assert got == want


def test_time_of_a_run_is_split_without_counting_twice(spark):
    start = dt.datetime(2026, 1, 5, 12, 0, 0, tzinfo=dt.timezone.utc)

    def at(seconds):
        return (start + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.000GMT")

    def job(a, b=None):
        return {"jobId": 1, "submissionTime": at(a)} | ({"completionTime": at(b)} if b else {})

    def listing(app, begin, end=None):
        return {"id": app, "name": "x", "attempts": [{"startTime": at(begin), "endTime": at(end or 0), "completed": end is not None}]}

    # invented snapshots, polled 100 seconds after the start
    jobs = {"a": [job(10, 20), job(15, 30), job(12, 14), job(50, 60)], "b": [job(5), job(7, 9)], "c": [], "d": [job(1, 2)], "e": [job(101)]}
    apps = [listing("a", 0, 80), listing("b", 2), listing("c", 40), listing("e", 101)]
    polled = start + dt.timedelta(seconds=100)
    rows = [(i, app, polled, "jobs", json.dumps(found)) for i, (app, found) in enumerate(jobs.items())]
    rows += [(10, "other", polled, "applications", json.dumps(apps)), rows[0]]
    table = spark.createDataFrame(rows, "snapshot_id long, app_id string, polled_at timestamp, kind string, body string")
    got = {r[0]: tuple(r[1:]) for r in runs.time_breakdown(table).collect()}
    assert got == {"a": (80.0, 10.0, 30.0, 40.0), "b": (98.0, 3.0, 95.0, 0.0), "c": (60.0, 60.0, 0.0, 0.0)}


def test_words_of_every_script_are_kept(spark):
    rows = spark.createDataFrame([("Naïve Дом, 3rd",), ("東京-2026.",), ("x² ½",)], "t string")
    assert [r.w for r in rows.select(tokens("t", ascii_only=False).alias("w")).collect()] == [["naïve", "дом", "3rd"], ["東京", "2026."], ["x"]]


def test_training_variants_know_their_whole_text(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/corpus_lines.parquet")
    want = {r.w for r in lines.select(F.explode(tokens("text", ascii_only=False)).alias("w")).collect()}
    assert {r.word for r in model_jobs.train_multilingual_word_vectors(spark, small_dir).collect()} == want
    news = {r.word for r in model_jobs.train_on_news_corpus(spark, small_dir).collect()}
    titles = spark.read.parquet(f"{small_dir}/search_hits.parquet").groupBy("title").count().select(F.explode(tokens("title")).alias("w"))
    assert {r.w for r in titles.collect()} <= news


def test_the_whole_flow_answers_every_known_query(spark, small_dir):
    rows = model_jobs.crawl_train_and_query(spark, small_dir).collect()
    queries = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.kind, r.query_id, r["rank"])):
        queries[r.kind, r.query_id].append((r.word, r.similarity))
    assert queries
    for found in queries.values():
        assert len({w for w, _ in found}) == 10 and all(a[1] >= b[1] - 1e-12 for a, b in zip(found, found[1:]))


def test_a_recorded_run_has_its_jobs_and_executors(spark, small_dir):
    rows = model_jobs.record_training_run(spark, small_dir).collect()
    jobs = [r for r in rows if r.kind == "jobs"]
    assert jobs and all(r.completionTime >= r.submissionTime and r.numTasks > 0 for r in jobs)
    assert [r.id for r in rows if r.kind == "executors"] == ["driver"]
