"""Jobs whose results SQL can't state, against plain-Python versions and brute force."""

import tempfile

import pytest

from lexispark.functions import html
from lexispark.functions.status import parsed_array
from lexispark.functions.text import clean_text
from lexispark.plans import corpus_jobs

from .oracle import slug_text


def test_news_corpus_stores_the_latest_of_all_hits(spark, mid_dir):
    stored = {r.slug: r for r in corpus_jobs.search_news_corpus(spark, mid_dir).collect()}
    seeds = {r.seed_pos for r in spark.read.parquet(f"{mid_dir}/crawl_seeds.parquet").filter("kind = 'search'").collect()}
    hits = [h for h in spark.read.parquet(f"{mid_dir}/search_hits.parquet").collect() if h.seed_pos in seeds]
    latest = {}
    for h in sorted(hits, key=lambda h: (h.retrieved_at, h.seed_pos, h["rank"], h.hit_id)):
        latest[slug_text(h.title)] = h
    assert len(stored) == len(latest) and sum(r.writes for r in stored.values()) == len(hits)
    assert {s: (r.seed_pos, r["rank"]) for s, r in stored.items()} == {s: (h.seed_pos, h["rank"]) for s, h in latest.items()}


def test_only_complete_json_arrays_are_read(spark):
    good = ['[{"jobId":1}]', ' [{"jobId":1}] ', "[]"]
    bad = ['[{"jobId":1}] xyz', '[{"jobId":1}]]', "[{'jobId':1}]", '[{"jobId":1}', '{"jobId":1}', "[1]", "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(good + bad)], "i int, body string")
    read = {r.i: r.items for r in rows.select("i", parsed_array("body", "array<struct<jobId:string>>").alias("items")).collect()}
    assert all(read[i] is not None for i in range(3)) and all(read[i] is None for i in range(3, len(read)))


def test_articles_in_forms_and_numbered_characters(spark):
    page = "<html><body><form id=all><p>It&#8217;s &#x27;here&#x27; &amp;#39; &#xD800; &#; &#128578;</p></form></body></html>"
    row = spark.createDataFrame([(page,)], "html string").select(html.article_text("html").alias("t")).first()
    assert row.t == "It’s 'here' &#39; &#xD800; &#; 🙂"


def test_cleaning_keeps_other_scripts_on_request(spark):
    row = spark.createDataFrame([("Añb, Привет-字 1.",)], "t string").select(
        clean_text("t").alias("a"), clean_text("t", ascii_only=False).alias("b")).first()
    assert (row.a, row.b) == ("A b           1.", "Añb  Привет 字 1.")
