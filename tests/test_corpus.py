"""Slugs, the document store, crawling, search and article extraction."""

import collections
import math
import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from lexispark.functions import text as tf
from lexispark.operators import corpus
from lexispark.operators.store import DocumentStore
from lexispark.plans import corpus_jobs
from lexispark.session import shared_dir
from lexispark.sources import files

from .oracle import slug_text


def test_slug_examples(spark):
    titles = ["Café Noir!", "cafe -- noir", "Straße_5 (ﬁnal)", "東京", "x² -y-", "\tTabs\nand  Lines ", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, title string")
    got = [r.slug for r in df.orderBy("i").select(tf.slug("title").alias("slug")).collect()]
    assert got == ["cafe-noir", "cafe-noir", "strae_5-final", "", "x2-y-", "tabs-and-lines", ""]
    assert got == [slug_text(t) for t in titles]


def test_slugs_of_every_write_match_python(spark, mid_dir):
    got = {r.write_seq: r.slug for r in corpus_jobs.document_slugs(spark, mid_dir).collect()}
    rows = duckdb.sql(f"select write_seq, title from '{mid_dir}/doc_writes.parquet'").fetchall()
    assert got == {seq: slug_text(title) for seq, title in rows}


WRITES = [
    (1, "Café Noir!", "first"),
    (2, "cafe -- noir", "second"),
    (3, "Straße_5 (ﬁnal)", ""),
    (4, "東京", "tokyo"),
    (5, "京都", "kyoto"),
]


def test_store_keeps_latest_write_and_is_idempotent(spark):
    writes = spark.createDataFrame(WRITES, "write_seq long, title string, text string")
    store = DocumentStore(spark, f"{shared_dir(spark)}/test-store-{uuid.uuid4().hex}")
    first = {r.slug: (r.write_seq, r.text, r.writes) for r in store.merge(writes).collect()}
    assert first == {"cafe-noir": (2, "second", 2), "strae_5-final": (3, "", 1), "": (5, "kyoto", 2)}
    again = {r.slug: (r.write_seq, r.text, r.writes) for r in store.merge(writes).collect()}
    assert again == first
    late = spark.createDataFrame([(0, "CAFE NOIR", "older")], "write_seq long, title string, text string")
    after = {r.slug: (r.write_seq, r.text, r.writes) for r in store.merge(late).collect()}
    assert after["cafe-noir"] == (2, "second", 3)


def test_upsert_matches_python_on_table(spark, mid_dir):
    got = {r.slug: (r.write_seq, r.title, r.text, r.writes) for r in corpus_jobs.upsert_documents(spark, mid_dir).collect()}
    want, counts = {}, collections.Counter()
    for seq, title, text in duckdb.sql(f"select write_seq, title, text from '{mid_dir}/doc_writes.parquet'").fetchall():
        s = slug_text(title)
        counts[s] += 1
        if s not in want or seq > want[s][0]:
            want[s] = (seq, title, text)
    assert got == {s: (*v, counts[s]) for s, v in want.items()}


def test_slug_collisions(spark):
    writes = spark.createDataFrame(WRITES + [(6, "Café Noir!", "x")], "write_seq long, title string, text string")
    got = {r.slug: (r.titles, r.title_count, r.writes) for r in corpus.slug_collisions(writes).collect()}
    assert got == {
        "cafe-noir": (["Café Noir!", "cafe -- noir"], 2, 3),
        "": (["京都", "東京"], 2, 2),
    }


def test_compact_corpus_files_and_round_trip(spark, mid_dir):
    import tempfile

    path = os.path.join(tempfile.mkdtemp(prefix="lexispark-corpus-"), "corpus")
    stored = corpus.stored_documents(
        spark.read.parquet(f"{mid_dir}/doc_writes.parquet").select("write_seq", "title", "text")
    ).select("slug", "text")
    files.compact_corpus(stored, path, num_files=8)
    parts = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    assert len(parts) == 8
    back = {r.slug: r.text for r in files.read_compacted(spark, path).collect()}
    assert back == {r.slug: r.text for r in stored.collect()}
    with pytest.raises(Exception):
        files.compact_corpus(stored, path, num_files=8)


GRAPH = [("A", ["B", "C"]), ("B", ["A", "D", "X"]), ("C", ["D", "E"]), ("D", []), ("E", ["A"])]


def test_crawl_order_small_graph(spark):
    pages = spark.createDataFrame(GRAPH, "page_key string, links array<string>")
    seeds = spark.createDataFrame([(1, "A", "link"), (2, "Q", "link"), (3, "A", "link")],
                                  "seed_pos long, seed string, kind string")
    root = shared_dir(spark)
    got = [(r.page_key, r.depth, r.parent_key) for r in
           corpus.crawl(spark, pages, seeds, f"{root}/c-{uuid.uuid4().hex}", max_pages=None).orderBy("crawl_order").collect()]
    assert got == [("A", 0, None), ("B", 1, "A"), ("C", 1, "A"), ("D", 2, "B"), ("E", 2, "C")]
    two = corpus.crawl(spark, pages, seeds, f"{root}/c-{uuid.uuid4().hex}", max_pages=2)
    assert [r.page_key for r in two.orderBy("crawl_order").collect()] == ["A", "B"]
    state = f"{root}/c-{uuid.uuid4().hex}"
    corpus.crawl(spark, pages, seeds, state, max_pages=None)
    missing = {r.name for r in corpus.missing_names(spark, state).collect()}
    assert missing == {"Q", "X"}


def _queue_crawl(pages, seeds, budget):
    queue, queued, depth, parent, out = collections.deque(), set(), {}, {}, []
    for s in seeds:
        if s not in queued:
            queued.add(s), queue.append(s)
            depth[s], parent[s] = 0, None
    while queue and len(out) < budget:
        n = queue.popleft()
        if n not in pages:
            continue
        out.append((len(out) + 1, n, depth[n], parent[n]))
        for link in pages[n]:
            if link not in queued:
                queued.add(link), queue.append(link)
                depth[link], parent[link] = depth[n] + 1, n
    return out


@pytest.mark.parametrize("budget", [10, 100_000])
def test_crawl_equals_a_plain_queue(spark, mid_dir, budget):
    pages = {k: list(v) for k, v in duckdb.sql(f"select page_key, links from '{mid_dir}/link_pages.parquet'").fetchall()}
    seeds = [s for s, in duckdb.sql(
        f"select seed from '{mid_dir}/crawl_seeds.parquet' where kind = 'link' order by seed_pos").fetchall()]
    got = [tuple(r) for r in corpus_jobs.crawl_order(spark, mid_dir, max_pages=budget).orderBy("crawl_order").collect()]
    assert got == _queue_crawl(pages, seeds, budget)


def test_reachability_depths(spark, mid_dir):
    pages = {k: list(v) for k, v in duckdb.sql(f"select page_key, links from '{mid_dir}/link_pages.parquet'").fetchall()}
    seeds = [s for s, in duckdb.sql(f"select seed from '{mid_dir}/crawl_seeds.parquet' where kind = 'link'").fetchall()]
    want = {n: d for _, n, d, _ in _queue_crawl(pages, seeds, math.inf)}
    got = {r.page_key: r.depth for r in corpus_jobs.link_reachability(spark, mid_dir).collect()}
    assert got == want


def test_crawl_resumes_from_written_levels(spark):
    pages = spark.createDataFrame(GRAPH, "page_key string, links array<string>")
    seeds = spark.createDataFrame([(1, "A", "link")], "seed_pos long, seed string, kind string")
    state = f"{shared_dir(spark)}/c-{uuid.uuid4().hex}"
    corpus.crawl(spark, pages, seeds, state, max_pages=None, max_depth=0)
    resumed = corpus.crawl(spark, pages, seeds, state, max_pages=None)
    assert [r.page_key for r in resumed.orderBy("crawl_order").collect()] == ["A", "B", "C", "D", "E"]


# Made-up page for the test: a script string holds "</p>", a paragraph is left open.
PAGE = """<!doctype html><html><head><title>Tom &amp; Jerry &middot; News</title>
<style>p { color: red }</style><script>var s = "</p><p>not text";</script></head>
<body><nav>Home | About</nav><!-- hidden <p>comment</p> -->
<article><h1>Headline</h1><p>First &quot;quoted&quot; line<p>Second &copy; line &amp;lt;b&amp;gt;</article>
<footer>&copy; footer</footer></body>"""


def test_extract_article(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, "<html><body><p>Only body</p></body>")],
                               "fetch_id long, html string")
    got = {r.fetch_id: (r.title, r.article) for r in corpus.extract_articles(df).collect()}
    assert got[1] == ("Tom & Jerry · News", 'Headline\nFirst "quoted" line\nSecond © line &lt;b&gt;')
    assert got[2] == (None, None)
    assert got[3][1] == "Only body"


def test_assemble_keeps_title_and_snippet_when_download_failed(spark):
    hits = spark.createDataFrame(
        [(1, 10, 1, "T1", "snip", "u1"), (2, 10, 2, "T2", None, "u2"), (3, 11, 1, "T3", "s3", "u3"),
         (4, 12, 1, "T1b", "s", "u1")],
        "hit_id long, seed_pos long, rank int, title string, snippet string, link string",
    )
    import datetime as dt

    t0 = dt.datetime(2026, 1, 5)
    fetches = spark.createDataFrame(
        [(1, "u1", t0, 503, "<p>err</p>"), (2, "u1", t0 + dt.timedelta(1), 200, "<article>Body</article>"),
         (3, "u2", t0, None, None)],
        "fetch_id long, url string, fetched_at timestamp, http_status int, html string",
    )
    got = {r.hit_id: (r.downloaded, r.text) for r in corpus.assemble_documents(hits, fetches).collect()}
    assert got == {
        1: (True, "T1\nsnip\nBody"), 2: (False, "T2\n\n"), 3: (False, "T3\ns3\n"), 4: (True, "T1b\ns\nBody"),
    }


def test_bm25_prefers_rare_terms(spark):
    pages = spark.createDataFrame(
        [("p1", "apple banana"), ("p2", "apple apple cherry"), ("p3", "banana"), ("p4", "")],
        "page_key string, text string",
    )
    phrases = spark.createDataFrame([(1, "Cherry APPLE"), (2, "nothing")], "seed_pos long, seed string")
    got = [(r.seed_pos, r.rank, r.page_key) for r in corpus.search_pages(pages, phrases).orderBy("seed_pos", "rank").collect()]
    assert got == [(1, 1, "p2"), (1, 2, "p1")]


def test_bm25_blocks_do_not_change_the_answer(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/link_pages.parquet").select("page_key", F.col("content").alias("text"))
    phrases = spark.read.parquet(f"{mid_dir}/crawl_seeds.parquet").where("kind = 'search'").select("seed_pos", "seed")
    one = corpus.search_pages(pages, phrases)
    many = corpus.search_pages(pages, phrases, phrase_block=2, page_block=40)
    key = lambda r: (r.seed_pos, r.rank, r.page_key, round(r.score, 9))
    assert sorted(map(key, one.collect())) == sorted(map(key, many.collect()))


def test_level_sizes_match_a_plain_queue(spark, mid_dir):
    pages = {k: list(v) for k, v in duckdb.sql(f"select page_key, links from '{mid_dir}/link_pages.parquet'").fetchall()}
    seeds = [s for s, in duckdb.sql(
        f"select seed from '{mid_dir}/crawl_seeds.parquet' where kind = 'link' order by seed_pos").fetchall()]
    want = collections.Counter(d for _, _, d, _ in _queue_crawl(pages, seeds, math.inf))
    got = {r.depth: r.pages for r in corpus_jobs.crawl_level_sizes(spark, mid_dir).collect() if r.pages}
    assert got == dict(want)


def test_document_vectors_average_the_stored_text(spark):
    writes = spark.createDataFrame([(1, "Doc", "king unknown"), (2, "doc", "man man")],
                                   "write_seq long, title string, text string")
    vecs = spark.createDataFrame([("king", [1.0, 0.0]), ("man", [0.0, 2.0])], "word string, vector array<float>")
    from lexispark.operators import model as mo

    stored = corpus.stored_documents(writes)
    got = {r.slug: r.embedding for r in mo.embed_texts(
        stored.select("slug", tf.tokens("text").alias("words")), vecs, key="slug", dimension=2).collect()}
    assert got == {"doc": [0.0, 2.0]}


def test_snippets_start_near_the_first_matching_term(spark):
    pages = spark.createDataFrame([("p1", "x" * 100 + " Cherry pie " + "y" * 100), ("p2", "no match here")],
                                  "page_key string, text string")
    phrases = spark.createDataFrame([(1, "cherry")], "seed_pos long, seed string")
    results = spark.createDataFrame([(1, 1, "p1", 1.0), (1, 2, "p2", 0.5)],
                                    "seed_pos long, rank int, page_key string, score double")
    got = {r.page_key: r.snippet for r in corpus.with_snippets(results, pages, phrases, width=40).collect()}
    assert "Cherry pie" in got["p1"] and len(got["p1"]) == 40
    assert got["p2"] == "no match here"
