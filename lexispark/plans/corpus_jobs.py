"""Jobs that build and audit a corpus: crawling, search, extraction and the document store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions import text as tf
from lexispark.operators import corpus
from lexispark.operators import model as mo
from lexispark.operators import text as text_ops
from lexispark.operators.coverage import choose_pages
from lexispark.operators.importance import page_importance as importance_of
from lexispark.operators.neighbours import nearest
from lexispark.operators.ordering import with_position
from lexispark.operators.search_index import SearchIndex
from lexispark.operators.store import DocumentHistory, DocumentStore
from lexispark.operators.vector_index import VectorIndex
from lexispark.session import fresh_dir, spread
from lexispark.sources import files
from lexispark.sources.buckets import BUCKET, BucketTables
from lexispark.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_MAX_PAGES = 10  # default page budget of a corpus crawl
FULL_CRAWL_PAGES = 100_000


def _pages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "link_pages")


def _seeds(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "crawl_seeds").select("seed_pos", "seed", "kind")


def _writes(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "doc_writes").select("write_seq", "title", "text")


def _written(spark, rows: DataFrame) -> DataFrame:
    """The rows from a table in the shared folder, for plans that read them more than once."""
    path = fresh_dir(spark, "rows")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def crawl_order(spark: SparkSession, data_dir: str, max_pages: int = FULL_CRAWL_PAGES,
                state_dir: str | None = None) -> DataFrame:
    """Breadth-first visit order of linked pages from the link seeds, up to a page budget.

    A crawl that was stopped goes on from its last complete level when it is called
    with the same ``state_dir``; without one it starts in a new folder.

    Seeds and links that name no page are kept with the crawl's level tables
    (see :func:`lexispark.operators.corpus.missing_names`) and their number is logged.
    """
    state = state_dir or fresh_dir(spark, "crawl")
    visits = corpus.crawl(spark, _pages(spark, data_dir), _seeds(spark, data_dir), state, max_pages=max_pages)
    log.info("crawl under %s: %d queued names match no page", state, corpus.missing_names(spark, state).count())
    return visits


def crawl_level_sizes(spark: SparkSession, data_dir: str, max_pages: int | None = None) -> DataFrame:
    """Pages visited and dangling names per level of a breadth-first crawl of all reachable pages, to size a budget."""
    state = fresh_dir(spark, "crawl")
    corpus.crawl(spark, _pages(spark, data_dir), _seeds(spark, data_dir), state, max_pages=max_pages)
    return corpus.level_sizes(spark, state)


def link_reachability(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every page reachable from the link seeds with its shortest link distance.

    With a ``state_dir`` a stopped run can be continued, as in :func:`crawl_order`.
    """
    state = state_dir or fresh_dir(spark, "reach")
    return corpus.reachability(spark, _pages(spark, data_dir), _seeds(spark, data_dir), state)


def crawl_linked_corpus(spark: SparkSession, data_dir: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Crawl with the default budget of ten pages and store each visited page as a document keyed by slug.

    The later visit wins a shared slug. The stored documents are merged into
    one corpus file with document boundaries kept.
    """
    pages = _pages(spark, data_dir)
    state = fresh_dir(spark, "crawl")
    visits = corpus.crawl(spark, pages, _seeds(spark, data_dir), state, max_pages=max_pages)
    docs = visits.join(pages.select("page_key", F.col("content").alias("text")), "page_key")
    keyed = corpus.key_documents(docs, "page_key")
    stored = (
        keyed.groupBy("slug")
        .agg(F.max_by(F.struct("page_key", "crawl_order", "depth", "text"), "crawl_order").alias("d"))
        .select("slug", "d.page_key", F.col("d.crawl_order").cast("int").alias("crawl_order"),
                F.col("d.depth").cast("int").alias("depth"), "d.text")
    )
    store_path = f"{state}/documents"
    stored.write.mode("error").parquet(store_path)
    files.compact_corpus(spark.read.parquet(store_path).select("slug", "text"), f"{state}/corpus", num_files=1)
    return spark.read.parquet(store_path)


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best linked pages per search phrase by BM25."""
    pages = _pages(spark, data_dir).select("page_key", F.col("content").alias("text"))
    phrases = _seeds(spark, data_dir).where(F.col("kind") == "search").select("seed_pos", "seed")
    return corpus.search_pages(pages, phrases, k=10)


def search_alerts(spark: SparkSession, data_dir: str, index_dir: str | None = None, since: str | None = None) -> DataFrame:
    """New pages among the ten best of a search phrase on the day they were fetched.

    With an ``index_dir`` the index there grows: pages fetched on or after the date
    ``since`` are added, earlier ones are not read again, and only days from then on are
    reported. A day that is run again replaces its pages and its alerts.
    """
    pages = _pages(spark, data_dir).select("page_key", F.col("content").alias("text"), F.to_date("fetched_at").alias("day"))
    if since is not None:
        pages = pages.filter(F.col("day") >= F.lit(since).cast("date"))
    path = index_dir or fresh_dir(spark, "alerts")
    index = SearchIndex(spark, f"{path}/index")
    index.add(pages, F.col("day"))
    phrases = _seeds(spark, data_dir).where(F.col("kind") == "search")
    first = None if since is None else spark.range(1).select(F.unix_date(F.lit(since).cast("date"))).first()[0]
    found = index.search(phrases, [d for d in index.days() if first is None or d >= first]).filter(F.col("added") == F.col("day"))
    alerts = BucketTables(spark, f"{path}/alerts")
    alerts.commit(replace={"alerts": found.withColumn(BUCKET, F.col("day")).repartition(BUCKET)})
    return alerts.read("alerts", "day int, seed_pos long, rank int, page_key string, score double").select(
        F.date_from_unix_date("day").alias("alert_date"), "seed_pos", "rank", "page_key", "score")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and main article text of each downloaded page."""
    fetches = read_table(spark, data_dir, "page_fetches").select("fetch_id", "url", "http_status", "html")
    return corpus.extract_articles(fetches).select("fetch_id", "url", "http_status", "title", "article")


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search hit joined to its latest download, as title, snippet and article body."""
    hits = read_table(spark, data_dir, "search_hits")
    fetches = read_table(spark, data_dir, "page_fetches")
    return corpus.assemble_documents(hits, fetches).select(
        "hit_id", "seed_pos", "rank", "url", "downloaded", "text"
    )


def search_news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """News corpus: every search hit, downloaded, extracted, assembled, stored by title slug.

    Hits are stored in the order of their retrieval, and within one retrieval by
    phrase and rank, so a later hit replaces an earlier one that has the same slug.
    """
    seeds = _seeds(spark, data_dir).where(F.col("kind") == "search").select("seed_pos")
    hits = read_table(spark, data_dir, "search_hits").join(seeds, "seed_pos", "left_semi")
    docs = corpus.assemble_documents(hits, read_table(spark, data_dir, "page_fetches"))
    retrieved = hits.select("hit_id", "retrieved_at")
    keyed = (corpus.key_documents(docs).drop("retrieved_at").join(retrieved, "hit_id")
             .withColumn("_order", F.struct("retrieved_at", "seed_pos", "rank", "hit_id")))
    stored = (
        keyed.groupBy("slug")
        .agg(F.max_by(F.struct("title", "text", "seed_pos", "rank", "url", "downloaded"), "_order").alias("d"),
             F.count(F.lit(1)).alias("writes"))
        .select("slug", "d.title", "d.text", "d.seed_pos", "d.rank", "d.url", "d.downloaded", "writes")
    )
    path = fresh_dir(spark, "news-store")
    stored.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def document_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storage key (slug) of every document write."""
    return corpus.key_documents(_writes(spark, data_dir)).select("write_seq", "title", "slug")


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All document writes applied to a new slug-keyed store; the latest write wins."""
    store = DocumentStore(spark, fresh_dir(spark, "store"))
    return store.merge(_writes(spark, data_dir)).select("slug", "write_seq", "title", "text", "writes")


def document_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every version of every document, taken in by day, with the write that replaced it.

    With a ``path`` the history there grows; days that it already has are replaced.
    """
    history = DocumentHistory(spark, path or fresh_dir(spark, "history"))
    history.take_in(read_table(spark, data_dir, "doc_writes"), F.to_date("written_at"))
    return history.versions()


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugs shared by writes with different titles."""
    return corpus.slug_collisions(_writes(spark, data_dir))


def compact_corpus(spark: SparkSession, data_dir: str, num_files: int = 8) -> DataFrame:
    """The document store written as ``num_files`` corpus files, read back."""
    stored = corpus.stored_documents(_writes(spark, data_dir)).select("slug", "text")
    path = files.compact_corpus(stored, fresh_dir(spark, "corpus"), num_files=num_files)
    return files.read_compacted(spark, path).select("slug", "text")


def store_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the deduplicated document store."""
    stored = corpus.stored_documents(_writes(spark, data_dir))
    return text_ops.vocabulary(stored.select(tf.tokens("text").alias("words")))


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector of every stored document (the latest write per slug), for grouping documents."""
    vectors = read_table(spark, data_dir, "model_vectors").select("word", "vector")
    stored = corpus.stored_documents(_writes(spark, data_dir))
    tokens = stored.select("slug", tf.tokens("text").alias("words"))
    return mo.embed_texts(tokens, vectors, key="slug", dimension=100)


def document_topic_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten vocabulary words nearest to each stored document's mean word vector."""
    vectors = read_table(spark, data_dir, "model_vectors").select("word", "vector")
    stored = corpus.stored_documents(_writes(spark, data_dir))
    tokens = stored.select("slug", tf.tokens("text").alias("words"))
    embedded = _written(spark, mo.embed_texts(tokens, vectors, key="slug", dimension=100))
    return nearest(embedded, vectors, k=k, key="slug", query_vector="embedding")


def search_documents_by_meaning(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten stored documents closest in meaning to each search phrase, shared words or not.

    Phrases and documents are compared by the cosine of their mean word vectors.
    Phrases without any known word give no rows.
    """
    vectors = read_table(spark, data_dir, "model_vectors").select("word", "vector")
    documents = _written(spark, document_vectors(spark, data_dir))
    phrases = _seeds(spark, data_dir).where(F.col("kind") == "search").select("seed_pos", tf.tokens("seed").alias("words"))
    known = phrases.select("seed_pos", F.explode("words").alias("word")).join(
        vectors.where(F.col("vector").isNotNull()), "word", "left_semi")
    asked = mo.embed_texts(phrases.join(known, "seed_pos", "left_semi"), vectors, key="seed_pos", dimension=100)
    found = nearest(_written(spark, asked), documents, k=k, key="seed_pos", query_vector="embedding",
                    word="slug", vector="embedding")
    return found.select("seed_pos", "rank", F.col("word").alias("slug"), "similarity")


def related_documents(spark: SparkSession, data_dir: str, index_dir: str | None = None, k: int = 10) -> DataFrame:
    """The ten stored documents closest in meaning to each one, as further reading.

    The index of all documents is kept under ``index_dir``, where
    :class:`lexispark.operators.vector_index.VectorIndex` searches it for other texts.
    """
    vectors = read_table(spark, data_dir, "model_vectors").select("word", "vector")
    stored = corpus.stored_documents(_writes(spark, data_dir)).select("slug", tf.tokens("text").alias("words"))
    known = stored.select("slug", F.explode("words").alias("word")).join(
        vectors.where(F.col("vector").isNotNull()).select("word"), "word", "left_semi").select("slug").distinct()
    embedded = mo.embed_texts(stored.join(known, "slug", "left_semi"), vectors, key="slug", dimension=100)
    documents = _written(spark, embedded.select(F.col("slug").alias("key"), F.col("embedding").alias("vector")))
    index = VectorIndex(spark, index_dir or fresh_dir(spark, "document-index"))
    index.train(documents)
    index.add(documents)
    found = index.search(documents, k=k, skip_own=True)
    return found.select(F.col("key").alias("slug"), "rank", F.col("found").alias("related_slug"), "similarity")


def crawl_in_sessions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """A full crawl in sessions of 10, 100, 1000, ... pages, each resuming from the saved state."""
    visits = corpus.crawl_in_sessions(spark, _pages(spark, data_dir), _seeds(spark, data_dir),
                                      state_dir or fresh_dir(spark, "crawl-sessions"))
    return visits.select("crawl_order", "session", "page_key", "depth")


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every page by that of the pages that link to it, to choose seeds for a crawl."""
    pages = _pages(spark, data_dir).select("page_key", "links")
    return importance_of(spark, pages, fresh_dir(spark, "importance"))


def plan_next_crawl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pages to crawl next, each answering the most query lines that the model cannot answer yet.

    A line is open if the model lacks its word, and a page answers it by holding that
    word. Beside the result, ``seeds`` under ``out_dir`` lists the pages as the crawl
    reads its seeds, and ``words_on_no_page`` the open words that stay open.
    """
    out = out_dir or fresh_dir(spark, "crawl-plan")
    asked = read_table(spark, data_dir, "query_file_lines").where(F.col("word").isNotNull())
    asked.groupBy("word").agg(F.count(F.lit(1)).alias("lines")).join(
        read_table(spark, data_dir, "model_vectors").select("word"), "word", "left_anti").write.parquet(f"{out}/open_words")
    open_words = spark.read.parquet(f"{out}/open_words")
    pages = spread(_pages(spark, data_dir).select("page_key", "content"))
    words = pages.select("page_key", F.explode(F.array_distinct(tf.tokens("content"))).alias("word"))
    chosen = choose_pages(spark, words.join(open_words, "word"), f"{out}/rounds")
    held = spark.read.parquet(f"{out}/rounds/open=0").select("word")
    open_words.join(held, "word", "left_anti").write.parquet(f"{out}/words_on_no_page")
    with_position(chosen, [F.desc("answered_lines"), "page_key"], "pick").write.parquet(f"{out}/pages")
    plan = spark.read.parquet(f"{out}/pages")
    plan.select(F.col("pick").alias("seed_pos"), F.col("page_key").alias("seed"), F.lit("link").alias("kind")).orderBy(
        "seed_pos").write.parquet(f"{out}/seeds")
    return plan.select(F.col("pick").cast("int").alias("pick"), "page_key", "answered_lines", "answered_words")
