"""Jobs that train word vectors and query the trained model's word table."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions import text as tf
from lexispark.operators import corpus
from lexispark.operators import model as mo
from lexispark.operators import similarity as sim
from lexispark.operators import text as text_ops
from lexispark.operators.phrases import find_phrases, join_phrases
from lexispark.operators.recording import recorded_run, recorded_tables
from lexispark.session import fresh_dir, spread
from lexispark.sources import files
from lexispark.sources.tables import read_table

log = logging.getLogger(__name__)

STORE_FILES = 64  # corpus files that the document store is written to


def corpus_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus line as one sentence of cleaned tokens: ``words``."""
    lines = spread(read_table(spark, data_dir, "corpus_lines").select("text"))
    return lines.select(tf.tokens("text").alias("words"))


def train_and_publish(spark: SparkSession, sentences: DataFrame, out_dir: str, overwrite: bool = False,
                      **params) -> DataFrame:
    """Train, save the model folder, write the word table as Parquet, record the run.

    The trainer averages the vectors of ``num_partitions`` parts of the text, eight by
    default on any cluster and more for a large text, so the result doesn't depend on
    the number of cores. Returns the written word table.
    """
    settings = {**mo.DEFAULTS, **params}
    with recorded_run(spark, f"{out_dir}/run", "train", settings):
        trained = mo.train(sentences, path=f"{out_dir}/model", overwrite=overwrite, **settings)
    mo.saved_vectors(spark, trained.path).write.mode("overwrite" if overwrite else "error").parquet(f"{out_dir}/words")
    log.info("vocabulary size %d, trained in %.1fs", trained.vocabulary_size, trained.train_seconds)
    return spark.read.parquet(f"{out_dir}/words")


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors from the corpus lines with the default settings (100 dimensions, one pass, min count 1, window 5, seed 42)."""
    return train_and_publish(spark, corpus_sentences(spark, data_dir), fresh_dir(spark, "w2v"))


def train_from_text_files(spark: SparkSession, path: str, out_dir: str | None = None, **params) -> DataFrame:
    """Word vectors from a folder of text files, each line one sentence.

    The files are read as lines with a declared schema, cleaned and tokenized,
    then trained, saved and published like :func:`train_word_vectors`.
    """
    lines = spread(files.read_lines(spark, path))
    sentences = lines.select(tf.tokens("text").alias("words"))
    return train_and_publish(spark, sentences, out_dir or fresh_dir(spark, "w2v"), **params)


def train_word_vectors_multi_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors with the configured ten passes over the corpus."""
    return train_and_publish(spark, corpus_sentences(spark, data_dir), fresh_dir(spark, "w2v"), max_iter=10)


def train_from_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors trained on the deduplicated document store, one sentence per stored line.

    The stored documents are first written as corpus files with their boundaries
    kept; training reads those files.
    """
    writes = read_table(spark, data_dir, "doc_writes").select("write_seq", "title", "text")
    out = fresh_dir(spark, "w2v-store")
    stored = corpus.stored_documents(writes).select("slug", "text")
    path = files.compact_corpus(stored, f"{out}/corpus", num_files=STORE_FILES)
    merged = files.read_compacted(spark, path)
    lines = text_ops.to_lines(merged, "slug")
    return train_and_publish(spark, lines.select(tf.tokens("text").alias("words")), out)


def min_count_training_sweep(spark: SparkSession, data_dir: str, thresholds=text_ops.SWEEP_THRESHOLDS) -> DataFrame:
    """One training per minimum count, with vocabulary size and training seconds.

    The tokens are persisted once for all trainings; each training's
    configuration and status tables are recorded under its own folder.
    """
    out = fresh_dir(spark, "sweep")
    sentences = corpus_sentences(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for t in thresholds:
            settings = {**mo.DEFAULTS, "min_count": int(t)}
            with recorded_run(spark, f"{out}/min_count={t}", "sweep", settings):
                trained = mo.train(sentences, **settings)
            rows.append((int(t), int(trained.vocabulary_size), float(trained.train_seconds)))
    finally:
        sentences.unpersist()
    return spark.createDataFrame(rows, "min_count int, vocabulary_size bigint, train_seconds double")


def frequent_word_neighbours(spark: SparkSession, data_dir: str, top: int = 6, k: int = 10,
                             min_count: int = 5) -> DataFrame:
    """Train with minimum count 5, then the ten nearest words to the six most frequent words."""
    # tokens are kept for both the frequency report and the training
    sentences = corpus_sentences(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    top_words = (
        text_ops.vocabulary(sentences)
        .orderBy(F.desc("count"), F.asc("word"))
        .limit(top)
        .collect()
    )
    frequent = spark.createDataFrame(
        [(i, r.word) for i, r in enumerate(top_words)], "query_id long, word string"
    )
    words = train_and_publish(spark, sentences, fresh_dir(spark, "w2v-frequent"), min_count=min_count)
    # learned similarities are ranked by their own value, ties by word
    return sim.synonyms(words, frequent, k=k, places=12).select("original_word", "rank", "word", "similarity")


def train_then_synonyms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Train with the default settings, save the model, reload it, answer every query word, write the result file."""
    out = fresh_dir(spark, "w2v-synonyms")
    train_and_publish(spark, corpus_sentences(spark, data_dir), out)
    words = mo.saved_vectors(spark, f"{out}/model")
    queries = read_table(spark, data_dir, "query_words").select("query_id", "word")
    sim.synonyms(words, queries, k=k, places=12).write.parquet(f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")  # searched once, used twice
    result_path = f"{out}/synonyms"
    files.write_synonym_results(
        answers.withColumn("index", F.col("rank") - 1), result_path
    )
    return answers


def train_multilingual_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors that keep the letters, marks and digits of every script, not only ASCII."""
    lines = spread(read_table(spark, data_dir, "corpus_lines").select("text"))
    sentences = lines.select(tf.tokens("text", ascii_only=False).alias("words"))
    return train_and_publish(spark, sentences, fresh_dir(spark, "w2v-multilingual"))


def train_on_news_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vectors of a news crawl: all search hits with their articles, one per title slug.

    The latest hit of a slug stays (ties: the larger ``hit_id``). Title and snippet are
    kept when the download failed. Each line of a stored document is a sentence.
    """
    hits = read_table(spark, data_dir, "search_hits")
    docs = corpus.assemble_documents(hits, read_table(spark, data_dir, "page_fetches"))
    keyed = corpus.key_documents(docs).join(hits.select("hit_id", "retrieved_at"), "hit_id")
    out = fresh_dir(spark, "w2v-news")
    (keyed.groupBy("slug").agg(F.max_by(F.struct("hit_id", "title", "text"), F.struct("retrieved_at", "hit_id")).alias("d"))
     .select("slug", "d.*").write.parquet(f"{out}/documents"))
    lines = text_ops.to_lines(spark.read.parquet(f"{out}/documents"), "slug")
    return train_and_publish(spark, lines.select(tf.tokens("text").alias("words")), out)


def crawl_train_and_query(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Crawl all linked pages, train on them, and answer the synonym and relation queries.

    Both batches are answered from the saved model and also written as result files
    beside it. Returns ``kind, query_id, rank, word, similarity``.
    """
    out = fresh_dir(spark, "crawl-model")
    pages = read_table(spark, data_dir, "link_pages")
    reached = corpus.reachability(spark, pages, read_table(spark, data_dir, "crawl_seeds"), f"{out}/crawl")
    stored = pages.join(reached, "page_key", "left_semi").select("page_key", F.col("content").alias("text"))
    path = files.compact_corpus(stored, f"{out}/corpus", num_files=STORE_FILES, key="page_key")
    lines = text_ops.to_lines(files.read_compacted(spark, path), "page_key")
    train_and_publish(spark, lines.select(tf.tokens("text").alias("words")), out)
    words = mo.saved_vectors(spark, f"{out}/model")
    asked = read_table(spark, data_dir, "query_words").select("query_id", "word")
    triples = read_table(spark, data_dir, "query_triples").select("query_id", "word1", "word2", "word3")
    sim.synonyms(words, asked, k=k, places=12).write.parquet(f"{out}/synonym-answers")
    sim.relations(words, triples, k=k, places=12).write.parquet(f"{out}/relation-answers")
    synonyms, relations = (spark.read.parquet(f"{out}/{kind}-answers") for kind in ("synonym", "relation"))
    files.write_synonym_results(synonyms.withColumn("index", F.col("rank") - 1), f"{out}/synonyms")
    files.write_relation_results(relations, f"{out}/relations")
    columns = ["query_id", "rank", "word", "similarity"]
    return synonyms.select(F.lit("synonyms").alias("kind"), *columns).union(
        relations.select(F.lit("relations").alias("kind"), *columns))


def record_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the corpus and return the jobs that Spark ran for it and the executors that ran them."""
    out = fresh_dir(spark, "w2v-recorded")
    train_and_publish(spark, corpus_sentences(spark, data_dir), out)
    return recorded_tables(spark, f"{out}/run")


def train_with_phrases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word vectors of a corpus in which fixed phrases, such as full names, are one word each.

    The list of phrases, the joined sentences, the model and its word table are written
    under ``out_dir``. Returns ``word, count, vector``; a phrase is ``first_second``.
    """
    out = out_dir or fresh_dir(spark, "w2v-phrases")
    lines = spread(read_table(spark, data_dir, "corpus_lines").select("line_id", "text"))
    lines.select("line_id", tf.tokens("text").alias("words")).write.parquet(f"{out}/tokens")
    tokens = spark.read.parquet(f"{out}/tokens")
    find_phrases(tokens).write.parquet(f"{out}/phrases")
    join_phrases(tokens, spark.read.parquet(f"{out}/phrases"), "line_id").write.parquet(f"{out}/sentences")
    sentences = spark.read.parquet(f"{out}/sentences").select("words")
    words = train_and_publish(spark, sentences, out)
    return text_ops.vocabulary(sentences).join(words, "word").select("word", "count", "vector")


def compare_wiki_and_news_usage(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10,
                                min_count: int = 5) -> DataFrame:
    """Words that wiki and news documents both use, with their nearest words in a model of each.

    The newest write of each title slug counts, for its own source. Both models are
    saved under ``out_dir``. Few shared neighbours mean that the two use a word
    differently. Without any common word nothing is trained and the result is empty.
    """
    out = out_dir or fresh_dir(spark, "usage")
    writes = read_table(spark, data_dir, "doc_writes")
    newest = corpus.stored_documents(writes).select("write_seq")
    lines = text_ops.to_lines(writes.join(newest, "write_seq", "left_semi").where(F.col("source").isin("wiki", "news"))
                              .select(F.struct("source", "write_seq").alias("document"), "text"), "document")
    lines.select("document.source", tf.tokens("text").alias("words")).write.partitionBy("source").parquet(f"{out}/sentences")
    sentences = spark.read.schema("words array<string>, source string").parquet(f"{out}/sentences")
    sources = {name: sentences.where(F.col("source") == name).select("words") for name in ("wiki", "news")}
    counts = [text_ops.vocabulary(rows, min_count=min_count).withColumnRenamed("count", f"{name}_count")
              for name, rows in sources.items()]
    counts[0].join(counts[1], "word").write.parquet(f"{out}/common")
    result = common = spark.read.parquet(f"{out}/common")
    for name, rows in sources.items():
        if common.isEmpty():
            near = common.select("word", F.array("word").alias(f"{name}_neighbours"))
        else:
            words = train_and_publish(spark, rows, f"{out}/{name}", min_count=min_count)
            graph = sim.neighbour_graph(words.join(common, "word", "left_semi"), k=k, places=12)
            ranked = F.sort_array(F.collect_list(F.struct("rank", "neighbour")))
            near = graph.groupBy("word").agg(ranked["neighbour"].alias(f"{name}_neighbours"))
        result = result.join(near, "word", "left")
    wiki, news = (F.coalesce(f"{name}_neighbours", F.array().cast("array<string>")) for name in sources)
    return result.select("word", "wiki_count", "news_count", F.size(F.array_intersect(wiki, news)).alias("shared_neighbours"),
                         wiki.alias("wiki_neighbours"), news.alias("news_neighbours"))
