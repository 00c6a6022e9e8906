"""Corpus construction over tables of pages that have already been fetched.

* :func:`crawl` walks a link graph breadth-first from ordered seeds, one level
  per Spark job, without a queue: each name carries its *place* in its level, and
  breadth-first queue order is the place of the page that links to it, then the
  position of the link. A name belongs to the first level it appears in.
* :func:`reachability` is the same walk without order or budget.
* :func:`search_pages` ranks pages for phrases by BM25.
* :func:`extract_articles`, :func:`assemble_documents` turn downloads into text.
* :func:`latest_by_slug`, :func:`slug_collisions` work on writes keyed by title slug.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.functions import html as hf
from lexispark.functions import text as tf
from lexispark.operators.ordering import with_position
from lexispark.operators.store import key_documents
from lexispark.sources.attempts import new_attempt, numbered_steps

log = logging.getLogger(__name__)

LEVEL = "name string, place bigint, parent_key string, depth int, found boolean"

BM25_K1 = 1.2
BM25_B = 0.75
BROADCAST_TERMS = 1_000_000  # phrase terms up to this number are sent to every task


# ---------------------------------------------------------------- link graph


def _level_paths(spark: SparkSession, state_dir: str) -> list[str]:
    """Complete level tables under ``state_dir``, in level order, up to the first gap."""
    steps = numbered_steps(spark, state_dir, "level")
    out = []
    while len(out) in steps:
        out.append(steps[len(out)])
    return out


def _complete_levels(spark: SparkSession, state_dir: str) -> int:
    """Number of level tables already written completely under ``state_dir``."""
    return len(_level_paths(spark, state_dir))


def link_seeds(seeds: DataFrame, kind: str = "link") -> DataFrame:
    """Distinct seed names of ``kind`` at their first position: ``name, seed_pos``."""
    return (
        seeds.where(F.col("kind") == kind)
        .groupBy(F.col("seed").alias("name"))
        .agg(F.min("seed_pos").alias("seed_pos"))
    )


def crawl(spark: SparkSession, pages: DataFrame, seeds: DataFrame, state_dir: str,
          max_pages: int | None = 10, max_depth: int | None = None) -> DataFrame:
    """Breadth-first crawl from the link seeds, as a queue of names would visit.

    ``pages``: ``page_key, links``; ``seeds``: ``seed_pos, seed, kind``. A name
    matches a page only by exact equality with ``page_key``; names that match no
    page use no budget and are recorded under ``state_dir/missing``. Each level
    is written to ``state_dir/level=<d>`` before the next starts, so a rerun
    with the same ``state_dir`` resumes after the last complete level (a level
    cut off mid-write is written again as a new attempt; nothing is removed).

    Returns ``crawl_order bigint, page_key, depth int, parent_key`` for at most
    ``max_pages`` visited pages (all reachable ones when ``None``).
    """
    graph = pages.select("page_key", "links")
    keys = graph.select("page_key")
    done = _complete_levels(spark, state_dir)
    visited = 0
    depth = 0
    for d in range(done):
        visited += _level(spark, state_dir, d).count()
        depth = d + 1
    while True:
        if max_pages is not None and visited >= max_pages:
            break
        if max_depth is not None and depth > max_depth:
            break
        if depth == 0:
            named = link_seeds(seeds).select(
                "name", F.struct(F.col("seed_pos").cast("bigint").alias("place"), F.lit(0).alias("pos"),
                                 F.lit(None).cast("string").alias("parent_key")).alias("first"))
        else:
            links = _level(spark, state_dir, depth - 1).join(graph, "page_key").select(
                "place", "page_key", F.posexplode("links").alias("pos", "name"))
            # links are reduced to one row per name before they meet the names of earlier levels
            named = (
                links.groupBy("name")
                .agg(F.min(F.struct("place", "pos", F.col("page_key").alias("parent_key"))).alias("first"))
                .join(_queued(spark, state_dir, range(depth)).select("name"), "name", "left_anti")
            )
        # one table per level holds the queued names, found or not; ids that increase over
        # the sorted partitions are the places, so nothing has to be numbered
        queued = named.join(keys.select(F.col("page_key").alias("name"), F.lit(True).alias("found")),
                            "name", "left")
        (queued.repartitionByRange("first.place", "first.pos").sortWithinPartitions("first.place", "first.pos")
         .select("name", F.monotonically_increasing_id().alias("place"), "first.parent_key",
                 F.lit(depth).alias("depth"), F.coalesce(F.col("found"), F.lit(False)).alias("found"))
         .write.mode("error").parquet(new_attempt(f"{state_dir}/level={depth}")))
        n = _level(spark, state_dir, depth).count()
        log.info("crawl level %d: %d pages", depth, n)
        if n == 0:
            break
        visited += n
        depth += 1
    all_levels = _levels(spark, state_dir, range(_complete_levels(spark, state_dir)))
    ordered = with_position(all_levels, ["depth", "place"], "crawl_order")
    if max_pages is not None:
        ordered = ordered.where(F.col("crawl_order") <= max_pages)
    return ordered.select(
        F.col("crawl_order").cast("bigint"), "page_key", F.col("depth").cast("int"), "parent_key"
    )


def crawl_in_sessions(spark: SparkSession, pages: DataFrame, seeds: DataFrame, state_dir: str,
                      first_budget: int = 10, growth: int = 10, max_sessions: int | None = None) -> DataFrame:
    """Crawl in sessions with growing page budgets, each going on where the last one stopped.

    The state is the crawl's level tables, which hold the queue and the visited pages,
    and one documents table per finished session. A session visits ``growth`` times as
    many pages as the one before and adds them under ``state_dir/documents`` without
    touching earlier ones; one that was stopped half way is simply run again. The crawl
    ends with the first session that doesn't use up its budget, or after
    ``max_sessions`` in this call.

    ``pages`` has ``page_key, links, content``. Returns all stored documents:
    ``crawl_order bigint, session int, page_key, depth int, budget bigint, text``.
    """
    documents = "crawl_order bigint, session int, page_key string, depth int, budget bigint, text string"
    started = 0
    while max_sessions is None or started < max_sessions:
        saved = numbered_steps(spark, f"{state_dir}/documents", "number")
        session, before = len(saved) + 1, 0
        if saved:
            stored = spark.read.schema(documents).parquet(*saved.values())
            before = stored.count()
            if before < sum(first_budget * growth**i for i in range(len(saved))):
                break  # the last session found the end of the queue
        budget = first_budget * growth ** (session - 1)
        visits = crawl(spark, pages, seeds, f"{state_dir}/crawl", max_pages=before + budget)
        (visits.where(F.col("crawl_order") > before)
         .join(pages.select("page_key", F.col("content").alias("text")), "page_key")
         .select("crawl_order", F.lit(session).alias("session"), "page_key", "depth",
                 F.lit(budget).cast("bigint").alias("budget"), "text")
         .write.parquet(new_attempt(f"{state_dir}/documents/number={session}")))
        started += 1
    saved = numbered_steps(spark, f"{state_dir}/documents", "number")
    return spark.read.schema(documents).parquet(*saved.values())


def _queued(spark: SparkSession, state_dir: str, depths) -> DataFrame:
    paths = _level_paths(spark, state_dir)
    return spark.read.schema(LEVEL).parquet(*[paths[d] for d in depths])


def _levels(spark: SparkSession, state_dir: str, depths) -> DataFrame:
    """Visited pages of the given levels: ``page_key, place, parent_key, depth``."""
    return _queued(spark, state_dir, depths).where("found").select(
        F.col("name").alias("page_key"), "place", "parent_key", "depth"
    )


def _level(spark: SparkSession, state_dir: str, depth: int) -> DataFrame:
    return _levels(spark, state_dir, [depth])


def missing_names(spark: SparkSession, state_dir: str) -> DataFrame:
    """Seeds and links a crawl queued that name no page, at the first depth: ``name, depth``."""
    queued = _queued(spark, state_dir, range(_complete_levels(spark, state_dir)))
    return queued.where(~F.col("found")).groupBy("name").agg(F.min("depth").alias("depth"))


def level_sizes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per crawl level: pages visited and names first queued there that name no page.

    Returns ``depth int, pages bigint, missing bigint``.
    """
    queued = _queued(spark, state_dir, range(_complete_levels(spark, state_dir)))
    pages = queued.where("found").groupBy("depth").agg(F.count(F.lit(1)).alias("pages"))
    missing = (
        queued.where(~F.col("found")).groupBy("name").agg(F.min("depth").alias("depth"))
        .groupBy("depth").agg(F.count(F.lit(1)).alias("missing"))
    )
    return pages.join(missing, "depth", "full").select(
        F.col("depth").cast("int"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
    )


def reachability(spark: SparkSession, pages: DataFrame, seeds: DataFrame, state_dir: str) -> DataFrame:
    """Every page reachable from the link seeds with its least link distance.

    Each level is a distinct set of new pages, written to ``state_dir`` before
    the next level starts; a rerun resumes after the last complete level.
    Returns ``page_key, depth int``.
    """
    graph = pages.select("page_key", "links")
    keys = graph.select("page_key")
    depth = _complete_levels(spark, state_dir)
    while True:
        if depth == 0:
            names = link_seeds(seeds).select(F.col("name"))
        else:
            paths = _level_paths(spark, state_dir)
            last = spark.read.parquet(paths[depth - 1])
            if last.limit(1).count() == 0:
                break
            ever = spark.read.parquet(*paths[:depth])
            names = (
                last.join(graph, "page_key")
                .select(F.explode("links").alias("name"))
                .distinct()
                .join(ever.select(F.col("page_key").alias("name")), "name", "left_anti")
            )
        level = names.join(keys, names["name"] == keys["page_key"], "inner").select(
            "page_key", F.lit(depth).cast("int").alias("depth")
        )
        level.write.mode("error").parquet(new_attempt(f"{state_dir}/level={depth}"))
        depth += 1
    return spark.read.parquet(*_level_paths(spark, state_dir)[:depth]).select(
        "page_key", F.col("depth").cast("int")
    )


# ---------------------------------------------------------------- search


def search_pages(pages: DataFrame, phrases: DataFrame, k: int = 10, k1: float = BM25_K1,
                 b: float = BM25_B, phrase_block: int = 256, page_block: int = 4096) -> DataFrame:
    """Top ``k`` pages per phrase by BM25 over the cleaned tokens.

    ``pages``: ``page_key, text``; ``phrases``: ``seed_pos, seed``. Returns
    ``seed_pos, rank int, page_key, score``; ties go to the smaller page_key.

    Only tokens that a phrase asks for are counted. Phrases and pages are
    hashed into blocks; each posting is sent only to the phrase blocks that use
    its term, and each (phrase block, page block) pair is scored in one pandas
    call that keeps a local top ``k``. No (phrase, page) pair ever becomes a
    row, so a term found in most phrases and most pages costs one block's
    memory, not all its pairs. A window merges the local lists.
    """
    docs = pages.select("page_key", tf.tokens("text").alias("words"))
    stats = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("avgdl")).first()
    n_pages, avgdl = stats["n"], stats["avgdl"] or 0.0
    terms = (
        phrases.select("seed_pos", F.explode(F.array_distinct(tf.tokens("seed"))).alias("token"))
        .distinct()
    )
    sizes = terms.agg(F.count_distinct("seed_pos").alias("phrases"), F.count(F.lit(1)).alias("terms")).first()
    if sizes["phrases"] == 0 or n_pages == 0:
        return phrases.sparkSession.createDataFrame([], "seed_pos bigint, rank int, page_key string, score double")
    phrase_blocks = max(1, math.ceil(sizes["phrases"] / phrase_block))
    page_blocks = max(1, math.ceil(n_pages / page_block))

    def of_terms(table: DataFrame) -> DataFrame:
        """A table with at most one row per phrase and term, broadcast if those are few."""
        return F.broadcast(table) if sizes["terms"] <= BROADCAST_TERMS else table

    postings = (
        docs.select("page_key", F.size("words").alias("dl"), F.explode("words").alias("token"))
        .join(of_terms(terms.select("token").distinct()), "token", "left_semi")
        .groupBy("token", "page_key")
        .agg(F.count(F.lit(1)).alias("tf"), F.first("dl").alias("dl"))
    )
    doc_freq = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (F.lit(n_pages) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.lit(k1) * (1 - b + b * F.col("dl") / F.lit(avgdl if avgdl else 1.0))
    weight = idf * F.col("tf") * (k1 + 1) / (F.col("tf") + norm)

    blocked_terms = terms.withColumn("_qb", F.pmod(F.xxhash64("seed_pos"), F.lit(phrase_blocks)))
    # (phrase block, term) pairs: the blocks each posting has to reach
    wanted = blocked_terms.select(F.col("_qb").alias("_wqb"), "token").distinct()
    weighted = (
        postings.join(of_terms(doc_freq), "token")
        .join(of_terms(wanted), "token")
        .select("_wqb", F.pmod(F.xxhash64("page_key"), F.lit(page_blocks)).alias("_wpb"),
                "token", "page_key", weight.alias("w"))
    )
    queries = blocked_terms.withColumn(
        "_pb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(page_blocks - 1).cast("long")))
    )
    local = (
        queries.groupBy("_qb", "_pb")
        .cogroup(weighted.groupBy("_wqb", "_wpb"))
        .applyInPandas(_bm25_block(k), "seed_pos bigint, page_key string, score double")
    )
    w = Window.partitionBy("seed_pos").orderBy(F.desc("score"), F.asc("page_key"))
    return (
        local.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("seed_pos", F.col("rank").cast("int"), "page_key", "score")
    )


def with_snippets(results: DataFrame, pages: DataFrame, phrases: DataFrame, width: int = 160) -> DataFrame:
    """Add ``snippet`` to search results: ``width`` characters of the page text
    starting a little before the first occurrence of any phrase token (the
    start of the text when none occurs)."""
    tokens = phrases.select("seed_pos", tf.tokens("seed").alias("_terms"))
    text = pages.select("page_key", F.col("text").alias("_text"))
    joined = results.join(tokens, "seed_pos", "left").join(text, "page_key", "left")
    lowered = F.lower(F.coalesce(F.col("_text"), F.lit("")))
    first = F.array_min(F.transform(F.coalesce(F.col("_terms"), F.array().cast("array<string>")),
                                    lambda t: F.nullif(F.position(t, lowered), F.lit(0))))
    start = F.greatest(F.coalesce(first, F.lit(1)) - F.lit(width // 4), F.lit(1))
    snippet = F.coalesce(F.col("_text"), F.lit("")).substr(start, F.lit(width))
    return joined.withColumn("snippet", snippet).drop("_terms", "_text")


def _bm25_block(k: int):
    import pandas as pd

    def score(terms: "pd.DataFrame", weights: "pd.DataFrame") -> "pd.DataFrame":
        if terms.empty or weights.empty:
            return pd.DataFrame({"seed_pos": pd.Series([], dtype="int64"),
                                 "page_key": pd.Series([], dtype=object),
                                 "score": pd.Series([], dtype="float64")})
        # terms are added up in one order, so equal pages get equal scores in every block
        terms = terms[["seed_pos", "token"]].sort_values(["seed_pos", "token"])
        pairs = terms.merge(weights[["token", "page_key", "w"]], on="token")
        summed = pairs.groupby(["seed_pos", "page_key"], sort=False)["w"].sum().reset_index(name="score")
        summed = summed[summed["score"] > 0]
        summed = summed.sort_values(["seed_pos", "score", "page_key"], ascending=[True, False, True])
        return summed.groupby("seed_pos", sort=False).head(k)[["seed_pos", "page_key", "score"]]

    return score


# ---------------------------------------------------------------- downloads


def extract_articles(fetches: DataFrame, html: str = "html") -> DataFrame:
    """Title and main article text of each downloaded page (null html gives nulls)."""
    return fetches.withColumn("title", hf.title(html)).withColumn("article", hf.article_text(html))


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """The newest download of each url (ties: larger fetch_id)."""
    return (
        fetches.groupBy("url")
        .agg(F.max_by(F.struct("fetch_id", "http_status", "html"), F.struct("fetched_at", "fetch_id")).alias("f"))
        .select("url", "f.fetch_id", "f.http_status", "f.html")
    )


def assemble_documents(hits: DataFrame, fetches: DataFrame) -> DataFrame:
    """One document per search hit: title, newline, snippet, newline, article body.

    The body comes from the hit url's newest download when it succeeded
    (status 200 with html); otherwise it is empty, but the title and snippet
    are kept. Returns ``hit_id, seed_pos, rank, url, downloaded, title, text``.
    """
    latest = latest_fetches(fetches)
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    bodies = latest.select(
        "url",
        F.coalesce(ok, F.lit(False)).alias("downloaded"),
        F.when(ok, hf.article_text("html")).alias("body"),
    )
    joined = hits.select(
        "hit_id", "seed_pos", "rank", F.col("link").alias("url"), "title", "snippet"
    ).join(bodies, "url", "left")
    return joined.select(
        "hit_id", "seed_pos", "rank", "url",
        F.coalesce(F.col("downloaded"), F.lit(False)).alias("downloaded"),
        "title",
        F.concat_ws(
            "\n", F.col("title"), F.coalesce(F.col("snippet"), F.lit("")), F.coalesce(F.col("body"), F.lit(""))
        ).alias("text"),
    )


# ---------------------------------------------------------------- document store


def latest_by_slug(writes: DataFrame, order: str = "write_seq", extra: tuple[str, ...] = ()) -> DataFrame:
    """Per slug, the write with the largest ``order`` and the number of writes.

    ``max_by`` aggregates partially before the shuffle, so a key shared by a
    third of all writes (such as the empty slug) is no hotter than any other.
    """
    cols = [order, "title", "text", *extra]
    return (
        writes.groupBy("slug")
        .agg(F.max_by(F.struct(*cols), order).alias("w"), F.count(F.lit(1)).alias("writes"))
        .select("slug", *[F.col(f"w.{c}").alias(c) for c in cols], "writes")
    )


def slug_collisions(writes: DataFrame) -> DataFrame:
    """Slugs shared by at least two distinct titles: ``slug, titles, title_count, writes``.

    Titles are de-duplicated per slug before they are gathered, so a slug's
    list holds only its distinct titles.
    """
    keyed = key_documents(writes.select("title"))
    per_title = keyed.groupBy("slug", "title").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_title.groupBy("slug")
        .agg(
            F.array_sort(F.collect_list("title")).alias("titles"),
            F.count(F.lit(1)).alias("title_count"),
            F.sum("n").cast("bigint").alias("writes"),
        )
        .where(F.col("title_count") >= 2)
    )


def stored_documents(writes: DataFrame) -> DataFrame:
    """The store that applying ``writes`` yields, computed without writing it."""
    return latest_by_slug(key_documents(writes.select("write_seq", "title", "text")))
