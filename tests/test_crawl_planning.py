"""Page importance and the choice of pages to crawl next, against plain Python."""

import random

import numpy as np
import pytest

from lexispark.functions import text as tf
from lexispark.operators.coverage import choose_pages
from lexispark.operators.importance import page_importance
from lexispark.plans import corpus_jobs
from lexispark.session import fresh_dir
from lexispark.sources.tables import read_table


def expected_importance(pages):
    """The importances as the solution of their linear equations."""
    at = {key: i for i, (key, _) in enumerate(pages)}
    n = len(pages)
    moves = np.full((n, n), 0.0)
    for key, links in pages:
        out = {at[x] for x in links or [] if x in at and x != key}
        moves[list(out) or slice(None), at[key]] = 1 / (len(out) or n)
    found = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    linked = [sum(key != other and key in (links or []) for other, links in pages) for key, _ in pages]
    return {key: (found[i], linked[i]) for key, i in at.items()}


def check_importance(result, pages):
    rows = {r.page_key: (r.importance, r.links_in) for r in result.collect()}
    want = expected_importance(pages)
    assert rows.keys() == want.keys()
    for key, (value, linked) in want.items():
        assert rows[key] == (pytest.approx(value, rel=1e-8), linked)


def test_importance_solves_its_equations(spark):
    draw = random.Random(3)
    names = [f"p{i}" for i in range(60)]
    pages = [(name, draw.choices(names[:10] + names, k=draw.randint(0, 6))) for name in names]  # repeats and own name too
    pages += [("none", None), ("", [None, "nowhere", "p1"]), ("P1", ["P1"]), ("a", ["b"]), ("b", ["a"])]
    frame = spark.createDataFrame(pages, "page_key string, links array<string>")
    check_importance(page_importance(spark, frame, fresh_dir(spark, "test")), pages)


def test_importance_of_no_pages(spark):
    frame = spark.createDataFrame([], "page_key string, links array<string>")
    assert page_importance(spark, frame, fresh_dir(spark, "test")).collect() == []


def test_importance_of_stored_pages(spark, mid_dir):
    pages = [(r.page_key, r.links) for r in read_table(spark, mid_dir, "link_pages").collect()]
    check_importance(corpus_jobs.page_importance(spark, mid_dir), pages)


def chosen_one_by_one(pages, lines):
    """Pages and what they answer, by going through all pages for every choice."""
    still, out = dict(lines), []
    while True:
        worth = {key: (sum(still.get(w, 0) for w in words), sum(w in still for w in words)) for key, words in pages.items()}
        key = min(worth, key=lambda k: (-worth[k][0], k), default=None)
        if key is None or not worth[key][0]:
            return out
        out.append((key, *worth[key]))
        for word in pages[key]:
            still.pop(word, None)


@pytest.mark.parametrize("seed", range(4))
def test_pages_are_chosen_as_one_by_one(spark, seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(30)]
    lines = {w: draw.choice([1, 1, 1, 2, 5]) for w in words}
    pages = {f"p{i}": set(draw.choices(words, weights=range(1, 31), k=draw.randint(1, 9))) for i in range(25)}
    held = [(key, w, lines[w]) for key, found in pages.items() for w in found]
    chosen = choose_pages(spark, spark.createDataFrame(held, "page_key string, word string, lines long"), fresh_dir(spark, "test"))
    assert [tuple(r) for r in chosen.collect()] != []
    assert sorted(map(tuple, chosen.collect()), key=lambda r: (-r[1], r[0])) == chosen_one_by_one(pages, lines)


def test_plan_of_the_next_crawl(spark, mid_dir):
    out = fresh_dir(spark, "plan")
    plan = [tuple(r) for r in corpus_jobs.plan_next_crawl(spark, mid_dir, out).orderBy("pick").collect()]
    known = {r.word for r in read_table(spark, mid_dir, "model_vectors").collect()}
    lines = {}
    for r in read_table(spark, mid_dir, "query_file_lines").collect():
        if r.word is not None and r.word not in known:
            lines[r.word] = lines.get(r.word, 0) + 1
    pages = {r.page_key: set(r.words) for r in
             read_table(spark, mid_dir, "link_pages").select("page_key", tf.tokens("content").alias("words")).collect()}
    want = chosen_one_by_one(pages, lines)
    assert want and plan == [(i, *row) for i, row in enumerate(want, 1)]
    seeds = spark.read.parquet(f"{out}/seeds").orderBy("seed_pos").collect()
    assert [(s.seed_pos, s.seed, s.kind) for s in seeds] == [(i, row[0], "link") for i, row in enumerate(want, 1)]
    missing = {r.word for r in spark.read.parquet(f"{out}/words_on_no_page").collect()}
    assert missing == lines.keys() - set().union(*pages.values())
