"""Document stores: merges touch their own buckets only, can be repeated, and keep every version."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lexispark.operators.store import DocumentHistory, DocumentStore
from lexispark.plans import corpus_jobs
from lexispark.session import fresh_dir

from .oracle import slug_text

WRITES = "write_seq long, title string, text string, day date"


def local(path):
    return path.removeprefix("file:")


def files_under(path):
    found = {}
    for folder, _, names in os.walk(local(path)):
        for name in names:
            full = os.path.join(folder, name)
            found[full] = (os.path.getsize(full), os.path.getmtime(full))
    return found


@pytest.fixture(scope="module")
def writes(spark):
    draw = random.Random(8)
    rows = [(i, draw.choice(["", "字"]) if i % 3 == 0 else f"Title {draw.randrange(60)}", draw.choice(["", "text", None, str(i)])) for i in range(600)]
    return rows, spark.createDataFrame(rows, "write_seq long, title string, text string")


def latest(rows):
    want, count = {}, {}
    for seq, title, text in sorted(rows, key=lambda r: r[0]):
        slug = slug_text(title)
        want[slug], count[slug] = (seq, title, text), count.get(slug, 0) + 1
    return {s: (*w, count[s]) for s, w in want.items()}


def test_merges_in_any_order_equal_one_pass(spark, writes):
    rows, table = writes
    store = DocumentStore(spark, fresh_dir(spark, "store"), buckets=7)
    assert store.current().count() == 0
    for part in (2, 0, 1, 1):  # one batch comes twice
        got = store.merge(table.filter(F.col("write_seq") % 3 == part))
    assert {r.slug: (r.write_seq, r.title, r.text, r.writes) for r in got.collect()} == latest(rows)


def test_a_small_merge_leaves_other_buckets_alone(spark, writes):
    store = DocumentStore(spark, fresh_dir(spark, "store"), buckets=16)
    store.merge(writes[1])
    before, folders = files_under(store.tables.path), store.tables.state()[1]["documents"]
    store.merge(spark.createDataFrame([(9000, "Title 1", "changed")], "write_seq long, title string, text string"))
    after = store.tables.state()[1]["documents"]
    assert sum(folders[b] != after[b] for b in folders) == 1 and before.items() <= files_under(store.tables.path).items()
    assert {r.text for r in store.current().filter("slug = 'title-1'").collect()} == {"changed"}


def test_history_keeps_every_version(spark, mid_dir):
    source = spark.read.parquet(f"{mid_dir}/doc_writes.parquet")
    rows = [(r.write_seq, r.title, r.text) for r in source.collect()]
    got = {r.write_seq: r for r in corpus_jobs.document_history(spark, mid_dir).collect()}
    slugs = {}
    for seq, title, text in sorted(rows):
        assert (got[seq].title, got[seq].text, got[seq].slug) == (title, text, slug_text(title))
        slugs.setdefault(slug_text(title), []).append(seq)
    assert len(got) == len(rows)
    for sequence in slugs.values():
        assert [(got[s].version, got[s].replaced_by) for s in sequence] == list(zip(range(1, len(sequence) + 1), [*sequence[1:], None]))


def test_a_day_taken_in_again_replaces_only_itself(spark, writes):
    history = DocumentHistory(spark, fresh_dir(spark, "history"))
    days = writes[1].withColumn("day", F.date_add(F.lit("2026-01-05").cast("date"), (F.col("write_seq") * 7 % 5).cast("int")))
    for day in (3, 0, 1, 4, 2):
        history.take_in(days.filter(F.col("day") == F.date_add(F.lit("2026-01-05").cast("date"), day)), F.col("day"))
    before = history.tables.state()[1]["versions"]
    history.take_in(days.filter("day = '2026-01-06'"), F.col("day"))
    after = history.tables.state()[1]["versions"]
    assert len(after) == 5 and sum(before[d] != after[d] for d in before) == 1
    assert history.versions().count() == 600
    for seq in (0, 250, 599):
        want = {s: w[:3] for s, w in latest([r for r in writes[0] if r[0] <= seq]).items()}
        assert {r.slug: (r.write_seq, r.title, r.text) for r in history.as_of(seq).collect()} == want
