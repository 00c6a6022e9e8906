"""Streams end in the same state as the batch jobs, also across restarts and out-of-order files."""

import os
import shutil
from lexispark.streaming import corpus as cs


def _split_into_files(spark, source, folder, parts, order_col):
    """Write a table as several files, newest rows first, to arrive out of order."""
    df = spark.read.parquet(source)
    for i in reversed(range(parts)):
        df.where(f"pmod({order_col}, {parts}) = {i}").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _arrive(staging, part, landing, tag=""):
    """Copy one staged part's files into the landing folder, as a new file would arrive."""
    for name in os.listdir(f"{staging}/{part}"):
        if name.endswith(".parquet"):
            shutil.copy(f"{staging}/{part}/{name}", f"{landing}/{part}{tag}-{name}")


def _landing(spark, label):
    """A new local folder path; files are copied into landing folders with shutil."""
    import tempfile

    return os.path.join(tempfile.mkdtemp(prefix="lexispark-stream-"), label)


def test_vocabulary_stream_counts_each_line_once(spark, mid_dir):
    from lexispark.plans import text_jobs

    staging = _landing(spark, "staging")
    _split_into_files(spark, f"{mid_dir}/corpus_lines.parquet", staging, 3, "line_id")
    landing, out = _landing(spark, "landing"), _landing(spark, "vocab")
    os.makedirs(landing)
    _arrive(staging, f"part2", landing)
    cs.vocabulary_stream(spark, landing, out)
    _arrive(staging, f"part0", landing)
    _arrive(staging, f"part1", landing)
    _arrive(staging, f"part2", landing, "-replayed")
    got = {r.word: r["count"] for r in cs.vocabulary_stream(spark, landing, out).read().collect()}
    want = {r.word: r["count"] for r in text_jobs.vocabulary_counts(spark, mid_dir).collect()}
    assert got == want


def test_document_stream_keeps_largest_write_seq(spark, mid_dir):
    from lexispark.plans import corpus_jobs

    staging = _landing(spark, "staging")
    _split_into_files(spark, f"{mid_dir}/doc_writes.parquet", staging, 3, "write_seq")
    landing, out = _landing(spark, "landing"), _landing(spark, "docs")
    os.makedirs(landing)
    for i in (2, 0):
        _arrive(staging, f"part{i}", landing)
    cs.upsert_stream(spark, landing, out)
    _arrive(staging, f"part1", landing)
    got = {r.slug: (r.write_seq, r.title, r.text) for r in cs.upsert_stream(spark, landing, out).read().collect()}
    want = {r.slug: (r.write_seq, r.title, r.text) for r in corpus_jobs.upsert_documents(spark, mid_dir).collect()}
    assert got == want
