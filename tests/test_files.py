"""Round trips through the file formats at the edges of the jobs."""

import datetime as dt
import os

from lexispark.sources import files


def _fresh(spark, label):
    """A new local folder path; these tests read the written files directly."""
    import tempfile

    return os.path.join(tempfile.mkdtemp(prefix="lexispark-files-"), label)


def test_query_words_round_trip_keeps_every_value(spark):
    words = [(1, "plain"), (2, None), (3, ""), (4, " edge "), (5, 'say "hi", ok'), (6, "Ünïcode"), (7, None)]
    path = _fresh(spark, "words")
    files.write_terms(spark.createDataFrame(words, "query_id long, word string"), path)
    got = [tuple(r) for r in files.read_terms(spark, path).orderBy("query_id").collect()]
    assert got == words


def test_triples_read_with_positions(spark):
    path = _fresh(spark, "triples")
    os.makedirs(path)
    with open(os.path.join(path, "t.csv"), "w", encoding="utf-8") as fh:
        fh.write('word1,word2,word3\nking,man,woman\na,,c\n" x ","y,z",w\n')
    got = [tuple(r) for r in files.read_triples(spark, path).orderBy("query_id").collect()]
    assert got == [(1, "king", "man", "woman"), (2, "a", None, "c"), (3, " x ", "y,z", "w")]


def test_read_corpus_numbers_lines_per_file(spark):
    path = _fresh(spark, "text")
    os.makedirs(path)
    with open(os.path.join(path, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("one\ntwo\r\n\nfour")
    with open(os.path.join(path, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("only\n")
    got = sorted((os.path.basename(r.file_name), r.line_no, r.text) for r in files.read_corpus(spark, path).collect())
    assert got == [("a.txt", 1, "one"), ("a.txt", 2, "two\r"), ("a.txt", 3, ""), ("a.txt", 4, "four"), ("b.txt", 1, "only")]


def test_run_tables_round_trip(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0, 250000)
    rows = [("app_a", 0.0, t0, t0 + dt.timedelta(seconds=60.5), True),
            ("app_b", 0.0, t0, t0 + dt.timedelta(seconds=1), False),
            ("app_b", 1.0, t0, t0 + dt.timedelta(seconds=2), True)]
    df = spark.createDataFrame(rows, "app_id string, attemptid double, startTime timestamp, endTime timestamp, completed boolean")
    folder = _fresh(spark, "runs")
    files.write_run_table(df, folder, "attempts")
    back = sorted(tuple(r) for r in files.read_run_tables(spark, folder, "attempts").collect())
    assert back == [("app_a", 0, t0, t0 + dt.timedelta(seconds=60.5), True),
                    ("app_b", 0, t0, t0 + dt.timedelta(seconds=1), False),
                    ("app_b", 1, t0, t0 + dt.timedelta(seconds=2), True)]


def test_result_files_are_ordered_and_indexed(spark):
    res = spark.createDataFrame([(2, 0, "b", 0.5, "q2"), (1, 1, "c", 0.4, "q1"), (1, 0, "a", 0.9, "q1")],
                                "query_id long, index int, word string, similarity double, original_word string")
    path = _fresh(spark, "syn")
    files.write_synonym_results(res, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    lines = [l for l in text.splitlines() if l and not l.startswith(",word")]
    assert lines == ["0,a,0.9,q1", "1,c,0.4,q1", "0,b,0.5,q2"]


def test_positions_restart_per_group_across_partitions(spark):
    from pyspark.sql import functions as F

    from lexispark.operators.ordering import with_position

    # one group holds most rows, so it spans several range partitions
    df = spark.range(3000).select(
        F.when(F.col("id") < 2500, F.lit("hot")).when(F.col("id") < 2900, F.lit("cold")).alias("g"),
        (F.col("id") * 7 % 3001).alias("v"),
    )
    got = with_position(df, ["v"], "pos", start=0, partitions=6, partition_by=["g"]).collect()
    assert len(got) == 3000 and {r.g for r in got} == {"hot", "cold", None}
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.v, r.pos))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(len(rows)))


def test_query_words_spanning_many_part_files_keep_file_order(spark):
    from pyspark.sql import functions as F

    words = spark.range(1, 5001).select(
        F.col("id").alias("query_id"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.concat(F.lit("w"), F.col("id").cast("string"))).alias("word"),
    ).repartition(7)
    path = _fresh(spark, "many")
    # keep the sort's partitions apart so the file is written as several parts
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files.write_terms(words, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) > 1
    got = [tuple(r) for r in files.read_terms(spark, path).orderBy("query_id").collect()]
    assert got == [tuple(r) for r in words.orderBy("query_id").collect()]
