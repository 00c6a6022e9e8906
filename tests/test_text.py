"""Cleaning, tokens, lines, stop words and vocabulary on hand-built rows."""

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from lexispark.functions import text as tf
from lexispark.operators import text as ops


def _one(spark, rows, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id int, text string")
    return [r[0] for r in df.orderBy("id").select(expr).collect()]


def test_clean_keeps_length_in_code_points(spark):
    rows = ["Red, blue.", "naïve 3rd", "a\tb\rc\nd", "東京 x", "𝔘nicode"]
    got = _one(spark, rows, tf.clean_text("text"))
    assert got == ["Red  blue.", "na ve 3rd", "a b c\nd", "   x", " nicode"]
    assert [len(g) for g in got] == [len(r) for r in rows]


def test_tokens_default_and_keep_empty(spark):
    rows = ["Red, blue.", " A  b. c  ", "naïve 3rd", "", "!!!", None]
    assert _one(spark, rows, tf.tokens("text")) == [
        ["red", "blue."], ["a", "b.", "c"], ["na", "ve", "3rd"], [], [], [],
    ]
    assert _one(spark, rows[:5], tf.tokens("text", keep_empty=True)) == [
        ["red", "", "blue."], ["", "a", "", "b.", "c"], ["na", "ve", "3rd"], [""], [],
    ]


def test_keep_empty_matches_ml_tokenizer(spark):
    rows = ["  lead", "trail  ", "mid  dle", "", "   ", "A\nB", "x.y, z"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id int, text string")
    cleaned = df.select("id", F.lower(tf.clean_text("text")).alias("text"))
    ours = {r.id: r.w for r in cleaned.select("id", tf.tokens("text", keep_empty=True).alias("w")).collect()}
    ml = Tokenizer(inputCol="text", outputCol="w").transform(cleaned)
    theirs = {r.id: r.w for r in ml.select("id", "w").collect()}
    assert ours == theirs


def test_lines_keep_every_piece(spark):
    df = spark.createDataFrame([(1, "a\r\nb\rc\nd"), (2, ""), (3, "x\n\n"), (4, "\r\n")], "k int, text string")
    got = sorted((r.k, r.line_no, r.text) for r in ops.to_lines(df, "k").collect())
    assert got == [
        (1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (1, 3, "d"), (2, 0, ""),
        (3, 0, "x"), (3, 1, ""), (3, 2, ""), (4, 0, ""), (4, 1, ""),
    ]


def test_stop_words_keep_order_repeats_and_periods(spark):
    df = spark.createDataFrame([(1, ["the", "cat", "the.", "of", "cat", "into"]), (2, ["which"])],
                               "id int, words array<string>")
    got = {r.id: r.words for r in ops.remove_stop_words(df).collect()}
    assert got == {1: ["cat", "the.", "cat"], 2: []}
    assert len(StopWordsRemover.loadDefaultStopWords("english")) == 181


def test_vocabulary_and_sweep(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["a", "c"],), (["b"],), ([],)], "words array<string>")
    counts = {r.word: r["count"] for r in ops.vocabulary(df).collect()}
    assert counts == {"a": 3, "b": 2, "c": 1}
    sweep = {r.min_count: r.vocabulary_size for r in ops.min_count_sweep(df, thresholds=(1, 2, 3, 4)).collect()}
    assert sweep == {1: 3, 2: 2, 3: 1, 4: 0}


def test_approximate_vocabulary_size_within_five_percent(spark):
    df = spark.range(20000).select(F.array(F.concat(F.lit("w"), (F.col("id") % 7919).cast("string"))).alias("words"))
    row = ops.approximate_vocabulary_size(df).first()
    assert row.tokens == 20000
    assert abs(row.distinct_words - 7919) / 7919 < 0.05
