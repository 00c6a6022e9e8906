"""Training: planted topics, repeatability, model folders, and the line transform."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from lexispark.operators import model as mo
from lexispark.operators import similarity as sim

TOPIC_A = ["apple", "pear", "plum", "fig", "grape", "melon"]
TOPIC_B = ["iron", "steel", "copper", "zinc", "tin", "lead"]


@pytest.fixture(scope="module")
def sentences(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1500):
        topic = TOPIC_A if i % 2 == 0 else TOPIC_B
        rows.append((list(rng.choice(topic, size=12)),))
    return spark.createDataFrame(rows, "words array<string>")


@pytest.fixture(scope="module")
def trained(sentences):
    return mo.train(sentences, vector_size=16, min_count=1, max_iter=3, seed=42)


def test_planted_topics_group_together(spark, trained):
    words = mo.word_vectors(trained.model)
    q = spark.createDataFrame([(i, w) for i, w in enumerate(TOPIC_A + TOPIC_B)], "query_id long, word string")
    best = {r.original_word: r.word for r in sim.synonyms(words, q, k=1).collect()}
    for w, n in best.items():
        assert (w in TOPIC_A) == (n in TOPIC_A)


def test_vocabulary_and_repeatability(sentences, trained):
    assert trained.vocabulary_size == 12
    again = mo.train(sentences, vector_size=16, min_count=1, max_iter=3, seed=42)
    a = {r.word: r.vector for r in mo.word_vectors(trained.model).collect()}
    b = {r.word: r.vector for r in mo.word_vectors(again.model).collect()}
    assert a == b
    assert all(len(v) == 16 and all(np.isfinite(v)) for v in a.values())


def test_save_refuses_overwrite_and_loads(trained):
    path = os.path.join(tempfile.mkdtemp(prefix="lexispark-model-"), "model")
    mo.save_model(trained.model, path)
    with pytest.raises(Exception):
        mo.save_model(trained.model, path)
    mo.save_model(trained.model, path, overwrite=True)
    loaded = mo.load_model(path)
    a = sorted((r.word, r.vector) for r in mo.word_vectors(loaded).collect())
    b = sorted((r.word, r.vector) for r in mo.word_vectors(trained.model).collect())
    assert a == b


def test_empty_vocabulary_is_an_error(spark):
    df = spark.createDataFrame([(["a"],), ([],)], "words array<string>")
    with pytest.raises(ValueError, match="empty vocabulary"):
        mo.train(df, min_count=5)


def test_line_vectors_match_the_model_transform(spark, trained):
    lines = spark.createDataFrame(
        [(1, ["apple", "iron", "nowhere"]), (2, []), (3, ["nowhere"]), (4, ["tin", "tin"])],
        "id int, words array<string>",
    )
    ours = {r.id: r.embedding for r in mo.embed_texts(lines, mo.word_vectors(trained.model), key="id").collect()}
    theirs = trained.model.setInputCol("words").setOutputCol("v").transform(lines)
    for r in theirs.select("id", vector_to_array("v").alias("v")).collect():
        assert np.allclose(ours[r.id], r.v, atol=1e-6)


def test_frequent_word_neighbours_invariants(spark, small_dir):
    from lexispark.plans import model_jobs, text_jobs

    rows = model_jobs.frequent_word_neighbours(spark, small_dir).collect()
    counts = {r.word: r["count"] for r in text_jobs.vocabulary_counts(spark, small_dir).collect()}
    top6 = [w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:6]]
    assert len(rows) == 60 and sorted({r.original_word for r in rows}) == sorted(top6)
    by_word = {}
    for r in rows:
        by_word.setdefault(r.original_word, []).append(r)
    for word, rs in by_word.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, 11))
        assert len({r.word for r in rs}) == 10 and word not in {r.word for r in rs}
        assert all(counts[r.word] >= 5 and -1.0 <= r.similarity <= 1.0 for r in rs)
        assert all(a.similarity >= b.similarity for a, b in zip(rs, rs[1:]))


def test_synonyms_agree_with_the_model_find_synonyms(spark, trained):
    words = mo.word_vectors(trained.model)
    probes = TOPIC_A[:3] + TOPIC_B[:3]
    q = spark.createDataFrame([(i, w) for i, w in enumerate(probes)], "query_id long, word string")
    ours = {}
    for r in sim.synonyms(words, q, k=5, places=12).orderBy("query_id", "rank").collect():
        ours.setdefault(r.original_word, []).append((r.word, r.similarity))
    for w in probes:
        theirs = [(r.word, r.similarity) for r in trained.model.findSynonyms(w, 5).collect()]
        assert [s for _, s in ours[w]] == pytest.approx([s for _, s in theirs], abs=1e-5)
        # words agree wherever neighbouring scores are not within float error
        for i, ((a, sa), (b, _)) in enumerate(zip(ours[w], theirs)):
            close = [abs(sa - s) < 1e-5 for _, s in theirs]
            if sum(close) == 1:
                assert a == b


def test_train_from_text_files_uses_every_line(spark):
    from lexispark.plans import model_jobs

    folder = tempfile.mkdtemp(prefix="lexispark-text-")
    # made-up corpus lines for the test, one sentence per line, a CR inside one line
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("Red apple, green pear.\nred\rplum\n\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("Naïve fig")
    out = os.path.join(tempfile.mkdtemp(prefix="lexispark-w2v-"), "run")
    words = model_jobs.train_from_text_files(spark, folder, out_dir=out, vector_size=8)
    assert {r.word for r in words.collect()} == {"red", "apple", "green", "pear.", "plum", "na", "ve", "fig"}
    assert os.path.isdir(os.path.join(out, "model")) and os.path.isdir(os.path.join(out, "run", "jobs"))
