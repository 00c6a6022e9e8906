"""Vector searches on a toy table with known answers, and engine invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexispark.operators import model as mo
from lexispark.operators import neighbours as nb
from lexispark.operators import similarity as sim

TOY = [
    ("man", [1.0, 0.0, 0.0]),
    ("woman", [0.0, 1.0, 0.0]),
    ("king", [1.0, 0.0, 1.0]),
    ("queen", [0.0, 1.0, 1.0]),
    ("prince", [2.0, 0.0, 1.0]),
    ("zero", [0.0, 0.0, 0.0]),
]


@pytest.fixture(scope="module")
def toy(spark):
    return spark.createDataFrame(TOY, "word string, vector array<float>")


def _rows(df, *cols):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()]


def test_synonyms_of_king(spark, toy):
    q = spark.createDataFrame([(1, "king"), (2, "King"), (3, None)], "query_id long, word string")
    got = sim.synonyms(toy, q, k=3).orderBy("query_id", "rank")
    assert _rows(got, "query_id", "rank", "word", "similarity") == [
        (1, 1, "prince", 0.948683), (1, 2, "man", 0.707107), (1, 3, "queen", 0.5),
    ]


def test_nearest_includes_the_word_itself(spark, toy):
    q = spark.createDataFrame([(7, "king")], "query_id long, word string")
    got = sim.nearest_to_words(toy, q, k=1)
    assert _rows(got, "word", "similarity") == [("king", 1.0)]


def test_relations_and_tie_break(spark, toy):
    t = spark.createDataFrame(
        [(1, "king", "man", "woman"), (2, "man", "king", "woman"), (3, "man", "nobody", "woman")],
        "query_id long, word1 string, word2 string, word3 string",
    )
    got = sim.relations(toy, t, k=3).orderBy("query_id", "rank")
    assert _rows(got, "query_id", "word", "similarity") == [
        (1, "queen", 1.0), (1, "woman", 0.707107), (1, "king", 0.5),
        (2, "woman", 0.707107), (2, "man", 0.0), (2, "queen", 0.0),
    ]


def test_analogy_leaves_out_inputs(spark, toy):
    t = spark.createDataFrame([(1, "man", "king", "woman")], "query_id long, word1 string, word2 string, word3 string")
    assert [r.word for r in sim.analogy(toy, t).collect()] == ["queen"]


def test_unknown_words(spark, toy):
    q = spark.createDataFrame([(1, "king"), (2, " king"), (3, None), (4, "zero")], "query_id long, word string")
    assert sorted(r.query_id for r in sim.unknown_words(q, toy).collect()) == [2, 3]


def test_zero_query_vector_ranks_by_word(spark, toy):
    q = spark.createDataFrame([(1, "zero")], "query_id long, word string")
    got = sim.synonyms(toy, q, k=5).orderBy("rank")
    assert [r.word for r in got.collect()] == ["king", "man", "prince", "queen", "woman"]
    assert all(r.similarity == 0.0 for r in got.collect())


def test_embed_counts_unknown_tokens(spark, toy):
    tokens = spark.createDataFrame([(1, ["king", "unknown"]), (2, []), (3, ["nobody"])], "id int, words array<string>")
    got = {r.id: r.embedding for r in mo.embed_texts(tokens, toy, key="id", dimension=3).collect()}
    assert got == {1: [0.5, 0.0, 0.5], 2: [0.0, 0.0, 0.0], 3: [0.0, 0.0, 0.0]}


def test_blocks_do_not_change_the_answer(spark):
    rng = np.random.default_rng(7)
    words = [(f"w{i:04d}", [float(x) for x in rng.normal(size=8)]) for i in range(600)]
    # coarse values create many exact ties that the word order must break
    words += [(f"t{i:03d}", [1.0, 0.0] * 4) for i in range(30)]
    vecs = spark.createDataFrame(words, "word string, vector array<double>")
    queries = vecs.select(F.col("word").alias("_q"), F.col("vector").alias("query_vector"),
                          F.array("word").alias("_x"))
    one = nb.nearest(queries, vecs, k=10, key="_q", exclude="_x", query_block=10_000, word_block=10_000)
    many = nb.nearest(queries, vecs, k=10, key="_q", exclude="_x", query_block=50, word_block=64)
    key = lambda r: (r["_q"], r.rank, r.word, round(r.similarity, 12))
    assert sorted(map(key, one.collect())) == sorted(map(key, many.collect()))
    brute = {}
    names = [w for w, _ in words]
    m = np.array([v for _, v in words])
    sims = nb.cosine_matrix(m, m)
    for i, name in enumerate(names):
        order = sorted((j for j in range(len(names)) if j != i),
                       key=lambda j: (-nb.rounded_key(np.array([sims[i, j]]))[0], names[j]))[:10]
        brute[name] = [names[j] for j in order]
    got = {}
    for r in many.orderBy("_q", "rank").collect():
        got.setdefault(r["_q"], []).append(r.word)
    assert got == brute


def test_approximate_search_recall(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(20, 16))
    rows = []
    for i in range(2000):
        c = centres[i % 20]
        rows.append((f"w{i}", [float(x) for x in c + 0.3 * rng.normal(size=16)]))
    rows.append(("zero", [0.0] * 16))
    vecs = spark.createDataFrame(rows, "word string, vector array<double>")
    queries = vecs.select(F.col("word").alias("_q"), F.col("vector").alias("query_vector"), F.array("word").alias("_x"))
    exact = {(r["_q"], r.word) for r in nb.nearest(queries, vecs, k=10, key="_q", exclude="_x").collect()}
    approx_df = nb.approximate_nearest(queries, vecs, k=10, key="_q", exclude="_x")
    approx = {(r["_q"], r.word) for r in approx_df.collect()}
    assert len(exact & approx) / len(exact) >= 0.9
    # splitting lists and their queries into sub-blocks changes nothing
    split = nb.approximate_nearest(queries, vecs, k=10, key="_q", exclude="_x",
                                   block=64, query_block=50)
    assert {(r["_q"], r.word) for r in split.collect()} == approx
    # similarities returned are exact cosines
    sample = approx_df.where(F.col("_q") == "w5").orderBy("rank").collect()
    m = {w: np.array(v) for w, v in rows}
    for r in sample:
        want = nb.cosine_matrix(m["w5"][None, :], m[r.word][None, :])[0, 0]
        assert abs(r.similarity - want) < 1e-12


def test_describe_vectors(spark, toy):
    r = sim.describe_vectors(toy).first()
    assert (r.words, r.min_dimension, r.max_dimension, r.zero_vectors, r.empty_word) == (6, 3, 3, 1, False)


def test_block_counts_replicate_large_tables_only_as_needed():
    # a small batch against a large vocabulary: no extra copies of the words
    assert nb.block_counts(500, 20_000_000, 8000, 16384, 65536) == (1, 306)
    # a one-block vocabulary: queries split for parallelism, 64 or more each
    assert nb.block_counts(3000, 3000, 8, 16384, 65536) == (8, 1)
    assert nb.block_counts(100, 3000, 8, 16384, 65536) == (2, 1)


def test_preview_lists_first_words_with_dimensions(spark, toy):
    got = [(r.word, r.dimension) for r in sim.preview_vectors(toy, n=3).collect()]
    assert got == [("king", 3), ("man", 3), ("prince", 3)]


def test_memory_of_a_search_stays_small():
    import tracemalloc

    from lexispark.operators.neighbours import top_k_block

    random = np.random.default_rng(2)
    queries, words = random.normal(size=(600, 8)), random.normal(size=(40_000, 8))
    tracemalloc.start()
    found = list(top_k_block(queries, None, words, k=10))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(part[0]) for part in found) == 6000
    assert peak < 150e6


def test_only_words_that_may_be_among_the_best_are_ranked():
    import tracemalloc

    from lexispark.operators.neighbours import top_k_block

    random = np.random.default_rng(8)
    words = random.integers(-2, 3, size=(40_000, 4)).astype(float)  # many equal similarities
    queries = words[:400] + 0.5
    excluded = np.repeat(np.arange(400), 2), random.integers(0, 40_000, 800)
    tracemalloc.start()
    found = [np.concatenate(part) for part in zip(*top_k_block(queries, excluded, words, k=10))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
    keys = nb.rounded_key(nb.cosine_matrix(queries[:40], words))
    for row in range(40):
        left_out = set(excluded[1][excluded[0] == row].tolist())
        best = [j for j in np.argsort(-keys[row], kind="stable")[:60].tolist() if j not in left_out][:10]
        assert found[1][found[0] == row].tolist() == best
