"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexispark.llm.lsh_search import approximate_top_k
from lexispark.llm.topk_search import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, score string, id string"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(4)
    rows = random.normal(size=(1500, 24)).astype(np.float32)
    rows[300:800] = rows[300]  # a third of all rows are copies, so that ties decide
    table = [(i, v.tolist(), "s", "i") for i, v in enumerate(rows)]
    odd = [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [0.0] * 24]
    table += [(2000 + 20 * i, v, "s", "i") for i, v in enumerate(odd)] + [table[40]]
    return spark.createDataFrame(table, SCHEMA).repartition(4), rows


def brute_force(rows, k, zero_too):
    rows = rows.astype(np.float64)
    ids = np.append(np.arange(len(rows)), 2100) if zero_too else np.arange(len(rows))
    rows = np.vstack([rows, np.zeros(rows.shape[1])])[: len(ids)]
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (rows * rows[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def answers(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_exact_search_equals_brute_force(vectors):
    table, rows = vectors
    assert answers(exact_top_k(table, F.col("vec_id") % 20 == 0)) == brute_force(np.floor(64 * rows.astype(np.float64)), 20, True)


def test_exact_search_of_huge_components_uses_whole_numbers(spark):
    table = spark.createDataFrame([(i, [1e9 + i, 3.0 * i], "s", "i") for i in (0, 1, 2)], SCHEMA)
    got = answers(exact_top_k(table, F.col("vec_id") == 0, scale=1.0))
    rows = {r.vec_id: [int(x) for x in r.embedding] for r in table.collect()}
    want = sorted(((i, sum(a * b for a, b in zip(rows[0], rows[i]))) for i in (1, 2)), key=lambda x: (-x[1], x[0]))
    assert got == {0: want}


def test_approximate_search_finds_nine_of_ten(vectors):
    table, rows = vectors
    want, got = brute_force(rows, 20, False), answers(approximate_top_k(table, F.col("vec_id") % 20 == 0))
    assert got.keys() == want.keys()
    near = [sum(s >= want[q][-1][1] - 1e-9 for _, s in found) / 20 for q, found in got.items()]
    assert np.mean(near) >= 0.9
    exact = {(q, i): s for q, found in want.items() for i, s in found}
    assert all(abs(s - exact[q, i]) < 1e-12 for q, found in got.items() for i, s in found if (q, i) in exact)


def test_few_candidates_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "s", "i"), (1, [0.5, 0.5], "s", "i"), (2, [1.0], "s", "i")], SCHEMA)
    for search in (exact_top_k, approximate_top_k):
        assert [i for i, _ in answers(search(table, F.col("vec_id") == 0))[0]] == [1]
        assert answers(search(table.filter("vec_id < 0"), F.col("vec_id") == 0)) == {}


@pytest.mark.parametrize("size", [3, 11, 20, 21])
def test_small_tables_give_all_candidates(spark, size):
    rows = np.random.default_rng(size).normal(size=(size, 64)).astype(np.float32)
    table = spark.createDataFrame([(20 * i, v.tolist(), "s", "i") for i, v in enumerate(rows)], SCHEMA)
    for search in (exact_top_k, approximate_top_k):
        got = answers(search(table, F.col("vec_id") >= 0))
        assert {q: len(found) for q, found in got.items()} == dict.fromkeys(range(0, 20 * size, 20), size - 1)
