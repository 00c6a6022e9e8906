"""The stored vector index against exact search."""

import numpy as np
import pytest

from lexispark.operators.vector_index import VectorIndex
from lexispark.plans import corpus_jobs
from lexispark.session import fresh_dir


def exact(rows, k):
    """Per row: the k-th best cosine to another row, to six places."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    unit = np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -np.inf)
    return scores, np.round(-np.sort(-scores, axis=1)[:, min(k, len(rows) - 1) - 1], 6)


@pytest.mark.parametrize("size", [2, 8, 400, 5000])
def test_recall_at_every_size_and_true_cosines(spark, size):
    random = np.random.default_rng(size)
    rows = random.normal(size=(size, 30)) + 4 * random.normal(size=(20, 30))[random.integers(0, 20, size)]
    rows[size // 2 :][: size // 3] = rows[0]  # a third are copies
    rows[-1] = 0
    table = spark.createDataFrame([(f"k{i:05}", r.tolist()) for i, r in enumerate(rows)] + [("none", None)], "key string, vector array<double>")
    index = VectorIndex(spark, fresh_dir(spark, "index"))
    index.train(table.filter("key < 'k04000'"))
    index.add(table.filter("key < 'k03000'"))
    index.add(table.filter("key >= 'k03000'"))  # the second batch trains nothing
    scores, least = exact(rows, 10)
    found = index.search(table, skip_own=True).toPandas()
    assert len(found) == size * min(10, size - 1) and not found.duplicated(["key", "found"]).any()
    at, to = (found[c].str[1:].astype(int).to_numpy() for c in ("key", "found"))
    assert np.allclose(found["similarity"], scores[at, to], atol=1e-12)
    assert (np.round(found["similarity"], 6) >= least[at]).mean() >= 0.95
    ordered = found.sort_values(["key", "rank"])
    assert (ordered.groupby("key")["similarity"].diff().dropna() <= 1e-6).all()


def test_related_documents(spark, mid_dir):
    path = fresh_dir(spark, "documents")
    found = corpus_jobs.related_documents(spark, mid_dir, path).toPandas()
    vectors = VectorIndex(spark, path).tables.read("vectors", "key string, vector array<double>").toPandas()
    scores, least = exact(np.stack(vectors["vector"]), 10)
    place = {k: i for i, k in enumerate(vectors["key"])}
    assert len(found) == 10 * len(vectors)
    assert (found["similarity"].round(6) >= found["slug"].map(place).map(least.__getitem__)).mean() >= 0.9


def test_a_search_moves_little_more_than_the_vectors(spark):
    random = np.random.default_rng(1)
    rows = random.normal(size=(4000, 30)) + 4 * random.normal(size=(20, 30))[random.integers(0, 20, 4000)]
    table = spark.createDataFrame([(f"k{i:05}", r.tolist()) for i, r in enumerate(rows)], "key string, vector array<double>")
    index = VectorIndex(spark, fresh_dir(spark, "index"))
    index.train(table)
    index.add(table)
    sc = spark.sparkContext
    sc.setJobGroup("index-search", "search")
    try:
        assert index.search(table, skip_own=True).count() == 40_000
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    context, tracker = sc._jsc.sc(), sc.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stages = {s for job in tracker.getJobIdsForGroup("index-search") for s in tracker.getJobInfo(job).stageIds}
    moved = sum(context.statusStore().lastStageAttempt(s).shuffleWriteBytes() for s in stages)
    assert moved < 10 * rows.nbytes
