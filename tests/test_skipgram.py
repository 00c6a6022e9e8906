"""Skip-gram passes: tree, pairs, and training without a model on the driver."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import Word2Vec, Word2VecModel

from lexispark.operators import model as mo


def test_blocks_are_trained_without_a_model_on_the_driver(spark, tmp_path, monkeypatch):
    def on_driver(*args, **kwargs):
        raise AssertionError("all vectors on the driver")

    monkeypatch.setattr(Word2Vec, "fit", on_driver)
    monkeypatch.setattr(Word2VecModel, "load", on_driver)
    # made-up sentences of two topics for the test
    topics = [[f"{t}{i}" for i in range(6)] for t in ("tree", "metal")]
    rng = np.random.default_rng(5)
    rows = [(rng.choice(topics[i % 2], size=12).tolist(),) for i in range(3000)]
    path = os.path.join(tmp_path, "model")
    trained = mo.train(spark.createDataFrame(rows, "words array<string>"), vector_size=16, max_iter=2, num_partitions=3, path=path)
    vectors = {r.word: np.array(r.vector) for r in mo.saved_vectors(spark, path).collect()}
    assert trained.vocabulary_size == len(vectors) == 12
    unit = {w: v / np.linalg.norm(v) for w, v in vectors.items()}
    for word, v in unit.items():
        best = max((w for w in unit if w != word), key=lambda w: v @ unit[w])
        assert best[:4] == word[:4]
    with pytest.raises(Exception, match="(?i)exists"):
        mo.train(spark.createDataFrame(rows[:9], "words array<string>"), vector_size=4, path=path)
