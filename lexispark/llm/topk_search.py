"""Exact top-k search by inner product of quantised vectors, with branch and bound.

A block keeps its vectors by dimension. Scores grow by a few dimensions at a time, the
heaviest first; what the dimensions still missing can add to a score is bounded by the
product of the remaining lengths of both vectors. Finishing the scores of the
candidates that lead so far gives a score that a query's answer must reach, and
candidates that can't reach it any more are dropped from the columns before the next
dimensions are read. The answer is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from lexispark.llm.vector_blocks import best_of, search_blocks, usable

#: Queries that go through the columns together, and dimensions read at a time.
TOGETHER, STEP = 8, 16
_LONG = 2**63


def _remaining(vectors: np.ndarray) -> np.ndarray:
    """Length of each vector over the dimensions from every step on (rows: steps)."""
    squares = np.add.reduceat(vectors.astype(np.float64) ** 2, np.arange(0, vectors.shape[1], STEP), axis=1)
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]).T


def branch_and_bound(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Best rows of each query among whole-number vectors: positions of both, and scores."""
    largest = queries.shape[1] * max(1.0, np.abs(queries).max()) * max(1.0, np.abs(vectors).max())
    if largest >= 2**53:
        return _beyond_doubles(query_ids, queries, ids, vectors, k)
    kind = np.float32 if largest < 2**24 else np.float64  # either holds every sum exactly
    order = np.argsort(-(queries**2).mean(axis=0) * (vectors**2).mean(axis=0), kind="stable")
    queries, vectors = queries[:, order].astype(kind), vectors[:, order].astype(kind)
    columns = np.ascontiguousarray(vectors.T)
    left_q, left_c = _remaining(queries), _remaining(vectors)
    own = np.searchsorted(ids, query_ids)
    own[(own == len(ids)) | (ids[np.minimum(own, len(ids) - 1)] != query_ids)] = -1
    out = []
    for a in range(0, len(queries), TOGETHER):
        some = queries[a : a + TOGETHER]
        alive, part = np.arange(len(ids)), columns
        scores = np.zeros((len(some), len(ids)), dtype=kind)
        for i, x in enumerate(own[a : a + TOGETHER]):
            if x >= 0:
                scores[i, x] = -np.inf  # a query is no candidate of its own
        for step in range(len(left_q)):
            dims = slice(step * STEP, (step + 1) * STEP)
            scores += some[:, dims] @ part[dims]
            if step + 1 == len(left_q) or len(alive) <= 4 * k:
                continue
            leaders = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            rest = slice((step + 1) * STEP, None)
            reached = np.take_along_axis(scores, leaders, axis=1).astype(np.float64) + np.einsum(
                "qd,dqk->qk", some[:, rest], part[rest][:, leaders], dtype=np.float64)
            can = scores + left_q[step + 1][a : a + TOGETHER, None] * left_c[step + 1][alive] * (1 + 1e-9) + 1e-6
            keep = (can >= reached.min(axis=1, keepdims=True)).any(axis=0)
            if keep.mean() < 0.8:
                alive, part, scores = alive[keep], part[:, keep], scores[:, keep]
        for i, row in enumerate(scores):
            best = best_of(row, k)
            out.append((np.full(len(best), a + i), alive[best], row[best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _beyond_doubles(query_ids, queries, ids, vectors, k):
    """The same for components so large that only Python's whole numbers hold the sums.

    Scores outside the range of a long are set to its nearest end.
    """
    whole = np.vectorize(int, otypes=[object])
    queries, vectors, out = whole(queries), whole(vectors), []
    for i, query in enumerate(queries):
        scores = [max(-_LONG, min(_LONG - 1, s)) for s in (vectors @ query).tolist()]
        best = sorted((j for j in range(len(ids)) if ids[j] != query_ids[i]), key=lambda j: (-scores[j], ids[j]))[:k]
        out += [(i, j, scores[j]) for j in best]
    return tuple(np.array(x, dtype=np.int64) for x in (zip(*out) if out else ((), (), ())))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    Components become ``floor(scale * x)``. ``is_query`` selects the queries; candidates
    are all rows but the query's own. Vectors that are null or empty or hold a null or
    non-finite component take no part. A query with fewer candidates gets all of them.
    """
    rows = usable(vectors, id_column, vector_column)
    queries = usable(vectors.filter(is_query), id_column, vector_column)

    def search(query_ids, wanted, ids, block):
        return branch_and_bound(query_ids, np.floor(scale * wanted), ids, np.floor(scale * block), k)

    return search_blocks(queries, rows, search, k, "long").withColumnRenamed("id", "vec_id")
