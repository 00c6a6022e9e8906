"""Approximate nearest neighbours by multi-probe hashing with p-stable projections.

Each table hashes a vector by a few random projections, cut into cells of fixed width.
A neighbour at distance r differs from the query by a normal deviate of scale r in every
projection, so the chance that it lies in a bucket follows from the bucket's cells.
Buckets of all tables are visited in that order until the neighbours have been met with
the wanted probability; r is taken from the neighbours that the first buckets give.
What the tables found is merged and ranked by the exact inner product.

Inner products become distances by one more dimension that gives all rows equal length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.llm.vector_blocks import best_of, search_blocks, usable

_GRID = np.linspace(-6, 6, 2401)
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in _GRID])


def _below(x: np.ndarray) -> np.ndarray:
    """Share of a normal distribution below x, from a table."""
    return _NORMAL[np.clip((x + 6) * 200 + 0.5, 0, 2400).astype(np.int64)]


class Tables:
    """The hash tables of one block; the projections are the same in every block."""

    def __init__(self, vectors: np.ndarray, tables: int, functions: int, width: float, seed: int = 7):
        random = np.random.default_rng(seed)
        self.width = width
        self.projections = random.normal(size=(vectors.shape[1], tables, functions))
        self.shifts = random.uniform(0, width, (tables, functions))
        cells = np.floor(self.project(vectors) / width).astype(np.int64)
        self.cells, self.bucket, self.table = [], [], []
        for t in range(tables):
            found, bucket = np.unique(cells[:, t], axis=0, return_inverse=True)
            self.bucket.append(bucket.reshape(-1) + sum(map(len, self.cells)))
            self.cells.append(found)
            self.table.append(np.full(len(found), t))
        self.cells, self.table = np.concatenate(self.cells), np.concatenate(self.table)
        self.tables = tables

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(vectors, self.projections, axes=1) + self.shifts

    def chances(self, at: np.ndarray, distance: float) -> np.ndarray:
        """Chance of each bucket to hold a neighbour at this distance from the query.

        A neighbour is a row, so it can't lie in a bucket without rows: the chances of
        a table's buckets add up to 1.
        """
        low = (self.cells * self.width - at[self.table]) / distance
        chance = (_below(low + self.width / distance) - _below(low)).prod(axis=1) + 1e-12
        return chance / np.bincount(self.table, weights=chance)[self.table]

    def members(self, visited: np.ndarray) -> np.ndarray:
        """Rows in any of the visited buckets."""
        found = visited[self.bucket[0]]
        for bucket in self.bucket[1:]:
            found = found | visited[bucket]
        return np.flatnonzero(found)

    def visit(self, chances: np.ndarray, wanted: float, least: int = 0) -> np.ndarray:
        """Rows of the likeliest buckets that together meet a neighbour with the wanted probability.

        Further buckets follow until ``least`` rows are found, or all.
        """
        order = np.argsort(-chances)
        missed = np.ones(len(order))
        for t in range(self.tables):
            missed *= 1 - np.minimum(np.cumsum(np.where(self.table[order] == t, chances[order], 0)), 1)
        visited, number = np.zeros(len(order), dtype=bool), int(np.searchsorted(-missed, wanted - 1)) + 1
        while True:
            visited[order[:number]] = True
            rows = self.members(visited)
            if len(rows) >= least or number >= len(order):
                return rows
            number *= 2


def multi_probe(query_ids, queries, ids, vectors, k, longest, tables, functions, width, wanted):
    """Nearest rows found for each query: positions of both, and exact inner products."""
    lengths = np.linalg.norm(vectors, axis=1)
    level = np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
    index = Tables(np.column_stack([vectors / longest, level]), tables, functions, width)
    directions = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    places = index.project(np.column_stack([directions, np.zeros(len(queries))]))
    quick = (vectors / longest).astype(np.float32)
    out = []
    for i, at in enumerate(places):
        direction = directions[i].astype(np.float32)
        rows = index.visit(index.chances(at, 1.0), 0.3)
        near = quick[rows] @ direction
        kth = np.partition(near, len(near) - k)[len(near) - k] if len(near) > k else -1.0
        distance = math.sqrt(max(2 - 2 * float(kth), 1e-4))
        rows = index.visit(index.chances(at, distance), wanted, k + 1)
        rows = rows[ids[rows] != query_ids[i]]
        near = quick[rows] @ direction
        if len(near) > k:  # rounding of the quick scores can't hide a row of the answer
            rows = rows[near >= np.partition(near, len(near) - k)[len(near) - k] - 1e-5]
        scores = (vectors[rows] * queries[i]).sum(axis=1)
        best = best_of(scores, k)
        out.append((np.full(len(best), i), rows[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def approximate_top_k(vectors: DataFrame, is_query: Column, k: int = 20, wanted: float = 0.96, tables: int = 2,
                      functions: int = 6, width: float = 1.5, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` largest inner products of each query.

    ``wanted`` is the probability with which each true neighbour is to be met; with up to
    ``k`` candidates all are returned. Scores are exact, in double precision, and equal
    ones go to the smaller id. Rows that repeat an id count once. ``is_query`` selects the queries; candidates are all
    rows but the query's own. Vectors that are null, empty or zero or hold a null or
    non-finite component take no part.
    """
    def nonzero(table: DataFrame) -> DataFrame:
        return usable(table, id_column, vector_column).filter(F.exists("vector", lambda x: x != 0))

    rows, queries = nonzero(vectors), nonzero(vectors.filter(is_query))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = math.sqrt(rows.agg(F.max(square)).first()[0] or 1.0)

    def search(query_ids, wanted_vectors, ids, block):
        return multi_probe(query_ids, wanted_vectors, ids, block, k, longest, tables, functions, width, wanted)

    return search_blocks(queries, rows, search, k, "double").withColumnRenamed("id", "vec_id")
