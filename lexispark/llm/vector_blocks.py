"""Searching a stated set of query vectors in all vectors, block against block.

Rows are dealt into blocks by a hash of their id, so copies of one vector spread
evenly. Each group of queries meets each block of candidates in one task, which
returns its best rows only; the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Memory that one block of vectors may take as doubles.
BLOCK_BYTES = 64_000_000

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` (doubles) of rows whose vector has finite components only.

    Rows that repeat an id count once; rows without an id or with an empty vector are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).dropDuplicates(["id"]))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, in order of id."""
    ids = table["id"].to_numpy()
    if not len(ids):
        return ids, np.zeros((0, 0))
    values = np.concatenate([c.flatten().to_numpy() for c in table["vector"].chunks])
    order = np.argsort(ids)
    return ids[order], values.reshape(len(ids), -1)[order]


def search_blocks(queries: DataFrame, rows: DataFrame, search: Search, k: int, score_type: str) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` best rows of each query, ties to the smaller id.

    ``search(query ids, queries, ids, vectors)`` returns the positions of queries and
    rows that it keeps, at least each query's ``k`` best in the block, and their scores.
    Only vectors of equal length meet.
    """
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("d")).first()
    asked = queries.count()
    per_block = max(1, BLOCK_BYTES // (8 * (size["d"] or 1)))
    # small tables are split further, so that every core has a block
    blocks = max(-(-size["n"] // per_block), min(rows.sparkSession.sparkContext.defaultParallelism, -(-size["n"] // 1024)), 1)
    groups = max(1, -(-asked // per_block))

    def deal(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .withColumn("length", F.size("vector")).groupBy("block", "part", "length"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        (query_ids, wanted), (ids, vectors) = matrix(left), matrix(right)
        if not len(query_ids) or not len(ids):
            q, r, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        else:
            q, r, scores = search(query_ids, wanted, ids, vectors)
        kind = pa.int64() if score_type == "long" else pa.float64()
        return pa.table({"query_id": pa.array(query_ids[q], pa.int64()), "id": pa.array(ids[r], pa.int64()),
                         "score": pa.array(scores, kind)})

    best = (deal(queries, "part", groups, "block", blocks).cogroup(deal(rows, "block", blocks, "part", groups))
            .applyInArrow(meet, f"query_id long, id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores; of equal ones the first. Minus infinity never counts."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        found = np.flatnonzero(scores >= least)
    else:
        found = np.arange(len(scores))
    found = found[np.argsort(-scores[found], kind="stable")][:k]
    return found[scores[found] > -np.inf]
