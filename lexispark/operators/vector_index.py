"""A stored index for approximate cosine search: trained once, then extended and searched.

Vectors of unit length are dealt into lists by their nearest centre, and what separates
them from it is product-quantised: each stretch of a few components becomes the number of
the closest of 256 patterns. A search scores these codes, a quarter of a byte a component,
in the lists nearest to each query, and computes true cosines for the best of them only.
Queries of neighbouring lists are answered together, so that a vector is sent once to all
of them and only final answers leave a task.

Centres and patterns come from a bounded sample of the first vectors. Later vectors and
all queries use them as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.functions.vectors import as_double
from lexispark.operators.neighbours import rounded_key
from lexispark.session import fresh_dir
from lexispark.sources.buckets import BUCKET, BucketTables

PATTERNS = 256
#: Components that share one code.
STRETCH = 4
MOST_LISTS = 4096
#: Queries, and stored vectors, that meet in one task.
QUERIES, ROWS = 32_768, 131_072
#: Scores held at once.
CELLS = 1 << 22
MODEL = "part int, centres binary"


def cluster(rows: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centres of ``k`` clusters by Lloyd's method; with few rows the rows themselves."""
    distinct = np.unique(rows, axis=0)
    if len(distinct) <= k:
        return np.concatenate([distinct, np.repeat(distinct[:1], k - len(distinct), axis=0)])
    centres = distinct[np.random.default_rng(seed).choice(len(distinct), k, replace=False)].copy()
    for _ in range(rounds):
        nearest = np.concatenate([_closest(part, centres) for part in np.array_split(rows, -(-len(rows) // 4096))])
        size = np.bincount(nearest, minlength=k)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, rows)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def _closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _stretches(dimension: int) -> list[slice]:
    return [slice(i, min(i + STRETCH, dimension)) for i in range(0, dimension, STRETCH)]


def _matrix(column) -> np.ndarray:
    """Rows of unit length; zero vectors stay zero."""
    return _unit(np.stack(column.to_numpy(zero_copy_only=False))) if len(column) else np.zeros((0, 1), np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


class VectorIndex:
    """Vectors ``key string, vector array`` under a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.tables = spark, path.rstrip("/"), BucketTables(spark, path)

    def train(self, vectors: DataFrame, lists: int | None = None, sample: int = 50_000) -> None:
        """Fit centres and patterns on about ``sample`` vectors, once for the life of the index.

        By default there is a list for every root of the number of vectors, 4096 at most.
        """
        known = vectors.filter(F.col("vector").isNotNull())
        n = known.count()
        lists = lists or max(1, min(MOST_LISTS, round(n**0.5)))
        share = min(1.0, sample / max(n, 1))
        drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30))
        rows = _matrix(known.filter(drawn).select(as_double("vector").alias("v")).toArrow()["v"])
        centres = cluster(rows, min(lists, max(1, len(rows))))
        rest = rows - centres[_closest(rows, centres)]
        # the patterns of each stretch are found in a task of their own
        parts = self.spark.createDataFrame(
            [(i, rest[:, s].tobytes(), s.stop - s.start) for i, s in enumerate(_stretches(rows.shape[1]))], "part int, rows binary, width int")

        def fit(group: pd.DataFrame) -> pd.DataFrame:
            part, data, width = group.iloc[0]
            found = cluster(np.frombuffer(data, np.float32).reshape(-1, width), PATTERNS)
            return pd.DataFrame({"part": [part], "centres": [found.astype(np.float32).tobytes()]})

        patterns = parts.groupBy("part").applyInPandas(fit, MODEL)
        whole = self.spark.createDataFrame([(-1, centres.astype(np.float32).tobytes())], MODEL)
        patterns.unionByName(whole).write.parquet(f"{self.path}/model")

    def model(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Centres of the lists, and the patterns of every stretch."""
        parts = {r.part: np.frombuffer(r.centres, np.float32) for r in self.spark.read.schema(MODEL).parquet(f"{self.path}/model").collect()}
        patterns = [parts[i].reshape(PATTERNS, -1) for i in range(len(parts) - 1)]
        return parts[-1].reshape(-1, sum(p.shape[1] for p in patterns)), patterns

    def add(self, vectors: DataFrame) -> None:
        """Encode and store further vectors; rows without a vector are left out."""
        centres, patterns = self.model()

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    rows = _matrix(batch.column(1))
                    near = _closest(rows, centres)
                    rest = rows - centres[near]
                    codes = np.stack([_closest(rest[:, s], p) for s, p in zip(_stretches(rows.shape[1]), patterns)], axis=1).astype(np.uint8)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(near, pa.int32())], ["key", "code", BUCKET])

        staged = fresh_dir(self.spark, "vectors")
        vectors.filter(F.col("vector").isNotNull()).select(F.col("key").cast("string"), as_double("vector").alias("vector")).write.parquet(staged)
        rows = self.spark.read.parquet(staged)
        codes = rows.mapInArrow(encode, f"key string, code binary, {BUCKET} int")
        self.tables.commit(add={"codes": codes.repartitionByRange(BUCKET, "key").withColumn("list", F.col(BUCKET)),
                                "vectors": rows.withColumn(BUCKET, F.lit(0))})

    def search(self, queries: DataFrame, k: int = 10, probes: int | None = None, checked: int = 10, skip_own: bool = False) -> DataFrame:
        """About the ``k`` nearest vectors of every query ``key, vector``: ``key, rank, found, similarity``.

        ``probes`` lists are searched (three times the root of their number by default),
        and ``checked`` times ``k`` vectors compared exactly. Similarities are true cosines,
        0 where a vector is zero; equal ones (to six places) go to the smaller key.
        ``skip_own`` leaves out the vector with the query's own key.
        """
        centres, patterns = self.model()
        probes = min(len(centres), probes or int(np.ceil(3 * len(centres) ** 0.5)))
        keep, staged = k * checked + skip_own, fresh_dir(self.spark, "queries")

        def nearest_lists(units: np.ndarray) -> np.ndarray:
            return np.argsort((centres**2).sum(axis=1) - 2 * units @ centres.T, axis=1)[:, :probes]

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), _packed(batch.column(1)), pa.array(_closest(_matrix(batch.column(1)), centres), pa.int32())],
                        ["key", "vector", "home"])

        (queries.filter(F.col("vector").isNotNull()).select(F.col("key").cast("string"), as_double("vector").alias("vector"))
         .mapInArrow(place, "key string, vector binary, home int").write.parquet(staged))
        asked = self.spark.read.parquet(staged)
        # one row per list: the queries whose nearest centre it has
        sizes = np.zeros(len(centres), dtype=np.int64)
        for row in asked.groupBy("home").count().collect():
            sizes[row["home"]] = row["count"]
        codes = self.tables.read("codes", "key string, code binary, list int")
        blocks = _query_blocks(centres, sizes)

        def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros((blocks.max() + 1, len(centres)), dtype=bool)
            for batch in batches:
                if len(batch):
                    units = _unit(_unpacked(batch.column(0), np.float64))
                    seen[blocks[batch.column(1).to_numpy()][:, None], nearest_lists(units)] = True
            block, found = np.nonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(block, pa.int32())], ["list", "block"])

        # at most one row per block and list
        path = fresh_dir(self.spark, "reached")
        asked.select("vector", "home").mapInArrow(reach, "list int, block int").distinct().write.parquet(path)
        reached = self.spark.read.parquet(path)
        rows_of = np.zeros(blocks.max() + 1, dtype=np.int64)
        for row in (reached.join(codes.groupBy("list").count(), "list").groupBy("block").agg(F.sum("count").alias("rows")).collect()):
            rows_of[row["block"]] = row["rows"]
        deals = [(b, max(1, -(-int(sizes[blocks == b].sum()) // QUERIES)), max(1, -(-int(n) // ROWS))) for b, n in enumerate(rows_of)]
        deals = F.broadcast(self.spark.createDataFrame(deals, "block int, asked long, rows long"))
        homes = F.broadcast(self.spark.createDataFrame([(h, int(b)) for h, b in enumerate(blocks)], "home int, block int"))

        def deal(table: DataFrame, own: str, other: str):
            return (table.join(deals, "block").withColumn(f"{own}_part", F.pmod(F.xxhash64("key"), F.col(own)))
                    .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                    .drop("rows", "asked").groupBy("block", "rows_part", "asked_part"))

        def score(left: pa.Table, right: pa.Table) -> pa.Table:
            found = []
            if len(left) and len(right):
                right = right.sort_by("key")
                lists = right["list"].to_numpy()
                codes, vectors = _unpacked(right["code"], np.uint8), _unpacked(right["vector"], np.float64)
                asked, home = _unpacked(left["vector"], np.float64), left["home"].to_numpy()
                own = pc.fill_null(pc.index_in(left["key"], value_set=right["key"]), -1).to_numpy() if skip_own else None
                length = np.linalg.norm(vectors, axis=1)
                for h in np.unique(home):
                    here = np.flatnonzero(home == h)
                    units = _unit(asked[here])
                    open_lists = np.zeros((len(here), len(centres)), dtype=bool)
                    np.put_along_axis(open_lists, nearest_lists(units), True, axis=1)
                    rows = np.flatnonzero(open_lists.any(axis=0)[lists])
                    if not len(rows):
                        continue
                    near = np.concatenate([p[codes[rows, i]] for i, p in enumerate(patterns)], axis=1) + centres[lists[rows]]
                    for part in np.array_split(np.arange(len(here)), -(-len(here) * len(rows) // CELLS)):
                        if len(part):
                            scores = np.where(open_lists[part][:, lists[rows]], units[part] @ near.T, -np.inf)
                            at = here[part]
                            found.append(_best(at, asked[at], scores, rows, vectors, length, own, keep, k))
            at, to, similarity = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
            return pa.table({"key": left["key"].take(pa.array(at)), "found": right["key"].take(pa.array(to)),
                             "similarity": similarity, "place": rounded_key(similarity)})

        stored = codes.join(self.tables.read("vectors", "key string, vector array<double>"), "key").mapInArrow(
            _pack_vectors, "key string, code binary, list int, vector binary")
        best = (deal(asked.join(homes, "home"), "asked", "rows").cogroup(deal(stored.join(F.broadcast(reached), "list"), "rows", "asked"))
                .applyInArrow(score, "key string, found string, similarity double, place long"))
        order = Window.partitionBy("key").orderBy(F.desc("place"), "found")
        return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                .select("key", "rank", "found", "similarity"))


def _packed(column: pa.Array) -> pa.Array:
    return pa.array([np.asarray(v, np.float64).tobytes() for v in column.to_numpy(zero_copy_only=False)], pa.binary())


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], _packed(batch.column(3))], ["key", "code", "list", "vector"])


def _unpacked(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _query_blocks(centres: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The block of each list's queries: neighbouring lists share one until it has enough queries."""
    blocks, left = np.zeros(len(centres), dtype=np.int64), np.ones(len(centres), dtype=bool)
    at, block, filled = 0, 0, 0
    for _ in range(len(centres)):
        if filled and filled + sizes[at] > QUERIES:
            block, filled = block + 1, 0
        blocks[at], filled, left[at] = block, filled + sizes[at], False
        at = int(np.where(left, ((centres - centres[at]) ** 2).sum(axis=1), np.inf).argmin())
    return blocks


def _best(at, asked, scores, rows, vectors, length, own, keep: int, k: int):
    """The best ``k`` of ``rows`` by true cosine, among the ``keep`` best ``scores``, for the queries ``at``."""
    size = np.linalg.norm(asked, axis=1)
    most = min(keep, len(rows))
    best = np.sort(np.argpartition(-scores, most - 1, axis=1)[:, :most], axis=1)  # rows are in the order of their keys
    to = rows[best]
    scale = size[:, None] * length[to]
    dots = np.stack([vectors[t] @ a for t, a in zip(to, asked)])
    similarity = np.divide(dots, scale, out=np.zeros_like(dots), where=scale > 0)
    worth = rounded_key(similarity)
    worth[np.isneginf(np.take_along_axis(scores, best, axis=1))] = np.iinfo(np.int64).min
    if own is not None:
        worth[to == own[at][:, None]] = np.iinfo(np.int64).min
    first = np.argsort(-worth.astype(np.float64), axis=1, kind="stable")[:, :k]
    kept = np.take_along_axis(worth, first, axis=1) != np.iinfo(np.int64).min
    return (np.repeat(at, first.shape[1])[kept.ravel()], np.take_along_axis(to, first, axis=1)[kept],
            np.take_along_axis(similarity, first, axis=1)[kept])
