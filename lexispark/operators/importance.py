"""Importance of linked pages: the share of time a random reader spends on each.

The reader follows a random link with probability ``damping`` and jumps to a random
page otherwise, always on pages without links. What such jumps add is the same for
every page, so the shares are proportional to the solution of
``y = 1 + damping * (what y passes on along links)``.

Each job passes what is still missing along the links a few times and keeps every
pass as a column. The combination of these columns that leaves least behind is found
from their products (a restarted minimal-residual method), which takes far fewer passes
than adding them up.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

PASSES = 8  # passes along the links in one job


def link_graph(pages: DataFrame) -> DataFrame:
    """Which pages each page links to: ``page_key, targets array<string>``, one row per page.

    A link counts if it equals a ``page_key`` other than the page's own, and repeated
    links count once. Null and unknown names are left out.
    """
    keys = pages.select(F.col("page_key").alias("target"))
    links = pages.select("page_key", F.explode(F.array_distinct("links")).alias("target")).where("target != page_key")
    found = links.join(keys, "target", "left_semi").groupBy("page_key").agg(F.collect_list("target").alias("targets"))
    return pages.select("page_key").join(found, "page_key", "left").select(
        "page_key", F.coalesce("targets", F.array().cast("array<string>")).alias("targets"))


def page_importance(spark: SparkSession, pages: DataFrame, state_dir: str, damping: float = 0.85,
                    tolerance: float = 1e-10) -> DataFrame:
    """Importance of every page and the number of pages that link to it.

    ``pages`` has unique ``page_key`` and ``links``. Jobs go on until no page misses its
    equation by more than ``tolerance`` of its value; each writes its columns under
    ``state_dir``. A page that very many others link to gets partial sums, one per task.

    Returns ``page_key, importance double, links_in bigint``; importances add up to 1.
    """
    ids = f"{state_dir}/pages"
    link_graph(pages).withColumn("id", F.monotonically_increasing_id()).write.parquet(ids)
    named = spark.read.parquet(ids)
    links = named.select("id", F.explode("targets").alias("page_key")).join(
        named.select("page_key", F.col("id").alias("to")), "page_key").select("id", "to")
    passed = links.groupBy("id").agg(F.collect_list("to").alias("to"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # partitioned like the sums of each pass and sorted, so the graph is shuffled once and then merged in place
    graph = (named.select("id").join(passed, "id", "left").repartition(parts, "id").sortWithinPartitions("id")
             .persist(StorageLevel.MEMORY_AND_DISK))
    values, number, total = named.select("id", F.lit(0.0).alias("value"), F.lit(1.0).alias("pass0")), 0, None
    try:
        while True:
            for _ in range(PASSES):
                values = _pass_on(values, graph, damping)
            path = f"{state_dir}/passes={number}"
            values.write.parquet(path)
            values, total, missing = _combined(spark.read.parquet(path))
            number += 1
            if missing is None or missing <= tolerance:
                break
    finally:
        graph.unpersist()
    log.info("importance settled after %d passes", number * PASSES)
    linked = links.groupBy(F.col("to").alias("id")).agg(F.count(F.lit(1)).alias("links_in"))
    return named.select("id", "page_key").join(values, "id").join(linked, "id", "left").select(
        "page_key", (F.col("value") / F.lit(total)).alias("importance"),
        F.coalesce("links_in", F.lit(0)).cast("bigint").alias("links_in"))


def _pass_on(values: DataFrame, graph: DataFrame, damping: float) -> DataFrame:
    """Add a column with what each page gets when all hand on the last column along their links."""
    kept = values.columns[1:]
    new = f"pass{len(kept) - 1}"
    share = damping * F.col(kept[-1]) / F.size("to")
    own = F.array(F.struct("id", *kept, F.lit(0.0).alias(new)))
    others = F.transform("to", lambda page: F.struct(page.alias("id"), *[F.lit(0.0).alias(c) for c in kept], share.alias(new)))
    return (values.join(graph.hint("merge"), "id").select(F.inline(F.when(F.col("to").isNull(), own).otherwise(F.concat(own, others))))
            .groupBy("id").agg(*[F.sum(c).alias(c) for c in [*kept, new]]))


def _combined(values: DataFrame) -> tuple[DataFrame, float | None, float | None]:
    """Values with the best combination of all passes added, their sum, and the largest relative miss."""
    passes = values.columns[2:]
    n = len(passes)
    size = F.greatest(F.abs("value"), F.lit(1.0))
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    *sums, plain = values.agg(*[F.sum(F.col(passes[i]) / size * F.col(passes[j]) / size) for i, j in pairs],
                              F.sum(F.abs(passes[-1]))).first()
    if sums[0] is None:
        return values.select("id", "value", "pass0"), None, None
    products = np.zeros((n, n))
    for (i, j), x in zip(pairs, sums):
        products[i, j] = products[j, i] = x
    used = np.eye(n - 1, n) - np.eye(n - 1, n, 1)  # adding a pass takes it from what is missing, and adds the next one
    left, right = used @ products @ used.T, used @ products[0]
    scale = np.sqrt(np.where(np.diag(left) > 0, np.diag(left), 1))
    best = np.linalg.lstsq(left / np.outer(scale, scale), right / scale, rcond=1e-13)[0] / scale

    def added(weights):
        rest = np.eye(n)[0] - weights @ used
        value = F.col("value") + sum(F.col(c) * float(w) for c, w in zip(passes, weights))
        return values.select("id", value.alias("value"), sum(F.col(c) * float(w) for c, w in zip(passes, rest)).alias("pass0"))

    def measured(rows):
        miss = F.abs("pass0")
        return rows.agg(F.sum(miss), F.sum("value"), F.max(miss / F.greatest(F.abs("value"), F.lit(1.0)))).first()

    rows = added(best)
    missing, total, worst = measured(rows)
    if missing > plain:  # adding all passes up always gets nearer
        rows = added(np.ones(n - 1))
        _, total, worst = measured(rows)
    return rows, total, worst
