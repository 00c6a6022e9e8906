"""Consecutive positions in a total order, computed without one-task windows.

``row_number()`` over an unpartitioned window moves every row into one task,
and over a partitioned window every row of a group. Instead the rows are
range-partitioned on the (group, order) key, each task numbers its own sorted
partition, and a small count table with one row per partition and group
supplies each segment's offset. The sorted, numbered rows are
checkpointed first, so the count and the final numbering read the same
partitions even if executors are lost or the plan is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column | str], name: str = "position",
                  start: int = 1, partitions: int | None = None,
                  partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: consecutive bigint positions from ``start`` following ``order``.

    With ``partition_by`` the positions restart for every group; a large group
    still spreads over many range partitions. ``order`` must make the order
    total within a group (ties get an arbitrary but fixed order).
    """
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    groups = [F.col(c) for c in partition_by]
    keys = groups + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    from lexispark.session import shared_dir

    shared_dir(spark)
    numbered = ranged.checkpoint(eager=True)
    # rows of a group are contiguous inside each sorted partition; one row per
    # (partition, group) gives the segment's first id and the rows before it
    segments = numbered.groupBy("_part", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        "_part", *partition_by, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    rows, segs = numbered.alias("_rows"), offsets.alias("_segs")
    # null-safe on the group columns, so a null group is numbered like any other
    cond = F.col("_rows._part") == F.col("_segs._part")
    for c in partition_by:
        cond = cond & F.col(f"_rows.{c}").eqNullSafe(F.col(f"_segs.{c}"))
    position = F.col("_segs._off") + F.col("_rows._local") - F.col("_segs._first") + F.lit(start)
    kept = [F.col(f"_rows.{c}") for c in df.columns]
    return rows.join(segs, cond).select(*kept, position.alias(name))
