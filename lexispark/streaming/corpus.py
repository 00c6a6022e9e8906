"""Streams over corpus input: the slug-keyed document store and running token counts."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.functions import text as tf
from lexispark.streaming.sinks import CurrentTable
from lexispark.streaming.status import state_partitions

DOC_WRITES = T.StructType(
    [
        T.StructField("write_seq", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
STORE = T.StructType(
    [
        T.StructField("slug", T.StringType()),
        T.StructField("write_seq", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
CORPUS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)
COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def _stream(spark, schema, folder, glob):
    reader = spark.readStream.schema(schema)
    if glob:  # matches files of the folder and tables that are folders of part files
        folder = f"{folder.rstrip('/')}/{glob}"
    return reader.parquet(folder)


def upsert_stream(spark: SparkSession, folder: str, out_dir: str, glob: str | None = None,
                  wait: bool = True, partitions: int | None = None) -> CurrentTable:
    """Keep the slug-keyed store current from arriving document writes.

    Per slug the streaming state holds the write with the largest write_seq
    seen, so a late write never replaces a newer one and a repeated write
    changes nothing. Changed slugs are merged into the store per micro-batch.
    """
    writes = _stream(spark, DOC_WRITES, folder, glob)
    latest = (
        writes.withColumn("slug", tf.slug("title"))
        .groupBy("slug")
        .agg(F.max_by(F.struct("write_seq", "title", "text"), "write_seq").alias("w"))
        .select("slug", "w.write_seq", "w.title", "w.text")
    )
    store = CurrentTable(spark, f"{out_dir}/store", ["slug"], STORE)
    with state_partitions(spark, partitions):
        q = (
            latest.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: store.replace(batch.select("slug"), batch, batch_id))
            .option("checkpointLocation", f"{out_dir}/checkpoints/store")
            .trigger(availableNow=True)
            .start()
        )
    if wait:
        q.awaitTermination()
    return store


def vocabulary_stream(spark: SparkSession, folder: str, out_dir: str, glob: str | None = None,
                      wait: bool = True, partitions: int | None = None) -> CurrentTable:
    """Running count of every token over arriving corpus lines.

    Lines are de-duplicated on line_id in streaming state, so replayed input is
    counted once; each micro-batch merges the words whose counts changed.
    """
    lines = _stream(spark, CORPUS_LINES, folder, glob).select("line_id", "text").dropDuplicates(["line_id"])
    counts = (
        lines.select(F.explode(tf.tokens("text")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    table = CurrentTable(spark, f"{out_dir}/counts", ["word"], COUNTS)
    with state_partitions(spark, partitions):
        q = (
            counts.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: table.replace(batch.select("word"), batch, batch_id))
            .option("checkpointLocation", f"{out_dir}/checkpoints/counts")
            .trigger(availableNow=True)
            .start()
        )
    if wait:
        q.awaitTermination()
    return table
