"""Document stores keyed by title slug: the current documents, or every version of them.

:class:`DocumentStore` keeps the latest write per slug in hash buckets. A merge reads and
rewrites only the buckets that its writes fall into, so its cost follows the batch and
not the store. :class:`DocumentHistory` keeps every write in the batch that brought it,
so that the documents of any earlier time can be rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions import text as tf
from lexispark.operators.ordering import with_position
from lexispark.session import fresh_dir
from lexispark.sources.buckets import BUCKET, BucketTables

DOCUMENTS = "slug string, write_seq long, title string, text string, writes long"
VERSIONS = "slug string, write_seq long, title string, text string"
#: Merged write numbers are kept in ranges of two to this power.
APPLIED_RANGE_BITS = 20


def key_documents(docs: DataFrame, title: str = "title") -> DataFrame:
    """Add the storage key ``slug`` of each document's title."""
    return docs.withColumn("slug", tf.slug(title))


class DocumentStore:
    """The latest write per slug and the number of its writes, in ``buckets`` hash buckets.

    The number is fixed when a store is begun; a bucket should be a few hundred MB.
    Every write counts once, however often it is merged, and a merge that was stopped is
    simply repeated.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets, self.tables = spark, buckets, BucketTables(spark, path)

    def current(self) -> DataFrame:
        return self.tables.read("documents", DOCUMENTS)

    def _touched(self, rows: DataFrame, bucket: Column) -> list[int]:
        """The buckets of some rows: at most one number per bucket of the store."""
        return [r[0] for r in rows.select(bucket.alias("b")).distinct().collect()]

    def merge(self, writes: DataFrame) -> DataFrame:
        """Apply ``write_seq, title, text`` writes; the largest write_seq per slug wins."""
        number = F.shiftright(F.col("write_seq"), APPLIED_RANGE_BITS)
        incoming = writes.select(F.col("write_seq").cast("long"), "title", "text")
        applied = self.tables.read("applied", "write_seq long", self._touched(incoming, number))
        staged = fresh_dir(self.spark, "writes")
        (key_documents(incoming.dropDuplicates(["write_seq"]).join(applied, "write_seq", "left_anti"))
         .withColumn(BUCKET, F.pmod(F.xxhash64("slug"), F.lit(self.buckets)).cast("int")).write.parquet(staged))
        fresh = self.spark.read.parquet(staged)
        touched = self._touched(fresh, F.col(BUCKET))
        if not touched:
            return self.current()

        def latest(rows: DataFrame) -> DataFrame:
            return (rows.groupBy(BUCKET, "slug")
                    .agg(F.max_by(F.struct("write_seq", "title", "text"), "write_seq").alias("w"), F.sum("writes").alias("writes"))
                    .select(BUCKET, "slug", "w.*", "writes"))

        stored = self.tables.read("documents", DOCUMENTS, touched).withColumn(
            BUCKET, F.pmod(F.xxhash64("slug"), F.lit(self.buckets)).cast("int"))
        # the batch is reduced first, so a slug has two rows at most where its bucket is put together
        both = latest(fresh.withColumn("writes", F.lit(1).cast("long"))).unionByName(stored)
        self.tables.commit(replace={"documents": latest(both.repartition(BUCKET))},
                           add={"applied": fresh.select("write_seq", number.alias(BUCKET)).repartition(BUCKET)})
        return self.current()


class DocumentHistory:
    """Every write of every document, kept in the batch that brought it.

    A batch is the writes of one day. Taking it in again replaces it and leaves the files
    of all other days alone. Writes may arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.tables = spark, BucketTables(spark, path)

    def take_in(self, writes: DataFrame, day: Column) -> None:
        """Store ``write_seq, title, text`` in the batch of their ``day``; a backfill brings many days at once."""
        # sorted ranges give a small day one file and a large one several
        rows = writes.select(F.unix_date(day).alias(BUCKET), "write_seq", "title", "text").repartitionByRange(BUCKET, "write_seq")
        self.tables.commit(replace={"versions": key_documents(rows)})

    def days(self) -> list[int]:
        """The stored batches, as days since 1970-01-01."""
        return sorted(self.tables.state()[1].get("versions", {}))

    def versions(self) -> DataFrame:
        """``slug, version, write_seq, title, text, replaced_by``: all versions, numbered from 1 per slug.

        Numbers and successors are found on keys alone, and a slug with very many versions
        is spread over tasks like any others.
        """
        rows, path = self.tables.read("versions", VERSIONS), fresh_dir(self.spark, "version-numbers")
        with_position(rows.select("slug", "write_seq"), ["write_seq"], "version", partition_by=["slug"]).write.parquet(path)
        numbered = self.spark.read.parquet(path)
        following = numbered.select("slug", (F.col("version") - 1).alias("version"), F.col("write_seq").alias("replaced_by"))
        return (numbered.join(following, ["slug", "version"], "left").drop("slug").join(rows, "write_seq")
                .select("slug", F.col("version").cast("int"), "write_seq", "title", "text", "replaced_by"))

    def as_of(self, write_seq: int) -> DataFrame:
        """The documents as they were after a write: ``slug, write_seq, title, text``."""
        then = self.tables.read("versions", VERSIONS).filter(F.col("write_seq") <= write_seq)
        newest = then.groupBy("slug").agg(F.max_by(F.struct("write_seq", "title", "text"), "write_seq").alias("w"))
        return newest.select("slug", "w.*")
