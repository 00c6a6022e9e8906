"""File formats at the edges of the jobs: query CSV files, result files, corpora, run tables.

Readers declare their schemas. Writers never delete what they did not make:
result files overwrite only their own output folder, and corpus files go to
a new folder every time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.operators.ordering import with_position
from lexispark.sources.buckets import BUCKET, BucketTables

log = logging.getLogger(__name__)


def _mode(overwrite: bool) -> str:
    """Writers refuse an existing path unless the caller asks to replace it."""
    return "overwrite" if overwrite else "error"

INDEX_COLUMN = ""  # indexed CSV files have an unnamed first column of row numbers
STATUS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _with_file_order(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _file_positions(df: DataFrame, name: str, per_file: bool) -> DataFrame:
    """Number rows in file order from 1, globally or restarting in each file.

    A file split is read by one task in order, so a row's place inside its
    split is its id minus the split's first id. A table with one row per
    split gives each split's offset; no row-level sort or one-task window is
    needed.
    """
    ordered = _with_file_order(df)
    splits = ordered.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    w = (Window.partitionBy("_file") if per_file else Window.partitionBy()).orderBy("_file", "_block")
    offsets = splits.select(
        "_file", "_block", "_first",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return (
        ordered.join(offsets, ["_file", "_block"])
        .withColumn(name, (F.col("_off") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
    )


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Headerless one-column CSV of words: ``query_id`` (1-based line position), ``original_word``.

    The field is kept exactly as written, edge spaces and case included; an
    unquoted empty field reads as null and a quoted one as the empty string.
    The CSV reader drops blank lines, which is how a null is written in a
    one-column file, so lines are read as text and unquoted here.
    """
    raw = (
        spark.read.format("text")
        .schema(T.StructType([T.StructField("value", T.StringType())]))
        .option("lineSep", "\n")
        .load(path)
    )
    line = F.regexp_replace(F.col("value"), r"\r\z", "")
    quoted = line.startswith('"') & line.endswith('"') & (F.length(line) >= 2)
    unquoted = F.replace(F.substring(line, F.lit(2), F.length(line) - 2), F.lit('""'), F.lit('"'))
    field = F.when(line == "", F.lit(None).cast("string")).when(quoted, unquoted).otherwise(line)
    numbered = _file_positions(raw, "query_id", per_file=False)
    return numbered.select("query_id", field.alias("original_word"))


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    """CSV with header ``word1,word2,word3``: ``query_id`` (1-based data line), three words.

    An empty field reads as null. The number of triples read is logged.
    """
    schema = T.StructType([T.StructField(f"word{i}", T.StringType()) for i in (1, 2, 3)])
    raw = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    triples = _file_positions(raw, "query_id", per_file=False).select("query_id", "word1", "word2", "word3")
    log.info("read %d relation triples from %s", triples.count(), path)
    return triples


def csv_field(value) -> "F.Column":
    """A value as one RFC 4180 CSV field: null as nothing, the empty string as ``""``,
    and a value holding a quote, comma or line break quoted with doubled quotes."""
    v = F.col(value) if isinstance(value, str) else value
    needs_quotes = (v == "") | F.regexp_like(v, F.lit('[",\r\n]'))
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(v)


def write_terms(words: DataFrame, path: str, column: str = "word", order: str = "query_id",
                overwrite: bool = False) -> None:
    """Write words as a headerless one-column CSV in ``order``: null unquoted, empty quoted.

    Lines are built with :func:`csv_field` and written as text, because the
    CSV writer skips a record whose only field is null. The global sort writes
    range-ordered part files, so the files read in name order are in ``order``.
    """
    (
        words.orderBy(order)
        .select(csv_field(column).alias("value"))
        .write.mode(_mode(overwrite))
        .option("lineSep", "\n")
        .text(path)
    )


def write_synonym_results(results: DataFrame, path: str, overwrite: bool = False) -> None:
    """Indexed CSV with header: unnamed 0-based index, word, similarity, original_word.

    Ordered by query id then index. An existing folder is an error unless
    ``overwrite``, which replaces it.
    """
    (
        results.orderBy("query_id", "index")
        .select(F.col("index").alias(INDEX_COLUMN), "word", "similarity", "original_word")
        .write.mode(_mode(overwrite))
        .option("header", "true")
        .option("escape", '"')
        .option("emptyValue", "")
        .csv(path)
    )


def write_relation_results(results: DataFrame, path: str, overwrite: bool = False) -> None:
    """CSV without header: word1, word2, word3, word, ordered by query and rank.

    An existing folder is an error unless ``overwrite``, which replaces it.
    """
    (
        results.orderBy("query_id", "rank")
        .select("word1", "word2", "word3", "word")
        .write.mode(_mode(overwrite))
        .option("header", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def results_by_query_file(spark: SparkSession, path: str) -> BucketTables:
    """CSV tables with header, one folder per query file, in buckets of one day (days since 1970-01-01)."""
    return BucketTables(spark, path, "csv", ("file_name",), header="true", escape='"', emptyValue="")


def write_by_query_file(tables: BucketTables, days: list[int], rows: dict[str, tuple[DataFrame, list[str], dict[str, str]]]) -> None:
    """Replace the tables of some days: by name, their rows, their order and their columns.

    The columns name what each field of a table comes from. Rows need ``file_date`` and
    ``file_name``. A very long table has several part files that follow each other by
    name. What other days have stays, and a file that has no rows any more has no table.
    """
    def table(found: DataFrame, order: list[str], columns: dict[str, str]) -> DataFrame:
        # sorted by the folders first, as the writer would sort the rows again otherwise
        keys = [BUCKET, "file_name", *order]
        fields = [F.col(source).alias(f"_{i}") for i, source in enumerate(columns.values())]
        return (found.withColumn(BUCKET, F.unix_date("file_date")).repartitionByRange(*keys).sortWithinPartitions(*keys)
                .select(BUCKET, "file_name", *fields)
                .withColumnsRenamed({f"_{i}": name for i, name in enumerate(columns)}))

    tables.commit(replace={name: table(*parts) for name, parts in rows.items()}, emptied=days)


def write_results(results: DataFrame, path: str, layout: str, overwrite: bool = False) -> None:
    """Write a result table in one of its layouts: ``synonyms`` (indexed CSV with
    header), ``relations`` (four-column CSV without header) or ``parquet``."""
    if layout == "synonyms":
        write_synonym_results(results, path, overwrite)
    elif layout == "relations":
        write_relation_results(results, path, overwrite)
    elif layout == "parquet":
        results.write.mode(_mode(overwrite)).parquet(path)
    else:
        raise ValueError("layout must be 'synonyms', 'relations' or 'parquet'")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``text``, in no particular order.

    Lines end at LF only. For jobs that need only the text, such as training.
    """
    return (
        spark.read.format("text")
        .schema(T.StructType([T.StructField("value", T.StringType())]))
        .option("lineSep", "\n")
        .load(path)
        .select(F.col("value").alias("text"))
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``file_name, line_no (from 1), text``.

    Lines end at LF only, so a CR inside a line stays in its text, where
    cleaning turns it into a space.
    """
    raw = (
        spark.read.format("text")
        .schema(T.StructType([T.StructField("value", T.StringType())]))
        .option("lineSep", "\n")
        .load(path)
    )
    return _file_positions(raw, "line_no", per_file=True).select(
        F.col("_file").alias("file_name"), "line_no", F.col("value").alias("text")
    )


def compact_corpus(docs: DataFrame, path: str, num_files: int = 8, key: str = "slug",
                   fmt: str = "parquet") -> str:
    """Write documents as exactly ``num_files`` files, each document whole in one file.

    Documents are numbered in key order and dealt round-robin into
    ``num_files`` buckets; each bucket is written by one task, so it becomes
    one file. With at least ``num_files`` documents every bucket is used.
    ``path`` must not exist: earlier corpora and the inputs are never removed.
    Parquet and JSON lines keep line breaks inside documents, so no words
    fuse across documents. Returns ``path``.
    """
    if fmt not in ("parquet", "json"):
        raise ValueError("fmt must be 'parquet' or 'json'")
    numbered = with_position(docs, [F.col(key)], "_pos", start=0)
    bucketed = numbered.withColumn("part", F.pmod(F.col("_pos"), F.lit(num_files))).drop("_pos")
    writer = bucketed.repartition(num_files, "part").write.mode("error").partitionBy("part")
    getattr(writer, fmt)(path)
    return path


def read_compacted(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return getattr(spark.read, fmt)(path).drop("part")


def write_run_table(rows: DataFrame, folder: str, table: str, run: str = "app_id",
                    order: tuple[str, ...] | None = None, overwrite: bool = False) -> str:
    """Write one indexed CSV table per run under ``folder/table/<run>/``.

    Each run's rows are numbered from 0 in the unnamed first column, in
    ``order`` (the first column by default); times are written as
    ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC. A large run is numbered and written
    by several tasks, so its folder may hold several files. An existing
    table folder is an error unless ``overwrite``, which replaces it.
    """
    cols = [c for c in rows.columns if c != run]
    order_cols = list(order or cols[:1])
    numbered = with_position(rows, order_cols, "_index", start=0, partition_by=[run])
    indexed = numbered.select(run, F.col("_index").alias(INDEX_COLUMN), *cols)
    out = f"{folder}/{table}"
    (
        indexed.write.mode(_mode(overwrite))
        .partitionBy(run)
        .option("header", "true")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("timestampFormat", STATUS_TIME_FORMAT)
        .csv(out)
    )
    return out


def write_numbered_run_table(spark: SparkSession, rows: list, schema: T.StructType, folder: str,
                             table: str, run: str = "app_id", overwrite: bool = False) -> str:
    """Write a few driver-side rows of one run (its own status tables) as an indexed CSV table.

    The rows are numbered in order here, so no shuffle or window is needed.
    """
    numbered = [(r[0], i, *r[1:]) for i, r in enumerate(rows)]
    full = T.StructType([schema.fields[0], T.StructField(INDEX_COLUMN, T.LongType()), *schema.fields[1:]])
    out = f"{folder}/{table}"
    (
        spark.createDataFrame(numbered, full)
        .coalesce(1)
        .write.mode(_mode(overwrite))
        .partitionBy(run)
        .option("header", "true")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("timestampFormat", STATUS_TIME_FORMAT)
        .csv(out)
    )
    return out


ATTEMPT_TABLE = T.StructType(
    [
        T.StructField("_c0", T.DoubleType()),
        T.StructField("attemptid", T.DoubleType()),
        T.StructField("startTime", T.StringType()),
        T.StructField("endTime", T.StringType()),
        T.StructField("completed", T.BooleanType()),
    ]
)


def read_run_tables(spark: SparkSession, folder: str, table: str | None = None,
                    schema: T.StructType = ATTEMPT_TABLE) -> DataFrame:
    """Read many runs' indexed CSV tables in one read, labelled by their folder name.

    ``folder`` holds one sub-folder per run (``<run>`` or ``app_id=<run>``).
    Returns ``run_label`` plus the typed columns: ``attemptid bigint``,
    ``start_time`` and ``end_time`` timestamps (both recorded text forms
    parse), and ``completed`` when present.
    """
    root = f"{folder}/{table}" if table else folder
    raw = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
        .csv(root)
    )
    label = F.regexp_replace(
        F.regexp_extract(F.col("_metadata.file_path"), "/([^/]+)/[^/]+$", 1), "^[^=]*=", ""
    )
    out = raw.select(
        F.url_decode(label).alias("run_label"),
        F.col("attemptid").cast("bigint").alias("attemptid"),
        _any_time("startTime").alias("start_time"),
        _any_time("endTime").alias("end_time"),
        *(["completed"] if "completed" in schema.fieldNames() else []),
    )
    return out


def _any_time(column: str):
    """Both recorded forms: ``2017-04-21T13:25:25.361GMT`` and ``2017-04-21 13:26:04.136945`` (UTC)."""
    text = F.regexp_replace(F.col(column), "GMT$", "Z")
    with_zone = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(with_zone)
