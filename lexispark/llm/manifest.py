"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The documents of a group (a language, say) are the leaves of a tree in order of their
ids; the roots of all groups are the leaves of one more tree, whose root stands for the
whole dataset. A proof names the digests beside a document's path to the root, so a
document can be checked without the others.

Nothing is sorted. Every task keeps the ids that it has read as bitmaps, one for each
group and range of 65,536 ids, compressed to lists of bits where few are set. Bitmaps of
one range are merged, and the number of ids before each range makes up a directory. The
place of a leaf is then a directory entry plus the bits set before its own. Leaves go
into the slots of blocks of 4,096 by that place; a block reduces twelve levels at once,
and its result is a slot of the next level's blocks.

Digests are kept as bytes and hashed as lower-case hexadecimal text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexispark.llm.batches import broadcast_if_small
from lexispark.operators.ordering import with_position
from lexispark.session import fresh_dir

RANGE_BITS = 16
#: Levels that one block reduces; it has two to this power slots.
BLOCK_LEVELS = 12
#: Leaves whose places are looked up together.
RANK_ROWS = 250_000
#: Range of rows without an id, which come first.
NO_ID = -(1 << 48)
#: A proof is a run of steps: where the node beside the path stands, and its digest.
ALONE, LEFT, RIGHT = b"-", b"<", b">"
STEP = 33
EMPTY = b"\0" * 32


def leaf_digest(*fields: Column) -> Column:
    """Digest of some fields: ``-`` for a null, else its UTF-8 length, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _hash(*digests: bytes) -> bytes:
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


# ---------------------------------------------------------------- places of leaves


def pack_bits(low: np.ndarray) -> bytes:
    """A sorted set of 16-bit numbers: a bitmap, or the numbers themselves where that is shorter."""
    if len(low) * 2 < 1 << (RANGE_BITS - 3):
        return b"n" + low.astype("<u2").tobytes()
    bits = np.zeros(1 << RANGE_BITS, bool)
    bits[low] = True
    return b"b" + np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(packed: bytes) -> np.ndarray:
    if packed[:1] == b"n":
        return np.frombuffer(packed, "<u2", offset=1).astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=1), bitorder="little"))


def rank(packed: bytes, low: np.ndarray) -> np.ndarray:
    """How many numbers of the set are smaller than each of ``low``."""
    if packed[:1] == b"n":
        return np.searchsorted(np.frombuffer(packed, "<u2", offset=1), low)
    data = np.frombuffer(packed, np.uint8, offset=1)
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(data), dtype=np.int64)])
    return before[low >> 3] + np.bitwise_count(data[low >> 3] & ((1 << (low & 7)) - 1).astype(np.uint8))


def id_ranges(leaves: DataFrame) -> DataFrame:
    """``grp, high, bits, n, repeats``: the ids of every group and range as one bitmap, and their number.

    ``repeats`` says that an id of the range stands in several rows.
    """
    part = pa.schema([("grp", pa.string()), ("high", pa.int64()), ("bits", pa.binary()), ("n", pa.int64())])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(["grp", "high"]).aggregate([("low", "list")])
            yield pa.RecordBatch.from_pylist(
                [{"grp": r["grp"], "high": r["high"], "bits": pack_bits(np.unique(r["low_list"])), "n": len(r["low_list"])}
                 for r in found.to_pylist()], part)

    @F.arrow_udf("bits binary, n long")
    def merge(bitmaps: pa.Array) -> pa.Array:
        merged = [np.unique(np.concatenate([unpack_bits(b) for b in several])) for several in bitmaps.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([pack_bits(m) for m in merged], pa.binary()), pa.array([len(m) for m in merged], pa.int64())], ["bits", "n"])

    return (leaves.select("grp", "high", "low").mapInArrow(collect, "grp string, high long, bits binary, n long")
            .groupBy("grp", "high").agg(F.collect_list("bits").alias("all"), F.sum("n").alias("n"))
            .withColumn("merged", merge("all"))
            .select("grp", "high", "merged.bits", "n", (F.col("n") > F.col("merged.n")).alias("repeats")))


def directory(ranges: DataFrame) -> DataFrame:
    """Add ``base``, the leaves of the group before each range, and ``size``, all leaves of the group.

    Sums run within sorted partitions and over the partitions, so no task sees all ranges of a group.
    """
    spark, path = ranges.sparkSession, fresh_dir(ranges.sparkSession, "id-ranges")
    ranges.repartitionByRange("grp", "high").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    parts = ranges.groupBy("grp", "part").agg(F.sum("n").alias("total"))
    earlier = Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("grp", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"),
                         F.sum("total").over(Window.partitionBy("grp")).alias("size"))
    before = Window.partitionBy("grp", "part").orderBy("high").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("n").over(before), F.lit(0))
    return ranges.withColumn("within", within).join(broadcast_if_small(parts), ["grp", "part"]).select(
        "grp", "high", "bits", "n", (F.col("start") + F.col("within")).alias("base"), "size")


NODES = "grp string, place long, size long, digest binary, doc_id long, claim binary"


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Number the leaves of every group in order of their ids; returns ``NODES``.

    Ranges in which ids repeat are numbered by sorting their rows instead, by id and then digest.
    """
    spark, path = leaves.sparkSession, fresh_dir(leaves.sparkSession, "id-bitmaps")
    id_ranges(leaves).write.parquet(path)
    ranges = spark.read.parquet(path)
    leaves = leaves.withColumn("within", F.lit(None).cast("long"))
    repeated = ranges.filter("repeats").select("grp", "high")
    if repeated.limit(1).count():
        several = leaves.join(broadcast_if_small(repeated), ["grp", "high"]).withColumn("row", F.monotonically_increasing_id())
        sorted_rows = with_position(several.drop("within"), ["low", "leaf", "row"], "within", start=0, partition_by=["grp", "high"])
        leaves = leaves.join(broadcast_if_small(repeated), ["grp", "high"], "left_anti").unionByName(sorted_rows.drop("row"))
    parts = -(-(ranges.agg(F.sum("n")).first()[0] or 1) // RANK_ROWS)

    def look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
        known = {(r["grp"], r["high"]): r for r in index.to_pylist()}
        low, place, size = rows["low"].to_numpy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        within = rows["within"].to_numpy()
        groups = rows.select(["grp", "high"]).append_column("row", pa.array(np.arange(len(rows))))
        for group in groups.group_by(["grp", "high"]).aggregate([("row", "list")]).to_pylist():
            at, entry = np.array(group["row_list"]), known[group["grp"], group["high"]]
            numbered = within[at]
            found = rank(entry["bits"], low[at]) if np.isnan(numbered).any() else numbered.astype(np.int64)
            place[at], size[at] = entry["base"] + found, entry["size"]
        return pa.table([rows["grp"], pa.array(place), pa.array(size), rows["leaf"], rows["doc_id"], rows["claim"]],
                        [f.split()[0] for f in NODES.split(", ")])

    def deal(table: DataFrame):
        return table.withColumn("part", F.pmod(F.xxhash64("grp", "high"), F.lit(parts))).groupBy("part")

    return deal(leaves).cogroup(deal(directory(ranges))).applyInArrow(look_up, NODES)


# ---------------------------------------------------------------- blocks of slots


BLOCKS = "grp string, block long, size long, top binary, digests binary, doc_ids array<long>, claims array<binary>"


def tree_levels(digests: list[bytes], size: int) -> list[list[bytes]]:
    """The levels of one block from its slots to its result; ``size`` is the length of the lowest level over all blocks."""
    levels = [digests]
    for _ in range(min(BLOCK_LEVELS, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_hash(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def reduce_nodes(nodes: DataFrame) -> DataFrame:
    """Put the nodes of every group into blocks of slots and reduce each block; returns ``BLOCKS``, written."""

    def fill(rows: pa.Table) -> pa.Table:
        slots = rows["place"].to_numpy() & ((1 << BLOCK_LEVELS) - 1)
        at = np.empty(len(rows), np.int64)
        at[slots] = np.arange(len(rows))  # every slot up to the last holds one node
        rows = rows.take(pa.array(at))
        digests, size = rows["digest"].to_pylist(), rows["size"][0].as_py()
        block = {"grp": rows["grp"][0].as_py(), "block": rows["place"][0].as_py() >> BLOCK_LEVELS, "size": size,
                 "top": tree_levels(digests, size)[-1][0], "digests": b"".join(digests),
                 "doc_ids": rows["doc_id"].to_pylist(), "claims": rows["claim"].to_pylist()}
        return pa.Table.from_pylist([block], pa.schema([
            ("grp", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("top", pa.binary()), ("digests", pa.binary()),
            ("doc_ids", pa.list_(pa.int64())), ("claims", pa.list_(pa.binary()))]))

    path = fresh_dir(nodes.sparkSession, "blocks")
    in_blocks = nodes.withColumn("block", F.shiftright("place", BLOCK_LEVELS))
    in_blocks.groupBy("grp", "block").applyInArrow(lambda rows: fill(rows.drop(["block"])), BLOCKS).write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def build_tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce every group to one node: the blocks of all rounds, and ``grp, digest`` of the results."""
    rounds, results = [], None
    while True:
        blocks = reduce_nodes(nodes)
        rounds.append(blocks)
        done = blocks.filter(F.col("size") <= 1 << BLOCK_LEVELS).select("grp", F.col("top").alias("digest"))
        results = done if results is None else results.unionByName(done)
        more = blocks.filter(F.col("size") > 1 << BLOCK_LEVELS)
        if not more.limit(1).count():
            return rounds, results
        size = F.shiftright(F.col("size") + ((1 << BLOCK_LEVELS) - 1), BLOCK_LEVELS)
        nodes = more.select("grp", F.col("block").alias("place"), size.alias("size"), F.col("top").alias("digest"),
                            F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("claim"))


# ---------------------------------------------------------------- proofs


def slot_proofs(digests: bytes, size: int, above: bytes) -> list[bytes]:
    """The proof of every slot of a block, given that of the block's result."""
    levels = tree_levels([digests[i : i + 32] for i in range(0, len(digests), 32)], size)
    proofs = [above]
    for level in reversed(levels[:-1]):
        steps = [(LEFT if i & 1 else RIGHT) + level[i ^ 1] if i ^ 1 < len(level) else ALONE + EMPTY for i in range(len(level))]
        proofs = [step + proofs[i >> 1] for i, step in enumerate(steps)]
    return proofs


def siblings(proof: bytes) -> list[bytes]:
    """The digests that a proof names, from the leaf up."""
    return [proof[i + 1 : i + STEP] for i in range(0, len(proof), STEP) if proof[i : i + 1] != ALONE]


def fold(leaf: bytes, proof: bytes) -> bytes:
    """The root that a leaf and its proof lead to."""
    for i in range(0, len(proof), STEP):
        side, other = proof[i : i + 1], proof[i + 1 : i + STEP]
        leaf = _hash(leaf) if side == ALONE else _hash(other, leaf) if side == LEFT else _hash(leaf, other)
    return leaf


def _proofs_above(rounds: list[DataFrame], groups: DataFrame) -> DataFrame:
    """The lowest blocks with ``proof``, that of their result; ``groups`` has those of whole groups."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                proofs = slot_proofs(row["digests"], row["size"], row["proof"])
                places = (row["block"] << BLOCK_LEVELS) + np.arange(len(proofs))
                yield pa.RecordBatch.from_arrays([pa.array([row["grp"]] * len(proofs), pa.string()), pa.array(places),
                                                  pa.array(proofs, pa.binary())], ["grp", "block", "upper"])

    upper = None
    for blocks in reversed(rounds):
        found = blocks.join(broadcast_if_small(groups), "grp")
        if upper is not None:
            found = found.join(broadcast_if_small(upper), ["grp", "block"], "left").withColumn("proof", F.coalesce("upper", "proof")).drop("upper")
        if blocks is not rounds[0]:
            path = fresh_dir(blocks.sparkSession, "proofs")
            found.select("grp", "block", "size", "digests", "proof").mapInArrow(
                expand, "grp string, block long, upper binary").write.parquet(path)
            upper = blocks.sparkSession.read.parquet(path)
    return found


RESULT = "doc_id long, leaf binary, subroot binary, root binary, proof_sha256 binary, folded_root binary, verified boolean"


def manifest(docs: DataFrame, group: Column, leaf: Column, claim: Column | None = None, keep_proofs: bool = False) -> DataFrame:
    """One row per document: its leaf, the roots over it, and the root that its proof leads to.

    ``group`` names each document's tree and orders the trees, null first; ``leaf`` is its
    digest. ``claim`` is another digest for some documents (null for the rest), which is
    folded in place of the leaf: ``verified`` says whether the document as claimed belongs
    to the dataset. ``keep_proofs`` adds ``proof``, which :func:`fold` accepts.

    Rows without a ``doc_id`` come first in their group; rows that repeat one are leaves
    each, in order of their digests. An empty table has no rows and no root.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "leaves")
    doc_id = F.col("doc_id").cast("long")
    docs.select(F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("grp"),
                F.coalesce(F.shiftright(doc_id, RANGE_BITS), F.lit(NO_ID)).alias("high"),
                F.coalesce(doc_id.bitwiseAND((1 << RANGE_BITS) - 1), F.lit(0)).alias("low"),
                doc_id.alias("doc_id"), leaf.alias("leaf"),
                (F.lit(None) if claim is None else claim).cast("binary").alias("claim")).write.parquet(path)
    schema = RESULT + ", proof binary" * keep_proofs
    rounds, subroots = build_tree(place_leaves(spark.read.parquet(path)))
    trees = subroots.count()
    if not trees:
        return spark.createDataFrame([], schema)
    path = fresh_dir(spark, "subroots")
    with_position(subroots, ["grp"], "place", start=0).write.parquet(path)
    subroots = spark.read.parquet(path)
    top, result = build_tree(subroots.select(
        F.lit("").alias("grp"), "place", F.lit(trees).cast("long").alias("size"), "digest",
        F.col("place").alias("doc_id"), F.lit(None).cast("binary").alias("claim")))
    root = bytes(result.first()["digest"])
    whole = spark.createDataFrame([("", bytearray())], "grp string, proof binary")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(slot_proofs(row["digests"], row["size"], row["proof"]), pa.binary())],
                    ["place", "proof"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                digests, n = row["digests"], len(row["doc_ids"])
                proofs = slot_proofs(digests, row["size"], row["proof"])
                leaves = [digests[i : i + 32] for i in range(0, len(digests), 32)]
                folded = [fold(claimed or own, proof) for own, claimed, proof in zip(leaves, row["claims"], proofs)]
                columns = [pa.array(row["doc_ids"], pa.int64()), *(pa.array(c, pa.binary()) for c in (
                    leaves, [row["subroot"]] * n, [root] * n, [_hash(*siblings(p)) for p in proofs], folded)),
                    pa.array([f == root for f in folded]), pa.array(proofs, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns[: 7 + keep_proofs], [f.split()[0] for f in schema.split(", ")])

    of_trees = _proofs_above(top, whole).select("doc_ids", "digests", "size", "proof").mapInArrow(expand, "place long, proof binary")
    groups = subroots.join(of_trees, "place").select("grp", "proof", F.col("digest").alias("subroot"))
    path = fresh_dir(spark, "group-proofs")
    groups.write.parquet(path)
    blocks = _proofs_above(rounds, spark.read.parquet(path))
    return blocks.select("size", "digests", "doc_ids", "claims", "proof", "subroot").mapInArrow(finish, schema)
