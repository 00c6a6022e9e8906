"""Packing documents into as few full token sequences as possible.

Every document becomes its token ids and an end id; only documents longer than a
sequence are cut. Sequences are filled by minimum bin slack: the longest piece left
opens one, and a subset-sum over the lengths still available, held as the bits of
one integer, finds the fullest combination beside it, which is then removed. As only
lengths matter, a combination is removed as often as its lengths allow, and the
whole plan follows from the number of pieces of each length. That table has at most
one row per length, however large the corpus is.

Pieces of equal length are numbered across tasks without sorting them: each task
counts its own, and the counts of earlier tasks are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexispark.llm.batches import crc32_of, text_slices
from lexispark.llm.pieces import ID_BYTES, WordEncoder
from lexispark.session import fresh_dir

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
#: Words whose tokens a task keeps: about 100 MB. More words are merged again and again if there are fewer.
KNOWN_WORDS = 400_000


def cut_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int, keep_ids: bool = False,
               known_words: int = KNOWN_WORDS) -> DataFrame:
    """Token pieces of every document: place in the document, length and CRC-32 of the ids.

    ``task`` and ``place`` say which of the task's pieces of that length it is.
    ``keep_ids`` adds the ids as little-endian unsigned 32-bit bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = WordEncoder(definition, known_words), TaskContext.get().partitionId()
        end, seen, step = end_id.to_bytes(ID_BYTES, "little"), [0] * (capacity + 1), capacity * ID_BYTES
        for batch in batches:
            ids, at = batch.column(0).to_pylist(), 0
            for texts in text_slices(batch.column(1)):
                rows = []
                for doc_id, data in zip(ids[at : at + len(texts)], encoder.encode(texts.to_pylist())):
                    data += end
                    for piece, start in enumerate(range(0, len(data), step)):
                        part = data[start : start + step]
                        n = len(part) // ID_BYTES
                        rows.append((doc_id, piece, start // ID_BYTES, n, crc32_of(part), task, seen[n], part))
                        seen[n] += 1
                at += len(texts)
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types)][: 7 + keep_ids]
                yield pa.RecordBatch.from_arrays(arrays, [f.split()[0] for f in schema.split(", ")])

    schema = PIECE + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def fullest(room: int, counts: dict[int, int]) -> list[int]:
    """The available lengths whose sum comes closest to ``room`` without passing it.

    Bit s of ``reached`` says that some combination sums to s. Long pieces are tried
    first, so short ones are kept for gaps that only they can fill.
    """
    steps, reached, within = [], 1, (1 << (room + 1)) - 1
    for length, count in counts.items():  # longest first
        left, times = min(count, room // length), 1
        while left > 0:
            times = min(times, left)
            steps.append((reached, length, times))
            reached |= (reached << (length * times)) & within
            left, times = left - times, times * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Combinations of lengths that use up all pieces: (how often, lengths in order)."""
    counts = {n: counts[n] for n in sorted(counts, reverse=True) if counts[n] > 0}
    plan = []
    while counts:
        longest = next(iter(counts))
        counts[longest] -= 1
        combination = [longest, *fullest(capacity - longest, counts)]
        counts[longest] += 1
        used = {n: combination.count(n) for n in set(combination)}
        times = min(counts[n] // k for n, k in used.items())
        for n, k in used.items():
            counts[n] -= times * k
            if not counts[n]:
                del counts[n]
        plan.append((times, combination))
    return plan


def slots(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """The plan by length: rows (length, first piece, first sequence, offset), sorted.

    Pieces from ``first piece`` on take consecutive sequences at the same offset.
    """
    rows, taken, sequence = [], {}, 0
    for times, combination in plan:
        offset = 0
        for length in combination:
            first = taken.get(length, 0)
            rows.append((length, first, sequence, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T


def pack(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False,
         known_words: int = KNOWN_WORDS) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``definition`` is
    the JSON text of a ``tokenizers`` file with word ends. Returns a row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null or empty
    text is one piece that holds the end id; repeated rows are packed each for
    itself; an empty table gives no rows. ``known_words`` bounds each task's word table,
    which trades memory for time.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    cut_pieces(docs, definition, capacity, end_id, keep_ids, known_words).write.parquet(path)
    pieces = spark.read.parquet(path)

    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    length, first, sequence, offset = slots(plan_sequences(totals, capacity))
    shift = int(max(totals.values(), default=0)).bit_length()
    keys = (length << shift) + first

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n = numbers.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, (lengths.to_numpy(zero_copy_only=False) << shift) + n, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequence[at] + n - first[at]), pa.array(offset[at])], ["sequence_id", "offset"])

    found = place("length", (F.col("base") + F.col("place")).cast("long"))
    ids = ["ids"] if keep_ids else []
    return (pieces.join(bases, ["length", "task"]).withColumn("found", found)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "found.sequence_id", "found.offset", *ids))
