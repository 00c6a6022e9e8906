"""Helpers the operators share: slices of Arrow text columns, word hashes over raw
bytes, bounded samples of labelled documents and size-checked broadcasts."""

from __future__ import annotations

import ctypes
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts of one Arrow batch are worked on in slices of about this many bytes.
SLICE_BYTES = 250_000

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def small_batches(spark: SparkSession, rows: int = 1_000, max_bytes: int = 8_000_000) -> None:
    """Let Spark hand texts to Python workers in small Arrow batches.

    Texts are far longer than the values that Spark's defaults are made for, and every
    batch is held by the executor and by its worker. Lower settings are kept.
    """
    for name, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", max_bytes)):
        key = f"spark.sql.execution.arrow.{name}"
        now = int(str(spark.conf.get(key)).rstrip("b"))
        if now <= 0 or now > most:
            spark.conf.set(key, str(most))


def release_memory() -> None:
    """Hand freed memory back to the system; a reused worker would keep it for ever."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim is not None:
        trim(0)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a text column into runs of about ``max_bytes`` and 50,000 texts at most; null becomes empty.

    A text that is longer than the limit is a slice of its own, never cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = min(at + 50_000, max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right"))))
        yield texts.slice(at, to - at)
        at = to
    release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a slice and the offset of every text in them (one more than texts)."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of a splittable generator)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    """A random 64-bit code per word byte; capitals share the code of their small letter.

    Letters, digits and every byte of a non-ASCII character belong to words; the
    other bytes separate them and have code 0.
    """
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    word = np.zeros(256, dtype=bool)
    word[ord("0") : ord("9") + 1] = word[ord("a") : ord("z") + 1] = word[128:] = True
    codes[~word] = 0
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


BYTE_CODES = _byte_codes()


class Words:
    """Hashes of the words of many texts, computed on their bytes at once.

    ``hashes`` has one 64-bit value per word, ``first`` the index of every text's
    first word (and the number of words at the end), ``starts`` each word's byte.
    """

    _powers = np.ones(1, dtype=np.uint64)
    _inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        codes = BYTE_CODES[data]
        word = codes != 0
        starts = word.copy()
        starts[1:] &= ~word[:-1]
        inner = bounds[1:-1]
        inner = inner[inner < len(data)]
        starts[inner] = word[inner]  # a word never continues into the next text
        self.starts = np.flatnonzero(starts)
        self.first = np.searchsorted(self.starts, bounds)
        self.data, self.bounds = data, bounds
        if len(self.starts):
            powers, inverse = self._up_to(len(data))
            codes *= powers
            self.hashes = mix(np.add.reduceat(codes, self.starts) * inverse[self.starts])
        else:
            self.hashes = np.zeros(0, dtype=np.uint64)

    @classmethod
    def _up_to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of an odd multiplier and of its inverse, which make a hash independent of place."""
        if len(cls._powers) < n:
            size = max(n, SLICE_BYTES)
            for name, base in (("_powers", _MULTIPLIER), ("_inverse", pow(_MULTIPLIER, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls._powers[:n], cls._inverse[:n]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The index of the text each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def id_remainder(doc_id, folds: int):
    """``crc32`` of an id written as text, modulo ``folds``: a split that never changes."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label (all, if fewer), chosen by a hash of the key.

    Labels are counted first; then each row passes with its label's share, so the
    choice needs no sort and is the same at every run.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(F.col(label).isNotNull() & (draw < share[F.col(label)]))


def broadcast_if_small(rows: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark a table of keys for broadcasting if it has at most ``max_rows`` rows.

    Larger tables are joined by a shuffle; the result is the same.
    """
    return F.broadcast(rows) if rows.count() <= max_rows else rows.hint("merge")


def crc32_of(data: bytes) -> int:
    return zlib.crc32(data) & 0xFFFFFFFF
