"""Classes of copies and near copies by improved consistent weighted sampling.

A text is a bag of five-word shingles weighted by frequency in the text and rarity in
the corpus. Consistent sampling draws shingles so that two texts agree in one draw
with a probability equal to their weighted Jaccard similarity; draws are grouped in
bands, and texts that agree in a whole band become candidates. Every candidate link is
verified by the weighted Jaccard similarity of the full texts. Weights lower it a little
where copies are common and edits rare, so a link also counts if the share of equal
shingles alone is large enough. Texts that repeat shingles are therefore drawn from a
second time as if they didn't, and meet their copies without the repetition.

Exact copies are folded into one representative first. A bucket of few texts compares
all of them. A larger one first compares its members with the one that collides most
often over all bands, which is the original in a family of edited copies. Members that
end up outside its class are compared with every member of the bucket, until one joins
them to that class. So most work grows with the members of a bucket, not with their
pairs, and yet no link between two of them is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import Words, broadcast_if_small, mix, text_slices
from lexispark.session import fresh_dir, shared_dir

#: Shingle frequencies are counted in this many buckets, in parts that tasks add up.
BUCKETS, PARTS = 1 << 20, 64
_ID_BITS = 48
_GRID = 4096


class Rarity(NamedTuple):
    """Weight of a shingle by its frequency bucket, as 32-bit floats."""

    weights: np.ndarray


class Bag(NamedTuple):
    """Weighted shingles of several texts, sorted within each; ``first`` has one entry more than texts."""

    ids: np.ndarray
    weights: np.ndarray
    first: np.ndarray


def _shingle_ids(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text: text, 48-bit id, how often. A shorter text is one shingle."""
    h, text = words.hashes, words.documents()
    n = max(0, len(h) - size + 1)
    rolled = h[:n].copy()
    for k in range(1, size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
    whole = text[:n] == text[size - 1 :][:n]
    rolled, text = mix(rolled[whole]), text[:n][whole]
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        ids = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            ids[has] = ids[has] * np.uint64(0x9E3779B97F4A7C15) + h[words.first[short[has]] + k]
        rolled, text = np.concatenate([rolled, mix(ids + counts[short].astype(np.uint64))]), np.concatenate([text, short])
    both = (text.astype(np.uint64) << np.uint64(_ID_BITS)) | (rolled >> np.uint64(64 - _ID_BITS))
    both.sort()
    at = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, dtype=np.int64)
    often = np.diff(np.append(at, len(both)))
    both = both[at]
    return (both >> np.uint64(_ID_BITS)).astype(np.int64), both & np.uint64((1 << _ID_BITS) - 1), often


def bag(words: Words, size: int, rarity: Rarity) -> Bag:
    text, ids, often = _shingle_ids(words, size)
    weights = (1 + np.log(often, dtype=np.float32)) * rarity.weights[(ids % np.uint64(BUCKETS)).astype(np.int64)]
    return Bag(ids, weights, np.searchsorted(text, np.arange(len(words.first))))


def shingle_rarity(docs: DataFrame, size: int, damping: float) -> Rarity:
    """Document frequencies of all shingles in a fixed number of buckets, as weights.

    A shingle of one document weighs 1, one of all documents ``1 - damping``. Full
    inverse frequencies would hide the very copies that are looked for: the more
    often a text was copied, the less its own shingles would count beside the edits.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            n += len(batch)
            for part in text_slices(batch.column(0)):
                ids = _shingle_ids(Words(part), size)[1]
                total += np.bincount((ids % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        yield table(range(PARTS), total.reshape(PARTS, -1), [n] * PARTS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part, n = np.zeros(BUCKETS // PARTS, dtype=np.int64), 0, 0
        for batch in batches:
            part, n = batch.column("part")[0].as_py(), n + sum(batch.column("n").to_pylist())
            for counts in batch.column("counts"):
                total += counts.values.to_numpy()
        yield table([part], [total], [n])

    def table(parts, counts, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), pa.array(list(counts), pa.list_(pa.int64())), pa.array(n, pa.int64())],
            ["part", "counts", "n"])

    schema = "part int, counts array<long>, n long"
    rows = (docs.select(F.col("text").cast("string")).mapInArrow(count, schema)
            .groupBy("part").applyInArrow(add, schema).collect())
    total = np.zeros((PARTS, BUCKETS // PARTS))
    for row in rows:
        total[row["part"]] = row["counts"]
    n = max([2, *(row["n"] for row in rows)])
    # rare shingles share a bucket with many others: what an average bucket holds is no frequency
    often = np.clip(total.reshape(-1) - np.median(total), 1, n)
    return Rarity((1 - damping * np.log(often) / np.log(n)).astype(np.float32))


def least_shingles(text: Column, size: int = 5) -> Column:
    """Two minimum hashes ``a, b`` of a text's shingles: near copies mostly agree in each."""

    @F.arrow_udf("a long, b long")
    def least(batch: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(batch):
            text, ids, _ = _shingle_ids(Words(part), size)
            first = np.searchsorted(text, np.arange(len(part)))
            keys = np.zeros((2, len(part)), dtype=np.int64)
            has = np.unique(text)
            for k in (0, 1):
                if len(has):
                    keys[k, has] = np.minimum.reduceat(mix(ids + np.uint64(k)), first[has]).view(np.int64)
            out.append(pa.StructArray.from_arrays([pa.array(keys[0]), pa.array(keys[1])], ["a", "b"]))
        return pa.chunked_array(out).combine_chunks()

    return least(text.cast("string"))


def _draw_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma(2, 1) steps, logs of Gamma(2, 1) values and uniform shifts, looked up by hash."""
    random = np.random.default_rng(20)
    return tuple(x.astype(np.float32) for x in (
        random.gamma(2, 1, _GRID) + 1e-3, np.log(random.gamma(2, 1, _GRID) + 1e-6), random.random(_GRID)))


STEPS, LOGS, SHIFTS = _draw_tables()


def band_keys(texts: Bag, bands: int, rows: int) -> np.ndarray:
    """One key per text and band, equal where all ``rows`` weighted draws of the band agree."""
    has = np.flatnonzero(np.diff(texts.first))
    keys = np.zeros((len(texts.first) - 1, bands), dtype=np.uint64)
    if not len(has):
        return keys
    starts, spread, log_weight = texts.first[has], mix(texts.ids), np.log(texts.weights)
    low, grid = np.uint64(0xFFFFFFFF), np.uint64(_GRID - 1)
    salts = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(bands * rows):
        x = spread * salts[k]
        step = STEPS[(x >> np.uint64(52)).astype(np.int64)]
        shift = SHIFTS[((x >> np.uint64(40)) & grid).astype(np.int64)]
        level = np.floor(log_weight / step + shift)
        value = LOGS[((x >> np.uint64(28)) & grid).astype(np.int64)] - step * (level - shift + 1)
        # the smallest value wins; below it stand the shingle and its level, which are what is drawn
        drawn = (x + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & low
        order = ((value + np.float32(64)).view(np.uint32).astype(np.uint64) << np.uint64(32)) | drawn
        least = np.minimum.reduceat(order, starts)
        keys[has, k // rows] = mix(keys[has, k // rows] * np.uint64(31) + least + np.uint64(k + 1))
    return keys


def all_keys(texts: Bag, rarity: Rarity, bands: int, rows: int) -> list[np.ndarray]:
    """Distinct keys of each text: by its weights and, where shingles repeat, also by those without repetition."""
    keys = list(band_keys(texts, bands, rows).view(np.int64))
    sizes = np.diff(texts.first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    once = rarity.weights[(texts.ids % np.uint64(BUCKETS)).astype(np.int64)]
    repeats = np.bincount(text, weights=texts.weights > once, minlength=len(sizes)) > 0
    chosen = repeats[text]
    plain = Bag(texts.ids[chosen], once[chosen], np.concatenate([[0], np.cumsum(sizes[repeats])]))
    for i, more in zip(np.flatnonzero(repeats), band_keys(plain, bands, rows).view(np.int64)):
        keys[i] = np.union1d(keys[i], more)
    return keys


def signatures(docs: DataFrame, size: int, rarity: Rarity, bands: int, rows: int) -> DataFrame:
    """``doc_id, copy, weight, shingles, bands``: equal ``copy`` marks texts with the same words.

    Capitals of A-Z and what stands between words make no difference. Texts without
    a word are copies if their bytes are equal; they have no bands.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                words = Words(part)
                texts = bag(words, size, rarity)
                counts, n = words.counts(), len(part)
                has = np.flatnonzero(counts)
                copy = np.zeros((n, 2), dtype=np.uint64)
                if len(has):
                    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
                    powers = Words._up_to(int(counts.max()))[0][place]
                    for k, h in enumerate((words.hashes, mix(words.hashes + np.uint64(1)))):
                        copy[has, k] = np.add.reduceat(h * powers, words.first[has])
                for i in np.flatnonzero(counts == 0):
                    copy[i] = np.frombuffer(hashlib.blake2b(part[int(i)].as_py().encode(), digest_size=16).digest(), np.uint64)
                keys = all_keys(texts, rarity, bands, rows)
                weight = np.bincount(np.repeat(np.arange(n), np.diff(texts.first)), weights=texts.weights, minlength=n)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, n), pa.array([f"{a:016x}{b:016x}" for a, b in copy.tolist()]),
                    pa.array(weight), pa.array(np.diff(texts.first)), pa.array([k if c else [] for k, c in zip(keys, counts)], pa.list_(pa.int64()))],
                    ["doc_id", "copy", "weight", "shingles", "bands"])
                at += n

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, copy string, weight double, shingles long, bands array<long>")


def large_buckets(members: DataFrame, small: int) -> DataFrame:
    """``key, leader`` of buckets with more than ``small`` members, however many those are.

    There are at most 1 / ``small`` as many as members, mostly few enough to broadcast,
    so that no task has to gather the members of a large bucket.
    """
    return (members.groupBy("key").agg(F.count("*").alias("n"), F.max(F.struct("degree", "id", "weight", "shingles")).alias("leader"))
            .filter(F.col("n") > small).select("key", "leader"))


def candidate_links(members: DataFrame, threshold: float, small: int) -> DataFrame:
    """Links ``a, b`` to verify between members ``key, id, weight, shingles, degree`` of buckets.

    Members of a bucket with up to ``small`` texts are all linked to each other, those
    of a larger one to its leader. The ratio of total weights is the most that the weighted
    similarity can be, the ratio of distinct shingles the most that the plain one can be;
    texts for which both are too low get no link.
    """
    large = broadcast_if_small(large_buckets(members, small))
    text = F.struct("id", "weight", "shingles")
    stars = members.join(large, "key").select(F.col("leader").dropFields("degree").alias("x"), text.alias("y"))
    few = (members.join(large, "key", "left_anti").groupBy("key").agg(F.collect_list(text).alias("all"))
           .filter(F.size("all") > 1)
           .select(F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y"))
           .filter("x.id < y.id"))

    def may_reach(total: str) -> Column:
        x, y = F.col(f"x.{total}"), F.col(f"y.{total}")
        return F.least(x, y) >= F.greatest(x, y) * (threshold - 1e-6)  # sums are rounded

    return (stars.union(few).filter((F.col("x.id") != F.col("y.id")) & (may_reach("weight") | may_reach("shingles")))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sorted bags (smaller over larger weights), or the plain one if that is higher."""
    at = np.minimum(np.searchsorted(a[0], b[0]), max(len(a[0]) - 1, 0))
    if not len(a[0]) or not len(b[0]):
        return 0.0
    same = a[0][at] == b[0]
    shared = np.minimum(a[1][at[same]], b[1][same]).sum(dtype=np.float64)
    weighted = shared / (a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - shared)
    return float(max(weighted, same.sum() / (len(a[0]) + len(b[0]) - same.sum())))


def verify(links: DataFrame, docs: DataFrame, size: int, rarity: Rarity, threshold: float) -> DataFrame:
    """Of the links ``a, b`` those whose full texts are similar enough, with ``similarity``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = {x: (column, i) for column, ids in ((2, a), (3, b)) for i, x in enumerate(ids)}
            bags = {x: bags[x] for x in rows if x in bags}
            for x, (column, i) in rows.items():
                if x not in bags:
                    (part,) = text_slices(batch.column(column).slice(i, 1))
                    found = bag(Words(part), size, rarity)
                    bags[x] = found.ids, found.weights
            found = [(x, y, s) for x, y in zip(a, b) if (s := similarity(bags[x], bags[y])) >= threshold]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[], [], []], (pa.int64(), pa.int64(), pa.float64()))],
                ["a", "b", "similarity"])

    ids = broadcast_if_small(links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .join(ids, "doc_id", "left_semi"))
    return (links.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
            .join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, similarity double")
            .dropDuplicates(["a", "b"]))  # ids that repeat in the documents repeat their links


def joining_links(texts: Bag, ids: np.ndarray, roots: np.ndarray, asks: np.ndarray, leads: int,
                  threshold: float, step: int = 256) -> list[tuple[int, int, float]]:
    """Links ``a, b, similarity`` that join the classes ``roots`` of similar texts, none that joins nothing new.

    Texts that ask are compared with all that don't, ``step`` at a time, until they are
    in the class ``leads``.
    """
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while x in above:
            above[x] = x = above.get(above[x], above[x])
        return x

    sizes = np.diff(texts.first)
    total = np.bincount(np.repeat(np.arange(len(ids)), sizes), weights=texts.weights, minlength=len(ids))
    held, asking, found = np.flatnonzero(~asks), np.flatnonzero(asks), []
    for at in range(0, len(held), step):
        others = held[at : at + step]
        places = np.concatenate([np.arange(texts.first[i], texts.first[i + 1]) for i in others])
        places, owner = (x[np.argsort(texts.ids[places])] for x in (places, np.repeat(np.arange(len(others)), sizes[others])))
        shingles, weights = texts.ids[places], texts.weights[places]
        asking = [i for i in asking if top(int(roots[i])) != top(leads)]
        for i in asking:
            own = slice(texts.first[i], texts.first[i + 1])
            low = np.searchsorted(shingles, texts.ids[own])
            often = np.searchsorted(shingles, texts.ids[own], side="right") - low
            same = np.repeat(low - np.cumsum(often) + often, often) + np.arange(often.sum())
            equal = np.bincount(owner[same], minlength=len(others))
            shared = np.bincount(owner[same], weights=np.minimum(np.repeat(texts.weights[own], often), weights[same]), minlength=len(others))
            similar = np.maximum(shared / (total[i] + total[others] - shared), equal / (sizes[i] + sizes[others] - equal))
            for k in np.flatnonzero(similar >= threshold):
                a, b = top(int(roots[i])), top(int(roots[others[k]]))
                if a != b:
                    above[max(a, b)] = min(a, b)
                    found.append((*sorted((int(ids[i]), int(ids[others[k]]))), float(similar[k])))
    return found


def links_to_others(members: DataFrame, roots: DataFrame, docs: DataFrame, size: int, rarity: Rarity,
                    threshold: float, small: int, block: int = 1 << 17) -> DataFrame:
    """Verified links of the texts that large buckets hold outside their leader's class.

    ``roots`` are the classes so far. Each such text meets all members of its large
    buckets. Both sides are dealt into blocks of about ``block`` shingles, and every pair
    of blocks is a task's group, so no bucket is too large for a task and no pair of
    texts becomes a row.
    """
    large = broadcast_if_small(large_buckets(members, small).select("key", F.col("leader.id").alias("leader")))
    placed = (members.join(large, "key").join(roots, "id", "left")
              .join(roots.select(F.col("id").alias("leader"), F.col("root").alias("leads")), "leader", "left")
              .select("key", "id", "shingles", F.coalesce("root", "id").alias("root"), F.coalesce("leads", "leader").alias("leads"))
              .withColumn("apart", F.col("root") != F.col("leads")).checkpoint())
    blocks = placed.groupBy("key").agg(
        F.ceil(F.sum(F.when(F.col("apart"), F.col("shingles"))) / block).alias("rows"),
        F.ceil(F.sum("shingles") / block).alias("columns")).filter("rows > 0")
    placed = placed.join(broadcast_if_small(blocks), "key")

    def dealt(asks: bool, own: str, other: str) -> DataFrame:
        place = {own: F.pmod(F.xxhash64("id"), own), other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))}
        return (placed.filter("apart") if asks else placed).select(
            "key", place["rows"].alias("row"), place["columns"].alias("column"), "id", "root", "leads", F.lit(asks).alias("asks"))

    def compare(group: pa.Table) -> pa.Table:
        bags = [bag(Words(part), size, rarity) for part in text_slices(group["text"].combine_chunks())]
        sizes = np.concatenate([np.diff(b.first) for b in bags])
        texts = Bag(np.concatenate([b.ids for b in bags]), np.concatenate([b.weights for b in bags]),
                    np.concatenate([[0], np.cumsum(sizes)]))
        ids, roots, asks = (group[c].to_numpy() for c in ("id", "root", "asks"))
        found = joining_links(texts, ids, roots, asks, group["leads"][0].as_py(), threshold)
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[], [], []], (pa.int64(), pa.int64(), pa.float64()))],
                        ["a", "b", "similarity"])

    ids = broadcast_if_small(placed.select("id").distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).join(ids, "id", "left_semi")
    return (dealt(True, "rows", "columns").union(dealt(False, "columns", "rows")).join(texts, "id")
            .groupBy("key", "row", "column").applyInArrow(compare, "a long, b long, similarity double")
            .dropDuplicates(["a", "b"]))


def components(links: DataFrame) -> DataFrame:
    """``id, root``: the smallest id that links ``a, b`` connect each id to.

    Each round takes the smallest root among neighbours and then the root's own root,
    so long chains shorten quickly. Rounds are cut by checkpoints in the shared folder.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other").distinct().checkpoint()
    roots = both.groupBy("id").agg(F.least("id", F.min("other")).alias("root")).checkpoint()
    while True:
        near = (both.join(roots.select(F.col("id").alias("other"), "root"), "other")
                .groupBy("id").agg(F.min("root").alias("near")))
        lower = roots.join(near, "id").select("id", F.least("root", "near").alias("next"), F.col("root").alias("was"))
        jumped = (lower.join(roots.select(F.col("id").alias("next"), F.col("root").alias("above")), "next")
                  .select("id", F.least("next", "above").alias("root"), "was").checkpoint())
        roots = jumped.select("id", "root")
        if jumped.filter("root != was").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, bands: int = 14, rows: int = 4,
                    damping: float = 0.05, small: int = 16) -> DataFrame:
    """``doc_id, class_id, similar``: the class of every document, named by its smallest id.

    Documents are in one class if a chain of exact copies and of links with a weighted
    or plain Jaccard similarity of at least ``threshold`` joins them; ``similar`` counts the
    verified links of the document's text, of which large buckets need only some. Null texts count as empty, and equal texts
    without any word are copies. A repeated row is returned as often as it occurs; a row without a
    ``doc_id`` gets no class. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rarity = shingle_rarity(docs, size, damping)
    path = fresh_dir(spark, "signatures")
    signatures(docs, size, rarity, bands, rows).write.parquet(path)
    signed = spark.read.parquet(path)
    copies = signed.groupBy("copy").agg(F.min("doc_id").alias("id"))

    distinct = (signed.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                .select(F.col("doc_id").alias("id"), "weight", "shingles", "bands"))
    keyed = distinct.select("id", "weight", "shingles", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = keyed.join(shared, "key")
    degrees = members.groupBy("id").agg(F.sum("n").alias("degree"))
    members = members.join(degrees, "id").select("key", "id", "weight", "shingles", "degree").checkpoint()
    first = candidate_links(members, threshold, small).checkpoint()
    links = verify(first, docs, size, rarity, threshold).checkpoint()

    roots = components(links)
    others = links_to_others(members, roots, docs, size, rarity, threshold, small).checkpoint()
    if not others.isEmpty():
        links = links.union(others).checkpoint()
        roots = components(links)

    similar = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("similar"))
    classes = (copies.join(roots, "id", "left").join(similar, "id", "left")
               .select("copy", F.coalesce("root", "id").alias("class_id"), F.coalesce("similar", F.lit(0)).alias("similar")))
    return signed.select("doc_id", "copy").join(classes, "copy").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"), "similar")


def keep_one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``docs`` that name their class, all columns kept.

    ``classes`` is the result of :func:`near_duplicates` for ``docs``. Rows that repeat
    a ``doc_id`` count as copies; rows without one stay.
    """
    classes = classes.filter("doc_id is not null")
    copies = broadcast_if_small(classes.filter("doc_id != class_id").select("doc_id").distinct())
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = classes.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))
