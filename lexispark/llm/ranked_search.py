"""Ranked lexical search: the best documents for every text of a set of queries.

Two passes over the corpus. The first counts the words of every document and keeps how
often each word that a query asks for stands in it. The second holds these counts block
by block as lists of documents, one per word, with the highest gain first, and answers
every query in the block without random access: the lists are read from the top, and
each document has a lower bound, the gains read so far, and an upper bound, which adds
the last gain read of every list that it hasn't appeared in. Documents whose upper
bound falls below the k-th lower bound are given up; reading ends when no document that
is left has an open interval, so its scores are final and ties are settled. The best of
all blocks are the answer.

Scores are whole numbers, so they don't depend on how the documents are dealt.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexispark.llm.batches import text_slices
from lexispark.session import fresh_dir

#: Words of one block of documents that queries ask for, each counted once a document.
BLOCK_POSTINGS = 4_000_000
#: Query text answered in one pass over the documents; more takes further passes.
PASS_BYTES = 32_000_000
#: Entries read from the top of every list at first; each further read is four times as long.
FIRST_READ = 1024

_WORD = {*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)}
#: Turns bytes that belong to no word into spaces and capitals A-Z into small letters.
FOLD = bytes((b + 32 if 65 <= b <= 90 else b) if b in _WORD else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return text.translate(FOLD).split()


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a word: all its words, and those in ``terms``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                lengths, numbers, counts = [], [], []
                for text in texts.cast(pa.large_binary()).to_pylist():
                    words = words_of(text)
                    found = Counter(map(terms.get, words))
                    found.pop(None, None)
                    lengths.append(len(words))
                    numbers.append(list(found))
                    counts.append(list(found.values()))
                arrays = [ids, pa.array(lengths, pa.int64()), pa.array(numbers, schema.field(2).type), pa.array(counts, schema.field(3).type)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema).filter(pa.array([n > 0 for n in lengths], pa.bool_()))

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>"))


def best_without_random_access(lists: list[tuple[np.ndarray, np.ndarray, int]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` documents with the highest total gain above 0, ties to the smaller position.

    Each list has documents, their gains in falling order, and a factor for the gains.
    """
    lower, alive = np.zeros(size, np.int64), np.arange(size)
    seen, watched = np.zeros((len(lists), size), bool), np.ones(size, bool)
    at, step = 0, FIRST_READ
    while True:
        next_gain = np.zeros(len(lists), np.int64)
        for i, (docs, gains, factor) in enumerate(lists):
            read = docs[at : at + step]
            wanted = watched[read]
            read = read[wanted]
            lower[read] += gains[at : at + step][wanted] * factor
            seen[i, read] = True
            if at + step < len(docs):
                next_gain[i] = gains[at + step - 1] * factor
        at, step = at + step, step * 4
        open_lists = np.flatnonzero(next_gain)
        slack = np.full(len(alive), next_gain.sum())
        for i in open_lists:
            slack -= seen[i, alive] * next_gain[i]
        known = lower[alive]
        least = max(1, np.partition(known, len(known) - k)[len(known) - k]) if len(known) > k else 1
        kept = known + slack >= least
        watched[alive[~kept]] = False
        alive, known = alive[kept], known[kept]
        if not slack[kept].any():
            order = np.argsort(-known, kind="stable")[:k]
            return alive[order], known[order]


class Block:
    """Documents in order of their ids and, for every term, a list of them with the highest gain first."""

    def __init__(self, table: pa.Table, documents: int, words: int):
        ids = table["doc_id"].combine_chunks()
        order = np.argsort(ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False), kind="stable")
        table = table.take(order).combine_chunks()
        self.ids = table["doc_id"].combine_chunks()
        terms, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
        found = counts.flatten().to_numpy()
        lengths = 25 + 75 * table["n"].to_numpy() * documents // words
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), terms.value_lengths().to_numpy())
        gains = 1_000_000_000 * found // (1000 * found + 8 * lengths[docs])
        terms = terms.flatten().to_numpy()
        order = np.lexsort((-gains, terms))
        self.docs, self.gains = docs[order], gains[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.bounds = np.append(starts, len(order))

    def best(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for a query: term numbers with the factors of their gains."""
        lists = []
        for term, factor in query.items():
            i = int(np.searchsorted(self.terms, term))
            if factor and i < len(self.terms) and self.terms[i] == term:
                part = slice(self.bounds[i], self.bounds[i + 1])
                lists.append((self.docs[part], self.gains[part], factor))
        return best_without_random_access(lists, len(self.ids), k)


def _answer(docs: DataFrame, queries: dict, k: int) -> DataFrame:
    """The ``k`` best documents of each block for each of the queries, given as words with their repeats."""
    spark = docs.sparkSession
    terms = {word: i for i, word in enumerate(sorted(set().union(*queries.values())))}
    path = fresh_dir(spark, "term-counts")
    count_terms(docs, terms).write.parquet(path)
    counted = spark.read.parquet(path)
    documents, words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # at most one row for each term of the queries
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}
    factors = {item: {terms[w]: times * weight[terms[w]] for w, times in found.items() if terms[w] in weight}
               for item, found in queries.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def best() -> Iterator[pa.RecordBatch]:
            block = Block(pa.Table.from_batches(held), documents, words)
            for item, query in factors.items():
                at, scores = block.best(query, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(at), pa.int64()), block.ids.take(pa.array(at)), pa.array(scores, pa.int64())],
                    ["item_id", "doc_id", "score"])

        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= BLOCK_POSTINGS:
                yield from best()
                held, size = [], 0
        if held:
            yield from best()

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for the text of every item.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``; other columns are
    ignored. A word weighs more the fewer documents hold it, repeats count less and less,
    and long documents need more of them. Equal scores go to the smaller ``doc_id``, null
    last. Repeated rows of documents are ranked each for itself; equal rows of items count
    once, and different texts of one item are one query. Items without a word that any
    document holds have no rows, nor has anything if a table is empty.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, found = -(-size // PASS_BYTES), None
    for number in range(max(1, passes)):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes))) == number)
        queries: dict = {}
        for item, text in part.select(F.col("item_id").cast("long"), "text").distinct().collect():
            queries.setdefault(item, Counter()).update(words_of((text or "").encode()))
        if queries:
            answers = _answer(docs, queries, k)
            found = answers if found is None else found.unionByName(answers)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
