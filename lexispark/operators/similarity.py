"""Synonym, relation and analogy queries over a word-and-vector table.

All operators take the vector table (``word string, vector array<float>``) and
a table of queries, and answer the whole batch in one plan. Words match
exactly: case and edge spaces matter, and a null or unknown word gives no
rows. Repeated queries are scored once and the answers joined back to every
query id that asked them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.vectors import combine
from lexispark.operators.neighbours import PLACES, nearest

RELATION_SIGNS = (1, -1, 1)  # word1 - word2 + word3
ANALOGY_SIGNS = (-1, 1, 1)  # word2 + word3 - word1


def _vectors(vectors: DataFrame, word: str = "word", vector: str = "vector") -> DataFrame:
    """The word table; a row without a vector is not a usable word and is left out."""
    return vectors.where(F.col(vector).isNotNull()).select(F.col(word).alias("word"), F.col(vector).alias("vector"))


def unknown_words(query_words: DataFrame, vectors: DataFrame, word: str = "word") -> DataFrame:
    """Query rows whose word is null or equals no word of the table: ``query_id, word``."""
    known = _vectors(vectors).select(F.col("word").alias("_known"))
    return (
        query_words.join(known, query_words[word] == known["_known"], "left_anti")
        .select("query_id", F.col(word).alias("word"))
    )


def _word_queries(query_words: DataFrame, vectors: DataFrame, word: str, exclude_self: bool) -> DataFrame:
    distinct = query_words.select(F.col(word).alias("_qword")).where(F.col("_qword").isNotNull()).distinct()
    joined = distinct.join(_vectors(vectors), F.col("_qword") == F.col("word"), "inner")
    cols = [F.col("_qword"), F.col("vector").alias("query_vector")]
    if exclude_self:
        cols.append(F.array(F.col("_qword")).alias("_exclude"))
    return joined.select(*cols)


def nearest_to_words(
    vectors: DataFrame, query_words: DataFrame, k: int = 10, word: str = "word",
    exclude_self: bool = False, places: int = 6,
) -> DataFrame:
    """k nearest words to each query word's vector.

    With ``exclude_self=False`` nothing is excluded, so the word itself usually
    ranks first. Returns ``query_id, original_word, rank, word, similarity``.
    """
    vecs = _vectors(vectors)
    queries = _word_queries(query_words, vecs, word, exclude_self)
    answers = nearest(
        queries, vecs, k=k, key="_qword", exclude="_exclude" if exclude_self else None, places=places
    )
    asked = query_words.select("query_id", F.col(word).alias("original_word"))
    return asked.join(answers, asked["original_word"] == answers["_qword"], "inner").select(
        "query_id", "original_word", "rank", "word", "similarity"
    )


def synonyms(vectors: DataFrame, query_words: DataFrame, k: int = 10, word: str = "word",
             on_missing: str = "skip", places: int = 6) -> DataFrame:
    """k nearest words to each query word, the word itself excluded.

    Neighbours are ordered by similarity rounded to ``places`` decimals, then
    by word; 12 places orders by the similarity itself.

    ``on_missing='skip'`` drops null and unknown words (list them with
    :func:`unknown_words`); ``'error'`` raises if there are any.
    """
    if on_missing not in ("skip", "error"):
        raise ValueError("on_missing must be 'skip' or 'error'")
    if on_missing == "error":
        missing = unknown_words(query_words, vectors, word).limit(1).collect()
        if missing:
            raise KeyError(f"query word not in the vector table: {missing[0]['word']!r}")
    return nearest_to_words(vectors, query_words, k=k, word=word, exclude_self=True, places=places)


def attach_vectors(triples: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``vec1, vec2, vec3`` to every triple whose three words are all known."""
    vecs = _vectors(vectors)
    out = triples
    for i in (1, 2, 3):
        side = vecs.select(F.col("word").alias(f"_w{i}"), F.col("vector").alias(f"vec{i}"))
        out = out.join(side, out[f"word{i}"] == side[f"_w{i}"], "inner").drop(f"_w{i}")
    return out.select("query_id", "word1", "word2", "word3", "vec1", "vec2", "vec3")


def offset_vectors(attached: DataFrame, signs=RELATION_SIGNS, name: str = "offset") -> DataFrame:
    """Signed sum of the three raw vectors in double; ``(1, -1, 1)`` is v1 - v2 + v3."""
    return attached.withColumn(name, combine(signs, "vec1", "vec2", "vec3"))


def _triple_answers(vectors: DataFrame, triples: DataFrame, k: int, signs, exclude_inputs: bool,
                    places: int = 6) -> DataFrame:
    vecs = _vectors(vectors)
    words = ["word1", "word2", "word3"]
    distinct = (
        triples.where(F.col("word1").isNotNull() & F.col("word2").isNotNull() & F.col("word3").isNotNull())
        .groupBy(*words)
        .agg(F.min("query_id").alias("_tid"))
    )
    attached = attach_vectors(distinct.withColumnRenamed("_tid", "query_id"), vecs)
    queries = offset_vectors(attached, signs, "query_vector").select(
        F.col("query_id").alias("_tid"),
        "query_vector",
        *words,
        F.array(*words).alias("_exclude"),
    )
    answers = nearest(
        queries, vecs, k=k, key="_tid", exclude="_exclude" if exclude_inputs else None, places=places
    )
    keyed = queries.select("_tid", *words)
    return answers.join(keyed, "_tid")


def relations(vectors: DataFrame, triples: DataFrame, k: int = 10, exclude_inputs: bool = False,
              signs=RELATION_SIGNS, places: int = 6) -> DataFrame:
    """k words nearest to word1 - word2 + word3 for each triple.

    Inputs stay in unless ``exclude_inputs``. Returns
    ``query_id, word1, word2, word3, rank, word, similarity``.
    """
    answers = _triple_answers(vectors, triples, k, signs, exclude_inputs, places)
    asked = triples.select("query_id", "word1", "word2", "word3")
    return asked.join(answers, ["word1", "word2", "word3"], "inner").select(
        "query_id", "word1", "word2", "word3", "rank", "word", "similarity"
    )


def analogy(vectors: DataFrame, triples: DataFrame) -> DataFrame:
    """'word1 is to word2 as word3 is to ?': the best word for v2 - v1 + v3, inputs excluded."""
    return relations(vectors, triples, k=1, exclude_inputs=True, signs=ANALOGY_SIGNS).select(
        "query_id", "word1", "word2", "word3", "word", "similarity"
    )


def neighbour_graph(vectors: DataFrame, k: int = 10, places: int = PLACES) -> DataFrame:
    """Exact k nearest other words of every word: ``word, rank, neighbour, similarity``."""
    vecs = _vectors(vectors)
    queries = vecs.select(
        F.col("word").alias("_qword"),
        F.col("vector").alias("query_vector"),
        F.array(F.col("word")).alias("_exclude"),
    )
    return nearest(queries, vecs, k=k, key="_qword", exclude="_exclude", places=places).select(
        F.col("_qword").alias("word"), "rank", F.col("word").alias("neighbour"), "similarity"
    )


def describe_vectors(vectors: DataFrame) -> DataFrame:
    """One row: word count, least and greatest dimension, all-zero vectors, empty word present."""
    vecs = vectors.select("word", "vector")
    return vecs.agg(
        F.count(F.lit(1)).alias("words"),
        F.min(F.size("vector")).cast("int").alias("min_dimension"),
        F.max(F.size("vector")).cast("int").alias("max_dimension"),
        F.count_if(F.forall("vector", lambda x: x == 0)).alias("zero_vectors"),
        F.coalesce(F.max(F.col("word") == ""), F.lit(False)).alias("empty_word"),
    )


def preview_vectors(vectors: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` words by code point with their dimension, to eyeball a table."""
    return _vectors(vectors).orderBy("word").limit(n).select("word", F.size("vector").alias("dimension"), "vector")
