"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character
of a word; dynamic programming over these ends carries only the best score and its
number of pieces. Among equal scores the segmentation whose last piece is longest
wins, characters outside the vocabulary count as their bytes where the vocabulary
has byte pieces and otherwise as one piece per run: the rules of the ``tokenizers``
unigram model, whose counts these are.

A word (with the space before it) is segmented by itself, so each task keeps the
results of the words it has met.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import text_slices

SPACE = "▁"
#: How far the score of an unknown character lies below the lowest piece.
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Pieces with log-probabilities; ``has_bytes``: pieces ``<0x00>`` to ``<0xFF>`` stand for bytes."""

    scores: dict[str, float]
    lowest: float
    has_bytes: bool


def vocabulary(pieces: list[tuple[str, float]]) -> Vocabulary:
    scores = dict(pieces)
    has_bytes = all(f"<0x{b:02X}>" in scores for b in range(256))
    return Vocabulary(scores, min(scores.values()), has_bytes)


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model as a unigram vocabulary.

    Such a file orders its pieces by how often training merged them but holds no
    probabilities, so a piece of rank r gets log(1 / (r + 1)), as Zipf's law has it.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), -math.log(i + 1)) for i in range(model.get_piece_size())]


class Counter:
    """Counts pieces of texts; ``max_words`` bounds the table of known words."""

    def __init__(self, words: Vocabulary, max_words: int):
        import ahocorasick

        self.vocabulary, self.max_words = words, max_words
        self.automaton = ahocorasick.Automaton()
        for piece, score in words.scores.items():
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.known: dict[str, tuple[int, float]] = {}

    def segment(self, word: str) -> tuple[int, float]:
        """Number of pieces and score of the best segmentation of one word."""
        unknown = self.vocabulary.lowest - UNKNOWN_PENALTY
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)  # the longest first
        best = [(0.0, 0, False)]  # score, pieces, whether the last is unknown
        for end, matches in enumerate(ends):
            top = None
            for length, score in matches:
                total = best[end + 1 - length][0] + score
                if top is None or total > top[0]:
                    top = total, best[end + 1 - length][1] + 1, False
            if not matches or matches[-1][0] > 1:  # the character itself is no piece
                score, pieces, after_unknown = best[end]
                if top is None or score + unknown > top[0]:
                    cost = len(word[end].encode()) if self.vocabulary.has_bytes else not after_unknown
                    top = score + unknown, pieces + cost, True
            best.append(top)
        return best[-1][1], best[-1][0]

    def count(self, text: str) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        if len(self.known) > self.max_words:
            self.known.clear()
        words = (text if text[0] in (" ", SPACE) else " " + text).replace(SPACE, " ").split(" ")[1:]
        found = []
        for w in words:
            if w not in self.known:
                self.known[w] = self.segment(SPACE + w)
            found.append(self.known[w])
        return sum(n for n, _ in found), math.fsum(s for _, s in found)


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], known_words: int = 1_000_000) -> DataFrame:
    """``doc_id, n_tokens, score`` of every document: pieces and log-probability.

    A null or empty text has no tokens and score 0. Rows are counted each for
    itself, other columns are ignored. ``known_words`` bounds each task's word table,
    which trades memory for time.
    """

    @F.arrow_udf("n_tokens long, score double")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(vocabulary(pieces), known_words)
        for batch in batches:
            for part in text_slices(batch):
                found = [counter.count(text) for text in part.to_pylist()]
                yield pa.StructArray.from_arrays(
                    [pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64())],
                    ["n_tokens", "score"])

    return docs.select("doc_id", count(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
