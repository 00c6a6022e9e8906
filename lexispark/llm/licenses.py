"""Licence notices in texts: exact phrases, and short notices with a few typing errors.

Exact phrases count wherever their words stand one after another, whatever separates
them. Beside them, fuzzy search finds notices with up to a stated number of wrong,
missing or additional characters: a phrase that may hold ``k`` errors is split into
``k + 1`` pieces, one of which must appear unharmed. The pieces are looked for as plain
bytes in the text with runs of separators shortened to one space. Where a piece stands,
the phrase can only begin a few characters off its usual distance; in that window the
``regex`` library matches it with bounded errors and gives its span.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import BYTE_CODES, text_bytes, text_slices

#: Phrases whose exact places are counted.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices that are also found with typing errors.
NOTICES = {
    **{phrase: label for phrase, label in PHRASES.items() if len(phrase) >= 12},
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
#: Small letters for capitals, a space for every character that separates words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if BYTE_CODES[b] else 32 for b in range(256))


class Notice(NamedTuple):
    phrase: str
    label: str
    errors: int
    seeds: tuple[bytes, ...]


def errors_allowed(phrase: str) -> int:
    """One error per twelve characters, three at most."""
    return min(3, len(phrase) // 12)


def seeds(phrase: str, errors: int) -> tuple[bytes, ...]:
    """``errors + 1`` separate pieces of the phrase's words, the shortest as long as possible."""
    parts = {word: 1 for word in dict.fromkeys(phrase.split())}
    while True:
        size = {w: len(w) // n for w, n in parts.items()}
        chosen = sorted((s for w, s in size.items() for _ in range(parts[w])), reverse=True)[: errors + 1]
        longer = {w: len(w) // (n + 1) for w, n in parts.items()}
        best = max(longer, key=longer.get)
        if len(chosen) > errors and longer[best] <= chosen[-1]:
            break
        parts[best] += 1
    pieces = []
    for word, n in parts.items():
        step = len(word) // n
        pieces += [word[i * step : (i + 1) * step if i < n - 1 else len(word)] for i in range(n)]
    return tuple(p.encode() for p in sorted(pieces, key=len, reverse=True)[: errors + 1])


def notices(phrases: dict[str, str]) -> list[Notice]:
    return [Notice(p, label, k, seeds(p, k)) for p, label in phrases.items() for k in [errors_allowed(p)]]


def _all_places(needle: bytes, text: bytes) -> Iterator[int]:
    at = text.find(needle)
    while at >= 0:
        yield at
        at = text.find(needle, at + 1)


def _match(window: bytes, pattern) -> tuple[int, int, int] | None:
    """Errors and byte span of the best match in a window, whose ends may cut characters."""
    cut = next((i for i, byte in enumerate(window) if byte & 0xC0 != 0x80), len(window))
    text = window[cut:].decode(errors="ignore")
    match = pattern.search(text)
    return match and (sum(match.fuzzy_counts), *(cut + len(text[:x].encode()) for x in match.span()))


class Scanner:
    """Finds exact phrases and notices in slices of a text column."""

    def __init__(self, phrases: dict[str, str], fuzzy: dict[str, str]):
        import regex

        self.exact = [(re.compile(rb" +".join(map(re.escape, p.encode().split()))), label) for p, label in phrases.items()]
        self.notices = notices(fuzzy)
        self.patterns = [regex.compile(rf"(?b)(?:{regex.escape(n.phrase, literal_spaces=True)}){{e<={n.errors}}}") for n in self.notices]

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Per text: words, places of exact phrases as (word, label), spans of notices."""
        data, bounds = text_bytes(texts)
        plain = data.tobytes().translate(_PLAIN)
        word = BYTE_CODES[data] != 0
        starts = word.copy()
        starts[1:] &= ~word[:-1]
        inner = bounds[1:-1][bounds[1:-1] < len(data)]
        starts[inner] = word[inner]
        starts = np.flatnonzero(starts)
        first = np.searchsorted(starts, bounds)
        exact: list[list] = [[] for _ in range(len(texts))]
        for pattern, label in self.exact:
            found = pattern.search(plain)
            while found:
                a, b = found.span()
                i = int(np.searchsorted(bounds, a, side="right")) - 1
                alone = (a == bounds[i] or plain[a - 1] == 32) and (b == bounds[i + 1] or b < bounds[i + 1] and plain[b] == 32)
                if alone:
                    exact[i].append((int(np.searchsorted(starts, a) - first[i]), label))
                found = pattern.search(plain, a + 1)
        spans: list[list] = [[] for _ in range(len(texts))]
        letters = np.frombuffer(plain, dtype=np.uint8) != 32
        kept = letters.copy()
        kept[1:] |= letters[:-1]
        kept[bounds[:-1][bounds[:-1] < len(data)]] = True
        places = np.flatnonzero(kept)
        short = np.frombuffer(plain, dtype=np.uint8)[kept].tobytes()
        edges = np.searchsorted(places, bounds)
        for notice, pattern in zip(self.notices, self.patterns):
            for a, b, errors in self._matches(short, edges, notice, pattern):
                i = int(np.searchsorted(edges, a, side="right")) - 1
                spans[i].append((notice.label, int(places[a] - bounds[i]), int(places[b - 1] + 1 - bounds[i]), errors))
        return list(zip(np.diff(first).tolist(), exact, spans))

    @staticmethod
    def _matches(short: bytes, edges: np.ndarray, notice: Notice, pattern) -> list[tuple[int, int, int]]:
        """Byte spans and errors of a notice, in order. Of matches that overlap, the one with fewest errors counts."""
        phrase = notice.phrase.encode()
        slack = 4 * notice.errors  # a wrong character has four bytes at most
        windows = set()
        for seed in notice.seeds:
            at = np.fromiter(_all_places(seed, short), np.int64)
            text = np.searchsorted(edges, at, side="right") - 1
            for offset in _all_places(seed, phrase):
                start = np.maximum(at - offset - slack, edges[text])
                end = np.minimum(at - offset + len(phrase) + slack, edges[text + 1])
                windows.update(zip(start.tolist(), end.tolist()))
        words = phrase.split()
        found, seen = set(), {}
        for lo, hi in windows:
            window = short[lo:hi]
            if window not in seen:  # texts that repeat themselves are matched once
                # an error harms one word at most
                likely = sum(word in window for word in words) >= len(words) - notice.errors
                seen[window] = _match(window, pattern) if likely else None
            if seen[window]:
                errors, a, b = seen[window]
                found.add((errors, lo + a, lo + b))
        taken: list[tuple[int, int, int]] = []
        for errors, a, b in sorted(found):
            at = bisect(taken, (a, b, errors))
            if (at == 0 or taken[at - 1][1] <= a) and (at == len(taken) or b <= taken[at][0]):
                taken.insert(at, (a, b, errors))
        return taken


SCAN = ("n_words long, places array<struct<word:long,label:string>>, "
        "notices array<struct<label:string,start:long,end:long,errors:int>>")


def find_notices(text: Column, phrases: dict[str, str] = PHRASES, fuzzy: dict[str, str] = NOTICES) -> Column:
    """Words of a text, its exact phrases by word, and its notices by byte span and errors."""

    @F.arrow_udf(SCAN)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(phrases, fuzzy)
        place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
        notice = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32())]))
        for batch in batches:
            for part in text_slices(batch):
                rows = scanner.scan(part)
                yield pa.StructArray.from_arrays([
                    pa.array([n for n, _, _ in rows], pa.int64()),
                    pa.array([[{"word": w, "label": x} for w, x in places] for _, places, _ in rows], place),
                    pa.array([[dict(zip(("label", "start", "end", "errors"), x)) for x in found] for _, _, found in rows], notice)],
                    ["n_words", "places", "notices"])

    return scan(text.cast("string"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, fuzzy: dict[str, str] = NOTICES) -> DataFrame:
    """Licence findings of every row.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the
    exact phrases (places are word numbers from 0, null without any); ``labels`` with
    those of the notices too; ``notices`` with their spans; ``score``, which is 1 for an
    exact phrase and falls with the errors of the best notice to 0 without any. A null
    text counts as empty; repeated rows are scanned each for itself.
    """
    places, found = F.col("found.places"), F.col("found.notices")
    base = F.sort_array(F.array_distinct(places["label"]))
    best = F.array_min(F.transform(found, lambda x: x["errors"].cast("double")))
    return docs.select("doc_id", find_notices(F.col("text"), phrases, fuzzy).alias("found")).select(
        "doc_id", "found.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places["word"]).alias("first_word"), F.array_max(places["word"]).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, found["label"])), ",").alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(1 - best / 10, F.lit(0.0))).alias("score"),
        found.alias("notices"))
