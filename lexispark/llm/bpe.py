"""Byte-pair encoding and decoding with reuse of chunks that documents share.

A rolling hash over the bytes of each text cuts it into chunks wherever the hash
of the last 32 bytes has some low bits zero, so equal passages are cut alike
wherever they stand. A chunk is encoded once and its ids are reused. Tokens that
reach over a cut are wrong in both chunks; each join is repaired by encoding the
stretch around it again, widened until the new ids and those of both neighbours
meet at a common token boundary. The ids equal the tokenizer's own for any text.

Chunks are merged by ``tiktoken`` over the vocabulary of the given ``tokenizers``
file, which gives the same ids several times faster; decoding is the file's own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexispark.llm.batches import mix, text_bytes, text_slices
from lexispark.llm.pieces import ID_BYTES, byte_of_symbol, load_tokenizer

WINDOW = 32
#: The split rule of byte-level vocabularies: words with the space before them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ROLL = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
#: Bytes that white space surely follows or that surely end a word.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[0x20, 0x0A]] = True


def content_cuts(data: np.ndarray, bounds: np.ndarray, mean_bytes: int) -> np.ndarray:
    """Byte positions where texts are cut: by content alone, never inside a character."""
    if len(data) <= WINDOW:
        return np.zeros(0, dtype=np.int64)
    roll = _ROLL[data]
    step = 1
    while step < WINDOW:
        later = roll[:-step] << np.uint32(step)
        roll = roll.copy()
        roll[step:] += later
        step *= 2
    bits = max(1, int(mean_bytes).bit_length() - 1)
    hit = (roll >> np.uint32(32 - bits)) == 0
    at = np.flatnonzero(hit[:-1] & _VISIBLE[data[:-1]] & ((data[1:] & 0xC0) != 0x80)) + 1
    text = np.searchsorted(bounds, at, side="right") - 1
    return at[at - bounds[text] >= WINDOW]  # the window lies within the text


class ChunkEncoder:
    """Encodes slices of a text column; keeps the ids of chunks it has met."""

    def __init__(self, definition: str, mean_bytes: int = 1024, max_chunks: int = 10_000):
        import tiktoken

        self.mean_bytes, self.max_chunks = mean_bytes, max_chunks
        self.chunks: dict[bytes, bytes] = {}
        rules, symbol = json.loads(definition), byte_of_symbol()
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        ranks = {bytes(map(symbol.__getitem__, token)): i
                 for token, i in rules["model"]["vocab"].items() if token not in special}
        self.merger = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = [0] * (max(*ranks.values(), *special.values()) + 1)
        for token, i in (ranks | {k.encode(): i for k, i in special.items()}).items():
            self.lengths[i] = len(token)

    def encode(self, texts: pa.Array) -> list[bytes]:
        data, bounds = text_bytes(texts)
        raw = data.tobytes()
        cuts = content_cuts(data, bounds, self.mean_bytes)
        # a word ends for certain where a visible character is followed by a space or line end
        ends = np.zeros(len(data) + 1, dtype=bool)
        ends[1:-1] = _VISIBLE[data[:-1]] & _BREAK[data[1:]]
        ends[bounds] = True
        sure = np.flatnonzero(ends)
        before = sure[np.searchsorted(sure, cuts, side="right") - 1].tolist()
        after = sure[np.searchsorted(sure, cuts, side="left")].tolist()
        per_text = np.searchsorted(cuts, bounds).tolist()
        cuts, bounds = cuts.tolist(), bounds.tolist()
        plans, stretches = [], set()
        for t in range(len(bounds) - 1):
            plan = self._plan(bounds[t], bounds[t + 1], cuts, before, after, per_text[t], per_text[t + 1])
            plans.append(plan)
            stretches.update(raw[a:b] for _, a, b, _, _ in plan)
        ids = self._ids(stretches)
        return [b"".join([self._cut(ids[raw[a:b]], skip, drop) for _, a, b, skip, drop in plan]) for plan in plans]

    @staticmethod
    def _plan(start, end, cuts, before, after, i, j):
        """What one text is made of: (is a chunk, from, to, bytes to skip at its start, at its end)."""
        plan: list[tuple[bool, int, int, int, int]] = []
        cut, done, join = start, start, (start, start)
        for k in range(i, j):
            lo, hi = before[k], after[k]
            if lo < done:  # no sure boundary between two cuts: one stretch repairs both joins
                join = join[0], hi
            else:
                if join[1] > join[0]:
                    plan.append((False, *join, 0, 0))
                if lo > done:
                    plan.append((True, cut, cuts[k], done - cut, cuts[k] - lo))
                join = lo, hi
            cut, done = cuts[k], hi
        if join[1] > join[0]:
            plan.append((False, *join, 0, 0))
        if end > done:
            plan.append((True, cut, end, done - cut, 0))
        return plan

    def _ids(self, stretches: set[bytes]) -> dict[bytes, bytes]:
        if len(self.chunks) > self.max_chunks:
            self.chunks.clear()
        for x in stretches:
            if x not in self.chunks:
                self.chunks[x] = self.merger.encode_to_numpy(x.decode(), allowed_special="all").astype("<u4").tobytes()
        return self.chunks

    def _cut(self, ids: bytes, skip: int, drop: int) -> bytes:
        """Leave out the tokens of the first ``skip`` and last ``drop`` bytes."""
        if not skip and not drop:
            return ids
        tokens = np.frombuffer(ids, dtype="<u4")
        first, last = 0, len(tokens)
        while skip > 0:
            skip -= self.lengths[tokens[first]]
            first += 1
        while drop > 0:
            last -= 1
            drop -= self.lengths[tokens[last]]
        if skip or drop:
            raise ValueError("tokens reach over a word end; this split rule is not supported")
        return ids[first * ID_BYTES : last * ID_BYTES]


def token_ids(text: Column, definition: str, mean_bytes: int = 1024) -> Column:
    """The ids of each text as an array; null counts as empty.

    ``definition`` is the JSON text of a byte-level ``tokenizers`` file. Special
    tokens that a text spells out get their ids; none are added.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(definition, mean_bytes)
        for batch in batches:
            for part in text_slices(batch):
                out = encoder.encode(part)
                offsets = np.zeros(len(out) + 1, dtype=np.int32)
                np.cumsum([len(x) // ID_BYTES for x in out], out=offsets[1:])
                yield pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(out), dtype="<i4"))

    return encode(text)


def text_of(ids: Column, definition: str) -> Column:
    """The text that an array of ids stands for, special tokens included; null stays null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100).to_pylist()
                found = iter(tokenizer.decode_batch([x for x in part if x is not None], skip_special_tokens=False))
                yield pa.array([None if x is None else next(found) for x in part], pa.string())

    return decode(ids)
