"""Token ids of texts under a byte-pair vocabulary with word ends.

Such a tokenizer lower-cases a text, drops white space and merges each word by
itself, so the ids of a text are those of its space-separated pieces one after
another. A piece that was met before costs one dictionary lookup; new plain words
are merged by ``tiktoken`` over the same vocabulary, everything else (digits,
symbols, other scripts) by ``tokenizers`` itself. Ids are kept as little-endian
unsigned 32-bit bytes.
"""

from __future__ import annotations

import json
import os

import numpy as np

ID_BYTES = 4
WORD_END = "</w>"
#: Stands for the end of a word where words are merged as bytes; texts with this
#: control character are left to ``tokenizers``.
_END = "\x01"


def byte_of_symbol() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, reversed."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_tokenizer(definition: str):
    """A ``tokenizers`` tokenizer from the JSON text of its file, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Encodes texts piece by piece; ``max_pieces`` bounds its table, which starts anew when full."""

    def __init__(self, definition: str, max_pieces: int):
        import tiktoken

        self.tokenizer = load_tokenizer(definition)
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}
        symbol, ranks = byte_of_symbol(), {}
        special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if token not in special:
                ends = token.endswith(WORD_END) and token != WORD_END
                data = bytes(symbol[c] for c in (token[: -len(WORD_END)] if ends else token))
                ranks[data + _END.encode() * ends] = i
        self.words = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends[[i for data, i in ranks.items() if len(data) > 1 and data.endswith(_END.encode())]] = True
        self.marks = {m: self.whole(m) for m in ",."}

    def whole(self, text: str) -> bytes:
        """The tokenizer's own answer for one text."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.max_pieces:
            self.known.clear()
        split = []
        for text in texts:
            if "<|" not in text:  # special tokens are matched before capitals are folded
                text = text.encode().lower().decode()
            split.append(text.replace("\n", " ").split(" "))
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def _learn(self, pieces: set[str]) -> None:
        known, marks = self.known, self.marks
        stems, marked, plain = set(), [], []
        for w in pieces:  # "word," is "word" and ","
            if w[-1:] in marks and w[-2:-1].isalpha() and w.isascii():
                marked.append(w)
                stems.add(w[:-1])
            else:
                stems.add(w)
        for w in stems:
            if w not in known:
                if w.isalpha() and max(w) < "ɐ" and w.islower() and w == w.lower():
                    plain.append(w)
                else:
                    known[w] = self.whole(w)
        if plain:
            ids = self.words.encode_to_numpy(_END.join(plain) + _END).astype("<u4")
            data, start = ids.tobytes(), 0
            for w, end in zip(plain, ((np.flatnonzero(self.ends[ids]) + 1) * ID_BYTES).tolist(), strict=True):
                known[w] = data[start:end]
                start = end
        for w in marked:
            known[w] = known[w[:-1]] + marks[w[-1]]
