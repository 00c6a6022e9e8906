"""Tokenizing operators against the tokenizers library; packing against its own rules."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from lexispark.llm import bpe, packing, token_counts
from lexispark.llm.batches import text_slices
from pyspark.sql import functions as F


def definition(folder, name):
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def test_byte_pair_ids_equal_the_tokenizer_and_decode_to_the_text(docs_of, odd_texts, tokenizers_dir):
    rules = definition(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(rules)
    docs = docs_of(odd_texts).select("doc_id", bpe.token_ids(F.col("text"), rules, mean_bytes=64).alias("ids"))
    rows = docs.select("doc_id", "ids", bpe.text_of(F.col("ids"), rules).alias("text")).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.text == tokenizer.decode(row.ids, skip_special_tokens=False) == text


def test_repaired_joins_are_exact_at_any_chunk_size(tokenizers_dir):
    rules = definition(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer, draw = Tokenizer.from_str(rules), random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "é", "字", "'s", "1", ".", "!!", "<|endoftext|>", "<|", "\t", " the", "🙂"]
    texts = ["".join(draw.choices(parts, k=draw.choice([1, 50, 600]))) for _ in range(200)]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for mean_bytes in (2, 16, 256):
        encoder = bpe.ChunkEncoder(rules, mean_bytes, max_chunks=100)
        got = [np.frombuffer(x, "<u4").tolist() for part in text_slices(pa.array(texts), 5000) for x in encoder.encode(part)]
        assert got == want


def test_equal_passages_are_cut_alike(tokenizers_dir):
    draw = random.Random(1)
    passage = " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(2000))
    encoder = bpe.ChunkEncoder(definition(tokenizers_dir, "byte_bpe_50k.json"), 256)
    encoder.encode(pa.array([passage], pa.large_string()))
    known = len(encoder.chunks)
    encoder.encode(pa.array(["Another beginning. " + passage], pa.large_string()))
    assert len(encoder.chunks) - known < 0.1 * known


def test_packing_keeps_every_token_once(docs_of, odd_texts, tokenizers_dir):
    rules = definition(tokenizers_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(rules)
    rows = packing.pack(docs_of(odd_texts), rules, capacity=100, end_id=1, keep_ids=True).collect()
    ids, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and zlib.crc32(bytes(r.ids)) == r.ids_crc32
        ids[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(odd_texts)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) == -(-sum(map(len, ids.values())) // 100)


def test_plans_are_as_short_as_the_best_by_trying_all():
    def best(pieces, room):
        pieces = sorted(pieces, reverse=True)
        found = [len(pieces)]

        def place(i, bins):
            if len(bins) >= found[0]:
                return
            if i == len(pieces):
                found[0] = len(bins)
                return
            for j in range(len(bins)):
                if bins[j] + pieces[i] <= room and bins[j] not in bins[:j]:
                    place(i + 1, bins[:j] + [bins[j] + pieces[i]] + bins[j + 1 :])
            place(i + 1, [*bins, pieces[i]])

        place(0, [])
        return found[0]

    draw = random.Random(5)
    longer = 0
    for _ in range(60):
        pieces = [draw.randint(1, 20) for _ in range(draw.randint(1, 11))]
        plan = packing.plan_sequences({n: pieces.count(n) for n in set(pieces)}, 20)
        assert sorted(n for times, c in plan for n in c * times) == sorted(pieces)
        assert all(sum(c) <= 20 for _, c in plan)
        longer += sum(times for times, _ in plan) - best(pieces, 20)
    assert longer <= 2  # filling one sequence after another is nearly always best
    assert packing.plan_sequences({}, 20) == []


def test_unigram_counts_equal_the_tokenizer(docs_of, odd_texts, tokenizers_dir):
    byte_pieces = token_counts.read_vocabulary(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    ties = [("<unk>", 0.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁", -1.0), ("▁a", -2.0), ("c", -1.0), ("bc", -2.0)]
    texts = [*odd_texts, "abc ab bca abab", "cab zz zab"]
    for pieces, has_bytes in ((byte_pieces, True), (ties, False)):
        tokenizer = Tokenizer(models.Unigram(pieces, 0, has_bytes))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", True)
        rows = token_counts.count_tokens(docs_of(texts), pieces).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {i: len(tokenizer.encode(t or "").ids) for i, t in enumerate(texts)}


def test_empty_tables_give_no_rows(docs_of, tokenizers_dir):
    none = docs_of(["x"]).filter("doc_id < 0")
    assert packing.pack(none, definition(tokenizers_dir, "word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(none, [("<unk>", 0.0), ("a", -1.0)]).count() == 0
    assert none.select(bpe.token_ids(F.col("text"), definition(tokenizers_dir, "byte_bpe_50k.json"))).count() == 0
