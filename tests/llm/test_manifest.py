"""Merkle manifests against a tree built node by node. All documents are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexispark.llm import manifest

DOCS = "doc_id long, lang string, text string, leaf string, grp string, high string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over some digests, and for each the digests beside its path."""
    beside, at, proofs = nodes, list(range(len(nodes))), [[] for _ in nodes]
    while len(beside) > 1:
        for i, p in enumerate(at):
            proofs[i] += [beside[p ^ 1]] if p ^ 1 < len(beside) else []
        beside, at = [h(*beside[i : i + 2]) for i in range(0, len(beside), 2)], [p // 2 for p in at]
    return beside[0], proofs


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    leaves = [(lang, i, h(field(i), field(lang), field(text))) for i, lang, text, *_ in rows]
    groups = {}
    for lang, i, leaf in sorted(leaves, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(lang, []).append((i, leaf))
    trees = [tree([leaf for _, leaf in group]) for group in groups.values()]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted([(i, leaf, subroot, root, h(*proof, *upper)) for group, (subroot, proofs), upper in zip(groups.values(), trees, above)
                   for (i, leaf), proof in zip(group, proofs)], key=str)


def found(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    claim = F.when(F.col("doc_id") % 3 == 0, F.unhex(F.sha2(F.lit("other"), 256)))
    return manifest.manifest(docs, F.col("lang"), leaf, claim, keep_proofs=True).collect()


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_a_tree_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "RANK_ROWS", 20)
    draw = random.Random(levels)
    ids = draw.sample(range(-40, 90), 60) + [-(1 << 63), (1 << 63) - 1, 65_535, 65_536, -65_536, -65_537]
    rows = [(i, draw.choice(["a", "a", "a", "é", "Z", None, ""]), draw.choice(["t", "", None, "ü" * 5000]), "x", "y", "z") for i in ids]
    rows += [(1000, "single", "t", "", "", "")]
    got = found(spark, rows)
    text = sorted([(r.doc_id, *(bytes(r[c]).hex() for c in ("leaf", "subroot", "root", "proof_sha256"))) for r in got], key=str)
    assert text == expected(rows)
    for r in got:
        assert manifest.fold(bytes(r.leaf), bytes(r.proof)) == bytes(r.root)
        assert r.verified == (r.doc_id % 3 != 0) == (bytes(r.folded_root) == bytes(r.root))


def test_rows_without_id_and_repeated_rows_are_leaves(spark):
    rows = [(i % 7, "a", f"t{i % 9}", "", "", "") for i in range(40)] + [(None, "a", f"t{i % 2}", "", "", "") for i in range(5)]
    rows += [(i, "b", "t", "", "", "") for i in range(9)]
    got = found(spark, rows)
    text = sorted([(r.doc_id, *(bytes(r[c]).hex() for c in ("leaf", "subroot", "root", "proof_sha256"))) for r in got], key=str)
    want = expected(rows)
    assert [r[:4] for r in text] == [r[:4] for r in want]
    assert sorted(r[4] for r in text) == sorted(r[4] for r in want)


def test_ranks_in_bitmaps_and_short_lists():
    draw = np.random.default_rng(1)
    for n in (1, 100, 4095, 4096, 30_000, 65_536):
        low = np.sort(draw.choice(65_536, n, replace=False))
        packed = manifest.pack_bits(low)
        assert len(packed) <= 8193 and (manifest.unpack_bits(packed) == low).all()
        assert (manifest.rank(packed, low) == np.arange(n)).all()


def test_empty_table_and_single_document(spark):
    assert found(spark, []) == []
    (row,) = found(spark, [(1, None, None, "", "", "")])
    assert row.leaf == row.root and row.verified and bytes(row.proof_sha256).hex() == h()
