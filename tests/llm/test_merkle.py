"""The manifest against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from boxroll.llm import merkle


def _h(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands left and right of it on each level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, k in zip(proofs, at):
            proof.append((level[k - 1], "") if k % 2 else ("", level[k + 1] if k + 1 < len(level) else ""))
        level = [_h(*level[k : k + 2]) for k in range(0, len(level), 2)]
        at = [k // 2 for k in at]
    return level[0], proofs


def test_row_hash_frames_values(spark):
    row = spark.createDataFrame([(1, "é:", None, "")], "a long, b string, c long, d string")
    found = row.select(merkle.hex_text(merkle.row_hash(*[F.col(c) for c in "abcd"]))).first()[0]
    assert found == _h("1:1", "3:é:", "-", "0:")


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {None: 5, "b": 1, "é": 13, "z": 2}])
def test_every_leaf_is_proven(spark, sizes):
    rows = [(k * 7 % 19, g, f"text {g} {k}", k) for g, n in sizes.items() for k in range(n)]
    rows += rows[:1] * (len(rows) > 1)  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, hash long")
    leaves = docs.repartition(3).withColumn("leaf", merkle.row_hash(F.col("text")))
    found = merkle.manifest(leaves, "lang", "doc_id")
    assert found.columns == [*leaves.columns, "subroot", "root", "proof"]
    folded = found.select("*", merkle.fold(F.col("leaf"), F.col("proof")).alias("to"), merkle.siblings(F.col("proof")).alias("all"))
    if not rows:
        assert not folded.collect()
        return
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    subroots, want = [], []
    for g in groups:
        texts = [t for _, t in sorted((i, t) for i, lang, t, _ in rows if lang == g)]
        root, proofs = _tree([_h(f"{len(t.encode())}:{t}") for t in texts])
        subroots.append(root)
        want += [(t, root, proof, len(subroots) - 1) for t, proof in zip(texts, proofs)]
    root, above = _tree(subroots)
    want = sorted((t, sub, root, "".join(a + b for a, b in proof + above[g])) for t, sub, proof, g in want)
    assert sorted((r.text, r.subroot.hex(), r.root.hex(), r["all"]) for r in folded.collect()) == want
    assert folded.where("to <> root").count() == 0
    assert found.where(merkle.fold(merkle.row_hash(F.lit("x")), F.col("proof")) == F.col("root")).count() == 0
