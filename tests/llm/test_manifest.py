"""The hash tree against one built plainly in order, on made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.manifest import fold, group_roots, inclusion_proofs, leaf_hash, siblings


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(hashes: list[str]) -> tuple[str, list[str]]:
    """Root and each leaf's siblings, level by level."""
    beside, own = [""] * len(hashes), list(range(len(hashes)))
    while len(hashes) > 1:
        for i, at in enumerate(own):
            run = at // 16 * 16
            beside[i] += "".join(hashes[run:at] + hashes[at + 1 : run + 16])
            own[i] = at // 16
        hashes = [h(*hashes[i : i + 16]) for i in range(0, len(hashes), 16)]
    return hashes[0], beside


def test_proofs_equal_a_tree_built_in_order(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-500, 100_000), 600) + [2**62, -(2**62), 7_000_000_000]
    rows = [(i, rng.choice(["a", "a", "a", "é", "b"]), f"text {i}", "own", "own") for i in ids]
    rows += [(5000, None, None, "", None), (None, "a", "no id", "", None), (None, "a", "no id", "", None)]
    rows += [(77_000, "b", f"same id {k % 30}", "", None) for k in range(40)] + [(9, f"s{k}", "alone", None, None) for k in range(20)]
    # Columns named like the operator's own pass through.
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, hash string, block string")
    df = df.withColumn("leaf", leaf_hash(F.col("doc_id"), F.col("text")))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for i, source, text, *_ in rows:
        leaves.setdefault(source, []).append((i is not None, i or 0, h(part(i), part(text))))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for *_, leaf in sorted(leaves[s])]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    wanted = sorted(
        (str(s), leaf, trees[s][0], h(own + top), root)
        for s, top in zip(order, above) for (*_, leaf), own in zip(sorted(leaves[s]), trees[s][1])
    )
    got = inclusion_proofs(df, "leaf").withColumn("again", fold(F.col("leaf"), F.col("proof"))).withColumn("beside", F.sha2(siblings(F.col("proof")), 256))
    got = got.collect()
    assert sorted((str(r.source), r.leaf, r.subroot, r.beside, r.again) for r in got) == wanted
    assert {r.root for r in got} == {root}
    assert sorted(map(str, [(r.doc_id, r.source, r.text, r.hash, r.block) for r in got])) == sorted(map(str, rows))
    assert [(r.source, r.n_rows, r.subroot) for r in group_roots(df, "leaf").orderBy("position").collect()] == [(s, len(leaves[s]), trees[s][0]) for s in order]


@pytest.mark.parametrize("n", [0, 1])
def test_small_tables(spark, n):
    df = spark.createDataFrame([(3, "a", "x" * 64)][:n], "doc_id long, source string, leaf string")
    got = inclusion_proofs(df, "leaf").collect()
    assert [(r.subroot, r.root, r.proof) for r in got] == [("x" * 64, "x" * 64, [])][:n]
