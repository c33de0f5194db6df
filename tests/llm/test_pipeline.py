"""The corpus pipeline over small folders: its stages take effect, and odd tables pass through whole."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LABELS, ITEMS = "doc_id long, quality int, toxic int", "item_id string, text string"
# Names that the operators use for columns of their own.
EXTRA = (
    "address", "below", "entry", "n_words", "matches", "its_text", "target", "taken", "shards", "blocks", "last", "count", "score",
    "size", "row", "id", "node", "root", "copies", "number", "splits", "word",
)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def write(spark, folder, documents, labels=(), items=()):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(documents, schema)
    docs = docs.select("*", *[F.concat(F.lit(f"{c} of "), F.col("doc_id")).alias(c) for c in EXTRA])
    for name, df in (("documents", docs), ("labels", spark.createDataFrame(list(labels), LABELS)), ("benchmark", spark.createDataFrame(list(items), ITEMS))):
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_stages_take_effect_and_keep_extra_columns(spark, tmp_path):
    rng = random.Random(6)
    good = [(i, sentence(rng, 60), "en", f"s{i % 3}", 1) for i in range(240)]
    bad = [(1000 + i, " ".join([f"junk{i}"] * 60), "en", "s0", 1) for i in range(80)]
    copies = [(2000 + i, good[i][1], "en", "s1", 1) for i in range(10)]
    items = [sentence(rng, 12) for _ in range(4)]
    leaked = [(3000 + i, f"{sentence(rng, 30)} {text} {sentence(rng, 30)}", "en", "s2", 1) for i, text in enumerate(items)]
    labels = [(d[0], int(d[0] < 1000), 0) for d in good + bad]
    root = write(spark, tmp_path, good + bad + copies + leaked, labels, [(f"i{k}", text) for k, text in enumerate(items)])
    got = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in got}
    # The mix weighs the three equal sources 5 to 2 to 1: all of the first, 3/4 and 3/8 of the others.
    assert kept <= {d[0] for d in good} and {i for i in range(240) if i % 3 == 0} <= kept
    assert abs(len(kept) - (80 + 60 + 30)) <= 2
    assert all(r[c] == f"{c} of {r.doc_id}" for r in got for c in EXTRA)
    assert all(r.shard_bytes <= 32 << 20 for r in got)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 3 + [(1, "", None, "a", 0), (1, "", None, "a", 0), (1, "one word", "en", None, 8)]])
def test_empty_tables_and_odd_rows(spark, tmp_path, rows):
    got = corpus_pipeline.run(spark, write(spark, tmp_path, rows))
    assert {"doc_id", "text", "shard", *EXTRA} <= set(got.columns)
    assert {r.doc_id for r in got.collect()} <= {r[0] for r in rows}
