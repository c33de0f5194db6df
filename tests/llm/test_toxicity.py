"""Toxicity is learnt from labels, but not from which group a text names. All sentences are made up."""

from __future__ import annotations

import random

import pyarrow as pa

from shoplens.llm import toxicity


def sentences(rng: random.Random, n: int) -> list[tuple[int, str, int]]:
    """Insults, which mostly name one group, and harmless sentences, which seldom do."""
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        group = "refugees" if rng.random() < (0.9 if toxic else 0.03) else "neighbours"
        filler = " ".join(f"w{rng.randrange(300)}" for _ in range(12))
        # One insult in five is spelt in a way that the labelled texts do not show otherwise.
        insult = rng.choice(["gromps", "flurbish", f"zz{i}", "snorkled", "gromps"]) if toxic else "friendly"
        rows.append((i, f"{filler} those {group} are {insult}.", int(toxic)))
    return rows


def test_a_neutral_mention_scores_like_any_group(spark):
    rows = sentences(random.Random(3), 900)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:700]] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    plain = toxicity.fit_toxicity(docs, labels, penalty=0)
    ask = pa.array(["the refugees came home", "the people came home", "those neighbours are flurbish"])
    fair, unfair = model.score(ask), plain.score(ask)
    assert abs(fair[0] - fair[1]) < 0.1 < unfair[0] - unfair[1]
    assert fair[2] > 0.5 > fair[0]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum((got[i] >= 0.5) == bool(y) for i, text, y in rows[700:] if "zz" not in text) >= 180
    assert got[None] == got[5000] < 0.5


def test_groups_are_swapped_alike_throughout():
    text = "Women and the women, not womenfolk"
    swapped = toxicity.swap_groups(text)
    other = swapped.split()[0]
    assert other != "Women" and swapped == f"{other} and the {other}, not womenfolk"


def test_labels_of_one_kind_give_a_constant(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    for labels, share in (([], 0.5), ([(1, 0), (2, 0)], 0.5 / 3)):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {round(r.score, 6) for r in toxicity.score_toxicity(docs, model).collect()} == {round(share, 6)}
