"""Spelling variants against all pairs of words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shoplens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


@pytest.mark.parametrize("most_rows", [3, 4096])
def test_variants_equal_all_pairs(spark, monkeypatch, most_rows):
    monkeypatch.setattr(spelling, "MOST_ROWS", most_rows)
    rng = random.Random(2)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.choice([1, 4, 5, 6, 9, 40])))
        for _ in range(6):
            i, kind = rng.randrange(len(word) or 1), rng.randrange(3)
            word = word[:i] + ("" if kind == 0 else rng.choice("abü\U0001F600")) + word[i + (kind < 2) :]
            words += [word] * rng.choice([1, 2, 3, 5, 8, 30])
    words += ["aaaaa"] * 4 + ["aaaaaa"] * 9 + ["aaaaaaa"] * 40 + ["x" * 3000] * 3 + ["x" * 3001] * 6
    n = {w: c for w, c in Counter(words).items() if len(w) >= 4 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    df = spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df, least_chars=4, least_count=2).collect()}
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_letter_runs(spark):
    rows = [(1, "Straße ÀBCDEF x1Hello-world_again2"), (2, None), (3, ""), (None, "tiny words only HUGE1word")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in spelling.letter_runs(df).collect()]
    assert got == [(1, "straße"), (1, "Àbcdef"), (1, "hello"), (1, "world"), (1, "again"), (None, "words")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
