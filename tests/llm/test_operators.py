"""Each corpus operator against a plain version of its rule, on small made-up rows with odd cases."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplens.llm import class_model, decontaminate, line_copies, mixing, near_copies, quality, sharding, similar_vectors, token_counts, url_rules

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def reach(ids: dict, linked) -> dict:
    """The smallest id that links reach, by plain search."""
    root = dict(ids)
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    parts = ["the", "ing", "'s", "'re", "'", "'LL", " ", "  ", "\n", "\t", "\u00a0", "é", "日本", "123", "²", "!!", "<|endoftext|>", "\U0001F600", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += ["a" * 5000, " " * 700, "\n" * 50 + "x", "x'"]
    df = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").withColumnRenamed("doc_id", "n")
    got = {r.n: r.n_tokens for r in token_counts.count_tokens(df, path).collect()}
    wanted = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert got == {None: 0, **dict(enumerate(wanted))}


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        base = prose(rng, rng.choice([6, 40, 120, 300])).split()
        for _ in range(rng.randint(1, 8)):
            changed = [f"x{rng.randrange(9999)}" if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            texts.append(rng.choice([" ", "\n"]).join(changed))
    texts += ["", None, "one two", "ONE two", "one two", " \t "]
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    sets = {}
    for i, text in rows:
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = reach({i: i for i in sets}, linked)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(df).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert {r.doc_id for r in near_copies.drop_near_copies(df.union(df)).collect()} == set(root.values())


def test_near_copies_are_found_at_lower_thresholds(spark):
    rows = []
    for i in range(60):  # pairs that share 66 of 130 shingles
        words = [f"p{i}w{k}" for k in range(102)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:70], *(f"q{i}w{k}" for k in range(32))]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(df, percent=50).collect()}
    assert got == {i: i - i % 2 for i in range(120)}


def test_a_large_family_is_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    rng = random.Random(3)
    base = prose(rng, 200).split()
    texts = [" ".join([*base[:k], f"y{k}", *base[k + 1 :]]) for k in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copy_groups(df).collect()} == {0}


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16))
    x = np.concatenate([x, x[:60] + rng.normal(size=(60, 16)) * 0.2, x[:5], np.zeros((1, 16))]).astype(np.float32)
    rows = [(i + 10, v.tolist()) for i, v in enumerate(x)] + [(1, None), (2, [float("nan")] * 16), (3, [None] * 16), (4, [])]
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.maximum(np.linalg.norm(x.astype(float), axis=1, keepdims=True), 1e-30)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = reach({i: i for i in got}, [(int(a) + 10, int(b) + 10) for a, b in np.argwhere(near)])
    counts = {i + 10: int(n) for i, n in enumerate(near.sum(1))}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (counts.get(i, 0), root[i], root[i] == i) for i in got}


def test_a_dense_topic_that_varies_in_few_directions_keeps_all_links(spark):
    rng = np.random.default_rng(12)
    topic = rng.normal(size=64) + 4 * rng.normal(size=(2000, 3)) @ rng.normal(size=(3, 64)) / 8
    x = np.concatenate([topic, rng.normal(size=(4000, 64))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in similar_vectors.similar_vectors(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert got == {i: int(n) - 1 for i, n in enumerate((unit @ unit.T >= 0.95).sum(1))}


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(1, 400)) for i in range(3000)] + [(9000, "d", 0), (9001, "b", None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), "size", shard_size=1 << 16)
    got = mixed.collect()
    assert sorted(got, key=str) == sorted(mixed.collect(), key=str) and len(got) == len(rows)
    sizes = {s: sum(r[2] or 0 for r in rows if r[1] == s) for s in ("a", "b", "c", "d", None)}
    targets, left, weights = {}, sum(sizes.values()), {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    while weights:  # cap the sources above their limit, share the rest again
        level = left / sum(weights.values())
        over = [s for s, w in weights.items() if w * level > 3 * sizes[s]] or list(weights)
        capped = any(w * level > 3 * sizes[s] for s, w in weights.items())
        for s in over:
            targets[s] = 3 * sizes[s] if capped else weights[s] * level
        left -= sum(targets[s] for s in over)
        weights = {s: w for s, w in weights.items() if s not in over}
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert all(r.target == pytest.approx(target) and r.taken <= 3 * (r.size or 0) for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 200
    assert all(len(r.shards) * (r.size or 0) == r.taken for r in got)
    per_shard = Counter()
    for r in got:
        for shard in r.shards:
            per_shard[shard] += r.size
    assert len(per_shard) > 4 and max(per_shard.values()) < 2 * min(per_shard.values())


def test_line_copies_equal_brute_force(spark):
    rng = random.Random(6)
    base = ["".join(rng.choice("abcd ef") for _ in range(rng.randint(20, 90))) for _ in range(30)]

    def edited(line: str) -> str:
        i, kind = rng.randrange(len(line)), rng.randrange(3)
        return line[:i] + ("" if kind == 0 else "z") + line[i + (kind < 2) :]

    rows = []
    for i in range(40):
        lines = [rng.choice(base) for _ in range(rng.randint(1, 6))]
        rows.append((i, "\n".join(edited(x) if rng.random() < 0.6 else x for x in lines)))
    rows += [(100, None), (101, ""), (102, "short\nshort"), (103, "Home\n\n \t\nMenu\n\n \t\nHome\nHomes"), (104, "a\nb\nab\nba\n\u00e9\nMen")]
    # Made-up template lines whose numbers are often two edits apart but share a shortened form.
    rows += [(200 + i, f"This is the page with number {n}") for i, n in enumerate([110, 100, 101, 2010, 2100, 1020, 1200, 1002, 1012])]

    def one_edit(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a == b or len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]

    lines = [((i, k), x) for i, t in rows for k, x in enumerate((t or "").split("\n")) if x.strip()]
    wanted = {}
    for at, line in lines:
        if earlier := [other for other, x in lines if other < at and one_edit(line, x)]:
            wanted[at] = min(earlier)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in line_copies.line_copies(df).collect()} == wanted
    equal = {(r.doc_id, r.line) for r in line_copies.line_copies(df.where("doc_id in (102, 103)"), least_chars=20).collect()}
    assert equal == {(102, 1), (103, 6)}
    cleaned = {r.doc_id: r.text for r in line_copies.drop_line_copies(df).collect()}
    assert cleaned == {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in wanted) for i, t in rows}


def test_surroundings_of_words_are_shuffled_once(spark):
    texts = spark.createDataFrame([("a b a c a",), ("b a d a",)], "text string")
    word = next(class_model.tokens(pa.array(["a"])))[1][:1]
    seed = class_model.ClassModel(word, np.array([5]), np.array([0]), np.zeros((0, 0)), np.zeros(0), 0, 0)
    joined = class_model._join_classes(texts, seed, np.zeros((3, 2)), 2)
    assert sorted(r.n for r in joined.collect()) == [1, 1, 2, 2]  # c, d, b and the ends
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def test_the_class_model_beats_word_frequencies_and_sums_to_one(spark):
    rng = random.Random(7)
    texts = [" ".join(f"{'ab'[i % 2]}{min(int(rng.expovariate(0.1)), 60)}" for _ in range(60)) for i in range(300)]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    model, counts = class_model.fit_classes(df.where("doc_id < 200"), classes=6, most_clustered=40, most_known=50)
    odd = spark.createDataFrame([(900, None), (901, "unseen a1")], "doc_id long, text string")
    got = {r.doc_id: r for r in class_model.score_texts(df.union(odd), model, counts).collect()}
    seen = Counter(w for t in texts[:200] for w in [*t.split(), None])
    total = sum(seen.values())
    for i, text in [*enumerate(texts), (900, ""), (901, "unseen a1")]:
        words = [*text.split(), None]
        wanted = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert got[i].base_score == pytest.approx(wanted)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in seen for w in words), total)
    assert sum(got[i].score - got[i].base_score for i in range(200, 300)) > 0
    assert np.allclose((10**model.transitions).sum(1), 1)
    both = class_model.score_by_own_model(df.selectExpr("*", "doc_id < 200 as learn"), "learn", classes=6, most_clustered=40, most_known=50)
    assert {r.doc_id: r.score for r in both.collect()} == pytest.approx({i: got[i].score for i in range(300)})


def test_words_beyond_the_clustered_ones_have_classes(spark):
    rng = random.Random(13)
    texts = [" ".join(f"{side} {side}{rng.randrange(300)}" for side in rng.choices("pq", k=30)) for _ in range(200)]
    df = spark.createDataFrame([*enumerate(texts), (500, "p unseen q")], "doc_id long, text string")
    model, counts = class_model.fit_classes(df.where("doc_id < 200"), classes=4, most_clustered=12, most_known=50)
    table = {r.word: (r.n, r["class"]) for r in counts.collect()}

    def numbers(text: str) -> list[int]:
        return [w for _, words, _ in class_model.tokens(pa.array([text])) for w in words.view(np.int64).tolist()]

    seen = Counter(w for text in texts for w in numbers(text))
    assert {w: n for w, (n, _) in table.items()} == seen
    joint, places = np.zeros((5, 4)), np.ones(4)
    for n, own in table.values():
        places[own] += n + 1
    for text in texts:
        own = [table[w][1] for w in numbers(text)]
        np.add.at(joint, ([4, *own[:-1]], own), 1)
    share = (joint.sum(0) + 1) / (joint.sum() + 4)
    chance = (joint + class_model.SMOOTHING * share) / (joint.sum(1, keepdims=True) + class_model.SMOOTHING)
    assert np.allclose(10**model.transitions, chance)
    got = {r.doc_id: r for r in class_model.score_texts(df, model, counts).collect()}
    for i, text in [*enumerate(texts), (500, "p unseen q")]:
        wanted, last = 0.0, 4
        for w in numbers(text):
            n, own = table.get(w, (0, None))
            wanted += math.log10((chance[last] / places).sum() if own is None else chance[last, own] * (n + 1) / places[own])
            last = last if own is None else own
        assert got[i].score == pytest.approx(wanted)
    # Each rare word follows only one of two words, which its class tells.
    sides = [{table[numbers(f"{side}{i}")[0]][1] for i in range(300) if numbers(f"{side}{i}")[0] in table} for side in "pq"]
    assert not sides[0] & sides[1]


def test_url_rules(spark):
    rules = [url_rules.site_rule(p, v) for p, v in (("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"))]
    cases = [
        ("http://a.NET/x?y", "a.net", "/x", "net/", "block"), ("https://www.example.net/en/1#t", "www.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"), ("http://x.org/FR/1", "x.org", "/FR/1", None, "allow"),
        ("http://x.net", "x.net", "", None, "allow"), ("no address", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("a://x.org/fr/?u=http://b.net/", "x.org", "/fr/", "org/fr/", "allow"),
    ]
    df = spark.createDataFrame([(i, c[0], "own") for i, c in enumerate(cases)], "page_id long, url string, rule string")
    got = {r.page_id: (r.url, r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df, rules).collect()}
    assert got == dict(enumerate(cases))


def test_quality_is_learnt(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 80) if i % 3 else " ".join([f"w{i}"] * 80), i % 3 > 0) for i in range(600)]
    df = spark.createDataFrame([r[:2] for r in rows] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows[:400]] + [(1, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score_quality(df, quality.fit_quality(df, labels)).collect()}
    assert all((got[i] >= 0.7) == good for i, _, good in rows[400:]) and 0 <= got[None] <= 1


def test_passages_equal_brute_force(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, rng.choice([3, 9, 10, 30]), 60)) for i in range(12)] + [(50, None), (51, "")]
    texts = []
    for _ in range(60):
        own = prose(rng, 50, 60).split()
        words = rng.choice(items[:12])[1].split()
        cut = rng.randint(0, len(words))
        texts.append(" ".join([*own[:20], *words[cut // 2 :], *own[20:]]) + rng.choice(["", "!", " W1"]))
    texts += [None, "", "w1"]
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    wanted = {}
    for i, text in enumerate(texts):
        words, hit, found = find(text), set(), set()
        for item, passage in items:
            own = find(passage)
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= {*range(k, k + size)}
                    found.add(str(item))
        wanted[i] = len(words), len(hit), found
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    result = decontaminate.find_passages(df, bench).withColumn("hit", decontaminate.words_hit())
    assert {r.doc_id: (r.n_words, r.hit, {m.item_id for m in r.matches}) for r in result.collect()} == wanted
    kept = {r.doc_id for r in decontaminate.decontaminate(df, bench).collect()}
    assert kept == {i for i, w in wanted.items() if not w[1]}


def test_shards_keep_their_limit(spark, tmp_path):
    rows = [(i, 10 + i % 90) for i in range(3000)] + [(7, 50)] * 400 + [(None, 5)] * 300 + [(5000, 9000), (5001, None)]
    path = str(tmp_path / "rows")
    spark.createDataFrame(rows, "doc_id long, size long").write.parquet(path)
    got = sharding.assign_shards(spark.read.parquet(path), "size", 4000).collect()
    sums, counts = Counter(), Counter()
    for r in got:
        sums[r.shard] += r.size or 0
        counts[r.shard] += 1
    assert len(got) == len(rows) and all(sums[r.shard] == r.shard_bytes for r in got)
    assert all(total <= 4000 or counts[s] == 1 for s, total in sums.items())
    names = sorted(sums)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
