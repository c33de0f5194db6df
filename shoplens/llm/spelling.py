"""Groups spelling variants: each word with the far more frequent word that lies one edit away.

Two words one edit apart agree before the edit or after it. So each word goes to the lists of words
that share its first half or its last half, and only lists are searched. A list longer than
``MOST_ROWS`` is divided again: its words go to lists that agree on half of the part still open too.

A list is sorted and searched for all its words at once. The edit matrix of a word against the list
has a band of three cells a row. Neighbours share the rows of their common prefix, so a row is worked
out once for each range of words with that prefix, and a range is left as soon as its row exceeds
one edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import cut

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MOST_ROWS = 4096  # of one list
BUCKET_ROWS = 1 << 16  # of the lists searched together
AT_ONCE = 1 << 13  # words whose matrices are worked out together


def letter_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), least_chars: int = 5) -> DataFrame:
    """One row (``keep``, word) for each run of Latin letters of at least ``least_chars``, with A-Z lower-cased.

    Texts are searched whole; NULL and empty ones have no words.
    """
    lowered = F.translate(F.col(text), UPPER, LOWER)
    runs = F.regexp_extract_all(lowered, F.lit(rf"[a-zÀ-ÿ]{{{least_chars},}}"), F.lit(0))
    return docs.select(*keep, F.explode(runs).alias("word"))


def _band(words: np.ndarray, size: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows one edit apart within the same list; each pair comes both ways.

    ``words`` holds a row of characters per word, ended by zeros and sorted within each list;
    ``first`` marks where lists begin.
    """
    n = len(words)
    differs = words[1:] != words[:-1]
    shared = np.concatenate([[-1], differs.argmax(1)])
    shared[first] = -1
    begins = np.flatnonzero(first)
    own = np.searchsorted(begins, np.arange(n), "right") - 1
    ends = np.append(begins[1:], n)
    starts = {}
    for start in range(0, n, AT_ONCE):
        word = np.arange(start, min(n, start + AT_ONCE))
        low, high = begins[own[word]], ends[own[word]]
        row = np.repeat(np.array([[2, 0, 1]], np.int8), len(word), 0)
        depth = 0
        while len(word):
            # Each range of words with one prefix falls into ranges with the same next character.
            if depth not in starts:
                starts[depth] = np.append(np.flatnonzero(shared <= depth), n)
            edges = starts[depth]
            at = np.searchsorted(edges, low)
            times = np.searchsorted(edges, high) - at
            of = np.repeat(np.arange(len(word)), times)
            at = np.arange(len(of)) - np.repeat(np.cumsum(times) - times - at, times)
            word, row, low, high = word[of], row[of], edges[at], edges[at + 1]
            char = words[low, depth]
            over = char == 0
            if over.any():
                cell = size[word[over]] - depth + 1
                found = (cell >= 0) & (cell <= 2)
                a, b, cell = word[over][found], low[over][found], cell[found]
                near = row[over][found][np.arange(len(a)), cell] == 1
                yield a[near], b[near]
                word, row, low, high, char = (x[~over] for x in (word, row, low, high, char))
            before = np.minimum(row[:, 1] + 1, row[:, 0] + (words[word, max(depth - 1, 0)] != char))
            level = np.minimum(np.minimum(row[:, 2], before) + 1, row[:, 1] + (words[word, depth] != char))
            after = np.minimum(level + 1, row[:, 2] + (words[word, depth + 1] != char))
            row = np.minimum(np.column_stack([before, level, after]), 2).astype(np.int8)
            going = row.min(1) <= 1
            word, row, low, high = word[going], row[going], low[going], high[going]
            depth += 1


def _search(lists: pa.Table) -> pa.Table:
    """Per word and list: how many of the list's words are near, and the most frequent of them."""
    text = lists["word"].combine_chunks()
    length = pc.utf8_length(text).to_numpy().astype(np.int64)
    codes = np.frombuffer("".join(text.to_pylist()).encode("utf-32-le"), np.uint32)
    offset = np.cumsum(length) - length
    key, n, shorter, begin, end = (lists[c].to_numpy() for c in ("key", "n", "shorter", "begin", "end"))
    rank = pc.rank(text, sort_keys="ascending").to_numpy().astype(np.int64)
    size = (end - begin + length - shorter).astype(np.int64)
    own, other = [], []
    # Words whose open parts are about as long are searched together, so that no row is mostly empty.
    wide = np.ceil(np.log2(end - begin + 1))
    for w in np.unique(wide):
        rows = np.flatnonzero(wide == w)
        column = np.arange(size[rows].max() + 2)
        inside = column < size[rows, None]
        at = np.where(inside, (offset + begin)[rows, None] + column, 0)
        words = np.where(inside, codes[at], 0)
        order = np.lexsort([*words.T[::-1], key[rows]])
        rows, words = rows[order], words[order]
        first = np.concatenate([[True], key[rows][1:] != key[rows][:-1]])
        for a, b in _band(words, size[rows], first):
            long_a, long_b = (length[rows[x]] > shorter[rows[x]] for x in (a, b))
            # Two of the longer words meet in another list, and so does a pair whose edit may as well follow this part.
            agree = (words[a] != words[b]).argmax(1) == np.minimum(size[rows[a]], size[rows[b]])
            once = ~(long_a & long_b) & ~((long_a != long_b) & agree & (end < shorter)[rows[a]])
            own.append(rows[a[once]])
            other.append(rows[b[once]])
    own, other = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (own, other))
    order = np.lexsort([rank[other], -n[other], own])
    own, other = own[order], other[order]
    own, at, count = np.unique(own, return_index=True, return_counts=True)
    best = other[at]
    return pa.table({"word": text.take(pa.array(own)), "n_near": count, "form_n": n[best], "form": text.take(pa.array(best))})


def _lists(open_parts: DataFrame) -> DataFrame:
    """Each word's lists after its open part (begin, end) is halved: words of one list share a key."""
    middle = F.floor((F.col("begin") + F.col("end")) / 2).cast("int")
    halves = F.explode(F.array(F.struct("begin", middle.alias("end")), F.struct(middle.alias("begin"), "end"))).alias("part")
    rows = open_parts.select("word", "n", "shorter", halves).select("word", "n", "shorter", "part.begin", "part.end")
    # What follows the open part, counted from the word's end: a longer word is longer within the part.
    after = F.substring("word", F.char_length("word") - (F.col("shorter") - F.col("end")) + 1, F.char_length("word"))
    return rows.withColumn("key", F.xxhash64("shorter", "begin", "end", F.substring("word", F.lit(1), F.col("begin")), after))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for the words of ``counts`` (word, n) that have any others one edit away.

    ``form`` is the most frequent of those (the first in code-point order of several) and ``form_n``
    its count. Words must be distinct, not NULL and not empty.
    """
    length = F.char_length("word")
    roles = F.explode(F.array(length, length - 1)).alias("shorter")
    rest = _lists(counts.select("word", "n", roles).where("shorter > 0").select("*", F.lit(0).alias("begin"), F.col("shorter").alias("end")))
    lists = None
    while True:
        long = cut(rest.where("end - begin > 1").groupBy("key").count().where(F.col("count") > MOST_ROWS).select("key"))
        short = rest if long.isEmpty() else rest.join(long, "key", "left_anti")
        lists = short if lists is None else lists.unionByName(short)
        if short is rest:
            break
        rest = _lists(rest.join(long, "key", "left_semi"))
    buckets = 1 + 4 * counts.count() // BUCKET_ROWS
    lists = lists.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    found = lists.groupBy("bucket").applyInArrow(_search, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _last(steps: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): where the forms lead. Each round doubles the steps taken."""
    now = cut(steps.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now


def spelling_variants(words: DataFrame, word: str = "word", least_chars: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Each distinct word with its usual form, from one row per occurrence.

    Words of fewer characters or occurrences are left out, as are NULLs. ``form`` is the most
    frequent word one inserted, deleted or replaced character away, if it is at least ``times`` as
    frequent; ``root`` is where following forms ends (the word itself without a form).
    Returns word, form, root, n, n_near (words one edit away) and form_n.
    """
    long_enough = words.select(F.col(word).alias("word")).where(F.char_length("word") >= max(1, least_chars))
    counts = cut(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    near = counts.join(near_words(counts), "word", "left")
    usual = F.col("form_n") >= times * F.col("n")
    form = [F.when(usual, F.col(c)).alias(c) for c in ("form", "form_n")]
    near = cut(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *form))
    roots = _last(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
