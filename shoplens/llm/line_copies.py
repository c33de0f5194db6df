"""Dropping lines that repeat an earlier line up to one edit, by a deletion-neighbourhood join.

Leaving out one character at every place gives a line's deletion neighbourhood. Two lines are one
edit apart exactly if they agree without the character at the same place (a replacement), or if one
agrees with the other less one character (an insertion). So each key, the hash of a variant, joins
lines that are copies of each other, and the earliest per key is one minimum: no pairs are made.

Most lines have no such partner. Only places where one can be are tried: an edit leaves one half
of both lines equal, and within the other half all but a small window. Lines that no other line
agrees with outside a window are left out of it, until the windows are short enough for variants.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import cut, small_side

LEAST_CHARS = 1
WINDOW = 24
PARTS = 16


def _without(text: str, start: Column, length: Column) -> Column:
    """Hash of a text less ``length`` characters after the first ``start``."""
    return F.xxhash64(start, F.left(text, start), F.substr(F.col(text), start + length + 1))


def _shared(keys: DataFrame, *kept: str) -> DataFrame:
    """The rows whose ``key`` also belongs to another line."""
    both = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return keys.join(small_side(both.select("key"), 1_000_000), "key").select("node", *kept).distinct()


def _windows(chars: Column, start: Column, length: Column, longer: Column) -> Column:
    """A window of a line's characters, where it stands for the shorter (0) or longer (1) of two lines."""
    return F.struct(start.cast("int").alias("start"), length.cast("int").alias("length"), longer.cast("int").alias("longer"), (chars - longer).cast("int").alias("base"))


def line_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per line that repeats an earlier one: doc_id, text_key, line and its first place.

    ``line`` counts from 0; ``first_doc_id`` and ``first_line`` tell the earliest line, by document
    and line, that it equals or is one edit away from. ``distance`` is 0 or 1. Lines that are
    empty or all white space are not compared, as they only set paragraphs apart. Lines of fewer than
    ``least_chars`` characters only count as copies if they are equal. NULL ids come first; NULL texts
    have no lines.
    """
    split = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
    chars = F.char_length("content")
    lines = split.withColumn("chars", chars).where(F.col("content").rlike(r"\S")).withColumn("node", F.xxhash64("content"))
    place = F.struct("id", "line")
    first = cut(lines.groupBy("node").agg(F.min(place).alias("first")))

    # The half of the shorter line that may hold the edit; the other half is equal in both lines.
    n, zero, one = F.col("chars"), F.lit(0), F.lit(1)
    halves = []
    for longer in (zero, one):
        middle = F.floor((n - longer) / 2)
        halves += [_windows(n, zero, middle, longer), _windows(n, middle, n - longer - middle, longer)]
    keys = [F.xxhash64(w["base"], w["length"], _without("content", w["start"], w["length"] + w["longer"])) for w in halves]
    found = lines.where(F.col("chars") >= least_chars).select("node", F.posexplode(F.array(*keys)).alias("half", "key"))
    found = small_side(_shared(found, "half").groupBy("node").agg(F.collect_set("half").alias("halves")), 500_000)
    texts = lines.join(found, "node").join(first, "node").where(F.col("first").eqNullSafe(place))
    texts = texts.withColumn("ws", F.transform("halves", lambda half: F.get(F.array(*halves), half)))
    texts = cut(texts.select("node", "content", "chars", "ws").dropDuplicates(["node"]))
    open_windows = texts.select("node", F.explode("ws").alias("w"))
    while (open_windows.agg(F.max("w.length")).first()[0] or 0) > WINDOW:
        step = F.greatest(F.lit(WINDOW // 2), F.ceil(F.col("w.length") / PARTS)).cast("int")
        smaller = F.transform(F.sequence(zero, F.greatest(F.col("w.length") - 1, zero), step), lambda i: F.struct(
            (F.col("w.start") + i).alias("start"), F.least(step, F.col("w.length") - i).alias("length"),
            F.col("w.longer").alias("longer"), F.col("w.base").alias("base"),
        ))
        keyed = open_windows.join(texts.select("node", "content"), "node").select("node", "content", F.explode(smaller).alias("w")).select(
            "node", "w", F.xxhash64("w.base", "w.length", _without("content", F.col("w.start"), F.col("w.length") + F.col("w.longer"))).alias("key")
        )
        open_windows = cut(_shared(keyed, "w"))

    # Variants: a replacement is keyed by its place, an insertion by the shorter line as a whole.
    here = open_windows.join(texts.select("node", "content", "chars"), "node")
    places = F.sequence(F.col("w.start"), F.least(F.col("w.start") + F.col("w.length"), F.col("chars") - 1))
    spread = here.select("node", "content", "w.longer", F.explode(places).alias("at"))
    whole = F.xxhash64(F.lit("insertion"), F.concat(F.left("content", F.col("at")), F.substr(F.col("content"), F.col("at") + 2)))
    variants = spread.select("node", F.when(F.col("longer") == 0, _without("content", F.col("at"), one)).otherwise(whole).alias("key"), F.lit(False).alias("itself"), F.col("longer") == 0)
    itself = here.where("w.longer = 0").select("node", F.xxhash64(F.lit("insertion"), "content").alias("key"), F.lit(True).alias("itself"), F.lit(False))
    keyed = cut(variants.union(itself).toDF("node", "key", "itself", "replaced").distinct().join(first, "node"))
    earliest = F.min(F.struct("first", "node"))
    best = keyed.groupBy("key").agg(
        earliest.alias("any"), F.min(F.when(F.col("itself"), F.struct("first", "node"))).alias("short"), F.count("*").alias("n")
    ).where("n > 1")
    # Lines that share a replacement's key are copies of each other. In an insertion's key the shorter
    # line is a copy of any other; two longer ones are only copies of the shorter, if there is one.
    joined = keyed.join(cut(best), "key")
    earlier = F.when(F.col("replaced") | F.col("itself"), F.col("any")).otherwise(F.col("short"))
    near = joined.select("node", "first", earlier.alias("e")).where(F.col("e.first") < F.col("first"))
    near = cut(near.groupBy("node").agg(F.min("e").alias("e")))
    a, b = texts.select("node", "content").alias("a"), texts.select("node", "content").alias("b")
    checked = near.alias("n").join(a, F.col("n.node") == F.col("a.node")).join(b, F.col("n.e.node") == F.col("b.node"))
    checked = checked.where(F.levenshtein("a.content", "b.content", 1) == 1).select("n.node", F.col("n.e.first").alias("near"))

    known = cut(first.join(checked, "node", "left"))
    source = F.coalesce("near", "first")
    dropped = lines.select("id", "text_key", "line", "node").join(known, "node").where(source < F.struct("id", "line"))
    distance = F.when(F.col("near").isNull(), 0).otherwise(1)
    return dropped.select(
        F.col("id").alias(doc_id), "text_key", "line", source["id"].alias("first_doc_id"), source["line"].alias("first_line"), distance.alias("distance")
    )


def drop_line_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents without lines that repeat earlier ones, and how many each lost (``n_dropped``).

    Other columns stay; a NULL text stays NULL. A document that loses all lines has an empty text.
    """
    copies = line_copies(docs, doc_id, text, least_chars)
    gone = copies.groupBy(F.col(doc_id).alias("gone_id"), "text_key").agg(F.collect_set("line").alias("gone"))
    d, g = docs.drop("n_dropped").alias("d"), cut(gone).alias("g")
    rows = d.join(g, F.col(f"d.{doc_id}").eqNullSafe(F.col("g.gone_id")) & (F.xxhash64(F.col(f"d.{text}")) == F.col("g.text_key")), "left")
    kept = F.array_join(F.filter(F.split(F.col(f"d.{text}"), "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    cleaned = F.when(F.col("gone").isNull(), F.col(f"d.{text}")).otherwise(kept)
    return rows.select(*[cleaned.alias(c) if c == text else F.col(f"d.{c}") for c in d.columns], F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))
