"""A hash tree over a dataset, with a proof per row that it belongs to the published root.

Rows are leaves, ordered by an integer id within their group (a source, say). A row's place is
found without sorting the rows: each group's ids are packed into bitmaps of 64, a directory holds
the rows before each bitmap, and the bits below an id's own tell the rest. Rows are then dealt to
their places in runs of 16, and each level's runs are hashed into the nodes of the next. The
groups' roots, ordered by group, are the leaves of one more tree.

Rows without an id come first in their group. Rows that repeat an id are leaves of their own, side
by side, ordered by hash. The group NULL is a group like others and comes first. An empty table
has no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ranking import rank_rows, running_sum
from shoplens.llm.tables import cut

FAN = 16
DIGEST = 64  # hexadecimal digits
_STEP = "struct<left:string,right:string>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of a row's values, each as byte count, colon and text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """The hashes in a proof as one text, from the leaf's run up to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _places(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tree, at, of, hash, row) for each row: its group's number, its place there, the group's rows.

    Also returns the groups (tree, group, of).
    """
    rows = rows.select(
        "*", F.shiftright("id", 12).alias("block"), F.coalesce(F.shiftright("id", 6).bitwiseAND(F.lit(63)), F.lit(0)).alias("word")
    )
    bit = F.col("id").bitwiseAND(F.lit(63)).cast("int")
    words = rows.groupBy("group", "block", "word").agg(
        F.coalesce(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)), F.lit(0)).alias("bits"), F.count("*").alias("n")
    )
    earlier = Window.partitionBy("group", "block").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    words = words.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    entry = F.struct("word", F.struct("bits", "before", (F.col("n") > F.bit_count("bits")).alias("repeats")))
    blocks = words.groupBy("group", "block").agg(
        F.map_from_entries(F.collect_list(entry)).alias("words"), F.sum("n").alias("n"), F.bool_or(F.col("n") > F.bit_count("bits")).alias("repeats")
    )
    blocks = running_sum(blocks, F.col("n"), [F.col("block").asc_nulls_first()], ["group"], name="until")
    blocks = cut(blocks)
    groups = rank_rows(blocks.groupBy("group").agg(F.sum("n").alias("of")), [F.col("group").asc_nulls_first()], name="tree")

    b = blocks.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    b = b.select(F.col("group").alias("_group"), F.col("block").alias("_block"), "words", (F.col("until") - F.col("n")).alias("start"), "tree", "of")
    same = F.col("group").eqNullSafe(F.col("_group")) & F.col("block").eqNullSafe(F.col("_block"))
    found = rows.join(b, same).withColumn("own", F.col("words")[F.col("word")])
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))
    first = F.col("start") + F.col("own.before")
    kept = ["tree", "at", "of", "hash", "row"]
    placed = found.withColumn("at", first + F.bit_count(F.col("own.bits").bitwiseAND(below))).where("not own.repeats").select(*kept)
    if not blocks.where("repeats").isEmpty():
        # Bits can't tell rows of one id apart: these few bitmaps' rows are put in order instead.
        ranked = found.where("own.repeats").select("tree", "block", "word", "id", "of", "hash", "row", first.alias("first"))
        ranked = rank_rows(ranked, [F.col("id").asc_nulls_first(), F.col("hash")], ["tree", "block", "word"], name="nth")
        placed = placed.union(ranked.withColumn("at", F.col("first") + F.col("nth") - 1).select(*kept))
    return placed, groups


def _runs(nodes: DataFrame) -> DataFrame:
    """Runs of up to 16 neighbouring nodes, with their hashes in order as one text."""
    slot = F.struct("at", "hash")
    return cut(
        nodes.groupBy("tree", F.floor(F.col("at") / FAN).alias("run")).agg(
            F.first("of").alias("of"), F.array_join(F.array_sort(F.collect_list(slot))["hash"], "").alias("hashes"),
            F.collect_list(F.struct("at", "row")).alias("rows"),
        )
    )


def _climb(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, and (tree, hash) for the node left of each tree."""
    levels = []
    own = F.when(F.col("of") == 1, F.col("hashes")).otherwise(F.sha2("hashes", 256))
    while True:
        levels.append(_runs(nodes))
        most = -(-most // FAN)
        parents = levels[-1].select("tree", F.col("run").alias("at"), F.ceil(F.col("of") / FAN).alias("of"), own.alias("hash"), F.lit(0).alias("row"))
        if most <= 1:
            return levels, parents.select("tree", "hash")
        nodes = parents


def _descend(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Hand the proofs of the trees' roots (tree, subroot, proof) down to the rows of the lowest level."""
    proofs = proofs.withColumn("at", F.lit(0).cast("bigint"))
    for runs in reversed(levels):
        each = runs.withColumnRenamed("run", "at").join(proofs, ["tree", "at"]).withColumn("node", F.explode("rows"))
        skip = (F.col("node.at") % FAN * DIGEST).cast("int")
        step = F.struct(F.substring("hashes", F.lit(1), skip).alias("left"), F.substring("hashes", skip + DIGEST + 1, F.lit(FAN * DIGEST)).alias("right"))
        proof = F.when(F.col("of") == 1, F.col("proof")).otherwise(F.concat(F.array(step), "proof"))
        proofs = each.select("tree", "node.at", "node.row", "subroot", proof.alias("proof"))
    return proofs


def inclusion_proofs(df: DataFrame, leaf: str, group: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``subroot`` (the root of the row's group), ``root`` and ``proof`` to each row.

    ``leaf`` is the column of the rows' hashes (see ``leaf_hash``) and ``key`` that of their integer
    ids. ``fold(leaf, proof)`` gives the root again if, and only if, the row is unchanged. Rows are
    read more than once and must then be the same. Existing columns of the added names are replaced.
    """
    df = df.drop("subroot", "root", "proof")
    rows = df.select(F.col(group).alias("group"), F.col(key).cast("bigint").alias("id"), F.col(leaf).alias("hash"), F.struct("*").alias("row"))
    placed, groups = _places(rows)
    count = groups.agg(F.max("of").alias("most"), F.count("*").alias("groups")).first()
    levels, tops = _climb(placed, count.most or 0)
    upper = tops.select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(count.groups).alias("of"), "hash",
        F.struct("tree", "hash").alias("row"),
    )
    upper, top = _climb(upper, count.groups)
    root = F.lit(top.first().hash if count.groups else None).cast("string")
    start = top.select("tree", F.lit("").alias("subroot"), F.array().cast(f"array<{_STEP}>").alias("proof"))
    proofs = _descend(upper, start).select("row.tree", F.col("row.hash").alias("subroot"), "proof")
    return _descend(levels, proofs).select("row.*", "subroot", root.alias("root"), "proof")


def group_roots(df: DataFrame, leaf: str, group: str = "source", key: str = "doc_id") -> DataFrame:
    """The manifest to publish: each group with its rows and its root, in the order of the top tree."""
    rows = df.select(F.col(group).alias("group"), F.col(key).cast("bigint").alias("id"), F.col(leaf).alias("hash"), F.lit(0).alias("row"))
    placed, groups = _places(rows)
    _, tops = _climb(placed, groups.agg(F.max("of")).first()[0] or 0)
    return groups.join(tops, "tree").select(F.col("tree").alias("position"), F.col("group").alias(group), F.col("of").alias("n_rows"), F.col("hash").alias("subroot"))
