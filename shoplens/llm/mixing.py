"""Mixing sources to target weights, and dealing the mix out to shards by a splitting tree.

Each source gets a share of the corpus by its weight, at most ``most_passes`` times its own size;
what is over goes to the other sources by weight. A target takes whole passes over the source and
then a part of it, always whole documents. For that part documents stand in a random order in
which long ones are drawn first, in proportion, and short ones fill up, so that the last document
taken hardly matters.

The mix is cut into blocks, slices of a random order of each source's taken documents. A binary
tree over the shards splits the sources' block counts exactly: each node draws its left side's
blocks without replacement, which makes the counts multivariate hypergeometric. A document finds
its shard by walking its block's number down the tree. Every random choice is a hash of the row
and ``seed``, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import cut, small_side

WEIGHTS = (5.0, 2.0, 1.0)
_BITS = 12  # of each of the two digits of a document's place in its source's random order
_DIGIT = 1 << _BITS


def _fraction(*parts: Column | str) -> Column:
    """A hash of the parts as a number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_passes: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources by code point, NULL last, have the weights in turn. Of the sources in order of
    size per weight, those up to the last whose full cap still leaves the rest a share are capped.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(most_passes)))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sources = sources.withColumns({
        "total": F.sum("source_size").over(everything),
        "caps": F.sum("cap").over(upto),
        "open": F.sum("weight").over(everything) - F.sum("weight").over(upto),
    })
    capped = F.col("caps") + F.col("cap") / F.col("weight") * F.col("open") <= F.col("total")
    sources = sources.withColumn("capped", capped)
    level = (F.first("total").over(everything) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)) / F.nullif(
        F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything), F.lit(0.0)
    )
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * level)  # a source of size 0 is capped
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _splitting_tree(sources: DataFrame, depth: int, seed: int) -> DataFrame:
    """Per source, how many of its blocks each inner node of a binary tree sends left (``splits``)."""
    level = sources.groupBy().agg(F.array_sort(F.collect_list(F.struct("number", "blocks"))).alias("s"))
    level = level.select(F.lit(1).alias("node"), F.col("s.blocks").alias("counts"), F.col("s.number").alias("numbers"))
    levels = []
    for _ in range(depth):
        total = "aggregate(counts, 0L, (a, x) -> a + x)"
        # Goes through all blocks of the node: each is drawn with the chance (still to draw) / (blocks left).
        draw = f"""aggregate(sequence(0, size(counts) - 1),
            named_struct('left', {total}, 'due', {total} div 2, 'taken', cast(array() as array<bigint>)),
            (a, s) -> aggregate(if(counts[s] = 0, cast(array() as array<bigint>), sequence(1L, counts[s])),
                named_struct('left', a.left, 'due', a.due, 'taken', 0L),
                (b, i) -> if(shiftrightunsigned(xxhash64({seed}, node, s, i), 11) / {float(1 << 53)}D * b.left < b.due,
                    named_struct('left', b.left - 1, 'due', b.due - 1, 'taken', b.taken + 1),
                    named_struct('left', b.left - 1, 'due', b.due, 'taken', b.taken)),
                b -> named_struct('left', b.left, 'due', b.due, 'taken', array_append(a.taken, b.taken))))"""
        level = cut(level.withColumn("lefts", F.expr(draw)["taken"]))
        levels.append(level.select("node", F.explode(F.arrays_zip("numbers", "lefts")).alias("x")))
        rest = F.zip_with("counts", "lefts", lambda c, t: c - t)
        sides = F.array(F.struct((F.col("node") * 2).alias("node"), F.col("lefts").alias("counts")), F.struct((F.col("node") * 2 + 1).alias("node"), rest.alias("counts")))
        level = level.select(F.explode(sides).alias("side"), "numbers").select("side.node", "side.counts", "numbers")
    if not levels:
        return sources.withColumn("splits", F.expr("cast(array() as array<bigint>)"))
    nodes = levels[0]
    for more in levels[1:]:
        nodes = nodes.union(more)
    splits = nodes.groupBy(F.col("x.numbers").alias("number")).agg(F.array_sort(F.collect_list(F.struct("node", "x.lefts")))["lefts"].alias("splits"))
    return sources.join(splits, "number")


def mix_sources(
    docs: DataFrame,
    size: str,
    doc_id: str = "doc_id",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    most_passes: int = 3,
    shard_size: int = 1 << 22,
    blocks_per_shard: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Add to each row what the mix takes of it.

    source_size (of its source), target (its source's), taken (``size`` times the passes that
    take it) and shards (the shard of each copy taken; empty if none is). ``size`` is a column of
    whole numbers; NULL counts as 0. Rows with the same id and size are drawn alike. Existing
    columns of the added names are replaced.
    """
    docs = docs.drop("source_size", "target", "taken", "shards")
    amount = F.coalesce(F.col(size), F.lit(0)).cast("bigint")
    rows = cut(docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), amount.alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = small_side(source_targets(sources, weights, most_passes))

    def place(id_: Column, amount: Column) -> Column:
        """Where the last, partial pass meets the row: long drawn ones, short ones, other long ones."""
        part = F.try_divide("target", "source_size") % 1
        long = amount * F.col("documents") > F.col("source_size")
        drawn = _fraction(F.lit(seed), F.lit("long"), id_, amount) < part
        tier = F.when(~long, 1).when(drawn, 0).otherwise(2)
        return ((tier + _fraction(F.lit(seed), id_, amount)) * _DIGIT * _DIGIT).cast("bigint")

    r, s = rows.where("size > 0").alias("r"), sources.alias("s")
    placed = r.join(s, F.col("r.source").eqNullSafe(F.col("s.source"))).select(
        "s.source", "r.size", "s.target", "s.source_size", place(F.col("r.id"), F.col("r.size")).alias("place")
    )
    placed = cut(placed.groupBy("source", "target", "source_size", "place").agg(F.sum("size").alias("size")))
    # The place up to which the partial pass reaches is found digit by digit from sums by digit.
    reached = placed.select("source", (F.col("target") % F.col("source_size")).alias("due")).distinct().withColumn("start", F.lit(0).cast("bigint"))
    for width in (_DIGIT, 1):
        p, q = placed.alias("p"), small_side(reached).alias("q")
        inside = F.col("p.place") >= F.col("q.start")
        if width == 1:
            inside &= F.col("p.place") < F.col("q.start") + _DIGIT
        digits = p.join(q, F.col("p.source").eqNullSafe(F.col("q.source")) & inside)
        digits = digits.groupBy("q.source", "q.due", (F.floor(F.col("p.place") / width) * width).alias("start")).agg(F.sum("p.size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("source").orderBy("start")) - F.col("size")
        digits = digits.withColumn("before", before)
        if width > 1:
            inner = digits.where("before <= due").groupBy("source").agg(F.max_by(F.struct(F.col("due") - F.col("before"), "start"), "start").alias("x"))
            reached = inner.select("source", F.col("x.col1").alias("due"), "x.start")
        else:
            taken = F.max(F.when(F.expr("before + size / 2 <= due"), F.col("start")))
            reached = digits.groupBy("source").agg(F.coalesce(taken, F.min("start") - 1).alias("last"))
    blocks = F.greatest(F.lit(1), F.round(F.col("target") * blocks_per_shard / shard_size)).cast("bigint")
    s, q = sources.alias("s"), reached.alias("q")
    plan = s.join(q, F.col("s.source").eqNullSafe(F.col("q.source")), "left").select(
        "s.*", F.coalesce("last", F.lit(-1)).alias("last"), blocks.alias("blocks"),
        F.row_number().over(Window.orderBy(F.col("s.source").asc_nulls_last())).alias("number"),
    )
    plan = cut(plan)
    total = plan.agg(F.sum("target")).first()[0] or 0
    depth = max(0, int(total / shard_size - 1e-9)).bit_length()
    plan = small_side(_splitting_tree(plan, depth, seed).withColumnRenamed("source", "its_source"))

    passes = F.floor(F.try_divide("target", "source_size")).cast("int")
    extra = place(F.col("d.id"), F.col("d.amount")) <= F.col("last")
    copies = F.when(F.col("d.amount") > 0, passes + extra.cast("int")).otherwise(0)
    block = lambda i: F.floor(_fraction(F.lit(seed), F.lit("block"), F.col("id"), F.col("amount"), i) * F.col("blocks"))
    walked = lambda i: F.aggregate(
        F.sequence(F.lit(1), F.lit(depth)) if depth else F.expr("cast(array() as array<int>)"),
        F.struct(F.lit(1).alias("node"), block(i).alias("block")),
        lambda at, _: F.when(
            at["block"] < F.element_at("splits", at["node"]), F.struct((at["node"] * 2).alias("node"), at["block"].alias("block"))
        ).otherwise(F.struct((at["node"] * 2 + 1).alias("node"), (at["block"] - F.element_at("splits", at["node"])).alias("block"))),
        lambda at: at["node"] - (1 << depth),
    )
    # The caller's columns travel in one struct, so that none of their names can clash.
    d = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.col(source).alias("from"), amount.alias("amount")).alias("d")
    joined = d.join(plan.alias("p"), F.col("d.from").eqNullSafe(F.col("p.its_source")), "left").withColumn("copies", copies)
    shards = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))), walked)).otherwise(F.expr("cast(array() as array<int>)"))
    taken = (F.col("amount") * F.col("copies")).alias("taken")
    mixed = joined.select("row", "source_size", "target", taken, shards.alias("shards"))
    return mixed.select("row.*", "source_size", "target", "taken", "shards")


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row once per copy, shard after shard and in random order within them."""
    names = [c for c in mixed.columns if c not in ("source_size", "target", "taken", "shards", "shard")]
    copies = mixed.select(F.struct(*names).alias("row"), F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.col("copy"), *[F.col(f"row.{n}") for n in names if n in ("doc_id", "source")])
    return copies.repartitionByRange("shard", order).sortWithinPartitions("shard", order).select("row.*", "shard")
