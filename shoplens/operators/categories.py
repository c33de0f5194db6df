"""Category reads: parent names, the flattened tree, product counts, sales rolled up the tree.

The adjacency list is walked top-down from the roots one level per step (a join of the
frontier with its children), so cycles and nodes under missing parents are never reached.
Each node has one parent, so every node is reached at most once; the walk ends when a level
is empty, with no depth limit. Roll-ups explode each node's root path and aggregate, so a
category's totals include all of its descendants in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import SUM_MONEY, sum_money, zero_money
from shoplens.functions.ranking import rank_rows
from shoplens.operators.catalog import is_active_product
from shoplens.sources.tables import checkpoint_dir


def is_root(parent_id) -> F.Column:
    return parent_id.isNull() | (parent_id == 0)


def with_parent_name(categories: DataFrame) -> DataFrame:
    parents = categories.select(F.col("id").alias("__pid"), F.col("name").alias("parent_name"))
    return categories.join(parents, categories["parent_id"] == parents["__pid"], "left").drop("__pid")


def categories_with_parent(categories: DataFrame) -> DataFrame:
    """Every category with its parent's name, positioned by parent id (NULL first), name, id."""
    rows = with_parent_name(categories.select("id", "name", "slug", "parent_id"))
    rows = rows.withColumn("parent_name", F.when(~is_root(F.col("parent_id")), F.col("parent_name")))
    order = [F.asc_nulls_first("parent_id"), F.asc("name"), F.asc("id")]
    return rank_rows(rows, order).select("id", "name", "slug", "parent_id", "parent_name", "position")


def category_tree(categories: DataFrame) -> DataFrame:
    """Categories reachable from a root: root_id, depth, path from the root, ordered child ids."""
    checkpoint_dir(categories.sparkSession)
    nodes = categories.select("id", "name", "parent_id")
    level = nodes.filter(is_root(F.col("parent_id"))).select(
        "id", "name", "parent_id", F.col("id").alias("root_id"), F.lit(0).alias("depth"),
        F.array(F.col("id")).alias("path"),
    )
    levels = [level]
    depth = 0
    while True:
        depth += 1
        frontier = level.select(
            F.col("id").alias("__fid"), F.col("root_id").alias("__root"), F.col("path").alias("__path")
        )
        level = nodes.join(frontier, nodes["parent_id"] == frontier["__fid"], "inner").select(
            "id", "name", "parent_id", F.col("__root").alias("root_id"), F.lit(depth).alias("depth"),
            F.concat(F.col("__path"), F.array(F.col("id"))).alias("path"),
        )
        # Each level is written once, so the next level and the emptiness check do not
        # recompute the walk from the roots.
        level = level.checkpoint()
        if level.isEmpty():
            break
        levels.append(level)
    tree = levels[0]
    for lv in levels[1:]:
        tree = tree.unionByName(lv)
    children = tree.filter(F.col("depth") > 0).groupBy(F.col("parent_id").alias("__p")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("name", "id"))), lambda s: s["id"]).alias("child_ids")
    )
    return tree.join(children, tree["id"] == children["__p"], "left").select(
        "id", "name", "parent_id", "root_id", F.col("depth").cast("int").alias("depth"), "path",
        F.coalesce("child_ids", F.array().cast("array<bigint>")).alias("child_ids"),
    )


def category_product_counts(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Active products directly in each category (children not added), zeros kept."""
    counts = (
        products.filter(is_active_product(F.col("is_active")) & F.col("category_id").isNotNull())
        .groupBy(F.col("category_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    rows = with_parent_name(categories.select("id", "name", "parent_id"))
    return rows.join(counts, "id", "left").select(
        "id", "name", "parent_id", F.when(~is_root(F.col("parent_id")), F.col("parent_name")).alias("parent_name"),
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
    )


def category_sales_rollup(categories: DataFrame, products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units and revenue of order lines per category, own and including all descendants."""
    tree = category_tree(categories)
    # Lines are summed per product before the join, so a best-seller is one row of it.
    sold = order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), sum_money(F.col("subtotal")).alias("revenue")
    )
    categorised = products.filter(F.col("category_id").isNotNull()).select(F.col("id").alias("product_id"), "category_id")
    own = sold.join(categorised, "product_id").groupBy(F.col("category_id").alias("id")).agg(
        F.sum("units").cast("bigint").alias("own_units"), F.sum("revenue").cast(SUM_MONEY).alias("own_revenue")
    )
    tree_own = tree.select("id", "name", "depth", "path").join(own, "id", "left").select(
        "id", "name", "depth", "path",
        F.coalesce("own_units", F.lit(0)).cast("bigint").alias("own_units"),
        zero_money(F.col("own_revenue")).alias("own_revenue"),
    )
    totals = (
        tree_own.select(F.explode("path").alias("ancestor"), "own_units", "own_revenue")
        .groupBy(F.col("ancestor").alias("id"))
        .agg(F.sum("own_units").cast("bigint").alias("total_units"),
             F.sum("own_revenue").cast(SUM_MONEY).alias("total_revenue"))
    )
    return tree_own.join(totals, "id", "inner").select(
        "id", "name", "depth", "own_units", "own_revenue", "total_units", "total_revenue"
    )
