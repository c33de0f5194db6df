"""Merging customer accounts that belong to one person.

Accounts are linked by equal normalised emails or equal Google ids. Each round gives every account
the smallest id among those it shares a key with, until nothing changes; only accounts that share a
key with another take part, and each round is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import normalise_email
from shoplens.sources.tables import checkpoint_dir


def account_survivors(users: DataFrame) -> DataFrame:
    """(user_id, survivor_id) for each customer account that is merged into one with a lower id."""
    checkpoint_dir(users.sparkSession)
    keys = F.array(
        F.struct(F.lit("email").alias("kind"), normalise_email(F.col("email")).alias("value")),
        F.struct(F.lit("google").alias("kind"), F.col("google_id").alias("value")),
    )
    held = users.filter(F.col("role") == "user").select("id", F.explode(keys).alias("key")).filter(F.col("key.value") != "")
    shared = held.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    held = held.join(shared.select("key"), "key", "left_semi").checkpoint()
    label = held.select("id", F.col("id").alias("survivor_id")).distinct()
    while True:
        least = held.join(label, "id").groupBy("key").agg(F.min("survivor_id").alias("least"))
        following = held.join(least, "key").groupBy("id").agg(F.min("least").alias("survivor_id")).checkpoint()
        if following.join(label, ["id", "survivor_id"], "left_anti").isEmpty():
            return following.filter("survivor_id < id").select(F.col("id").alias("user_id"), "survivor_id")
        label = following


def merge_report(survivors: DataFrame, orders: DataFrame, payments: DataFrame, cart: DataFrame, wishlist: DataFrame) -> DataFrame:
    """Each merged account with the number of its rows that move to the survivor, per table."""
    out = survivors
    for table, name in ((orders, "orders_moved"), (payments, "payments_moved"), (cart, "cart_lines_moved"), (wishlist, "wishlist_rows_moved")):
        out = out.join(table.groupBy("user_id").agg(F.count(F.lit(1)).alias(name)), "user_id", "left").fillna(0, [name])
    return out


def merged_tables(
    survivors: DataFrame, users: DataFrame, orders: DataFrame, payments: DataFrame, cart: DataFrame, wishlist: DataFrame
) -> dict[str, DataFrame]:
    """The next state of each table, with the survivors as owners.

    A survivor's cart holds one line per product, with the quantities added up, and its wishlist
    each product once; the line with the lowest id stays. Other accounts' rows are left as they are.
    """
    kept = survivors.select(F.col("survivor_id").alias("user_id")).distinct()

    def moved(table: DataFrame) -> DataFrame:
        rows = table.join(survivors, "user_id", "left")
        owner = F.coalesce("survivor_id", "user_id").alias("user_id")
        return rows.select(*[owner if c == "user_id" else F.col(c) for c in table.columns])

    def one_per_product(table: DataFrame, **changed: F.Column) -> DataFrame:
        rows = moved(table)
        first = F.min_by(F.struct(*table.columns), F.col("id")).alias("first")
        merged = rows.join(kept, "user_id", "left_semi").groupBy("user_id", "product_id").agg(
            first, *[value.alias(f"new_{name}") for name, value in changed.items()]
        )
        merged = merged.select(*[
            F.col(f"new_{c}").cast(table.schema[c].dataType).alias(c) if c in changed else F.col(f"first.{c}") for c in table.columns
        ])
        return rows.join(kept, "user_id", "left_anti").select(*table.columns).unionByName(merged)

    return {
        "users": users.join(survivors.select(F.col("user_id").alias("id")), "id", "left_anti").select(*users.columns),
        "shop_orders": moved(orders), "payments": moved(payments),
        "cart": one_per_product(cart, quantity=F.sum("quantity"), updated_at=F.max("updated_at")),
        "wishlist": one_per_product(wishlist),
    }
