"""Data-quality operators: load-time promise checks and dangling-reference counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import KEY, NOT_NULL

# Foreign-key-like columns: (table, column, target table). Targets are matched on their id.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("products", "category_id", "categories"),
    ("categories", "parent_id", "categories"),
    ("product_images", "product_id", "products"),
    ("product_reviews", "product_id", "products"),
    ("cart", "product_id", "products"),
    ("wishlist", "product_id", "products"),
    ("order_items", "product_id", "products"),
    ("cart", "user_id", "users"),
    ("wishlist", "user_id", "users"),
    ("shop_orders", "user_id", "users"),
    ("payments", "user_id", "users"),
    ("order_items", "order_id", "shop_orders"),
    ("order_status_history", "order_id", "shop_orders"),
    ("payments", "order_id", "shop_orders"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: rows whose value has no target row, and the distinct such values.

    NULL values, and 0 in categories.parent_id (a root), are not references. Each reference is
    pre-aggregated to (value, row count) before the anti-join, so a value carried by a third
    of the rows costs one row in the join.
    """
    parts = []
    for table, column, target in REFERENCES:
        values = tables[table].select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
        if table == "categories" and column == "parent_id":
            values = values.filter(F.col("v") != 0)
        per_value = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        targets = tables[target].select(F.col("id").alias("v"))
        missing = per_value.join(targets, "v", "left_anti")
        parts.append(missing.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values"),
        ))
    return reduce(DataFrame.unionByName, parts)


def flag_promises(name: str, df: DataFrame) -> DataFrame:
    """The table's rows (request-log copies collapsed) with ``reason``: NULL when accepted.

    Rejected: a NULL key or promised-not-null column, or (outside the request log) a key that
    occurs more than once, every copy. In the request log identical copies of a request are
    collapsed to one row and are not rejects.
    """
    key = KEY[name]
    null_checks = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in NOT_NULL[name]]
    if key not in NOT_NULL[name]:
        null_checks.insert(0, F.when(F.col(key).isNull(), F.lit(f"null {key}")))
    reason = F.coalesce(*null_checks) if null_checks else F.lit(None).cast("string")
    if name == "api_requests":
        rows = df.dropDuplicates()
        flagged = rows.withColumn("reason", reason)
    else:
        # Repeated keys are found by a partially aggregated count, then joined back.
        repeated = (
            df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > 1).select(key, F.lit(True).alias("__dup"))
        )
        flagged = df.join(repeated, key, "left").withColumn(
            "reason", F.coalesce(reason, F.when(F.col("__dup"), F.lit(f"repeated {key}")))
        ).drop("__dup").select(*df.columns, "reason")
    return flagged


def check_promises(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table into accepted rows and rejected rows (with table name and reason)."""
    flagged = flag_promises(name, df)
    accepted = flagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = flagged.filter(F.col("reason").isNotNull()).select(F.lit(name).alias("table_name"), "reason", *df.columns)
    return accepted, rejected


def load_report(flagged: dict[str, DataFrame]) -> DataFrame:
    """Per table: accepted and rejected row counts, in one pass over each flagged table."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count_if(F.col("reason").isNull()).cast("bigint").alias("row_count"),
            F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected_count"),
        )
        for name, df in flagged.items()
    ]
    return reduce(DataFrame.unionByName, parts)
