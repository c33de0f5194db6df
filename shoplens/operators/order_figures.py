"""Order figures that add up: revenue per line to the cent, and the backlog of each status per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import SUM_MONEY


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(24,0)")


def order_line_revenue(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order's total spread over its lines, so that any grouping of lines adds up to what was charged.

    A line gets its subtotal and a part of the rest (shipping, a discrepancy) in proportion to the
    subtotals' sizes, equal parts where all are 0. Parts are rounded down to cents; the cents left
    over go to the lines that lost most, the lowest line id first. An order without lines keeps its
    total in one row without a line. Lines of missing orders are left out.
    """
    lines = order_items.select(
        F.col("id").alias("line_id"), "order_id", "product_id", "quantity", _cents(F.col("subtotal")).alias("own")
    )
    charged = orders.select(
        F.col("id").alias("order_id"), "user_id", F.col("created_at").alias("ordered_at"), _cents(F.col("total")).alias("charged")
    )
    order = Window.partitionBy("order_id")
    rows = charged.join(lines, "order_id", "left")
    rows = rows.withColumn("sizes", F.sum(F.abs("own")).over(order)).withColumn("rest", F.col("charged") - F.sum("own").over(order))
    even = F.col("sizes") == 0
    rows = rows.withColumn("weight", F.when(even, F.lit(1)).otherwise(F.abs("own")).cast("decimal(12,0)")).withColumn(
        "weights", F.when(even, F.count("line_id").over(order)).otherwise(F.col("sizes")).cast("decimal(24,0)")
    )
    wanted = F.col("rest").cast("decimal(24,0)") * F.col("weight")
    rows = rows.withColumn("lost", F.pmod(wanted, F.col("weights")))
    rows = rows.withColumn("wanted", wanted - F.col("lost")).withColumn("part", F.expr("wanted div weights"))
    most_lost = order.orderBy(F.desc("lost"), F.asc("line_id"))
    extra = (F.row_number().over(most_lost) <= F.col("rest") - F.sum("part").over(order)).cast("int")
    cents = F.coalesce(F.col("own") + F.col("part") + extra, F.col("charged"))
    category = products.select(F.col("id").alias("product_id"), "category_id")
    return rows.withColumn("revenue", (cents.cast("decimal(24,0)") / 100).cast(SUM_MONEY)).join(category, "product_id", "left").select(
        "order_id", "line_id", "user_id", "ordered_at", "product_id", "category_id", "quantity", "revenue"
    )


def order_backlog_daily(history: DataFrame) -> DataFrame:
    """Orders standing in each status at the end of every day, with those that came and went since the day before.

    An order's status at a day's end is its last one logged by then (by time, then id). Every day
    from the first to the last logged one appears with every status. An order is reduced to one row
    per day first, so one with very many log rows costs no more than it has days.
    """
    at_end = history.groupBy("order_id", F.to_date("created_at").alias("day")).agg(
        F.max(F.struct("created_at", "id", "status"))["status"].alias("status")
    )
    by_day = Window.partitionBy("order_id").orderBy("day")
    moves = at_end.withColumn("before", F.lag("status").over(by_day)).filter(~F.col("status").eqNullSafe(F.col("before")))
    move = F.explode(F.array(
        F.struct(F.col("status").alias("status"), F.lit(1).alias("entered"), F.lit(0).alias("departed")),
        F.struct(F.col("before").alias("status"), F.lit(0).alias("entered"), F.lit(1).alias("departed")),
    ))
    changes = moves.select("day", move.alias("m")).select("day", "m.*").filter(F.col("status").isNotNull())
    changes = changes.groupBy("day", "status").agg(F.sum("entered").alias("entered"), F.sum("departed").alias("departed"))
    span = history.agg(F.to_date(F.min("created_at")).alias("first"), F.to_date(F.max("created_at")).alias("last"))
    calendar = history.select("status").distinct().join(F.broadcast(span)).select(
        F.explode(F.sequence("first", "last")).alias("day"), "status"
    )
    so_far = Window.partitionBy("status").orderBy("day")
    entered, departed = F.coalesce("entered", F.lit(0)), F.coalesce("departed", F.lit(0))
    return calendar.join(changes, ["day", "status"], "left").select(
        "day", "status", F.sum(entered - departed).over(so_far).alias("orders"),
        entered.cast("bigint").alias("entered"), departed.cast("bigint").alias("departed"),
    )
