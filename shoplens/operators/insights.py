"""Shop insights beyond the shop's own screens: carts, repeat purchases, visits, order flow, API traffic.

Most are aggregations with partial (map-side) combining; per-user facts are reduced to
one row per user before any join, and approximate sketches are used where exact distinct
counts or percentiles would need a full shuffle of raw values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import SUM_MONEY
from shoplens.functions.ranking import last_before, rank_rows
from shoplens.functions.times import epoch_micros, wall_time
from shoplens.operators.baskets import priced_lines
from shoplens.operators.catalog import is_active_product
from shoplens.operators.commands import place_orders
from shoplens.operators.reports import month_of
from shoplens.sources.requests import classify, distinct_requests

AS_OF = dt.datetime(2025, 1, 1)


def abandoned_carts(
    cart: DataFrame, products: DataFrame, orders: DataFrame, as_of: dt.datetime = AS_OF, idle_days: int = 7
) -> DataFrame:
    """Carts idle for ``idle_days`` before ``as_of`` whose owner ordered nothing since.

    One row per cart user: priced line count and value (existing products, current prices),
    the latest line update, and the owner's latest order time (NULL when none).
    """
    lines = priced_lines(cart.select("user_id", "product_id", "quantity", "updated_at"), products)
    carts = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_subtotal").cast(SUM_MONEY).alias("cart_value"),
        F.max("updated_at").alias("last_cart_update"),
    )
    last_order = orders.groupBy("user_id").agg(F.max("created_at").alias("last_order_at"))
    cutoff = wall_time(as_of - dt.timedelta(days=idle_days))
    return (
        carts.join(last_order, "user_id", "left")
        .filter(
            (F.col("last_cart_update") < cutoff)
            & (F.col("last_order_at").isNull() | (F.col("last_order_at") < F.col("last_cart_update")))
        )
        .select("user_id", "line_count", "cart_value", "last_cart_update", "last_order_at")
    )


def repeat_purchase_by_cohort(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Per first-order month: customers, those ordering again within ``window_days``, rate.

    The first and second order of each buyer are found with two partially aggregated minima
    (no per-buyer list is collected), ties on time broken by order id.
    """
    keyed = orders.select("user_id", F.struct("created_at", "id").alias("k"))
    first = keyed.groupBy("user_id").agg(F.min("k").alias("first"))
    second = keyed.join(first, "user_id").filter(F.col("k") > F.col("first")).groupBy("user_id").agg(
        F.min("k").alias("second")
    )
    buyers = first.join(second, "user_id", "left").select(
        month_of(F.col("first.created_at")).alias("cohort"),
        (
            F.col("second").isNotNull()
            & (F.col("second.created_at") <= F.col("first.created_at") + F.expr(f"INTERVAL {int(window_days)} DAYS"))
        ).alias("repeat"),
    )
    return buyers.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("repeat").cast("bigint").alias("repeat_customers"),
    ).withColumn("repeat_rate", F.round(F.col("repeat_customers") / F.col("customers"), 4))


def endpoint_traffic_daily(api_requests: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Per request day and endpoint: requests, replayed copies, unusable bodies, callers, delay.

    ``callers`` is a HyperLogLog++ estimate of distinct signed-in users; ``delay_p50_s`` and
    ``delay_p95_s`` are approximate percentiles of logged_at - requested_at in seconds.
    """
    delay = epoch_micros(F.col("logged_at")) - epoch_micros(F.col("requested_at"))
    rows = classify(api_requests).select(
        "request_id", F.to_date(F.col("requested_at")).alias("day"), "endpoint", "body_ok", "user_id",
        (delay / F.lit(1_000_000.0)).alias("__delay"),
    )
    # One pass over the log: copies are counted while they are dropped, without their bodies.
    distinct = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("__copies"), *[F.any_value(c).alias(c) for c in rows.columns if c != "request_id"]
    )
    agg = distinct.groupBy("day", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("__copies").alias("__copies"),
        F.count_if(~F.col("body_ok")).cast("bigint").alias("bad_bodies"),
        F.approx_count_distinct("user_id", rsd).alias("callers"),
        F.percentile_approx("__delay", [0.5, 0.95], accuracy).alias("__q"),
    )
    return agg.select(
        "day", "endpoint", "requests", (F.col("__copies") - F.col("requests")).alias("replays"), "bad_bodies",
        "callers", F.col("__q")[0].alias("delay_p50_s"), F.col("__q")[1].alias("delay_p95_s"),
    )


def order_flow_times(history: DataFrame) -> DataFrame:
    """Per pair of statuses that follow each other in an order: how often, and how long it takes.

    A history row lasts until its order's next one (by time, then id). ``median_seconds`` and
    ``p90_seconds`` are exact: the shortest duration that half, or nine tenths, of the moves do not
    exceed. Durations are ranked across tasks, as one pair of statuses may hold most moves.
    """
    in_order = Window.partitionBy("order_id").orderBy("created_at", "id")
    began = epoch_micros(F.col("created_at"))
    moves = history.select(
        "id", "order_id", F.col("status").alias("from_status"), F.lead("status").over(in_order).alias("to_status"),
        (F.lead(began).over(in_order) - began).alias("micros"),
    ).filter(F.col("micros").isNotNull())
    pair = ["from_status", "to_status"]
    ranked = rank_rows(moves, [F.asc("micros"), F.asc("id")], pair, name="rank")
    counts = ranked.groupBy(*pair, "order_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*pair).agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("orders")
    )

    def at(tenths: int) -> F.Column:
        reached = F.col("rank") * 10 >= F.col("moves") * tenths
        return (F.min(F.when(reached, F.col("micros"))).cast("decimal(20,0)") / 1_000_000).cast("decimal(20,6)")

    return ranked.join(counts, pair).groupBy(*pair, "moves", "orders").agg(at(5).alias("median_seconds"), at(9).alias("p90_seconds"))


def bought_together(order_items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Per product, the ``n`` active products that share most orders with it, ties by id.

    An order's basket is its set of existing products. Shared baskets are counted per pair before
    anything is ranked, so a best-seller costs as many rows as it has partners, not orders.
    """
    known = products.select(F.col("id").alias("product_id"), is_active_product(F.col("is_active")).alias("active"))
    baskets = order_items.select("order_id", "product_id").distinct().join(known, "product_id")
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    others = baskets.filter("active").select("order_id", F.col("product_id").alias("related_id"))
    pairs = baskets.join(others, "order_id").filter(F.col("product_id") != F.col("related_id"))
    pairs = pairs.groupBy("product_id", "related_id").agg(F.count(F.lit(1)).alias("baskets_together"))
    best = Window.partitionBy("product_id").orderBy(F.desc("baskets_together"), F.asc("related_id"))
    top = pairs.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= n)
    own = sizes.withColumnRenamed("baskets", "product_baskets")
    theirs = sizes.select(F.col("product_id").alias("related_id"), F.col("baskets").alias("related_baskets"))
    return top.join(own, "product_id").join(theirs, "related_id").select(
        "product_id", "position", "related_id", "baskets_together", "product_baskets", "related_baskets"
    )


def shopping_sessions(
    api_requests: DataFrame, cart: DataFrame, products: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    """Visits of signed-in users, and how far each got: cart additions, checkouts, orders placed.

    A request more than ``gap`` after the user's previous one opens a visit. Requests are scanned in
    ranges of (user, time), so a user with very many of them is spread over tasks.
    """
    rows = classify(api_requests.filter(F.col("user_id").isNotNull())).select("request_id", "requested_at", "user_id", "endpoint")
    rows = distinct_requests(rows).withColumn("at", F.struct("requested_at", "request_id"))
    rows = last_before(rows, F.col("requested_at"), "at", ["user_id"], "previous")
    opens = F.col("previous").isNull() | (F.col("requested_at") > F.col("previous") + F.lit(gap))
    opening = rank_rows(rows.filter(opens).select("user_id", "at", "request_id"), [F.asc("at")], ["user_id"], name="opened")
    rows = rows.join(opening.select("request_id", "opened"), "request_id", "left")
    rows = last_before(rows, F.col("opened"), "at", ["user_id"], "running")
    placed = place_orders(api_requests, cart, products)["outcomes"].filter(F.col("code") == 201)
    rows = rows.join(placed.select("request_id", F.lit(True).alias("placed")), "request_id", "left")
    return rows.groupBy("user_id", F.coalesce("opened", "running").alias("session")).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("endpoint") == "cart_add").alias("cart_adds"),
        F.count_if(F.col("endpoint").isin("order_create", "checkout_cash", "checkout_initiate")).alias("checkouts"),
        F.count("placed").alias("orders"),
    )
