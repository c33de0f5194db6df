"""Dashboard figures: counts, revenue, monthly series, ranked lists, approximate stats.

Every scalar figure is one aggregate pass; lists are distributed top-k (``orderBy.limit``)
whose size is a parameter, folded into arrays only after the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import SUM_MONEY, line_amount, sum_money, zero_money

# The order statuses the shop writes, plus the legacy 'completed'.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "completed")

MONTH_FORMAT = "yyyy-MM"


def is_revenue_order(orders_status: Column, payment_status: Column) -> Column:
    """Orders the admin dashboard counts as revenue: completed, or paid whatever the status."""
    return F.coalesce((orders_status == "completed") | (payment_status == "paid"), F.lit(False))


def month_of(ts: Column) -> Column:
    return F.date_format(ts, MONTH_FORMAT)


def entity_counts(users: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Customers (role 'user'), all orders and all products, as one row."""
    u = users.agg(F.count_if(F.col("role") == "user").cast("bigint").alias("total_users"))
    o = orders.agg(F.count(F.lit(1)).alias("total_orders"))
    p = products.agg(F.count(F.lit(1)).alias("total_products"))
    return u.crossJoin(o).crossJoin(p)


def recognised_revenue(orders: DataFrame) -> DataFrame:
    """Sum of total over revenue orders, 0.00 when there are none."""
    rev = F.sum(F.when(is_revenue_order(F.col("status"), F.col("payment_status")), F.col("total")))
    return orders.agg(zero_money(rev).alias("revenue"))


def gross_revenue(orders: DataFrame) -> DataFrame:
    """Sum of total over every order, 0.00 for an empty table."""
    return orders.agg(zero_money(F.sum("total")).alias("revenue"))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Order count per status; the shop's statuses are always present, zeros kept."""
    spark = orders.sparkSession
    known = spark.createDataFrame([(s,) for s in ORDER_STATUSES], "status string")
    counts = orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
    return (
        known.join(counts, "status", "full_outer")
        .select("status", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
    )


def _latest_months(monthly: DataFrame, months: int) -> DataFrame:
    return monthly.orderBy(F.desc("month")).limit(months)


def sales_by_month(orders: DataFrame, months: int = 12) -> DataFrame:
    """Revenue orders per creation month, for the latest ``months`` months that have any."""
    monthly = (
        orders.filter(is_revenue_order(F.col("status"), F.col("payment_status")))
        .groupBy(month_of(F.col("created_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("order_count"), sum_money(F.col("total")).alias("total_revenue"))
    )
    return _latest_months(monthly, months)


def user_growth(users: DataFrame, months: int = 12) -> DataFrame:
    """New customers per sign-up month, latest ``months`` months with any."""
    monthly = (
        users.filter(F.col("role") == "user")
        .groupBy(month_of(F.col("created_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return _latest_months(monthly, months)


RECENT_ORDER_FIELDS = ("id", "user_id", "total", "status", "payment_status", "created_at")
BUYER_FIELDS = ("first_name", "last_name", "email")


def recent_orders(orders: DataFrame, users: DataFrame, n: int = 10, keep_orphans: bool = True) -> DataFrame:
    """The newest ``n`` orders (created_at desc, id asc) with the buyer's name and email.

    With ``keep_orphans`` false, orders of missing users are removed before ranking.
    """
    candidates = orders.select(*RECENT_ORDER_FIELDS)
    buyers = users.select(F.col("id").alias("user_id"), *BUYER_FIELDS)
    if not keep_orphans:
        candidates = candidates.join(buyers.select("user_id"), "user_id", "left_semi")
    order = [F.desc("created_at"), F.asc("id")]
    top = candidates.orderBy(*order).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    # The top-n side holds at most n rows, so the join is planned as a broadcast of it.
    return (
        ranked.join(buyers, "user_id", "left")
        .select("position", *RECENT_ORDER_FIELDS, *BUYER_FIELDS)
    )


def product_sales(order_items: DataFrame) -> DataFrame:
    """Per product id: order line count, units and revenue at the prices paid.

    Partial aggregation before the shuffle keeps a best-selling product (a large share of all
    lines) from landing whole in one task.
    """
    return order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_sold"),
        sum_money(line_amount(F.col("price"), F.col("quantity"))).alias("total_revenue"),
    )


def top_products(products: DataFrame, order_items: DataFrame, n: int = 5) -> DataFrame:
    """Products ranked by units sold (unsold last), ties by id; the first ``n``."""
    sales = product_sales(order_items)
    ranked = (
        products.select("id", "name", "price")
        .join(sales.withColumnRenamed("product_id", "id"), "id", "left")
        .select(
            "id", "name", "price",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            "total_sold", "total_revenue",
        )
    )
    order = [F.desc_nulls_last("total_sold"), F.asc("id")]
    top = ranked.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "id", "name", "price", "order_count", "total_sold", "total_revenue",
    )


def low_stock(products: DataFrame, threshold: int = 5, n: int = 10) -> DataFrame:
    """The ``n`` products with the least stock at or under ``threshold``, ties by id."""
    order = [F.asc("stock"), F.asc("id")]
    top = products.filter(F.col("stock") <= threshold).select("id", "name", "stock", "price").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "id", "name", "stock", "price")


def _as_array(rows: DataFrame, fields: list[str], sort_key: str, alias: str, descending: bool = False) -> DataFrame:
    """Fold a bounded ranked list into one array column, in ``sort_key`` order."""
    packed = F.struct(F.col(sort_key).alias("__k"), *[F.col(f) for f in fields])
    ordered = F.sort_array(F.collect_list(packed), asc=not descending)
    arr = F.transform(ordered, lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return rows.agg(arr.alias(alias))


def order_dashboard(orders: DataFrame, users: DataFrame, recent: int = 10) -> DataFrame:
    """Order counts, gross revenue and the newest orders (orphans kept), as one row."""
    figures = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        zero_money(F.sum("total")).alias("total_revenue"),
        F.count_if(F.col("status") == "pending").cast("bigint").alias("pending_orders"),
        F.count_if(F.col("status") == "shipped").cast("bigint").alias("shipped_orders"),
        F.count_if(F.col("status") == "delivered").cast("bigint").alias("delivered_orders"),
    )
    fields = list(RECENT_ORDER_FIELDS + BUYER_FIELDS)
    lst = _as_array(recent_orders(orders, users, recent, keep_orphans=True), fields, "position", "recent_orders")
    return figures.crossJoin(lst)


def admin_dashboard(
    users: DataFrame, orders: DataFrame, products: DataFrame, order_items: DataFrame,
    recent: int = 10, top: int = 5, months: int = 12, stock_threshold: int = 5,
) -> DataFrame:
    """Headline counts, recognised revenue, pending count and five ranked lists, as one row."""
    counts = entity_counts(users, orders, products)
    money = orders.agg(
        zero_money(F.sum(F.when(is_revenue_order(F.col("status"), F.col("payment_status")), F.col("total")))).alias("total_revenue"),
        F.count_if(F.col("status") == "pending").cast("bigint").alias("pending_orders"),
    )
    lists = [
        _as_array(recent_orders(orders, users, recent, keep_orphans=False),
                  list(RECENT_ORDER_FIELDS + BUYER_FIELDS), "position", "recent_orders"),
        _as_array(top_products(products, order_items, top),
                  ["id", "name", "price", "order_count", "total_sold", "total_revenue"], "position", "top_products"),
        _as_array(sales_by_month(orders, months), ["month", "order_count", "total_revenue"], "month",
                  "sales_by_month", descending=True),
        _as_array(user_growth(users, months), ["month", "new_users"], "month", "user_growth", descending=True),
        _as_array(low_stock(products, stock_threshold), ["id", "name", "stock", "price"], "position", "low_stock"),
    ]
    row = counts.crossJoin(money)
    for lst in lists:
        row = row.crossJoin(lst)
    return row


def approx_distinct_buyers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order month: exact order count and a HyperLogLog++ estimate of distinct buyers.

    The sketch is merged map-side, so the estimate costs one small shuffle whatever the table
    size; the estimate never exceeds the month's order count.
    """
    return orders.groupBy(month_of(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.approx_count_distinct("user_id", rsd).alias("__est"),
    ).select("month", "order_count", F.least("__est", "order_count").cast("bigint").alias("buyers"))


def approx_order_total_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per order month: exact count and approximate 50th, 90th and 99th percentile of total.

    ``percentile_approx`` keeps a mergeable quantile summary per partition; with accuracy
    10000 the rank error is at most 1/10000 of the month's orders.
    """
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy(month_of(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"), q.alias("__q")
    ).select(
        "month", "order_count",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    )


def customer_spend(orders: DataFrame) -> DataFrame:
    """Per buyer id in the orders: counts, gross and recognised spend, first and last order."""
    revenue = is_revenue_order(F.col("status"), F.col("payment_status"))
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        sum_money(F.col("total")).alias("gross_total"),
        zero_money(F.sum(F.when(revenue, F.col("total")))).alias("recognised_total"),
        F.count_if(F.col("status") == "cancelled").cast("bigint").alias("cancelled_orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


__all__ = [
    "ORDER_STATUSES", "SUM_MONEY", "admin_dashboard", "approx_distinct_buyers_by_month",
    "approx_order_total_quantiles", "customer_spend", "entity_counts", "gross_revenue",
    "is_revenue_order", "low_stock", "month_of", "order_dashboard", "orders_by_status",
    "product_sales", "recent_orders", "recognised_revenue", "sales_by_month", "top_products",
    "user_growth",
]
