"""Insight jobs added on top of the shop's own screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import insights
from shoplens.plans.commands import ROUTED_REQUESTS_CTE
from shoplens.sources.tables import Tables


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Carts idle for a week before the snapshot whose owners ordered nothing since."""
    t = Tables(spark, root)
    return insights.abandoned_carts(t.cart, t.products, t.shop_orders)


def repeat_purchase_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyers ordering again within 30 days, per first-order month."""
    return insights.repeat_purchase_by_cohort(Tables(spark, root).shop_orders)


def endpoint_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily API traffic per endpoint: volume, replays, bad bodies, callers, logging delay."""
    return insights.endpoint_traffic_daily(Tables(spark, root).api_requests)


def order_flow_times(spark: SparkSession, root: str) -> DataFrame:
    """How orders move from status to status, and how long each move takes."""
    return insights.order_flow_times(Tables(spark, root).order_status_history)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The ten products most often bought in the same order as each product."""
    t = Tables(spark, root)
    return insights.bought_together(t.order_items, t.products)


def shopping_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of signed-in users, cut at half an hour of silence, with what they led to."""
    t = Tables(spark, root)
    return insights.shopping_sessions(t.api_requests, t.cart, t.products)


ABANDONED_CARTS_SQL = """
WITH l AS (
  SELECT c.user_id, count(*) AS line_count, CAST(sum(p.price * c.quantity) AS DECIMAL(22,2)) AS cart_value,
         max(c.updated_at) AS last_cart_update
  FROM cart c JOIN products p ON p.id = c.product_id GROUP BY c.user_id
),
o AS (SELECT user_id, max(created_at) AS last_order_at FROM shop_orders GROUP BY user_id)
SELECT l.user_id, l.line_count, l.cart_value, l.last_cart_update, o.last_order_at
FROM l LEFT JOIN o ON o.user_id = l.user_id
WHERE l.last_cart_update < TIMESTAMP '2024-12-25 00:00:00'
  AND (o.last_order_at IS NULL OR o.last_order_at < l.last_cart_update)
"""

REPEAT_PURCHASE_BY_COHORT_SQL = """
WITH r AS (
  SELECT user_id, created_at, row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS n FROM shop_orders
),
b AS (
  SELECT f.user_id, strftime(f.created_at, '%Y-%m') AS cohort,
         s.created_at IS NOT NULL AND s.created_at <= f.created_at + INTERVAL 30 DAY AS rep
  FROM r f LEFT JOIN r s ON s.user_id = f.user_id AND s.n = 2
  WHERE f.n = 1
)
SELECT cohort, count(*) AS customers, count(*) FILTER (WHERE rep) AS repeat_customers,
       round(count(*) FILTER (WHERE rep) / count(*), 4) AS repeat_rate
FROM b GROUP BY cohort
"""

ORDER_FLOW_TIMES_SQL = """
WITH m AS (
  SELECT order_id, status AS from_status, lead(status) OVER w AS to_status,
         epoch_us(lead(created_at) OVER w) - epoch_us(created_at) AS us
  FROM order_status_history WINDOW w AS (PARTITION BY order_id ORDER BY created_at, id)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY from_status, to_status ORDER BY us) AS k,
         count(*) OVER (PARTITION BY from_status, to_status) AS n
  FROM m WHERE us IS NOT NULL
)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT order_id) AS orders,
       CAST(min(us) FILTER (WHERE 2 * k >= n) AS DECIMAL(20,0)) / 1000000 AS median_seconds,
       CAST(min(us) FILTER (WHERE 10 * k >= 9 * n) AS DECIMAL(20,0)) / 1000000 AS p90_seconds
FROM r GROUP BY from_status, to_status
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT i.order_id, p.id, p.is_active IS NOT DISTINCT FROM 'active' AS active
  FROM order_items i JOIN products p ON p.id = i.product_id
),
s AS (SELECT id, count(*) AS n FROM b GROUP BY id),
p AS (
  SELECT x.id AS product_id, y.id AS related_id, count(*) AS baskets_together
  FROM b x JOIN b y ON y.order_id = x.order_id AND y.id <> x.id AND y.active GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY baskets_together DESC, related_id) AS position FROM p)
SELECT r.*, a.n AS product_baskets, c.n AS related_baskets
FROM r JOIN s a ON a.id = r.product_id JOIN s c ON c.id = r.related_id WHERE position <= 10
"""

SHOPPING_SESSIONS_SQL = f"""
WITH {ROUTED_REQUESTS_CTE},
placed AS (
  SELECT min(request_id) AS request_id FROM routed
  WHERE endpoint IN ('order_create', 'checkout_cash') AND is_obj
    AND coalesce(json_extract_string(try_cast(body AS JSON), '$.address'), '') <> ''
    AND coalesce(json_extract_string(try_cast(body AS JSON), '$.city'), '') <> ''
    AND coalesce(json_extract_string(try_cast(body AS JSON), '$.state'), '') <> ''
    AND coalesce(json_extract_string(try_cast(body AS JSON), '$.country'), '') <> ''
    AND user_id IN (SELECT c.user_id FROM cart c JOIN products p ON p.id = c.product_id)
  GROUP BY user_id
),
o AS (
  SELECT *, CASE WHEN requested_at > lag(requested_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM routed WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY requested_at, request_id)
),
n AS (
  SELECT *, 1 + sum(opens) OVER (PARTITION BY user_id ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS session
  FROM o
)
SELECT user_id, session, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       count(*) FILTER (WHERE endpoint = 'cart_add') AS cart_adds,
       count(*) FILTER (WHERE endpoint IN ('order_create', 'checkout_cash', 'checkout_initiate')) AS checkouts,
       count(*) FILTER (WHERE request_id IN (SELECT request_id FROM placed)) AS orders
FROM n GROUP BY user_id, session
"""
