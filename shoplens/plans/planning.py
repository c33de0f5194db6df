"""Jobs for planning and analysis: figures that add up, stored daily sales, trials and forecasts."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import daily_sales, forecast, order_figures, rate_limit, recommend
from shoplens.sources.tables import Tables, staging_path

log = logging.getLogger(__name__)


def order_line_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Every order's total spread over its lines to the cent."""
    t = Tables(spark, root)
    return order_figures.order_line_revenue(t.shop_orders, t.order_items, t.products)


def order_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders in each status at the end of every day."""
    return order_figures.order_backlog_daily(Tables(spark, root).order_status_history)


def refresh_daily_sales(spark: SparkSession, root: str, path: str | None = None, days: list | None = None) -> DataFrame:
    """Daily order figures, after storing those of ``days`` (default: all) in the table at ``path``."""
    path = path or staging_path(spark, "daily-sales")
    daily_sales.refresh_daily_sales(Tables(spark, root).shop_orders, path, days)
    return daily_sales.daily_sales(daily_sales.stored_days(spark, path))


def trial_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """Whom a limit of five requests an hour would have refused."""
    return rate_limit.trial_rate_limit(Tables(spark, root).api_requests)


def forecast_demand(spark: SparkSession, root: str, start: dt.datetime | None = None) -> DataFrame:
    """Units that each product will sell in the next four weeks; logs the error on the last four."""
    t = Tables(spark, root)
    rows, errors = forecast.forecast_demand(t.products, t.order_items, t.shop_orders, start)
    log.info("squared error on the last four weeks: %(forecast).0f, eight-week mean %(eight_week_mean).0f", errors)
    return rows


def recommend_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The products each customer is likeliest to order next; logs how held-out orders were met."""
    t = Tables(spark, root)
    rows, shares = recommend.recommend_products(t.shop_orders, t.order_items, t.products, n)
    if shares:
        log.info("customers offered part of their latest order: %(offered).3f, by most buyers %(most_buyers).3f", shares)
    return rows


ORDER_LINE_REVENUE_SQL = """
WITH l AS (
  SELECT o.id AS order_id, i.id AS line_id, o.user_id, o.created_at AS ordered_at, i.product_id, p.category_id, i.quantity,
         CAST(o.total * 100 AS HUGEINT) AS charged, CAST(i.subtotal * 100 AS HUGEINT) AS own
  FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.id LEFT JOIN products p ON p.id = i.product_id
),
r AS (
  SELECT *, charged - sum(own) OVER w AS rest, CASE WHEN sum(abs(own)) OVER w = 0 THEN 1 ELSE abs(own) END AS weight
  FROM l WINDOW w AS (PARTITION BY order_id)
),
s AS (SELECT *, CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS weights, CAST(rest AS HUGEINT) * weight AS wanted FROM r),
m AS (SELECT *, (wanted % weights + weights) % weights AS lost FROM s),
d AS (SELECT *, (wanted - lost) // weights AS part FROM m),
k AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, line_id) AS k,
         rest - sum(part) OVER (PARTITION BY order_id) AS spare
  FROM d
)
SELECT order_id, line_id, user_id, ordered_at, product_id, category_id, quantity,
       CASE WHEN line_id IS NULL THEN charged ELSE own + part + CASE WHEN k <= spare THEN 1 ELSE 0 END END / 100 AS revenue
FROM k
"""

ORDER_BACKLOG_DAILY_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM order_status_history
),
ends AS (
  SELECT order_id, created_at::DATE AS day, arg_max(status, (created_at, id)) AS status FROM order_status_history GROUP BY ALL
),
spans AS (
  SELECT order_id, status, day AS since, lead(day) OVER w AS until, lag(status) OVER w AS before, lead(status) OVER w AS after
  FROM ends WINDOW w AS (PARTITION BY order_id ORDER BY day)
)
SELECT d.day, s.status,
  (SELECT count(*) FROM spans x WHERE x.status = s.status AND x.since <= d.day AND (x.until IS NULL OR x.until > d.day)) AS orders,
  (SELECT count(*) FROM spans x WHERE x.status = s.status AND x.since = d.day AND x.before IS DISTINCT FROM x.status) AS entered,
  (SELECT count(*) FROM spans x WHERE x.status = s.status AND x.until = d.day AND x.after IS DISTINCT FROM x.status) AS departed
FROM days d CROSS JOIN (SELECT DISTINCT status FROM order_status_history) s
"""

REFRESH_DAILY_SALES_SQL = """
WITH d AS (
  SELECT created_at::DATE AS day, count(*) AS orders, sum(total) AS gross_revenue,
         coalesce(sum(total) FILTER (WHERE status = 'completed' OR payment_status = 'paid'), 0) AS recognised_revenue,
         count(*) FILTER (WHERE status = 'pending') AS pending_orders
  FROM shop_orders GROUP BY 1
)
SELECT d.*, (SELECT count(DISTINCT user_id) FROM shop_orders o
             WHERE o.created_at >= d.day - INTERVAL 27 DAY AND o.created_at < d.day + INTERVAL 1 DAY) AS recent_buyers
FROM d
"""
