"""Order, basket and dashboard jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, orders, reports
from shoplens.sources.tables import Tables


def cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cart contents priced at current product prices."""
    t = Tables(spark, root)
    return baskets.cart_lines(t.cart, t.products, t.product_images)


def cart_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cart totals for every account; empty carts pay flat shipping."""
    t = Tables(spark, root)
    return baskets.cart_summary(t.users, t.cart, t.products)


def checkout_totals(spark: SparkSession, root: str) -> DataFrame:
    """What each non-empty cart would be charged now."""
    t = Tables(spark, root)
    return baskets.checkout_totals(t.cart, t.products)


def wishlist_lines(spark: SparkSession, root: str) -> DataFrame:
    """Wishlist contents with product fields and images, newest first."""
    t = Tables(spark, root)
    return baskets.wishlist_lines(t.wishlist, t.products, t.product_images)


def order_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each order's status history as numbered steps."""
    return orders.order_timeline(Tables(spark, root).order_status_history)


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's orders with line counts."""
    t = Tables(spark, root)
    return orders.customer_orders(t.shop_orders, t.order_items)


def all_orders(spark: SparkSession, root: str) -> DataFrame:
    """All orders with line counts and buyers."""
    t = Tables(spark, root)
    return orders.all_orders(t.shop_orders, t.order_items, t.users)


def orders_page(spark: SparkSession, root: str, page: int | None = 1, limit: int | None = 20) -> DataFrame:
    """One page of the admin order list."""
    t = Tables(spark, root)
    return orders.orders_page(t.shop_orders, t.users, page, limit)


def orders_with_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders assembled with their lines."""
    t = Tables(spark, root)
    return orders.orders_with_items(t.shop_orders, t.order_items, t.products, t.product_images)


def order_details(spark: SparkSession, root: str) -> DataFrame:
    """Admin order view with buyer, lines, first payment and history."""
    t = Tables(spark, root)
    return orders.order_details(t.shop_orders, t.users, t.order_items, t.payments, t.order_status_history)


def export_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every order as one JSON document with its lines, nulls kept."""
    t = Tables(spark, root)
    return orders.order_documents(t.shop_orders, t.order_items, t.products, t.product_images)


def write_order_documents(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the order documents as JSON-lines text files under ``out_dir``."""
    docs = export_order_documents(spark, root)
    path = os.path.join(out_dir, "order_documents")
    docs.select("document").write.mode("errorifexists").text(path)
    return path


def order_total_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored totals disagree with their lines or the shipping rule."""
    t = Tables(spark, root)
    return orders.order_total_audit(t.shop_orders, t.order_items)


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Order history summary per customer id."""
    return reports.customer_spend(Tables(spark, root).shop_orders)


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts: customers, orders, products."""
    t = Tables(spark, root)
    return reports.entity_counts(t.users, t.shop_orders, t.products)


def recognised_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of completed or paid orders."""
    return reports.recognised_revenue(Tables(spark, root).shop_orders)


def gross_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sum of every order's total."""
    return reports.gross_revenue(Tables(spark, root).shop_orders)


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Order count per status, zeros kept."""
    return reports.orders_by_status(Tables(spark, root).shop_orders)


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue orders per month, latest twelve months with sales."""
    return reports.sales_by_month(Tables(spark, root).shop_orders)


def user_growth(spark: SparkSession, root: str) -> DataFrame:
    """New customers per month, latest twelve months with sign-ups."""
    return reports.user_growth(Tables(spark, root).users)


def recent_orders(spark: SparkSession, root: str, n: int = 10, keep_orphans: bool = True) -> DataFrame:
    """The newest orders with buyer name and email."""
    t = Tables(spark, root)
    return reports.recent_orders(t.shop_orders, t.users, n, keep_orphans)


def top_products(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Best sellers by units sold."""
    t = Tables(spark, root)
    return reports.top_products(t.products, t.order_items, n)


def low_stock(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """The restock list."""
    return reports.low_stock(Tables(spark, root).products, threshold)


def order_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The order dashboard as one row."""
    t = Tables(spark, root)
    return reports.order_dashboard(t.shop_orders, t.users)


def admin_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The admin dashboard as one row."""
    t = Tables(spark, root)
    return reports.admin_dashboard(t.users, t.shop_orders, t.products, t.order_items)


def publish_admin_dashboard(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the admin dashboard row as a table for the admin front end."""
    path = os.path.join(out_dir, "admin_dashboard.parquet")
    admin_dashboard(spark, root).write.mode("errorifexists").parquet(path)
    return path


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per order month."""
    return reports.approx_distinct_buyers_by_month(Tables(spark, root).shop_orders)


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order-total percentiles per month."""
    return reports.approx_order_total_quantiles(Tables(spark, root).shop_orders)


_REVENUE = "(status = 'completed' OR payment_status = 'paid')"

ENTITY_COUNTS_SQL = """
SELECT (SELECT count(*) FROM users WHERE role = 'user') AS total_users,
       (SELECT count(*) FROM shop_orders) AS total_orders,
       (SELECT count(*) FROM products) AS total_products
"""

RECOGNISED_REVENUE_SQL = f"""
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS revenue FROM shop_orders WHERE {_REVENUE}
"""

GROSS_REVENUE_SQL = "SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS revenue FROM shop_orders"

ORDERS_BY_STATUS_SQL = """
WITH known(status) AS (VALUES ('pending'), ('processing'), ('shipped'), ('delivered'), ('cancelled'), ('completed')),
s AS (SELECT status FROM known UNION SELECT DISTINCT status FROM shop_orders)
SELECT s.status, (SELECT count(*) FROM shop_orders o WHERE o.status = s.status) AS order_count FROM s
"""

SALES_BY_MONTH_SQL = f"""
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS order_count, CAST(sum(total) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders WHERE {_REVENUE} GROUP BY 1 ORDER BY 1 DESC LIMIT 12
"""

USER_GROWTH_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_users
FROM users WHERE role = 'user' GROUP BY 1 ORDER BY 1 DESC LIMIT 12
"""

RECENT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o.created_at DESC, o.id ASC) AS INTEGER) AS position, o.id, o.user_id, o.total,
       o.status, o.payment_status, o.created_at, u.first_name, u.last_name, u.email
FROM shop_orders o LEFT JOIN users u ON u.id = o.user_id
QUALIFY position <= 10
"""

TOP_PRODUCTS_SQL = """
WITH s AS (SELECT product_id, count(*) AS order_count, sum(quantity) AS total_sold,
                  CAST(sum(price * quantity) AS DECIMAL(22,2)) AS total_revenue FROM order_items GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY s.total_sold DESC NULLS LAST, p.id ASC) AS INTEGER) AS position,
       p.id, p.name, p.price, coalesce(s.order_count, 0) AS order_count, CAST(s.total_sold AS BIGINT) AS total_sold,
       s.total_revenue
FROM products p LEFT JOIN s ON s.product_id = p.id
QUALIFY position <= 5
"""

LOW_STOCK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stock ASC, id ASC) AS INTEGER) AS position, id, name, stock, price
FROM products WHERE stock <= 5 QUALIFY position <= 10
"""

CUSTOMER_SPEND_SQL = f"""
SELECT user_id, count(*) AS order_count, CAST(sum(total) AS DECIMAL(22,2)) AS gross_total,
       CAST(coalesce(sum(total) FILTER (WHERE {_REVENUE}), 0) AS DECIMAL(22,2)) AS recognised_total,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM shop_orders GROUP BY user_id
"""

CART_SUMMARY_SQL = """
WITH l AS (SELECT c.user_id, count(*) AS n, CAST(sum(p.price * c.quantity) AS DECIMAL(22,2)) AS s
           FROM cart c JOIN products p ON p.id = c.product_id GROUP BY c.user_id),
x AS (SELECT u.id AS user_id, coalesce(l.n, 0) AS line_count, CAST(coalesce(l.s, 0) AS DECIMAL(22,2)) AS subtotal
      FROM users u LEFT JOIN l ON l.user_id = u.id)
SELECT user_id, line_count, subtotal,
       CAST(CASE WHEN subtotal >= 100 THEN 0 ELSE 10 END AS DECIMAL(12,2)) AS shipping,
       CAST(subtotal + CASE WHEN subtotal >= 100 THEN 0 ELSE 10 END AS DECIMAL(22,2)) AS total
FROM x
"""

CHECKOUT_TOTALS_SQL = """
WITH l AS (SELECT c.user_id, CAST(sum(p.price * c.quantity) AS DECIMAL(22,2)) AS subtotal
           FROM cart c JOIN products p ON p.id = c.product_id GROUP BY c.user_id)
SELECT user_id, subtotal, CAST(CASE WHEN subtotal >= 100 THEN 0 ELSE 10 END AS DECIMAL(12,2)) AS shipping,
       CAST(subtotal + CASE WHEN subtotal >= 100 THEN 0 ELSE 10 END AS DECIMAL(22,2)) AS total
FROM l
"""

CART_LINES_SQL = """
WITH img AS (SELECT product_id, arg_min(image_url, id) AS image_url FROM product_images WHERE is_primary = 1 GROUP BY product_id)
SELECT c.id, c.user_id, c.product_id, c.quantity, p.name, p.price, p.compare_price, p.slug, p.stock, img.image_url,
       CAST(p.price * c.quantity AS DECIMAL(22,2)) AS line_subtotal,
       CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.id DESC) AS INTEGER) AS position
FROM cart c JOIN products p ON p.id = c.product_id LEFT JOIN img ON img.product_id = c.product_id
"""

WISHLIST_LINES_SQL = """
WITH img AS (SELECT product_id, arg_min(image_url, id) AS image_url FROM product_images WHERE is_primary = 1 GROUP BY product_id)
SELECT w.id, w.user_id, w.product_id, w.created_at AS added_at, p.name, p.slug, p.price, p.compare_price, p.stock,
       p.is_active, img.image_url,
       CAST(row_number() OVER (PARTITION BY w.user_id ORDER BY w.created_at DESC, w.id ASC) AS INTEGER) AS position
FROM wishlist w JOIN products p ON p.id = w.product_id LEFT JOIN img ON img.product_id = w.product_id
"""

ORDER_TIMELINE_SQL = """
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY created_at, id) AS INTEGER) AS step,
       id, status, created_at
FROM order_status_history
"""

CUSTOMER_ORDERS_SQL = """
WITH n AS (SELECT order_id, count(*) AS c FROM order_items GROUP BY order_id)
SELECT o.id, o.user_id, o.status, o.payment_status, o.total, o.created_at, coalesce(n.c, 0) AS item_count,
       CAST(row_number() OVER (PARTITION BY o.user_id ORDER BY o.id DESC) AS INTEGER) AS position
FROM shop_orders o LEFT JOIN n ON n.order_id = o.id
"""

ALL_ORDERS_SQL = """
WITH n AS (SELECT order_id, count(*) AS c FROM order_items GROUP BY order_id)
SELECT o.id, o.user_id, o.status, o.total, o.created_at, coalesce(n.c, 0) AS item_count,
       u.first_name, u.last_name, u.email, row_number() OVER (ORDER BY o.id DESC) AS position
FROM shop_orders o LEFT JOIN n ON n.order_id = o.id LEFT JOIN users u ON u.id = o.user_id
"""

ORDERS_PAGE_SQL = """
WITH r AS (
  SELECT row_number() OVER (ORDER BY o.created_at DESC, o.id ASC) AS position, o.id, o.user_id, u.first_name, u.last_name,
         u.email, o.total, o.status, o.payment_status, o.created_at
  FROM shop_orders o JOIN users u ON u.id = o.user_id
)
SELECT r.*, (SELECT count(*) FROM shop_orders) AS total_orders,
       CAST(ceil((SELECT count(*) FROM shop_orders) / 20.0) AS BIGINT) AS pages
FROM r WHERE position <= 20
"""

ORDER_TOTAL_AUDIT_SQL = """
WITH l AS (SELECT order_id, count(*) AS n, CAST(sum(subtotal) AS DECIMAL(22,2)) AS s FROM order_items GROUP BY order_id),
x AS (
  SELECT o.id, coalesce(l.n, 0) AS line_count, l.s AS line_sum, o.subtotal, o.shipping, o.total,
         list_sort(list_filter([
           CASE WHEN l.n IS NULL THEN 'no_lines' END,
           CASE WHEN l.n IS NOT NULL AND o.subtotal <> l.s THEN 'subtotal_differs' END,
           CASE WHEN o.shipping <> (CASE WHEN o.subtotal >= 100 THEN 0 ELSE 10 END) THEN 'shipping_rule' END,
           CASE WHEN o.total <> o.subtotal + o.shipping THEN 'total_differs' END], lambda x: x IS NOT NULL)) AS problems
  FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
)
SELECT * FROM x WHERE len(problems) > 0
"""

ORDERS_WITH_ITEMS_SQL = """
WITH img AS (SELECT product_id, arg_min(image_url, id) AS image_url FROM product_images WHERE is_primary = 1 GROUP BY product_id),
l AS (
  SELECT i.order_id,
         list({'id': i.id, 'product_id': i.product_id, 'name': i.name, 'quantity': i.quantity, 'price': i.price,
               'subtotal': i.subtotal, 'slug': p.slug, 'image_url': img.image_url} ORDER BY i.id) AS items
  FROM order_items i LEFT JOIN products p ON p.id = i.product_id LEFT JOIN img ON img.product_id = i.product_id
  GROUP BY i.order_id
)
SELECT o.id, o.user_id, o.status, o.payment_status, o.total, o.created_at, coalesce(l.items, []) AS items
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
"""

ORDER_DETAILS_SQL = """
WITH l AS (
  SELECT order_id, list({'id': id, 'product_id': product_id, 'name': name, 'quantity': quantity, 'price': price}
                        ORDER BY id) AS items
  FROM order_items GROUP BY order_id
),
p AS (
  SELECT order_id, arg_min({'id': id, 'amount': amount, 'method': method, 'status': status, 'paid_at': paid_at,
                            'reference': reference}, id) AS payment
  FROM payments WHERE order_id IS NOT NULL GROUP BY order_id
),
h AS (
  SELECT order_id, list({'status': status, 'created_at': created_at} ORDER BY created_at DESC, id DESC) AS history
  FROM order_status_history GROUP BY order_id
)
SELECT o.id, o.status, o.total, o.created_at, u.first_name, u.last_name, u.email,
       coalesce(l.items, []) AS items, p.payment, coalesce(h.history, []) AS history
FROM shop_orders o JOIN users u ON u.id = o.user_id
LEFT JOIN l ON l.order_id = o.id LEFT JOIN p ON p.order_id = o.id LEFT JOIN h ON h.order_id = o.id
"""
