"""Catalogue and category jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import catalog as cat
from shoplens.operators import categories as cats
from shoplens.sources.tables import Tables


def primary_images(spark: SparkSession, root: str) -> DataFrame:
    """The one primary image per product, with no fallback to other images."""
    return cat.primary_images(Tables(spark, root).product_images)


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Average rating and review count of every product."""
    t = Tables(spark, root)
    return cat.product_ratings(t.products, t.product_reviews)


def all_products(spark: SparkSession, root: str) -> DataFrame:
    """The admin product list with primary images, newest id first."""
    t = Tables(spark, root)
    return cat.all_products(t.products, t.product_images)


def active_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The storefront catalogue: active products with image and ratings."""
    t = Tables(spark, root)
    return cat.active_catalog(t.products, t.product_images, t.product_reviews)


def product_details(spark: SparkSession, root: str) -> DataFrame:
    """Product detail documents with ratings and the ordered image gallery."""
    t = Tables(spark, root)
    return cat.product_details(t.products, t.product_images, t.product_reviews)


def search_products(spark: SparkSession, root: str, term: str | None = None) -> DataFrame:
    """Catalogue text search with the shop's wildcards kept."""
    return cat.search_products(Tables(spark, root).products, term)


def catalog_page(
    spark: SparkSession, root: str, page: int | None = 1, limit: int | None = 10,
    sort: str | None = None, term: str | None = None, category: int | None = None,
) -> DataFrame:
    """One storefront page under search, category and sort, with the matching total."""
    t = Tables(spark, root)
    return cat.catalog_page(t.products, t.product_images, t.product_reviews, page, limit, sort, term, category)


def catalog_count(spark: SparkSession, root: str, term: str | None = None, category: int | None = None) -> DataFrame:
    """Number of active products matching a term and an optional category."""
    return cat.catalog_count(Tables(spark, root).products, term, category)


def flash_sales(spark: SparkSession, root: str) -> DataFrame:
    """Live flash sales at the default moment, newest first."""
    t = Tables(spark, root)
    return cat.flash_sales(t.products, t.product_images, t.product_reviews)


def products_page(spark: SparkSession, root: str, page: int | None = 1, limit: int | None = 20) -> DataFrame:
    """One page of the admin product table."""
    return cat.products_page(Tables(spark, root).products, page, limit)


def categories_with_parent(spark: SparkSession, root: str) -> DataFrame:
    """Categories with their parent's name in parent-then-name order."""
    return cats.categories_with_parent(Tables(spark, root).categories)


def category_tree(spark: SparkSession, root: str) -> DataFrame:
    """The category tree reachable from the roots."""
    return cats.category_tree(Tables(spark, root).categories)


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Active products directly in each category."""
    t = Tables(spark, root)
    return cats.category_product_counts(t.categories, t.products)


def category_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Order-line units and revenue per category, rolled up the tree."""
    t = Tables(spark, root)
    return cats.category_sales_rollup(t.categories, t.products, t.order_items)


PRIMARY_IMAGES_SQL = """
SELECT product_id, arg_min(image_url, id) AS image_url
FROM product_images WHERE is_primary = 1 GROUP BY product_id
"""

_RATINGS_CTE = """
r AS (
  SELECT product_id, count(*) AS review_count,
         round(CAST(sum(rating) AS DECIMAL(20,0)) / CAST(count(rating) AS DECIMAL(20,0)), 4) AS avg_rating
  FROM product_reviews GROUP BY product_id
),
img AS (SELECT product_id, arg_min(image_url, id) AS image_url FROM product_images WHERE is_primary = 1 GROUP BY product_id)
"""

PRODUCT_RATINGS_SQL = f"""
WITH {_RATINGS_CTE}
SELECT p.id AS product_id, CAST(coalesce(r.avg_rating, 0) AS DECIMAL(14,4)) AS avg_rating,
       coalesce(r.review_count, 0) AS review_count
FROM products p LEFT JOIN r ON r.product_id = p.id
"""

ALL_PRODUCTS_SQL = """
WITH img AS (SELECT product_id, arg_min(image_url, id) AS image_url FROM product_images WHERE is_primary = 1 GROUP BY product_id)
SELECT p.id, p.name, p.slug, p.price, p.stock, p.is_active, p.category_id, img.image_url,
       row_number() OVER (ORDER BY p.id DESC) AS position
FROM products p LEFT JOIN img ON img.product_id = p.id
"""

ACTIVE_CATALOG_SQL = f"""
WITH {_RATINGS_CTE}
SELECT p.id, p.name, p.slug, p.price, p.compare_price, p.stock, p.category_id, img.image_url,
       CAST(coalesce(r.avg_rating, 0) AS DECIMAL(14,4)) AS avg_rating, coalesce(r.review_count, 0) AS review_count,
       row_number() OVER (ORDER BY p.id DESC) AS position
FROM products p LEFT JOIN img ON img.product_id = p.id LEFT JOIN r ON r.product_id = p.id
WHERE p.is_active = 'active'
"""

SEARCH_PRODUCTS_SQL = "SELECT id, name FROM products WHERE is_active = 'active'"

CATALOG_COUNT_SQL = "SELECT count(*) AS product_count FROM products WHERE is_active = 'active'"

CATALOG_PAGE_SQL = f"""
WITH {_RATINGS_CTE},
c AS (SELECT * FROM products WHERE is_active = 'active'),
ranked AS (
  SELECT c.id, c.name, c.slug, c.price, c.category_id, img.image_url,
         CAST(coalesce(r.avg_rating, 0) AS DECIMAL(14,4)) AS avg_rating, coalesce(r.review_count, 0) AS review_count,
         row_number() OVER (ORDER BY c.created_at DESC, c.id ASC) AS position
  FROM c LEFT JOIN img ON img.product_id = c.id LEFT JOIN r ON r.product_id = c.id
)
SELECT position, id, name, slug, price, category_id, image_url, avg_rating, review_count,
       (SELECT count(*) FROM c) AS total
FROM ranked WHERE position BETWEEN 1 AND 10
"""

FLASH_SALES_SQL = f"""
WITH {_RATINGS_CTE}
SELECT row_number() OVER (ORDER BY p.created_at DESC, p.id ASC) AS position, p.id, p.name, p.price, p.compare_price,
       p.flash_ends_at, img.image_url, CAST(coalesce(r.avg_rating, 0) AS DECIMAL(14,4)) AS avg_rating,
       coalesce(r.review_count, 0) AS review_count
FROM products p LEFT JOIN img ON img.product_id = p.id LEFT JOIN r ON r.product_id = p.id
WHERE p.is_active = 'active' AND p.is_flash = 1
  AND (p.flash_ends_at IS NULL OR p.flash_ends_at > TIMESTAMP '2025-01-01 00:00:00')
"""

PRODUCTS_PAGE_SQL = """
WITH ranked AS (
  SELECT row_number() OVER (ORDER BY created_at DESC, id ASC) AS position, id, name, price, stock, description, created_at
  FROM products
)
SELECT position, id, name, price, stock, description, created_at,
       (SELECT count(*) FROM products) AS total_products,
       CAST(ceil((SELECT count(*) FROM products) / 20.0) AS BIGINT) AS pages
FROM ranked WHERE position BETWEEN 1 AND 20
"""

CATEGORIES_WITH_PARENT_SQL = """
SELECT c.id, c.name, c.slug, c.parent_id,
       CASE WHEN c.parent_id IS NOT NULL AND c.parent_id <> 0 THEN p.name END AS parent_name,
       row_number() OVER (ORDER BY c.parent_id ASC NULLS FIRST, c.name ASC, c.id ASC) AS position
FROM categories c LEFT JOIN categories p ON p.id = c.parent_id
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.id, c.name, c.parent_id,
       CASE WHEN c.parent_id IS NOT NULL AND c.parent_id <> 0 THEN p.name END AS parent_name,
       (SELECT count(*) FROM products x WHERE x.category_id = c.id AND x.is_active = 'active') AS product_count
FROM categories c LEFT JOIN categories p ON p.id = c.parent_id
"""

_TREE_CTE = """
RECURSIVE tree(id, name, parent_id, root_id, depth, path) AS (
  SELECT id, name, parent_id, id, 0, [id] FROM categories WHERE parent_id IS NULL OR parent_id = 0
  UNION ALL
  SELECT c.id, c.name, c.parent_id, t.root_id, t.depth + 1, list_append(t.path, c.id)
  FROM categories c JOIN tree t ON c.parent_id = t.id
)
"""

CATEGORY_TREE_SQL = f"""
WITH {_TREE_CTE}
SELECT t.id, t.name, t.parent_id, t.root_id, CAST(t.depth AS INTEGER) AS depth, t.path,
       coalesce((SELECT list(k.id ORDER BY k.name, k.id) FROM tree k WHERE k.parent_id = t.id AND k.depth > 0),
                CAST([] AS BIGINT[])) AS child_ids
FROM tree t
"""

CATEGORY_SALES_ROLLUP_SQL = f"""
WITH {_TREE_CTE},
own AS (
  SELECT p.category_id AS id, sum(i.quantity) AS u, sum(i.subtotal) AS r
  FROM order_items i JOIN products p ON p.id = i.product_id GROUP BY p.category_id
),
t2 AS (SELECT t.id, t.name, t.depth, t.path, coalesce(own.u, 0) AS own_units,
              CAST(coalesce(own.r, 0) AS DECIMAL(22,2)) AS own_revenue FROM tree t LEFT JOIN own ON own.id = t.id)
SELECT a.id, a.name, CAST(a.depth AS INTEGER) AS depth, a.own_units, a.own_revenue,
       CAST(sum(d.own_units) AS BIGINT) AS total_units, CAST(sum(d.own_revenue) AS DECIMAL(22,2)) AS total_revenue
FROM t2 a JOIN t2 d ON list_contains(d.path, a.id)
GROUP BY a.id, a.name, a.depth, a.own_units, a.own_revenue
"""

PRODUCT_DETAILS_SQL = f"""
WITH {_RATINGS_CTE},
g AS (
  SELECT product_id,
         list({{'id': id, 'image_url': image_url, 'is_primary': is_primary, 'sort_order': sort_order}}
              ORDER BY CASE WHEN is_primary = 1 THEN 0 ELSE 1 END, sort_order, id) AS images
  FROM product_images GROUP BY product_id
)
SELECT p.id, p.name, p.slug, p.description, p.price, p.compare_price, p.stock, p.is_active, p.category_id, p.is_flash,
       p.flash_ends_at, CAST(coalesce(r.avg_rating, 0) AS DECIMAL(14,4)) AS avg_rating,
       coalesce(r.review_count, 0) AS review_count, coalesce(g.images, []) AS images
FROM products p LEFT JOIN r ON r.product_id = p.id LEFT JOIN g ON g.product_id = p.id
"""
