"""Catalogue reads: primary images, ratings, product lists, search, pages, flash sales.

Per-product aggregates (image, ratings) are computed once per product with partial
aggregation and joined on product id; pages are distributed top-k slices and only the rows
of the page are enriched where the sort does not need the enrichment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.paging import clamp_page, pages_of, top_slice
from shoplens.functions.ranking import rank_rows
from shoplens.functions.text import like_escape_term
from shoplens.functions.times import wall_time


def is_active_product(is_active: Column) -> Column:
    """Active means exactly 'active': case and spaces matter, NULL is not active.

    Plain equality (NULL for a NULL flag) is used so the filter reaches the Parquet scan;
    a filter drops NULL and false alike.
    """
    return is_active == F.lit("active")


def primary_images(images: DataFrame) -> DataFrame:
    """Per product id: the image_url of its lowest-id image flagged primary; no fallback."""
    return (
        images.filter(F.col("is_primary") == 1)
        .groupBy("product_id")
        .agg(F.min_by("image_url", "id").alias("image_url"))
    )


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per product id: review count (NULL ratings counted) and mean rating, half-up to 4 places."""
    agg = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").cast("decimal(20,0)").alias("__sum"),
        F.count("rating").cast("decimal(20,0)").alias("__n"),
    )
    mean = F.round(F.col("__sum") / F.col("__n"), 4).cast("decimal(14,4)")
    return agg.select("product_id", "review_count", mean.alias("avg_rating"))


def with_ratings(products: DataFrame, reviews: DataFrame, key: str = "id") -> DataFrame:
    """Add avg_rating (0 when no rated review) and review_count (0 when none)."""
    stats = review_stats(reviews).withColumnRenamed("product_id", key)
    return products.join(stats, key, "left").withColumns({
        "avg_rating": F.coalesce("avg_rating", F.lit(0).cast("decimal(14,4)")),
        "review_count": F.coalesce("review_count", F.lit(0)).cast("bigint"),
    })


def with_primary_image(products: DataFrame, images: DataFrame, key: str = "id") -> DataFrame:
    return products.join(primary_images(images).withColumnRenamed("product_id", key), key, "left")


def product_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per product: avg_rating and review_count; reviews of missing products ignored."""
    rated = with_ratings(products.select(F.col("id").alias("product_id")), reviews, key="product_id")
    return rated.select("product_id", "avg_rating", "review_count")


def all_products(products: DataFrame, images: DataFrame) -> DataFrame:
    """The admin list: every product with its primary image, positioned by id descending."""
    rows = with_primary_image(
        products.select("id", "name", "slug", "price", "stock", "is_active", "category_id"), images
    )
    return rank_rows(rows, [F.desc("id")])


CATALOG_FIELDS = ("id", "name", "slug", "price", "compare_price", "stock", "category_id")


def active_catalog(products: DataFrame, images: DataFrame, reviews: DataFrame) -> DataFrame:
    """Active products with primary image and ratings, positioned by id descending."""
    rows = products.filter(is_active_product(F.col("is_active"))).select(*CATALOG_FIELDS)
    rows = with_ratings(with_primary_image(rows, images), reviews)
    return rank_rows(rows, [F.desc("id")]).select(
        *CATALOG_FIELDS, "image_url", "avg_rating", "review_count", "position"
    )


def product_details(products: DataFrame, images: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every product with ratings and its image gallery: primary first, then sort_order, id."""
    gallery = images.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.when(F.col("is_primary") == 1, 0).otherwise(1).alias("k1"),
            F.col("sort_order").alias("k2"), F.col("id").alias("k3"),
            F.struct("id", "image_url", "is_primary", "sort_order").alias("img"),
        ))).alias("__g")
    ).select(F.col("product_id").alias("id"), F.transform("__g", lambda s: s["img"]).alias("images"))
    base = products.select(
        "id", "name", "slug", "description", "price", "compare_price", "stock", "is_active",
        "category_id", "is_flash", "flash_ends_at",
    )
    rows = with_ratings(base, reviews).join(gallery, "id", "left")
    empty = F.array().cast("array<struct<id:bigint,image_url:string,is_primary:int,sort_order:int>>")
    return rows.withColumn("images", F.coalesce("images", empty))


def search_condition(term: str | None) -> Column:
    """Lower-cased name or description (NULL read as '') LIKE '%' + lower(term) + '%'.

    '%' and '_' in the term stay wildcards; a backslash is an ordinary character.
    """
    if term is None or term == "":
        return F.lit(True)
    pattern = F.concat(F.lit("%"), F.lower(F.lit(like_escape_term(term))), F.lit("%"))
    name_hit = F.like(F.lower(F.coalesce("name", F.lit(""))), pattern)
    desc_hit = F.like(F.lower(F.coalesce("description", F.lit(""))), pattern)
    return name_hit | desc_hit


def catalog_candidates(products: DataFrame, term: str | None = None, category: int | None = None) -> DataFrame:
    cond = is_active_product(F.col("is_active")) & search_condition(term)
    if category is not None:
        cond = cond & (F.col("category_id") == F.lit(category).cast("bigint"))
    return products.filter(cond)


def search_products(products: DataFrame, term: str | None) -> DataFrame:
    return catalog_candidates(products, term).select("id", "name")


def catalog_count(products: DataFrame, term: str | None = None, category: int | None = None) -> DataFrame:
    return catalog_candidates(products, term, category).agg(F.count(F.lit(1)).alias("product_count"))


def sort_order(sort: str | None) -> list[Column]:
    """The storefront sorts; anything unknown means newest first. Ties by id ascending."""
    if sort == "price_asc":
        return [F.asc("price"), F.asc("id")]
    if sort == "price_desc":
        return [F.desc("price"), F.asc("id")]
    if sort == "popular":
        return [F.desc("review_count"), F.asc("id")]
    return newest_first()


def newest_first() -> list[Column]:
    return [F.desc("created_at"), F.asc("id")]


def catalog_page(
    products: DataFrame, images: DataFrame, reviews: DataFrame,
    page: int | None = 1, limit: int | None = 10, sort: str | None = None,
    term: str | None = None, category: int | None = None,
) -> DataFrame:
    """One storefront page of active products under search, category and sort, with the total."""
    page, limit = clamp_page(page, limit, 10)
    order = sort_order(sort)
    candidates = catalog_candidates(products, term, category).select(
        "id", "name", "slug", "price", "category_id", "created_at"
    )
    total = candidates.agg(F.count(F.lit(1)).alias("total"))
    if sort == "popular":
        # The sort needs review counts for every candidate.
        ranked = with_ratings(candidates, reviews)
        rows = top_slice(ranked, order, (page - 1) * limit + 1, limit)
    else:
        rows = top_slice(candidates, order, (page - 1) * limit + 1, limit)
        # Only the page's products are enriched.
        page_reviews = reviews.join(rows.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        rows = with_ratings(rows, page_reviews)
    page_images = images.join(rows.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    rows = with_primary_image(rows, page_images)
    return rows.crossJoin(total).select(
        "position", "id", "name", "slug", "price", "category_id", "image_url", "avg_rating", "review_count", "total"
    )


FLASH_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def flash_sales(
    products: DataFrame, images: DataFrame, reviews: DataFrame, as_of: dt.datetime = FLASH_AS_OF
) -> DataFrame:
    """Active flash products whose end is open or strictly after ``as_of``, newest first."""
    live = (
        is_active_product(F.col("is_active"))
        & (F.col("is_flash") == 1)
        & (F.col("flash_ends_at").isNull() | (F.col("flash_ends_at") > wall_time(as_of)))
    )
    rows = products.filter(live).select("id", "name", "price", "compare_price", "flash_ends_at", "created_at")
    rows = with_ratings(with_primary_image(rows, images), reviews)
    return rank_rows(rows, newest_first()).select(
        "position", "id", "name", "price", "compare_price", "flash_ends_at", "image_url", "avg_rating", "review_count"
    )


def products_page(products: DataFrame, page: int | None = 1, limit: int | None = 20) -> DataFrame:
    """One page of the admin product table, newest first, with the total and page count."""
    page, limit = clamp_page(page, limit, 20)
    rows = top_slice(
        products.select("id", "name", "price", "stock", "description", "created_at"),
        newest_first(), (page - 1) * limit + 1, limit,
    )
    total = products.agg(F.count(F.lit(1)).alias("total_products"))
    return rows.crossJoin(total).select(
        "position", "id", "name", "price", "stock", "description", "created_at", "total_products",
        pages_of(F.col("total_products"), limit).alias("pages"),
    )
