"""Declared schemas of the shop tables.

Money is DECIMAL(12,2), timestamps are TIMESTAMP_NTZ (UTC wall time), ids are BIGINT.
Every table is read with these schemas, never by inference, so a file whose column
cannot be read as the declared type fails the job instead of silently changing type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S = T.LongType(), T.IntegerType(), T.StringType()

TABLES: dict[str, T.StructType] = {
    "categories": _schema(
        ("id", L), ("name", S), ("slug", S), ("parent_id", L), ("created_at", TS), ("updated_at", TS)
    ),
    "users": _schema(
        ("id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S), ("role", S),
        ("google_id", S), ("provider", S), ("status", S), ("is_active", I), ("last_login", TS),
        ("created_at", TS), ("updated_at", TS),
    ),
    "products": _schema(
        ("id", L), ("name", S), ("slug", S), ("description", S), ("short_description", S),
        ("price", MONEY), ("compare_price", MONEY), ("cost_price", MONEY), ("stock", I),
        ("is_active", S), ("category_id", L), ("is_flash", I), ("flash_ends_at", TS),
        ("discount", T.DecimalType(5, 2)), ("created_at", TS), ("updated_at", TS),
    ),
    "product_images": _schema(
        ("id", L), ("product_id", L), ("image_url", S), ("is_primary", I), ("sort_order", I)
    ),
    "product_reviews": _schema(("id", L), ("product_id", L), ("rating", I), ("created_at", TS)),
    "cart": _schema(("id", L), ("user_id", L), ("product_id", L), ("quantity", I), ("updated_at", TS)),
    "wishlist": _schema(("id", L), ("user_id", L), ("product_id", L), ("created_at", TS)),
    "shop_orders": _schema(
        ("id", L), ("user_id", L), ("subtotal", MONEY), ("shipping", MONEY), ("total", MONEY),
        ("status", S), ("address", S), ("city", S), ("state", S), ("country", S),
        ("payment_method", S), ("payment_status", S), ("notes", S), ("created_at", TS),
        ("updated_at", TS),
    ),
    "order_items": _schema(
        ("id", L), ("order_id", L), ("product_id", L), ("name", S), ("quantity", I),
        ("price", MONEY), ("subtotal", MONEY),
    ),
    "order_status_history": _schema(("id", L), ("order_id", L), ("status", S), ("created_at", TS)),
    "payments": _schema(
        ("id", L), ("order_id", L), ("user_id", L), ("amount", MONEY), ("method", S), ("status", S),
        ("reference", S), ("address", S), ("city", S), ("state", S), ("country", S), ("notes", S),
        ("gateway_response", S), ("paid_at", TS), ("created_at", TS),
    ),
    "api_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("logged_at", TS), ("http_method", S), ("path", S),
        ("user_id", L), ("body", S), ("signature", S), ("upstream_reply", S), ("ip_address", S),
        ("user_agent", S),
    ),
}

# Columns each table promises never to hold NULL; rows breaking this are quarantined on load.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "categories": ("created_at", "id", "name", "slug"),
    "users": ("created_at", "email", "first_name", "id", "is_active", "last_name", "provider", "role", "status"),
    "products": ("created_at", "discount", "id", "is_flash", "name", "price", "slug", "stock"),
    "product_images": ("id", "image_url", "is_primary", "product_id", "sort_order"),
    "product_reviews": ("created_at", "id", "product_id"),
    "cart": ("id", "product_id", "quantity", "user_id"),
    "wishlist": ("created_at", "id", "product_id", "user_id"),
    "shop_orders": (
        "address", "city", "country", "created_at", "id", "payment_method", "payment_status",
        "shipping", "state", "status", "subtotal", "total", "user_id",
    ),
    "order_items": ("id", "name", "order_id", "price", "product_id", "quantity", "subtotal"),
    "order_status_history": ("created_at", "id", "order_id", "status"),
    "payments": ("amount", "created_at", "id", "method", "status", "user_id"),
    "api_requests": (
        "http_method", "ip_address", "logged_at", "path", "request_id", "requested_at", "user_agent",
    ),
}

# The key column of every table (its first column).
KEY: dict[str, str] = {name: schema.fields[0].name for name, schema in TABLES.items()}

SHOP_TABLES: tuple[str, ...] = tuple(TABLES)
