"""Publish the results of replaying the request log against one table snapshot.

Every write operator reads the same snapshot and the request log and yields its outcomes
and the next state of the tables it changes. ``publish_replays`` writes all of them under
``<out_dir>/v=<version>/<operator>/<table>.parquet`` and then a ``_PUBLISHED`` marker, so a
reader sees either a complete version or none. Writing an existing version fails rather
than overwrite a folder that may be in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import accounts, cart, category_commands, commands, payments, products
from shoplens.sources.tables import Tables, write_snapshot


def replay_results(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Outcomes and next table states of every write operator, keyed ``operator/table``."""
    t = Tables(spark, root)
    api = t.api_requests
    out: dict[str, DataFrame] = {}

    touched, next_users = accounts.apply_user_actions(api, t.users)
    out["user_actions/outcomes"], out["user_actions/users"] = touched, next_users
    out["register_accounts/outcomes"], signed_up = accounts.register_accounts(api, t.users)
    out["register_accounts/users"] = t.users.unionByName(signed_up)
    out["google_sign_ins/outcomes"], signed_in = accounts.resolve_google_sign_ins(api, t.users)
    out["google_sign_ins/users"] = t.users.unionByName(signed_in)
    out["admin_logs/rows"] = accounts.audit_admin_actions(api, t.users)
    out["logins/users"] = accounts.record_logins(api, t.users)

    out["upsert_categories/outcomes"], out["upsert_categories/categories"] = category_commands.upsert_categories(
        api, t.categories)
    out["create_products/outcomes"], created = products.create_products(api, t.products, t.categories)
    out["create_products/products"] = t.products.unionByName(created.select(*t.products.columns))
    out["patch_products/outcomes"], out["patch_products/products"] = products.patch_products(api, t.products, t.categories)
    deleted, next_products, next_categories = commands.delete_catalog_rows(api, t.products, t.categories)
    out["delete_catalog_rows/outcomes"] = deleted
    out["delete_catalog_rows/products"], out["delete_catalog_rows/categories"] = next_products, next_categories

    out["cart_commands/outcomes"], out["cart_commands/cart"] = cart.apply_cart_commands(api, t.cart, t.products)
    out["wishlist_commands/outcomes"], out["wishlist_commands/wishlist"] = commands.apply_wishlist_commands(
        api, t.wishlist, t.products)

    placed = commands.place_orders(
        api, t.cart, t.products, t.shop_orders, t.order_items, t.payments, t.order_status_history)
    for table, df in placed.items():
        out[f"place_orders/{table}"] = df
    asked, intents = payments.initiate_card_payments(api, t.cart, t.products, t.payments)
    out["initiate_card_payments/outcomes"] = asked
    out["initiate_card_payments/payments"] = intents.select(*t.payments.columns)
    out["initiate_card_payments/gateway_requests"] = payments.gateway_requests(intents)

    status, next_orders, history = commands.apply_order_commands(api, t.shop_orders, t.order_status_history)
    out["order_commands/outcomes"], out["order_commands/shop_orders"] = status, next_orders
    out["order_commands/order_status_history"] = history
    return out


def publish_replays(spark: SparkSession, root: str, out_dir: str, version: str) -> str:
    """Write every replay result as one published version; returns its folder."""
    return write_snapshot(replay_results(spark, root), out_dir, version)
