"""The API request log as typed commands.

Every row of ``api_requests`` is one HTTP request as the shop served it. Replayed copies of a
request share its ``request_id`` and are dropped; ``request_id`` gives the order in which the
shop served requests. The route is recognised from method and path with anchored regular
expressions (built-in ``regexp_extract``), giving an endpoint name and the path parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.jsonbody import is_object
from shoplens.sources.tables import staging_path

# Routes of the shop API: (endpoint, HTTP method, path pattern). A path parameter, when the
# route has one, is the pattern's first group.
ROUTES: tuple[tuple[str, str, str], ...] = (
    ("cart_add", "POST", r"^/api/cart/add$"),
    ("cart_set", "PUT", r"^/api/cart/([0-9]+)$"),
    ("cart_remove", "DELETE", r"^/api/cart/([0-9]+)$"),
    ("cart_clear", "DELETE", r"^/api/cart$"),
    ("wishlist_add", "POST", r"^/api/wishlist/([0-9]+)$"),
    ("wishlist_remove", "DELETE", r"^/api/wishlist/([0-9]+)$"),
    ("order_create", "POST", r"^/api/orders$"),
    ("order_cancel", "DELETE", r"^/api/orders/([0-9]+)$"),
    ("order_status", "PUT", r"^/api/admin/orders/([0-9]+)/status$"),
    ("checkout_cash", "POST", r"^/api/checkout/cash$"),
    ("checkout_initiate", "POST", r"^/api/checkout/initiate$"),
    ("webhook", "POST", r"^/api/checkout/webhook$"),
    ("verify", "GET", r"^/api/checkout/verify/([^/]+)$"),
    ("register", "POST", r"^/api/auth/register$"),
    ("login", "POST", r"^/api/auth/login$"),
    ("admin_login", "POST", r"^/api/admin/login$"),
    ("google_login", "POST", r"^/api/auth/google$"),
    ("product_create", "POST", r"^/api/products$"),
    ("product_update", "PUT", r"^/api/products/([0-9]+)$"),
    ("product_delete", "DELETE", r"^/api/products/([0-9]+)$"),
    ("category_create", "POST", r"^/api/categories$"),
    ("category_update", "PUT", r"^/api/categories/([0-9]+)$"),
    ("category_delete", "DELETE", r"^/api/categories/([0-9]+)$"),
    ("user_ban", "POST", r"^/api/admin/users/([0-9]+)/ban$"),
    ("user_unban", "POST", r"^/api/admin/users/([0-9]+)/unban$"),
)

# Endpoints whose request carries a JSON body.
BODY_ENDPOINTS = frozenset({
    "cart_add", "cart_set", "order_create", "checkout_cash", "checkout_initiate", "webhook",
    "register", "login", "admin_login", "google_login", "product_create", "product_update",
    "category_create", "category_update", "order_status",
})


def endpoint_of(method: Column, path: Column) -> Column:
    expr = None
    for name, verb, pattern in ROUTES:
        cond = (method == verb) & path.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("unknown"))


def target_of(endpoint: Column, path: Column) -> Column:
    expr = None
    for name, _, pattern in ROUTES:
        if "(" not in pattern:
            continue
        cond = endpoint == name
        value = F.regexp_extract(path, pattern, 1)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def distinct_requests(api_requests: DataFrame) -> DataFrame:
    """One row per request_id: replayed copies (identical rows) are dropped.

    Partial aggregation keeps the de-duplication cheap even for a request replayed many times.
    """
    return api_requests.dropDuplicates(["request_id"])


def split_by_endpoint(api_requests: DataFrame) -> DataFrame:
    """The log written once with one folder per endpoint.

    For jobs that ask for ``commands`` of many endpoints in turn: each then reads only its endpoints'
    folders, where the log itself would be read and matched against all routes every time.
    """
    rows = api_requests.withColumn("endpoint", endpoint_of(F.col("http_method"), F.col("path")))
    path = staging_path(api_requests.sparkSession, "requests")
    rows.write.mode("errorifexists").partitionBy("endpoint").parquet(path)
    return api_requests.sparkSession.read.schema(rows.schema).parquet(path)


def classify(requests: DataFrame) -> DataFrame:
    """Add ``endpoint``, ``target`` (path parameter as text) and ``body_ok``."""
    if "endpoint" not in requests.columns:
        requests = requests.withColumn("endpoint", endpoint_of(F.col("http_method"), F.col("path")))
    out = requests.withColumn("target", target_of(F.col("endpoint"), F.col("path")))
    needs_body = F.col("endpoint").isin(*sorted(BODY_ENDPOINTS))
    return out.withColumn("body_ok", ~needs_body | is_object(F.col("body")))


def commands(api_requests: DataFrame, *endpoints: str) -> DataFrame:
    """Distinct, classified requests of the given endpoints.

    Replayed copies are identical rows, so the endpoint filter runs before de-duplication:
    the method filter reaches the Parquet scan and only the endpoints' slice of the log is
    shuffled. The log may come from ``split_by_endpoint``.
    """
    if not endpoints:
        return classify(distinct_requests(api_requests))
    verbs = sorted({verb for name, verb, _ in ROUTES if name in endpoints})
    rows = classify(api_requests.filter(F.col("http_method").isin(*verbs)))
    return distinct_requests(rows.filter(F.col("endpoint").isin(*endpoints)))


def typed_commands(api_requests: DataFrame) -> DataFrame:
    """The ingest result: request_id, endpoint, target, user_id, requested_at, body_ok.

    Bodies are judged before copies are dropped, so they are never shuffled.
    """
    return distinct_requests(
        classify(api_requests).select("request_id", "endpoint", "target", "user_id", "requested_at", "body_ok")
    )


def target_id(target: Column) -> Column:
    """A numeric path parameter as BIGINT (NULL if it does not fit)."""
    return target.try_cast("bigint")
