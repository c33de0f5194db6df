"""A plain sequential model of the shop's request handling, for checking the Spark jobs.

Requests are served one at a time in request_id order over in-memory tables, the way the
shop's request handlers work. It is written for clarity, not speed, and only used in tests
on small tables.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

NUMERIC = re.compile(r"^[ \t\n\r\x0b\x0c]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0b\x0c]*$")
ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
LABEL = r"[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL = re.compile(rf"^{ATOM}(\.{ATOM})*@{LABEL}(\.{LABEL})+$")
TRIM = " \t\n\r\x00\x0b"

ROUTES = [
    ("cart_add", "POST", r"^/api/cart/add$"), ("cart_set", "PUT", r"^/api/cart/([0-9]+)$"),
    ("cart_remove", "DELETE", r"^/api/cart/([0-9]+)$"), ("cart_clear", "DELETE", r"^/api/cart$"),
    ("wishlist_add", "POST", r"^/api/wishlist/([0-9]+)$"), ("wishlist_remove", "DELETE", r"^/api/wishlist/([0-9]+)$"),
    ("order_create", "POST", r"^/api/orders$"), ("order_cancel", "DELETE", r"^/api/orders/([0-9]+)$"),
    ("order_status", "PUT", r"^/api/admin/orders/([0-9]+)/status$"), ("checkout_cash", "POST", r"^/api/checkout/cash$"),
    ("checkout_initiate", "POST", r"^/api/checkout/initiate$"), ("webhook", "POST", r"^/api/checkout/webhook$"),
    ("verify", "GET", r"^/api/checkout/verify/([^/]+)$"), ("register", "POST", r"^/api/auth/register$"),
    ("login", "POST", r"^/api/auth/login$"), ("admin_login", "POST", r"^/api/admin/login$"),
    ("google_login", "POST", r"^/api/auth/google$"), ("product_create", "POST", r"^/api/products$"),
    ("product_update", "PUT", r"^/api/products/([0-9]+)$"), ("product_delete", "DELETE", r"^/api/products/([0-9]+)$"),
    ("category_create", "POST", r"^/api/categories$"), ("category_update", "PUT", r"^/api/categories/([0-9]+)$"),
    ("category_delete", "DELETE", r"^/api/categories/([0-9]+)$"), ("user_ban", "POST", r"^/api/admin/users/([0-9]+)/ban$"),
    ("user_unban", "POST", r"^/api/admin/users/([0-9]+)/unban$"),
]


def load_pandas(root: str) -> dict[str, pd.DataFrame]:
    """Every shop table under ``root`` as a pandas frame."""
    from shoplens.schemas import SHOP_TABLES

    return {t: pd.read_parquet(f"{root}/{t}.parquet") for t in SHOP_TABLES}


def nn(v):
    """None for pandas missing values."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def route(method, path):
    for name, verb, pat in ROUTES:
        m = re.match(pat, path)
        if verb == method and m:
            return name, (m.group(1) if m.groups() else None)
    return "unknown", None


def requests(api: pd.DataFrame, *endpoints) -> list[dict]:
    api = api.drop_duplicates("request_id").sort_values("request_id")
    out = []
    for r in api.to_dict("records"):
        ep, target = route(r["http_method"], r["path"])
        if endpoints and ep not in endpoints:
            continue
        r = {k: nn(v) for k, v in r.items()}
        r["endpoint"], r["target"] = ep, target
        out.append(r)
    return out


def parse_object(text):
    """The body as a dict with text values (JSON numbers/booleans as their JSON text)."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    return obj


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def blank(obj, k):
    return obj is None or as_text(obj.get(k)) in (None, "")


def numeric(v):
    return v is not None and NUMERIC.match(v) is not None


def to_int(v):
    if not numeric(v):
        return None
    return int(float(v.strip(TRIM + "\x0c")))


def norm_email(e):
    return None if e is None else e.strip(TRIM).lower()


def truthy(v):
    return v is not None and v not in ("", "0", "false")


def slug_base(name):
    s = re.sub(r"[^A-Za-z0-9-]+", "-", name).lower()
    s = re.sub(r"-+", "-", s)
    return s.strip("-")


def free_slug(base, taken):
    slug, k = base, 0
    while slug in taken:
        k += 1
        slug = f"{base}-{k}"
    taken.add(slug)
    return slug


def shipping(subtotal: Decimal) -> Decimal:
    return Decimal("0.00") if subtotal >= Decimal("100.00") else Decimal("10.00")


# --------------------------------------------------------------------------- commands

def wishlist_commands(api, wishlist, products):
    present = {(r.user_id, r.product_id) for r in wishlist.itertuples()}
    known = set(products["id"])
    out = {}
    for r in requests(api, "wishlist_add", "wishlist_remove"):
        pair = (r["user_id"], int(r["target"]))
        if r["user_id"] is None:
            out[r["request_id"]] = 401
        elif r["endpoint"] == "wishlist_add":
            if pair[1] not in known:
                out[r["request_id"]] = 404
            elif pair in present:
                out[r["request_id"]] = 409
            else:
                present.add(pair)
                out[r["request_id"]] = 201
        else:
            if pair in present:
                present.discard(pair)
                out[r["request_id"]] = 200
            else:
                out[r["request_id"]] = 404
    return out, present


def order_commands(api, orders):
    status = dict(zip(orders["id"], orders["status"]))
    owner = dict(zip(orders["id"], orders["user_id"]))
    out = {}
    for r in requests(api, "order_status", "order_cancel"):
        oid = int(r["target"])
        if r["endpoint"] == "order_status":
            body = parse_object(r["body"])
            s = None if body is None else as_text(body.get("status"))
            if s in (None, ""):
                code = 400
            elif s not in ("pending", "processing", "shipped", "delivered", "cancelled"):
                code = 400
            elif oid not in status:
                code = 404
            else:
                code = 200
        else:
            if oid not in status or owner[oid] != r["user_id"]:
                code = 404
            elif status[oid] != "pending":
                code = 400
            else:
                code, s = 200, "cancelled"
        if code == 200:
            out[r["request_id"]] = (oid, code, status[oid], s)
            status[oid] = s
        else:
            out[r["request_id"]] = (oid, code, None, None)
    return out


def delete_rows(api, products, categories):
    live = {"product_delete": set(products["id"]), "category_delete": set(categories["id"])}
    out = {}
    for r in requests(api, "product_delete", "category_delete"):
        tid = int(r["target"])
        if tid in live[r["endpoint"]]:
            live[r["endpoint"]].discard(tid)
            out[r["request_id"]] = 200
        else:
            out[r["request_id"]] = 404
    return out


def user_actions(api, users):
    ids = set(users["id"])
    out = {}
    for r in requests(api, "user_ban", "user_unban"):
        uid = int(r["target"])
        if uid in ids:
            out[uid] = ("banned" if r["endpoint"] == "user_ban" else "active", r["requested_at"])
    return out


def login_attempts(api, users):
    users = users.sort_values("id")
    out = {}
    for r in requests(api, "login", "admin_login"):
        body = parse_object(r["body"])
        email = None if body is None else as_text(body.get("email"))
        if body is None or email in (None, "") or not re.match(r"^[^\s@]+@[^\s@]+$", email.strip(TRIM)):
            out[r["request_id"]] = ("bad_request", None)
            continue
        cand = users
        if r["endpoint"] == "admin_login":
            cand = users[users["role"].isin(["admin", "super_admin"])]
        hit = cand[cand["email"].map(norm_email) == norm_email(email)]
        if hit.empty:
            out[r["request_id"]] = ("unknown", None)
            continue
        u = hit.iloc[0]
        if r["endpoint"] == "admin_login" and u["is_active"] == 0:
            out[r["request_id"]] = ("disabled", int(u["id"]))
        elif u["status"] == "banned":
            out[r["request_id"]] = ("banned", int(u["id"]))
        else:
            out[r["request_id"]] = ("ok", int(u["id"]))
    return out


def register(api, users, highest=None):
    taken = {norm_email(e) for e in users["email"]}
    highest = int(users["id"].max()) if highest is None else highest
    out = {}
    for r in requests(api, "register"):
        b = parse_object(r["body"])
        if b is None or (as_text(b.get("password")) or "") != (as_text(b.get("confirm_password")) or ""):
            out[r["request_id"]] = (400, None)
        elif any(blank(b, k) for k in ("first_name", "last_name", "email", "password")):
            out[r["request_id"]] = (400, None)
        elif not EMAIL.match(as_text(b["email"])):
            out[r["request_id"]] = (400, None)
        elif len(as_text(b["password"]).encode()) < 8:
            out[r["request_id"]] = (400, None)
        elif norm_email(as_text(b["email"])) in taken:
            out[r["request_id"]] = (409, None)
        else:
            taken.add(norm_email(as_text(b["email"])))
            out[r["request_id"]] = (201, highest + r["request_id"])
    return out


def webhooks(api, payments, secret="test-webhook-secret-0000"):
    first = payments.sort_values("id").drop_duplicates("reference")
    first = {r.reference: r for r in first.itertuples() if nn(r.reference) is not None}
    out = {}
    for r in requests(api, "webhook"):
        body = r["body"]
        obj = parse_object(body)
        data = obj.get("data") if obj else None
        ref = as_text(data.get("reference")) if isinstance(data, dict) else None
        if body in (None, ""):
            outcome = "empty"
        elif r["signature"] is None or r["signature"] != hmac.new(secret.encode(), body.encode(), hashlib.sha512).hexdigest():
            outcome = "bad_signature"
        elif obj is None or "event" not in obj:
            outcome = "bad_payload"
        elif as_text(obj.get("event")) != "charge.success":
            outcome = "ignored"
        elif ref in (None, ""):
            outcome = "no_reference"
        elif ref not in first:
            outcome = "unknown_reference"
        elif first[ref].status == "success":
            outcome = "already_processed"
        else:
            outcome = "settle"
        out[r["request_id"]] = (ref if obj is not None else None, outcome)
    return out


def verifications(api, payments):
    first = payments.sort_values("id").drop_duplicates("reference")
    first = {r.reference: r for r in first.itertuples() if nn(r.reference) is not None}
    out = {}
    for r in requests(api, "verify"):
        reply = parse_object(r["upstream_reply"])
        data = reply.get("data") if reply else None
        ref = r["target"]
        if reply is None or as_text(reply.get("status")) != "true":
            outcome = "lookup_failed"
        elif not isinstance(data, dict) or as_text(data.get("status")) != "success":
            outcome = "not_successful"
        elif ref not in first:
            outcome = "unknown_payment"
        elif first[ref].status == "success":
            outcome = "already_settled"
        else:
            outcome = "settle"
        out[r["request_id"]] = (ref, outcome)
    return out


def cart_totals(cart, products):
    price = {r.id: Decimal(str(r.price)) for r in products.itertuples()}
    totals: dict = {}
    for r in cart.itertuples():
        if r.product_id in price:
            totals[r.user_id] = totals.get(r.user_id, Decimal("0")) + price[r.product_id] * r.quantity
    return totals


def initiate(api, cart, products):
    totals = cart_totals(cart, products)
    out = {}
    for r in requests(api, "checkout_initiate"):
        b = parse_object(r["body"])
        if b is None or any(blank(b, k) for k in ("address", "city", "state", "country", "email")):
            out[r["request_id"]] = (400, None, None, None)
        elif r["user_id"] not in totals:
            out[r["request_id"]] = (400, None, None, None)
        else:
            sub = totals[r["user_id"]]
            amount = (sub + shipping(sub)).quantize(Decimal("0.01"))
            ref = "ECM-" + format(r["request_id"], "X").rjust(16, "0")
            out[r["request_id"]] = (200, ref, amount, int(amount * 100))
    return out


def place_orders(api, cart, products, state=None):
    """Outcomes; ``state`` takes the stock, the carts and all lines (product, quantity, fits) left behind."""
    price = {r.id: Decimal(str(r.price)) for r in products.itertuples()}
    stock = {r.id: int(r.stock) for r in products.itertuples()}
    lines_by_user: dict = {}
    for r in cart.sort_values("id").itertuples():
        if r.product_id in price:
            lines_by_user.setdefault(r.user_id, []).append(r)
    out, sold = {}, []
    if state is not None:
        state.update(stock=stock, carts=lines_by_user, sold=sold)
    for r in requests(api, "order_create", "checkout_cash"):
        b = parse_object(r["body"])
        lines = lines_by_user.get(r["user_id"], [])
        if b is None or any(blank(b, k) for k in ("address", "city", "state", "country")):
            out[r["request_id"]] = (400, None, None, None, None)
            continue
        if not lines:
            out[r["request_id"]] = (400, None, None, None, None)
            continue
        sub = sum((price[ln.product_id] * ln.quantity for ln in lines), Decimal("0"))
        short = 0
        for ln in lines:
            fits = ln.quantity <= stock[ln.product_id]
            stock[ln.product_id] -= ln.quantity if fits else 0
            short += not fits
            sold.append((ln.product_id, ln.quantity, fits))
        lines_by_user[r["user_id"]] = []
        out[r["request_id"]] = (201, sub, shipping(sub), sub + shipping(sub), short)
    return out


def settle_all(api, payments, state):
    """Settle webhooks and verify calls on the carts and stock in ``state``; returns payment id -> request id."""
    signals = {**webhooks(api, payments), **verifications(api, payments)}
    first = payments.sort_values("id").drop_duplicates("reference")
    first = {r.reference: r for r in first.itertuples() if nn(r.reference) is not None}
    settled = {}
    for r in api.drop_duplicates("request_id").sort_values(["logged_at", "request_id"]).itertuples():
        ref, outcome = signals.get(r.request_id, (None, None))
        lines = state["carts"].get(first[ref].user_id) if outcome == "settle" else None
        if not lines:
            continue
        for ln in lines:
            fits = ln.quantity <= state["stock"][ln.product_id]
            state["stock"][ln.product_id] -= ln.quantity if fits else 0
            state["sold"].append((ln.product_id, ln.quantity, fits))
        state["carts"][first[ref].user_id] = []
        settled[int(first[ref].id)] = r.request_id
    return settled


def create_products(api, products, categories):
    taken = set(products["slug"])
    cats = set(categories["id"])
    out = {}
    for r in requests(api, "product_create"):
        b = parse_object(r["body"])
        if b is None:
            out[r["request_id"]] = (400, [], None)
            continue
        t = {k: as_text(b.get(k)) for k in b}
        missing = sorted(k for k in ("name", "price", "stock", "category_id", "description") if t.get(k) in (None, ""))
        if missing:
            out[r["request_id"]] = (400, missing, None)
            continue
        bad = sorted(k for k in ("price", "stock", "category_id") if not numeric(t.get(k)))
        if bad:
            out[r["request_id"]] = (400, bad, None)
            continue
        if float(t["stock"]) < 0 or to_int(t["category_id"]) not in cats:
            out[r["request_id"]] = (400, [], None)
            continue
        if truthy(t.get("is_flash")) and not truthy(t.get("flash_ends_at")):
            out[r["request_id"]] = (400, [], None)
            continue
        out[r["request_id"]] = (201, [], free_slug(slug_base(t["name"]), taken))
    return out


def patch_products(api, products, categories):
    """Outcomes, and each product's next name, slug, price, stock and state."""
    cats = set(categories["id"])
    taken = set(products["slug"])
    rows = {r["id"]: {k: nn(v) for k, v in r.items()} for r in products.to_dict("records")}
    out = {}
    for r in requests(api, "product_update"):
        pid = int(r["target"])
        if pid not in rows:
            out[r["request_id"]] = 404
            continue
        b = parse_object(r["body"])
        if b is None:
            out[r["request_id"]] = 400
            continue
        cur = rows[pid]
        merged = {
            "price": as_text(b["price"]) if "price" in b else (None if cur["price"] is None else str(cur["price"])),
            "stock": as_text(b["stock"]) if "stock" in b else (None if cur["stock"] is None else str(int(cur["stock"]))),
            "category_id": as_text(b["category_id"]) if "category_id" in b else (
                None if cur["category_id"] is None else str(int(cur["category_id"]))),
        }
        bad = any(merged[k] is not None and not numeric(merged[k]) for k in ("price", "stock", "category_id"))
        bad = bad or (merged["stock"] is not None and float(merged["stock"]) < 0)
        bad = bad or merged["category_id"] is None or to_int(merged["category_id"]) not in cats
        if bad:
            out[r["request_id"]] = 400
            continue
        out[r["request_id"]] = 200
        cur["price"] = merged["price"] or "0"
        cur["stock"] = str(to_int(merged["stock"] or "0"))
        cur["category_id"] = str(to_int(merged["category_id"]))
        if "is_active" in b:
            cur["is_active"] = as_text(b["is_active"]) if b["is_active"] is not None else "active"
        name = as_text(b.get("name"))
        if name is not None and name != cur["name"]:
            old, cur["name"] = cur["slug"], name
            cur["slug"] = free_slug(slug_base(name), taken)
            taken.discard(old)
    return out, rows


def upsert_categories(api, categories, rows_after=None):
    """Outcomes; ``rows_after`` takes each category's next name and slug."""
    taken = set(categories["slug"])
    next_id = int(categories["id"].max())
    out = {}
    rows = {} if rows_after is None else rows_after
    rows.update({int(r.id): {"name": r.name, "slug": r.slug} for r in categories.itertuples()})
    for r in requests(api, "category_create", "category_update"):
        b = parse_object(r["body"])
        name = None if b is None else as_text(b.get("name"))
        parent = None if b is None else as_text(b.get("parent_id"))
        has_parent = truthy(parent)
        pid = to_int(parent) if has_parent else None
        if r["endpoint"] == "category_create":
            if b is None or name in (None, "") or len(name.encode()) < 3:
                out[r["request_id"]] = (400, None)
            elif has_parent and pid not in rows:
                out[r["request_id"]] = (400, None)
            else:
                next_id += 1
                slug = free_slug(slug_base(name), taken)
                rows[next_id] = {"name": name, "slug": slug}
                out[r["request_id"]] = (201, slug)
        else:
            cid = int(r["target"])
            if cid not in rows:
                out[r["request_id"]] = (404, None)
            elif name in (None, ""):
                out[r["request_id"]] = (400, None)
            elif has_parent and pid == cid:
                out[r["request_id"]] = (400, None)
            elif has_parent and pid not in rows:
                out[r["request_id"]] = (400, None)
            else:
                if name != rows[cid]["name"]:
                    rows[cid]["slug"] = free_slug(slug_base(name), taken)
                rows[cid]["name"] = name
                out[r["request_id"]] = (200, rows[cid]["slug"])
    return out


def google_sign_ins(api, users, highest=None):
    accts = [
        {"id": int(u.id), "sub": nn(u.google_id), "email": norm_email(u.email), "status": u.status}
        for u in users.sort_values("id").itertuples()
    ]
    highest = int(users["id"].max()) if highest is None else highest
    out = {}
    for r in requests(api, "google_login"):
        c = parse_object(r["upstream_reply"])
        sub = None if c is None else as_text(c.get("sub"))
        email = None if c is None else as_text(c.get("email"))
        if c is None or sub in (None, "") or email in (None, ""):
            out[r["request_id"]] = ("bad_claims", None)
            continue
        if as_text(c.get("email_verified")) != "true":
            out[r["request_id"]] = ("unverified", None)
            continue
        hit = next((a for a in accts if a["sub"] == sub), None)
        kind = "matched_provider"
        if hit is None:
            hit = next((a for a in accts if a["email"] == norm_email(email)), None)
            kind = "matched_email"
        if hit is None:
            next_id = highest + r["request_id"]
            accts.append({"id": next_id, "sub": sub, "email": norm_email(email), "status": "active"})
            out[r["request_id"]] = ("created", next_id)
        elif hit["status"] == "banned":
            out[r["request_id"]] = ("banned", hit["id"])
        else:
            out[r["request_id"]] = (kind, hit["id"])
    return out


def cart_commands(api, cart, products):
    stock = {int(r.id): int(r.stock) for r in products.itertuples()}
    lines = {int(r.id): {"user": int(r.user_id), "product": int(r.product_id), "qty": int(r.quantity)} for r in cart.itertuples()}
    next_id = max(lines) if lines else 0
    out = {}
    for r in requests(api, "cart_add", "cart_set", "cart_remove", "cart_clear"):
        uid = r["user_id"]
        if uid is None:
            out[r["request_id"]] = 401
            continue
        b = parse_object(r["body"])
        ep = r["endpoint"]
        if ep == "cart_add":
            p = None if b is None else as_text(b.get("product_id"))
            q = None if b is None else as_text(b.get("quantity"))
            if b is None or p in (None, "") or q in (None, ""):
                code = 400
            elif not numeric(p) or not numeric(q):
                code = 400
            elif to_int(q) < 1:
                code = 400
            elif to_int(p) not in stock:
                code = 404
            elif stock[to_int(p)] < 1:
                code = 400
            else:
                p, q = to_int(p), to_int(q)
                mine = sorted(i for i, ln in lines.items() if ln["user"] == uid and ln["product"] == p)
                have = lines[mine[0]]["qty"] if mine else 0
                if have + q > stock[p]:
                    code = 400
                else:
                    code = 200
                    if mine:
                        lines[mine[0]]["qty"] = have + q
                    else:
                        next_id += 1
                        lines[next_id] = {"user": uid, "product": p, "qty": q}
        elif ep == "cart_set":
            q = None if b is None else as_text(b.get("quantity"))
            lid = int(r["target"])
            if q is None or not numeric(q) or to_int(q) < 1:
                code = 400
            elif lid not in lines or lines[lid]["user"] != uid:
                code = 404
            elif lines[lid]["product"] not in stock:
                code = 404
            elif to_int(q) > stock[lines[lid]["product"]]:
                code = 400
            else:
                code = 200
                lines[lid]["qty"] = to_int(q)
        elif ep == "cart_remove":
            lid = int(r["target"])
            if lid in lines and lines[lid]["user"] == uid:
                del lines[lid]
                code = 200
            else:
                code = 404
        else:
            for lid in [i for i, ln in lines.items() if ln["user"] == uid]:
                del lines[lid]
            code = 200
        out[r["request_id"]] = code
    return out, lines


def round_half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def isclose(a, b) -> bool:
    return math.isclose(float(a), float(b), abs_tol=1e-9)


def settle_webhooks(api, payments, cart, products, secret="test-webhook-secret-0000", include_verifies=False):
    """Settlements in logged_at, request_id order; settling empties the payer's cart."""
    classes = webhooks(api, payments, secret)
    verify_channel = {}
    if include_verifies:
        for rid, v in verifications(api, payments).items():
            classes[rid] = v
        for r in requests(api, "verify"):
            reply = parse_object(r["upstream_reply"]) or {}
            data = reply.get("data") if isinstance(reply.get("data"), dict) else {}
            verify_channel[r["request_id"]] = as_text(data.get("channel"))
    first = payments.sort_values("id").drop_duplicates("reference")
    first = {r.reference: r for r in first.itertuples() if nn(r.reference) is not None}
    totals = cart_totals(cart, products)
    log = api.drop_duplicates("request_id").sort_values(["logged_at", "request_id"])
    settled_refs, emptied = set(), set()
    out = {}
    for r in log.itertuples():
        if classes.get(r.request_id, (None, None))[1] != "settle":
            continue
        ref = classes[r.request_id][0]
        pay = first[ref]
        if ref in settled_refs or pay.user_id in emptied or pay.user_id not in totals:
            continue
        sub = totals[pay.user_id]
        total = sub + shipping(sub)
        if r.request_id in verify_channel:
            channel = verify_channel[r.request_id]
        else:
            channel = (parse_object(r.body).get("data") or {}).get("channel")
        out[ref] = (int(pay.id), int(pay.user_id), sub, shipping(sub), total, Decimal(str(pay.amount)),
                    Decimal(str(pay.amount)) != total, as_text(channel) or "card")
        settled_refs.add(ref)
        emptied.add(pay.user_id)
    return out
