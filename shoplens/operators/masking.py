"""Stand-ins for personal data that keep tables joining and counting as before.

A stand-in is a keyed hash of the value, so equal values get equal stand-ins everywhere, and nobody
without the key can find out, or try out, what a value was. Addresses of emails stay as valid as they
were, are equal whatever their case, and keep the white space around them.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import EMAIL_PATTERN, LOGIN_EMAIL_PATTERN

# Columns with personal data per table.
MASKED = {
    "users": ("first_name", "last_name", "email", "phone", "google_id"),
    "shop_orders": ("address", "notes"),
    "payments": ("address", "notes"),
    "api_requests": ("ip_address",),
}
# Columns that hold JSON objects with personal data under some keys.
MASKED_JSON = {"api_requests": ("body", "upstream_reply")}
# Those keys: the columns above, and the identity provider's names for them.
MASKED_KEYS = frozenset({c for columns in MASKED.values() for c in columns} | {"given_name", "family_name", "sub"})

# An email address within other text.
ADDRESS_IN_TEXT = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"

_AROUND = re.compile(r"([\s\x00]*)(.*?)([\s\x00]*)", re.ASCII | re.DOTALL)
_STRICT_EMAIL = re.compile(EMAIL_PATTERN)
_LOOSE_EMAIL = re.compile(LOGIN_EMAIL_PATTERN, re.ASCII)


def stand_in(value: str, key: bytes, email: bool = False) -> str:
    """The stand-in of one value; blank values stay. With ``email``, case does not count.

    A value that is an email address is treated as one wherever it stands.
    """
    before, core, after = _AROUND.fullmatch(value).groups()
    if not core:
        return value
    strict, loose = _STRICT_EMAIL.match(core), _LOOSE_EMAIL.match(core)
    if email or strict:
        value = core.lower()
    else:
        before = after = ""
    digest = hmac.new(key, value.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()[:40]
    if email or strict:
        digest += "@masked.example" if strict else "@masked" if loose else ""
    return before + digest + after


class _Number(str):
    """A JSON number as it was written."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def mask_json(text: str, key: bytes) -> str | None:
    """A JSON object with stand-ins for all values under ``MASKED_KEYS``, at any depth.

    Text that is no JSON object gives None. An object without such values stays as it is written.
    """
    try:
        # Objects are read as tuples of pairs, which keeps repeated keys.
        parsed = json.loads(text, object_pairs_hook=tuple, parse_float=_Number, parse_int=_Number, parse_constant=_refuse)
        if not isinstance(parsed, tuple):
            return None
        changed = False

        def write(value: object, under: str | None) -> str:
            nonlocal changed
            if isinstance(value, tuple):
                return "{" + ",".join(f"{json.dumps(k)}:{write(v, k if k in MASKED_KEYS else under)}" for k, v in value) + "}"
            if isinstance(value, list):
                return "[" + ",".join(write(v, under) for v in value) + "]"
            if under and value is not None:
                plain = value if isinstance(value, str) else json.dumps(value)
                masked = stand_in(plain, key, under == "email")
                if masked != plain:
                    changed = True
                    return json.dumps(masked)
            return value if isinstance(value, _Number) else json.dumps(value)

        written = write(parsed, None)
        return written if changed else text
    except (ValueError, RecursionError):
        return None


def _per_value(change: Callable[[str], str | None]) -> Callable[[Column], Column]:
    def apply(values: pd.Series) -> pd.Series:
        return values.map(change, na_action="ignore")

    return F.pandas_udf(apply, "string")


def mask_table(name: str, table: DataFrame, key: bytes) -> tuple[DataFrame, dict[str, Column]]:
    """The table with its personal data masked under ``new_<column>`` names, and counts of changed rows."""
    masks = {c: _per_value(lambda v, email=c == "email": stand_in(v, key, email)) for c in MASKED.get(name, ())}
    masks |= {c: _per_value(lambda v: mask_json(v, key)) for c in MASKED_JSON.get(name, ())}
    masked = table.withColumns({f"new_{c}": mask(F.col(c)) for c, mask in masks.items()})
    return masked, {c: F.count_if(~F.col(c).eqNullSafe(F.col(f"new_{c}"))).alias(c) for c in masks}


def addresses(table: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, address): the email addresses in the text columns of a table, in lower case."""
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in columns]))
    found = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(ADDRESS_IN_TEXT), F.lit(0))).alias("address")
    return table.select(texts.alias("t")).select("t.*").filter(F.contains("text", F.lit("@"))).select("column_name", found)
