"""Reading raw JSON request bodies.

A body is usable when it is a JSON object and nothing else (``is_object``).
``json_object_keys`` tells which keys are present, so an absent key can be told apart from an explicit ``null``. Field values are
read in one ``from_json`` pass as text: JSON strings give their content, numbers and booleans
their JSON text, ``null`` gives NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def body_keys(body: Column) -> Column:
    """Keys of a JSON object body; NULL when the body is not a JSON object."""
    return F.json_object_keys(body)


def is_object(body: Column) -> Column:
    """Whether the whole text is one JSON object.

    The JSON functions stop at the end of the first value and take single quotes. So the body is
    read as the one element of an array and as a value within an object: whatever follows it
    breaks at least one of the two. Repeated keys are allowed; NaN and Infinity are no JSON.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>", strict)
    held = F.from_json(F.concat(F.lit('{"b":'), body, F.lit(',"end":1}')), "end int", strict)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & (held["end"] == 1), F.lit(False))


def fields_struct(body: Column, fields: Iterable[str]) -> Column:
    """All named top-level fields of a body as a struct of strings (one parse)."""
    ddl = ", ".join(f"`{f}` STRING" for f in fields)
    return F.from_json(body, ddl)


def has_key(keys: Column, field: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(field)), F.lit(False))
