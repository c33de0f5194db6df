"""The masked copy: what stays, what goes, and that log-ins come out the same (values are made up)."""

from __future__ import annotations

import json

from shoplens.operators.masking import mask_json, stand_in
from shoplens.plans.masked_copy import  publish_masked_copy

KEY = b"test key"


def test_stand_ins():
    assert [stand_in(v, KEY) for v in ("", "  \t")] == ["", "  \t"]
    assert stand_in("Ann", KEY) == stand_in("Ann", KEY) != stand_in("ann", KEY)
    assert stand_in("Ann", KEY) != stand_in("Ann ", KEY) and stand_in("Ann", KEY) != stand_in("Ann", b"other")
    one = stand_in(" Ann@Shop.example\t", KEY, email=True)
    assert one == " " + stand_in("ann@shop.example", KEY, email=True) + "\t" and one.strip().endswith("@masked.example")
    assert stand_in("ann@shop.example", KEY) == one.strip()
    assert "@" not in stand_in("no address", KEY, email=True)


def test_json_bodies():
    body = '{"n": 1.10, "to":[{"email":"ann@shop.example"}], "phone": 12, "phone": null, "address": {"a": [true, ""]}}'
    got = mask_json(body, KEY)
    assert '"n":1.10' in got and '"phone":null' in got and "ann@" not in got
    assert json.loads(got)["to"][0]["email"] == stand_in("ann@shop.example", KEY, email=True)
    assert f'"phone":"{stand_in("12", KEY)}"' in got and json.loads(got)["address"]["a"] == [stand_in("true", KEY), ""]
    for same in ('{ "quantity" : 2.0 }', '{"email": ""}', "{}"):
        assert mask_json(same, KEY) == same
    for unusable in ("", "null", "[1]", '{"a":NaN}', '{"a":1', "[" * 100_000):
        assert mask_json(unusable, KEY) is None
