"""Request-log jobs against a plain sequential model of the shop, on the small tables and on
the odd-rows tables (nulls, replayed requests, repeated keys)."""

from __future__ import annotations

from decimal import Decimal

import pytest

import shop_model as M

FOLDERS = ["sf_small", "odd_dir"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    root = request.getfixturevalue(request.param)
    from shoplens.sources.tables import Tables

    return Tables(spark, root), M.load_pandas(root)


def test_money_is_exact():
    assert M.shipping(Decimal("99.99")) == Decimal("10.00")
    assert M.shipping(Decimal("100.00")) == Decimal("0.00")
