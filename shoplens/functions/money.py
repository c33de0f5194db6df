"""Money rules of the shop, on exact decimals.

Prices are DECIMAL(12,2); products of price and quantity and their sums stay exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shipping rule: free from a subtotal of 100.00, else a flat 10.00.
FREE_SHIPPING_FROM = Decimal("100.00")
FLAT_SHIPPING = Decimal("10.00")

SUM_MONEY = "decimal(22,2)"


def line_amount(price: Column, quantity: Column) -> Column:
    """price x quantity, exact, as DECIMAL(22,2)."""
    return (price * quantity.cast("decimal(10,0)")).cast(SUM_MONEY)


def shipping_for(subtotal: Column) -> Column:
    """0.00 when the subtotal reaches the free-shipping threshold, else the flat fee."""
    return (
        F.when(subtotal >= F.lit(FREE_SHIPPING_FROM), F.lit(Decimal("0.00")))
        .otherwise(F.lit(FLAT_SHIPPING))
        .cast("decimal(12,2)")
    )


def minor_units(amount: Column) -> Column:
    """An amount in hundredths as an exact integer (19.99 -> 1999)."""
    return (amount * F.lit(100)).cast("decimal(38,0)").cast("bigint")


def sum_money(c: Column) -> Column:
    return F.sum(c).cast(SUM_MONEY)


def zero_money(c: Column) -> Column:
    return F.coalesce(c, F.lit(Decimal("0.00"))).cast(SUM_MONEY)
