"""Page arithmetic and ranked slices.

A page is a slice of a total order: positions (page-1)*limit+1 .. page*limit, with page and
limit raised to at least 1. The slice is taken with ``orderBy(...).offset().limit()``, which
Spark plans as a distributed top-k (``TakeOrderedAndProject``): each task keeps only its best
``offset + limit`` rows, so deep pages cost more but nothing gathers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clamp_page(page: int | None, limit: int | None, default_limit: int) -> tuple[int, int]:
    page = 1 if page is None else max(1, int(page))
    limit = default_limit if limit is None else max(1, int(limit))
    return page, limit


def top_slice(df: DataFrame, order: list[Column], first: int, count: int, position: str = "position") -> DataFrame:
    """Rows ranked ``first .. first+count-1`` under ``order`` with their 1-based position.

    Only the top ``first + count - 1`` rows are ever brought together; positions are numbered
    within that bounded set.
    """
    head = df.orderBy(*order).limit(first + count - 1)
    ranked = head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.filter(F.col(position) >= first)


def pages_of(total: Column, limit: int) -> Column:
    return F.ceil(total / F.lit(limit)).cast("bigint")
