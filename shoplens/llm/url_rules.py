"""Judging URLs by a large rule list: only rules that share a rare token with a URL are tried.

Each rule is a regular expression with the literal tokens that any match must contain. It is
indexed under the one of its tokens that the fewest URLs hold. A URL's tokens fetch its candidate
rules by a join, and only those run their expressions. URLs are judged once each, however many
pages share them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import cut, small_side

TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """One rule: its name, its verdict, the expression that a URL must match from its start (A-Z
    lower-cased before the path), the tokens in every match, and its rank among matching rules."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(prefix: str, verdict: str) -> Rule:
    """A rule such as ``example.com/de/``: the host and its subdomains, below a path.

    Of several that match, the longest wins.
    """
    host, slash, path = prefix.partition("/")
    pattern = rf"^(?:[^/?#]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    # The last part of a path may be the beginning of a longer token in a URL.
    whole = [*re.findall(TOKEN, host.lower()), *re.findall(f"{TOKEN}(?=[^A-Za-z0-9])", path.lower())]
    return Rule(prefix, verdict, pattern, tuple(dict.fromkeys(whole)), len(prefix))


def host(url: str) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path(url: str) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule (NULL when none matches) and verdict to each row.

    A NULL URL, or one without ``://``, has an empty host and path, matches nothing and gets
    ``default``. Repeated rows are all kept. Existing columns of these names are replaced.
    """
    spark = pages.sparkSession
    if any(not r.tokens for r in rules):
        raise ValueError("each rule needs a literal token")
    urls = pages.select(host(url).alias("host"), path(url).alias("path")).where("host != ''").distinct()
    tokens = F.array_distinct(F.regexp_extract_all(F.translate(F.concat("host", "path"), _UPPER, _LOWER), F.lit(TOKEN), F.lit(0)))
    spread = urls.select("host", "path", F.explode(tokens).alias("token"))
    literal = small_side(spark.createDataFrame([(t,) for t in {t for r in rules for t in r.tokens}], "token string"))
    held = dict(spread.join(literal, "token").groupBy("token").count().collect())  # a row per rule token at most
    index = small_side(spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, r.rank, min(r.tokens, key=lambda t: (held.get(t, 0), t))) for r in rules],
        "rule string, verdict string, pattern string, rank int, token string",
    ))
    matching = spread.join(index, "token").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    best = matching.groupBy("host", "path").agg(
        F.max(F.struct("rank", "rule", "verdict")).alias("best")
    )
    judged = cut(best.select("host", "path", "best.rule", "best.verdict"))
    rows = pages.drop("rule", "verdict").withColumns({"host": host(url), "path": path(url)})
    return rows.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
