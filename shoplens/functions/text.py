"""Text rules: email normalisation and checks, slugs, numeric strings, truthiness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around emails and names: space, tab, newline, carriage return, NUL,
# vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"

# An email address: dot-separated atoms of letters, digits and !#$%&'*+/=?^_`{|}~- before the
# '@'; a domain of two or more dot-separated labels of letters, digits and inner hyphens.
_ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
# Ends a pattern where the text ends; "$" would also match before a final line break.
_END = r"(?![\s\S])"
_LABEL = r"[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL_PATTERN = rf"^{_ATOM}(\.{_ATOM})*@{_LABEL}(\.{_LABEL})+{_END}"

# A loose address used to accept login attempts: something@something, no white space inside.
LOGIN_EMAIL_PATTERN = rf"^[^\s@]+@[^\s@]+{_END}"

# A numeric string: optional sign, digits with an optional fraction (or a bare fraction), an
# optional exponent, surrounding white space allowed.
NUMERIC_PATTERN = r"^[ \t\n\r\x0b\x0c]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0b\x0c]*$"


def trim_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(TRIM_CHARS))


def normalise_email(c: Column) -> Column:
    """Trim surrounding white space and lower-case."""
    return F.lower(trim_ws(c))


def is_email(c: Column) -> Column:
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def is_numeric_text(c: Column) -> Column:
    """True for a numeric string (JSON numbers arrive here as their text)."""
    return F.coalesce(c.rlike(NUMERIC_PATTERN), F.lit(False))


def integer_of(c: Column) -> Column:
    """A numeric string truncated toward zero (``'2.7'`` -> 2); NULL when not numeric.

    Beyond the BIGINT range it is the range's end, so that comparisons still come out right.
    """
    text = trim_ws(c)
    whole = text.try_cast("decimal(38,18)").try_cast("bigint")
    end = F.when(text.try_cast("double") < 0, F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    return F.when(is_numeric_text(c), F.coalesce(whole, F.when(F.abs(text.try_cast("double")) < 1, F.lit(0)).otherwise(end)))


def fits_int(c: Column) -> Column:
    """Whether a numeric string's whole part can be stored as INT (true for NULL and other text)."""
    return F.coalesce(integer_of(c).between(-(2**31), 2**31 - 1), F.lit(True))


def is_blank(c: Column) -> Column:
    """Missing, JSON null or the empty string: the shop's 'required' failure."""
    return c.isNull() | (c == F.lit(""))


def is_truthy(c: Column) -> Column:
    """Present and not null, false, 0, '0' or ''."""
    return c.isNotNull() & ~c.isin("", "0", "false")


def slug_base(name: Column) -> Column:
    """Runs outside A-Za-z0-9- become '-', lower-cased, dashes collapsed and trimmed."""
    dashed = F.regexp_replace(name, r"[^A-Za-z0-9-]+", "-")
    collapsed = F.regexp_replace(F.lower(dashed), r"-+", "-")
    return F.btrim(collapsed, F.lit("-"))


def like_escape_term(term: str) -> str:
    """A LIKE pattern body where '%' and '_' stay wildcards and a backslash is literal."""
    return term.replace("\\", "\\\\")
