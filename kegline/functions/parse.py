"""Parsing expressions for the text fields the directory API sends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kegline.functions.text import trim_whitespace

# A plain decimal number: optional sign, digits, optional '.' fraction,
# optional exponent.  Comma decimals and words such as 'n/a' do not match.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Snapshot stamps are UTC times written as %Y%m%d%H%M%S.
STAMP_FORMAT = "yyyyMMddHHmmss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL.

    Never fails: no range check, no repair.
    """
    text = trim_whitespace(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def stamp_to_timestamp(c) -> Column:
    """A ``%Y%m%d%H%M%S`` stamp read as a UTC time, whatever the session zone."""
    return F.to_timestamp(F.concat(_col(c), F.lit("Z")), STAMP_FORMAT + "X")


def phone_digits(c) -> Column:
    """The ASCII digits of a phone number, in order."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def phone_e164(c) -> Column:
    """'+1' and ten digits for a North American number, else NULL.

    Ten digits are taken as they are; eleven digits are accepted when the
    first is the country code 1.
    """
    d = phone_digits(c)
    return (F.when(F.length(d) == 10, F.concat(F.lit("+1"), d))
            .when((F.length(d) == 11) & d.startswith("1"), F.concat(F.lit("+1"), F.substring(d, 2, 10))))


def website_host(c) -> Column:
    """Host of a website URL: lower-cased, no scheme, no path, port or
    query, and without one leading 'www.'; NULL when nothing is left."""
    text = F.lower(trim_whitespace(_col(c)))
    no_scheme = F.regexp_replace(text, r"^https?://", "")
    host = F.regexp_extract(no_scheme, r"^([^/?#:]*)", 1)
    host = F.regexp_replace(host, r"^www\.", "")
    return F.nullif(host, F.lit(""))
