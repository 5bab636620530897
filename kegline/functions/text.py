"""Text clean-up expressions.

All are built-in Spark expressions except ``nfc``: Spark has no Unicode
normalization function, so that one is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A run of white space: spaces, tabs, line breaks.
WHITESPACE_RUN = r"\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def trim_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean(c) -> Column:
    """Collapse white space and trim, keeping case; an empty result is NULL."""
    return F.nullif(F.trim(collapse_whitespace(c)), F.lit(""))


def standardize(c) -> Column:
    """Collapse white space, trim, lower-case each character; an empty result is NULL.

    Idempotent, and values differing only in case or spacing become equal.
    Unicode forms are left alone.
    """
    # ``lower`` treats these two letters by their place in the word or as two
    # characters, which would keep equal spellings apart.
    cleaned = F.lower(F.translate(F.trim(collapse_whitespace(c)), "\u03a3\u0130", "\u03c3i"))
    return F.nullif(cleaned, F.lit(""))


def _nfc_udf():
    # Built in a closure so Python workers receive the function itself and
    # need only the standard library and pandas.
    def to_nfc(values: pd.Series) -> pd.Series:
        import unicodedata as ud
        return values.map(lambda v: ud.normalize("NFC", v) if isinstance(v, str) else v)
    return F.pandas_udf(to_nfc, T.StringType())


def nfc(c) -> Column:
    """Unicode NFC form of each value (NULL stays NULL)."""
    return _nfc_udf()(_col(c))


def standardize_nfc(c) -> Column:
    """``standardize`` applied to the NFC form, so composed and decomposed
    accents compare equal."""
    return standardize(nfc(_col(c)))


# A word is a run of Unicode letters and decimal digits.
NON_WORD_RUN = r"[^\p{L}\p{Nd}]+"


def words(c) -> Column:
    """Distinct lower-cased words of a text, as an array (empty pieces dropped)."""
    pieces = F.split(F.lower(_col(c)), NON_WORD_RUN)
    return F.array_distinct(F.filter(pieces, lambda w: w != F.lit("")))
