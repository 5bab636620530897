"""Curation: the bronze-to-silver and silver-to-gold row logic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.functions.parse import decimal_or_null
from kegline.functions.text import standardize
from kegline.tables import CURATED_COLUMNS


def project(df: DataFrame, columns: Iterable[str] = CURATED_COLUMNS) -> DataFrame:
    """Keep ``columns`` in the given order."""
    return df.select(*columns)


def require_not_null(df: DataFrame, columns: Iterable[str] = ("city",)) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL; empty strings stay."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def curate(records: DataFrame, columns: Iterable[str] = CURATED_COLUMNS,
           required: Iterable[str] = ("city",)) -> DataFrame:
    """Bronze records to curated rows: filter, then project.

    The filter comes first so it is pushed into the scan; repeated rows are
    kept because bronze has no key to deduplicate on.
    """
    return project(require_not_null(records, required), columns)


def count_by(df: DataFrame, keys: Iterable[str] = ("type", "city")) -> DataFrame:
    """Rows per group of exact key values into a ``count`` column.

    NULL keys form their own groups.  Planned as a partial (map-side) count
    followed by a final count, so a key holding most rows costs no more
    shuffle than any other.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast named columns; a value that does not convert becomes NULL.  Text
    becomes a double only if it is a plain decimal number."""
    return df.withColumns({c: decimal_or_null(c) if t == "double" else F.col(c).try_cast(t) for c, t in types.items()})


def standardize_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply ``standardize`` to each named column in place."""
    return df.withColumns({c: standardize(c) for c in columns})
