"""Row filters with explicit NULL semantics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from quarry.functions.text import contains_any
from quarry.operators._util import as_list, col


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where the predicate is true; NULL counts as false."""
    return df.where(predicate)


def filter_between(df: DataFrame, column: str, low, high) -> DataFrame:
    """Inclusive range filter; it reaches the Parquet scan as pushed filters.

    On a timestamp column a ``high`` that is a date includes that whole day.
    """
    kind = df.select(col(column)).schema[0].dataType
    if isinstance(kind, (TimestampType, TimestampNTZType)) and isinstance(high, date) and not isinstance(high, datetime):
        return df.where((col(column) >= F.lit(low)) & (col(column) < F.lit(high + timedelta(days=1))))
    return df.where(col(column).between(F.lit(low), F.lit(high)))


def filter_non_blank(df: DataFrame, column: str) -> DataFrame:
    """Not NULL and not the empty string; white space alone is kept."""
    c = col(column)
    return df.where(c.isNotNull() & (c != F.lit("")))


def filter_keywords(df: DataFrame, column: str, keywords: Iterable[str]) -> DataFrame:
    """Rows whose Unicode-lower-cased text contains any keyword."""
    return df.where(contains_any(col(column), keywords))


def filter_in(df: DataFrame, column: str, values: Sequence, negate: bool = False) -> DataFrame:
    """Membership in a literal list, or its plain complement.

    The complement keeps rows whose value is NULL, unlike SQL ``NOT IN``.
    """
    member = F.coalesce(col(column).isin(*values), F.lit(False))
    return df.where(~member if negate else member)


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None, how: str = "any") -> DataFrame:
    """Drop rows where any (or all) of the columns are missing."""
    return df.dropna(how=how, subset=as_list(cols) or None)


def sample_rows(df: DataFrame, n: int, seed: int | str = 42, key: str = "id") -> DataFrame:
    """Exactly ``n`` reproducible rows: smallest MD5 of ``seed:key``, then key.

    The order is a pure function of the row, so the sample does not depend on
    partitioning, and Spark plans it as a per-partition top-n with one small
    merge (``TakeOrderedAndProject``).
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return df.orderBy(digest.asc(), col(key).asc()).limit(n)
