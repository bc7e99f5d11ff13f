"""Projections: select, rename, normalise, cast, narrow and rescale columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
                               NumericType, ShortType, StringType, StructType)

from quarry.operators._util import as_list, col


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None,
            derive: Mapping[str, Column] | None = None) -> DataFrame:
    """Select (``keep``), remove (``drop``) and add or replace (``derive``) columns."""
    out = df.select(*[col(c) for c in keep]) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if derive:
        out = out.withColumns(dict(derive))
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by dictionary; names not in the frame are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_column_names(df: DataFrame, remove: str | None = None) -> DataFrame:
    """Strip, lower-case and replace spaces with ``_``; optionally delete a regex.

    Raises when two columns would end up with the same name.
    """
    names = []
    for c in df.columns:
        n = re.sub(remove, "", c) if remove else c
        n = re.sub(r"\s+", "_", n.strip().lower())
        names.append(n)
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"normalised names collide: {clashes}")
    return df.toDF(*names)


def select_columns_by(df: DataFrame, dtype: str | None = None, contains: str | None = None) -> DataFrame:
    """``df`` with only its numeric or text columns, or those whose name holds a substring."""
    out = []
    for f in df.schema.fields:
        if dtype == "numeric" and not isinstance(f.dataType, NumericType):
            continue
        if dtype == "string" and not isinstance(f.dataType, StringType):
            continue
        if contains is not None and contains not in f.name:
            continue
        out.append(col(f.name))
    return df.select(*out)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strict cast: under ANSI mode a value that does not fit fails the job."""
    return df.withColumns({c: col(c).cast(t) for c, t in types.items()})


INTEGER_RANGES = (
    ("tinyint", -(2 ** 7), 2 ** 7 - 1),
    ("smallint", -(2 ** 15), 2 ** 15 - 1),
    ("int", -(2 ** 31), 2 ** 31 - 1),
    ("bigint", -(2 ** 63), 2 ** 63 - 1),
)


def narrow_integer_type(low: Column, high: Column) -> Column:
    """The first integer type whose inclusive range holds both bounds.

    A column with no values (both bounds NULL) gets the smallest type.
    """
    expr = None
    for name, lo, hi in INTEGER_RANGES:
        fits = (low.isNull() & high.isNull()) | ((low >= F.lit(lo)) & (high <= F.lit(hi)))
        expr = F.when(fits, F.lit(name)) if expr is None else expr.when(fits, F.lit(name))
    return expr.otherwise(F.lit(None))


def narrow_numeric_types(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column, min, max, integral, narrow_type``.

    A single aggregate over the table gives every column's bounds and whether
    all its values are whole numbers; a column with fractions keeps its type.
    Apply the types with :func:`apply_types` as the last step before a write:
    narrow arithmetic would overflow under ANSI mode.
    """
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if cols is not None:
        wanted = set(cols)
        numeric = [f for f in numeric if f.name in wanted]
    aggs = []
    for f in numeric:
        c = col(f.name)
        whole = F.lit(True) if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType)) \
            else F.coalesce(F.bool_and(F.when(c.isNotNull(), c == F.floor(c))), F.lit(True))
        aggs.append(F.struct(F.lit(f.name).alias("column"), F.min(c).cast("bigint").alias("min"),
                             F.max(c).cast("bigint").alias("max"), whole.alias("integral"),
                             F.lit(f.dataType.simpleString()).alias("stored_type")))
    stats = df.agg(F.array(*aggs).alias("_s")).select(F.inline("_s"))
    return stats.select("column", "min", "max",
                        F.when(F.col("integral"), narrow_integer_type(F.col("min"), F.col("max")))
                        .otherwise(F.col("stored_type")).alias("narrow_type"))


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, keeping column order."""
    return df.select(*[col(c).cast(types[c]).alias(c) if c in types else col(c) for c in df.columns])


def date_parts(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Add the year and month of a date column (``<prefix>_year``, ``<prefix>_month``)."""
    p = prefix or column
    return df.withColumns({f"{p}_year": F.year(col(column)), f"{p}_month": F.month(col(column))})


def scale_columns(df: DataFrame, cols: Sequence[str], factor: float) -> DataFrame:
    """Multiply many columns by one factor, such as millions to units."""
    return df.withColumns({c: col(c) * F.lit(factor) for c in as_list(cols)})


def replace_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Recode whole values of one column (not substrings); others stay as they are."""
    c = col(column)
    expr = c
    for old, new in mapping.items():
        expr = F.when(c == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace every struct column by its fields, at any depth.

    A field keeps its own name; two fields with one name fail the job.  Lists and maps
    stay as they are.
    """
    while any(isinstance(f.dataType, StructType) for f in df.schema):
        df = df.select(*[F.col(f"`{f.name}`.*") if isinstance(f.dataType, StructType) else col(f.name) for f in df.schema])
        twice = {c for c in df.columns if df.columns.count(c) > 1}
        if twice:
            raise ValueError(f"several fields are named {sorted(twice)}")
    return df
