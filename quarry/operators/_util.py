"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def col(c: Column | str) -> Column:
    """A column from a name (quoted, so dotted names work) or a Column."""
    return F.col(f"`{c}`") if isinstance(c, str) else c


def as_list(x) -> list:
    if x is None:
        return []
    if isinstance(x, (str, Column)):
        return [x]
    return list(x)


def parts_for(*tables: DataFrame, rows: int) -> int:
    """In how many partitions ``tables`` have about ``rows`` rows each; counting a stored table reads only its footers."""
    return max(1, -(-sum(t.count() for t in tables) // rows))


def scalar_row(stats: DataFrame) -> Column:
    """The single row of ``stats`` as one struct-valued scalar subquery.

    Reading several figures through one subquery runs the aggregate once;
    use ``scalar_row(stats)[name]`` for each figure.
    """
    return stats.select(F.struct(*[col(c) for c in stats.columns]).alias("_row")).scalar()


def with_row(df: DataFrame, stats: DataFrame, name: str = "_row") -> DataFrame:
    """``df`` with the single row of ``stats`` added as one struct column ``name``.

    The row is one scalar subquery, computed once; expressions read its
    figures as ``F.col(name)[field]``.  Referring to the column instead of
    repeating the subquery in every expression keeps a single copy of the
    ``stats`` plan in the query, so analysis and planning time do not grow
    with the number of figures used.
    """
    return df.select("*", scalar_row(stats).alias(name))


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the columns of ``stats`` (one row per group of ``by``) to ``df``.

    With no grouping, ``stats`` holds one row and its columns are added
    through one scalar subquery (:func:`with_row`): Spark computes the row
    once and inlines the values, with no join.  With grouping keys the two
    are joined on the keys, NULL matching NULL; the small side is broadcast
    by adaptive execution when its measured size allows.
    """
    by = list(by)
    if not by:
        tmp = "_attached_row"
        return with_row(df, stats, tmp).select(*[col(c) for c in df.columns],
                                               *[F.col(tmp)[c].alias(c) for c in stats.columns])
    s = stats.alias("_stats")
    d = df.alias("_detail")
    cond = F.lit(True)
    for k in by:
        cond = cond & F.col(f"_detail.`{k}`").eqNullSafe(F.col(f"_stats.`{k}`"))
    extra = [F.col(f"_stats.`{c}`") for c in stats.columns if c not in by]
    return d.join(s, cond, "left").select(*[F.col(f"_detail.`{c}`") for c in df.columns], *extra)


def long_form(df: DataFrame, columns: Iterable[str], name: str = "column", value: str = "value",
              cast: str | None = None, extra: dict | None = None) -> DataFrame:
    """Stack ``columns`` into ``(name, value)`` rows, one per input cell.

    ``extra`` maps a new column name to a function of the source column name,
    giving literal per-column attributes (such as its position or type).
    The stacking is a narrow ``inline`` over an array of structs, with no
    shuffle; missing values are kept.
    """
    extra = extra or {}
    structs = []
    for c in columns:
        v = col(c) if cast is None else col(c).cast(cast)
        fields = [F.lit(c).alias(name)] + [F.lit(fn(c)).alias(k) for k, fn in extra.items()] + [v.alias(value)]
        structs.append(F.struct(*fields))
    keep = [col(c) for c in df.columns if c not in set(columns)]
    return df.select(*keep, F.inline(F.array(*structs)))
