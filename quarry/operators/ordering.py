"""Sorting, top-k and label ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from quarry.operators._util import col


def sort_key(name: str, direction: str = "asc", nulls: str | None = None) -> Column:
    """An ordering with an explicit NULL position (``'first'`` or ``'last'``)."""
    c = col(name)
    if direction == "asc":
        return c.asc_nulls_last() if nulls == "last" else c.asc_nulls_first()
    return c.desc_nulls_first() if nulls == "first" else c.desc_nulls_last()


def sort_rows(df: DataFrame, keys: Sequence[tuple]) -> DataFrame:
    """Multi-key sort; each key is ``(name, 'asc'|'desc', 'first'|'last'|None)``."""
    return df.orderBy(*[sort_key(*k) if isinstance(k, tuple) else col(k) for k in keys])


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """First ``k`` rows by ``order_by``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those are merged, so no full sort or shuffle of the input.
    Always end ``order_by`` with a unique key to make ties deterministic.
    """
    return df.orderBy(*order_by).limit(k)


def reindex(df: DataFrame, key: str, labels: Sequence, position: str = "position") -> DataFrame:
    """Impose a label order: absent labels give a row of NULLs, unlisted labels go."""
    spark = df.sparkSession
    order = spark.range(1).select(F.posexplode(F.array(*[F.lit(v) for v in labels])).alias(position, key))
    return order.join(df, on=key, how="left").orderBy(position).drop(position)
