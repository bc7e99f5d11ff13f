"""Set operations: positional union and overlapping-membership statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates; names come from the first input."""
    return reduce(DataFrame.union, dfs)


def membership_stats(df: DataFrame, flags: Sequence[tuple[str, Column]], measures: Mapping[str, Column],
                     none_label: str | None = "none", label: str = "label",
                     none_when: Column | None = None) -> DataFrame:
    """Measures per overlapping group, in one scan.

    A row counts under every label whose flag is true, and under
    ``none_label`` when ``none_when`` holds (default: no flag is true and
    none is NULL).  Every label gives a row, an empty group included, with
    the measures computed over no rows.  ``measures`` are aggregate columns
    over the exploded rows.
    """
    flag_cols = [(name, f) for name, f in flags]
    if none_label is not None and none_when is None:
        none_when = ~reduce(lambda a, b: a | b, [f for _, f in flag_cols])
    labels = [F.when(f == F.lit(True), F.lit(name)) for name, f in flag_cols]
    if none_label is not None:
        labels.append(F.when(none_when == F.lit(True), F.lit(none_label)))
    exploded = df.select("*", F.explode(F.filter(F.array(*labels), lambda x: x.isNotNull())).alias(label))
    agg = exploded.groupBy(label).agg(*[m.alias(n) for n, m in measures.items()])
    names = [name for name, _ in flag_cols] + ([none_label] if none_label is not None else [])
    order = df.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(n) for n in names])).alias("_pos", label))
    return order.join(agg, on=label, how="left").orderBy("_pos").drop("_pos")
