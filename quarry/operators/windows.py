"""Window-shaped operators: first row per key, shares of totals, top-n per cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.operators._util import as_list, col, long_form
from quarry.operators.aggregate import share_within


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  cols: Sequence[str] | None = None) -> DataFrame:
    """The whole first row of each key by ascending ``order_by``.

    Expressed as ``min(struct(order_by..., other columns...))`` per key, an
    aggregate that combines on the map side: a key holding a large share of
    the rows is reduced in every task before the shuffle rather than sorted
    in one window partition.  Ties on ``order_by`` are broken by the other
    columns, so the choice is deterministic.
    """
    keys, order_by = as_list(keys), as_list(order_by)
    rest = [c for c in (as_list(cols) or df.columns) if c not in keys and c not in order_by]
    packed = F.struct(*[col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      *[col(c).alias(f"_r{i}") for i, c in enumerate(rest)])
    firsts = df.groupBy(*[col(k) for k in keys]).agg(F.min(packed).alias("_first"))
    return firsts.select(*[col(k) for k in keys],
                         *[F.col(f"_first._o{i}").alias(c) for i, c in enumerate(order_by)],
                         *[F.col(f"_first._r{i}").alias(c) for i, c in enumerate(rest)])


def share_of_total(df: DataFrame, keys: Sequence[str], value: str | None = None,
                   within: Sequence[str] = (), scale: float = 100.0) -> DataFrame:
    """Each group's count (or sum of ``value``) and its share of the total.

    The total is taken within ``within`` groups, or over everything.
    """
    keys = as_list(keys)
    measure = F.count(F.lit(1)) if value is None else F.sum(col(value))
    agg = df.groupBy(*[col(k) for k in keys]).agg(measure.alias("amount"))
    return share_within(agg, "amount", within, scale, "share")


def filter_by_group_total(df: DataFrame, keys: Sequence[str], value: str, minimum) -> DataFrame:
    """Detail rows of groups whose sum of ``value`` reaches ``minimum``.

    Groups are aggregated (map-side combined) and the qualifying keys are
    semi-joined back, which avoids a skewed window over a few large groups.
    Rows with a missing key are dropped.
    """
    keys = as_list(keys)
    kept = (df.groupBy(*[col(k) for k in keys]).agg(F.sum(col(value)).alias("_total"))
            .where(F.col("_total") >= F.lit(minimum)).select(*keys))
    src = df
    for k in keys:
        src = src.where(col(k).isNotNull())
    return src.join(kept, on=keys, how="left_semi")


def top_shares_by_cohort(df: DataFrame, cohort: str, cols: Sequence[str], n: int = 3,
                         attribute: str = "attribute", value: str = "value") -> DataFrame:
    """For each cohort and column, the ``n`` commonest non-missing values.

    Returns ``cohort, attribute, rank, value, n, share, share_of_top``:
    ``share`` is over the cohort's non-missing rows of that column and
    ``share_of_top`` over the returned top rows.  Ties go to the smaller
    value.  Columns are stacked once, so the table is scanned once for all
    of them; the windows run over aggregated counts only.
    """
    stacked = long_form(df.select(col(cohort), *[col(c).cast("string").alias(c) for c in cols]), cols,
                        name=attribute, value=value).where(F.col(value).isNotNull())
    counts = stacked.groupBy(col(cohort), F.col(attribute), F.col(value)).agg(F.count(F.lit(1)).alias("n"))
    part = Window.partitionBy(col(cohort), F.col(attribute))
    ranked = (counts.withColumn("_all", F.sum("n").over(part))
              .withColumn("rank", F.row_number().over(part.orderBy(F.col("n").desc(), F.col(value).asc())))
              .where(F.col("rank") <= n))
    top_total = F.sum("n").over(part)
    return ranked.select(col(cohort), F.col(attribute), F.col("rank").cast("int"), F.col(value), F.col("n"),
                         F.try_divide(F.col("n").cast("double"), F.col("_all")).alias("share"),
                         F.try_divide(F.col("n").cast("double"), top_total).alias("share_of_top"))
