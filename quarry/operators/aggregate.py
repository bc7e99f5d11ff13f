"""Aggregation: whole-table and grouped measures, counts, quantiles, rates.

Every aggregate here is built from Spark's partial-aggregation-capable
functions, so rows are combined on the map side before the shuffle and a
hot group key costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.functions.dates import age_years
from quarry.functions.numeric import int_div
from quarry.operators._util import as_list, attach, col, long_form


def global_aggregate(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row of named whole-table measures."""
    return df.agg(*[m.alias(n) for n, m in measures.items()])


def group_aggregate(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, Column],
                    dropna: bool = False) -> DataFrame:
    """Named measures per group.  ``dropna`` drops groups with a NULL key.

    SQL keeps the NULL group (``dropna=False``); pandas drops it.
    """
    keys = as_list(keys)
    src = df
    if dropna:
        for k in keys:
            src = src.where(col(k).isNotNull())
    return src.groupBy(*[col(k) for k in keys]).agg(*[m.alias(n) for n, m in measures.items()])


def count_distinct(df: DataFrame, column: str, by: Sequence[str] = (), name: str = "distinct") -> DataFrame:
    """Exact count of distinct non-missing values, overall or per group."""
    by = as_list(by)
    return df.groupBy(*[col(b) for b in by]).agg(F.count_distinct(col(column)).alias(name))


def having(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], predicate: Column) -> DataFrame:
    """Groups whose aggregates satisfy ``predicate``."""
    return group_aggregate(df, keys, measures).where(predicate)


def value_counts(df: DataFrame, column: str, normalize: bool = False, dropna: bool = True,
                 count_name: str = "n", share_name: str = "share") -> DataFrame:
    """Frequency of each value, with its share when ``normalize``.

    The share's denominator follows ``dropna``: non-missing rows, or all rows.
    """
    src = df.where(col(column).isNotNull()) if dropna else df
    counts = src.groupBy(col(column)).agg(F.count(F.lit(1)).alias(count_name))
    if not normalize:
        return counts
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.withColumn(share_name, F.try_divide(F.col(count_name).cast("double"), total))


def distinct_values(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """A column's domain, missing value included, sorted; with ``limit``, only that many from its beginning."""
    values = df.select(col(column)).distinct().orderBy(col(column).asc_nulls_first())
    return values if limit is None else values.limit(limit)


def any_match(df: DataFrame, column: str, regex: str) -> DataFrame:
    """One row: whether any value of ``column`` matches ``regex`` (NULL never matches).

    Useful as a guard, for example that no value has a decimal point before
    casting a column to an integer type.
    """
    return df.agg(F.coalesce(F.bool_or(F.coalesce(col(column).rlike(regex), F.lit(False))), F.lit(False))
                  .alias("any_match"))


def quantile_expr(c: Column | str, probs: Sequence[float], approx: bool = False,
                  accuracy: int = 10000, frequency: Column | int = 1) -> Column:
    """Array of quantiles of one column (NULLs ignored).

    ``frequency`` tells how often each value counts, for exact quantiles of counted values.

    Exact quantiles interpolate linearly between order statistics, like
    pandas, SciPy and DuckDB's ``quantile_cont``.  Spark's exact
    ``percentile`` keeps a value-to-count map per group, so its memory grows
    with the number of distinct values in one group; ``approx`` switches to
    the mergeable Greenwald-Khanna sketch (rank error ``1 / accuracy``) for
    high-cardinality groups of very large tables.
    """
    probs = [float(p) for p in probs]
    if approx:
        return F.percentile_approx(col(c) if isinstance(c, str) else c, probs, accuracy)
    return F.percentile(col(c) if isinstance(c, str) else c, probs, frequency)


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = (),
              approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row per group: ``<col>_p<100*p>`` for each column and probability."""
    by = as_list(by)
    aggs = []
    for c in as_list(cols):
        q = quantile_expr(c, probs, approx, accuracy)
        aggs.append(q.alias(f"_q_{c}"))
    out = df.groupBy(*[col(b) for b in by]).agg(*aggs)
    sel = [col(b) for b in by]
    for c in as_list(cols):
        for i, p in enumerate(probs):
            sel.append(F.col(f"_q_{c}")[i].alias(f"{c}_p{round(100 * p, 6):g}"))
    return out.select(*sel)


def flag_rate(df: DataFrame, flag: Column | str, by: Sequence[str] = (), scale: float = 100.0) -> DataFrame:
    """Rows, flagged rows and ``scale * flagged / rows`` per group."""
    f = col(flag) if isinstance(flag, str) else flag
    return (df.groupBy(*[col(b) for b in as_list(by)])
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(f == F.lit(True)).alias("flagged"))
            .withColumn("rate", F.try_divide(F.col("flagged") * F.lit(scale), F.col("rows"))))


def column_totals(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                  name: str = "column", total: str = "total") -> DataFrame:
    """Sum many columns in one pass, as ``(column, total)`` rows per group; without any value the total is 0."""
    by = as_list(by)
    wide = df.groupBy(*[col(b) for b in by]).agg(*[F.coalesce(F.sum(col(c)), F.lit(0)).alias(c) for c in cols])
    return long_form(wide, cols, name=name, value=total)


def column_match_counts(df: DataFrame, cols: Sequence[str], predicate, name: str = "column",
                        count: str = "n") -> DataFrame:
    """Per column, the number of rows meeting ``predicate(column)``."""
    wide = df.agg(*[F.count_if(F.coalesce(predicate(col(c)), F.lit(False))).alias(c) for c in cols])
    return long_form(wide, cols, name=name, value=count)


def period_aggregate(df: DataFrame, date: str, grain: str, measures: Mapping[str, Column],
                     name: str = "period") -> DataFrame:
    """Measures per calendar month or year (``grain``); empty periods are absent."""
    period = F.trunc(col(date), grain)
    return (df.where(col(date).isNotNull()).groupBy(period.alias(name))
            .agg(*[m.alias(n) for n, m in measures.items()]))


def entity_activity(df: DataFrame, entity: str, date: str, as_of: str | None = None) -> DataFrame:
    """Per entity: events, first and last date, span in days, mean gap and age.

    The mean gap is ``span div (events - 1)``, truncated, NULL for one event;
    NULL dates count as events but not in the span.  Age is completed years
    from the first date to ``as_of`` (default today).  Only count, min and
    max are needed, so a hot entity is combined on the map side; no ``lag``
    over ordered rows is required.
    """
    act = df.groupBy(col(entity)).agg(F.count(F.lit(1)).alias("events"),
                                      F.min(col(date)).alias("first_date"),
                                      F.max(col(date)).alias("last_date"))
    span = F.datediff(F.col("last_date"), F.col("first_date"))
    return act.select(
        col(entity), "events", "first_date", "last_date", span.alias("span_days"),
        F.when(F.col("events") > 1, int_div(span, F.col("events") - 1)).alias("gap_days"),
        F.year("first_date").alias("first_year"),
        age_years(F.col("first_date"), as_of).alias("years_since"))


def share_within(df: DataFrame, value: str, within: Sequence[str] = (), scale: float = 100.0,
                 name: str = "share") -> DataFrame:
    """Add ``scale * value / sum(value)`` within groups of already aggregated rows."""
    within = as_list(within)
    if within:
        total = F.sum(col(value)).over(Window.partitionBy(*[col(w) for w in within]))
        return df.withColumn(name, F.try_divide(col(value) * F.lit(scale), total))
    totals = df.agg(F.sum(col(value)).alias("_total"))
    return attach(df, totals).withColumn(name, F.try_divide(col(value) * F.lit(scale), F.col("_total"))).drop("_total")
