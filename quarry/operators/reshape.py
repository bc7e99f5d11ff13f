"""Wide-to-long and long-to-wide reshaping, contingency tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from quarry.operators._util import as_list, col, long_form


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "variable",
         value: str = "value", cast: str | None = None) -> DataFrame:
    """Wide to long, keeping missing values (unlike SQL ``UNPIVOT``)."""
    return long_form(df.select(*[col(c) for c in [*as_list(ids), *values]]), values, name=name,
                     value=value, cast=cast)


def melt_panel(df: DataFrame, ids: Sequence[str], parse: Callable[[str], tuple[str, int] | None],
               value_fn=None, metric: str = "metric", year: str = "year", value: str = "value") -> DataFrame:
    """Panel with one column per ``metric_year`` to ``(ids, metric, year, value)``.

    ``parse`` maps a column name to ``(metric, year)`` or None to skip it;
    metric and year become literals at plan time, so no text is parsed per row.
    """
    structs = []
    for c in df.columns:
        if c in ids:
            continue
        parsed = parse(c)
        if parsed is None:
            continue
        m, y = parsed
        v = value_fn(col(c)) if value_fn else col(c)
        structs.append(F.struct(F.lit(m).alias(metric), F.lit(y).cast("int").alias(year), v.alias(value)))
    return df.select(*[col(i) for i in ids], F.inline(F.array(*structs)))


def panel_means(df: DataFrame, metrics: Sequence[str], years: Sequence[int],
                column: Callable[[str, int], str], value_fn=None, year: str = "year") -> DataFrame:
    """One row per year with each metric's mean over the rows where it is present.

    All means come from a single aggregate; the one-row result is then
    reshaped, so the table is scanned once however many cells there are.
    """
    aggs = []
    for y in years:
        for m in metrics:
            v = col(column(m, y))
            aggs.append(F.avg(value_fn(v) if value_fn else v).alias(f"{m}__{y}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(y).cast("int").alias(year), *[F.col(f"{m}__{y}").alias(m) for m in metrics])
            for y in years]
    return wide.select(F.inline(F.array(*rows)))


def pivot(df: DataFrame, index: Sequence[str], column: str, value: str, levels: Sequence) -> DataFrame:
    """Long to wide with fixed ``levels``; a repeated cell fails the query.

    Missing cells stay NULL.
    """
    index = as_list(index)
    counted = df.groupBy(*[col(i) for i in index], col(column)).agg(
        F.count(F.lit(1)).alias("_n"), F.first(col(value), ignorenulls=True).alias("_v"))
    checked = counted.withColumn(
        "_v", F.when(F.col("_n") > 1, F.raise_error(F.lit("pivot: repeated cell"))).otherwise(F.col("_v")))
    return (checked.groupBy(*[col(i) for i in index]).pivot(column, list(levels))
            .agg(F.first("_v")))


def _levels(df: DataFrame, column: str) -> DataFrame:
    return df.where(col(column).isNotNull()).select(col(column)).distinct()


def crosstab(df: DataFrame, row: str, column: str, count: str = "n") -> DataFrame:
    """Zero-filled contingency counts over the levels present.

    Missing values are left out.  The column levels of the grid are the
    distinct values of ``column`` (a categorical domain); each row level is
    paired with them by exploding that level list, and observed counts are
    joined on.  Only the grid itself is produced, never pairs of detail rows.
    """
    both = df.where(col(row).isNotNull() & col(column).isNotNull())
    observed = both.groupBy(col(row), col(column)).agg(F.count(F.lit(1)).alias(count))
    col_levels = _levels(df, column).agg(F.sort_array(F.collect_list(col(column))).alias("_lv")).scalar()
    grid = _levels(df, row).select(col(row), F.explode(col_levels).alias(column))
    return (grid.join(observed, on=[row, column], how="left")
            .withColumn(count, F.coalesce(F.col(count), F.lit(0)).cast("bigint")))


def crosstab_percent(table: DataFrame, row: str, column: str, axis: str = "row", count: str = "n",
                     name: str = "pct") -> DataFrame:
    """Percentages of a count table within each row (``axis='row'``) or column."""
    within = row if axis == "row" else column
    total = F.sum(col(count)).over(Window.partitionBy(col(within)))
    return table.withColumn(name, F.try_divide(col(count) * F.lit(100.0), total))
