"""Profiling: column profiles, summaries, missing patterns, histograms, box figures.

Wide tables are profiled in long form: every cell becomes a
``(column, value)`` row in one narrow pass, values are counted per column
with map-side combining, and a second small aggregation gives the per-column
figures.  That avoids one job per column and the row multiplication Spark
uses for several distinct counts in a single aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from quarry.operators._util import as_list, attach, col, with_row
from quarry.operators.aggregate import quantile_expr
from quarry.operators.quantiles import check_method, ranked_quantiles


def _text_key(field) -> Column:
    c = col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # -0.0 and 0.0 are one value; adding 0.0 turns the former into the latter.
        c = c + F.lit(0.0)
    return c.cast("string")


def _stack(df: DataFrame, fields) -> DataFrame:
    structs = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("type"), _text_key(f).alias("value"))
               for i, f in enumerate(fields)]
    return df.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame, approx: bool = False) -> DataFrame:
    """Per column: ``column, type, rows, missing, missing_share, distinct_values``.

    Empty strings are values, not missing.  Rows are ordered by ``missing``
    descending, then by column position.  ``approx`` uses HyperLogLog
    distinct counts, avoiding the shuffle of every distinct value of
    high-cardinality columns.
    """
    fields = df.schema.fields
    if approx:
        aggs = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"),
                         F.lit(f.dataType.simpleString()).alias("type"),
                         F.count(F.lit(1)).alias("rows"), F.count_if(col(f.name).isNull()).alias("missing"),
                         F.approx_count_distinct(col(f.name)).alias("distinct_values"))
                for i, f in enumerate(fields)]
        prof = df.agg(F.array(*aggs).alias("_p")).select(F.inline("_p"))
    else:
        counts = _stack(df, fields).groupBy("position", "column", "type", "value").agg(
            F.count(F.lit(1)).alias("n"))
        prof = counts.groupBy("position", "column", "type").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
            F.count("value").alias("distinct_values"))
    return (prof.select("position", "column", "type", F.col("rows").cast("bigint").alias("rows"),
                        F.col("missing").cast("bigint").alias("missing"),
                        F.try_divide(F.col("missing").cast("double"), F.col("rows")).alias("missing_share"),
                        F.col("distinct_values").cast("bigint").alias("distinct_values"))
            .orderBy(F.col("missing").desc(), F.col("position").asc()).drop("position"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = (),
                     method: str = "ranks") -> DataFrame:
    """Per numeric column: n, mean, sample std, min, quartiles, max and IQR.

    Quartiles are exact with linear interpolation, found by distributed rank
    selection; ``method='exact'`` takes Spark's ``percentile`` (for columns
    with few distinct values), ``'approx'`` a Greenwald-Khanna sketch.  All
    figures are doubles; ``std`` is NULL below two values.
    """
    check_method(method)
    cols = as_list(cols) or numeric_columns(df)
    by = as_list(by)
    # NaN is missing, like NULL.
    structs = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"),
                        F.nanvl(col(c).cast("double"), F.lit(None).cast("double")).alias("value"))
               for i, c in enumerate(cols)]
    long = df.select(*[col(b) for b in by], F.inline(F.array(*structs)))
    v = F.col("value")
    keys = [*by, "position", "column"]
    moments = [F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
               F.min(v).alias("min"), F.max(v).alias("max")]
    if method == "ranks":
        agg = long.groupBy(*[col(k) for k in keys]).agg(*moments)
        q = ranked_quantiles(long, "value", [0.25, 0.5, 0.75], keys, name="_q").drop("n")
        agg = attach(agg, q, keys)
    else:
        agg = long.groupBy(*[col(k) for k in keys]).agg(
            *moments, quantile_expr(v, [0.25, 0.5, 0.75], method == "approx").alias("_q"))
    return (agg.select(*[col(b) for b in by], "position", "column", "n", "mean",
                       F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
                       F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
                       "max", (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"))
            .orderBy(*[col(b) for b in by], "position").drop("position"))


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per text column: non-missing count, distinct count, commonest value and its count.

    Ties for the commonest value go to the smallest value in binary order.
    """
    cols = as_list(cols) or string_columns(df)
    structs = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"), col(c).alias("value"))
               for i, c in enumerate(cols)]
    counts = (df.select(F.inline(F.array(*structs))).groupBy("position", "column", "value")
              .agg(F.count(F.lit(1)).alias("k")))
    present = F.col("value").isNotNull()
    agg = counts.groupBy("position", "column").agg(
        F.coalesce(F.sum(F.when(present, F.col("k"))), F.lit(0)).alias("n"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(present, F.struct((-F.col("k")).alias("neg"), F.col("value").alias("v")))).alias("_top"))
    return (agg.select("position", "column", F.col("n").cast("bigint").alias("n"),
                       F.col("distinct_values").cast("bigint").alias("distinct_values"),
                       F.col("_top.v").alias("top"), (-F.col("_top.neg")).cast("bigint").alias("top_freq"))
            .orderBy("position").drop("position"))


def dataset_report(df: DataFrame) -> DataFrame:
    """Profile, numeric summary and text summary joined into one row per column."""
    prof = column_profile(df)
    num = describe_numeric(df).select("column", *[F.col(c).alias(f"num_{c}") for c in
                                                   ("mean", "std", "min", "q1", "median", "q3", "max")])
    cat = describe_categorical(df).select("column", "top", "top_freq")
    return prof.join(num, "column", "left").join(cat, "column", "left")


def missing_patterns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Which columns are missing together: ``pattern, rows, share``.

    A row's pattern is the comma-joined names, in column order, of its
    missing columns (``''`` if none).
    """
    cols = as_list(cols) or df.columns
    pattern = F.concat_ws(",", *[F.when(col(c).isNull(), F.lit(c)) for c in cols])
    counts = df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.withColumn("share", F.try_divide(F.col("rows").cast("double"), total))


def cleaning_audit(spark, steps: Sequence[tuple[str, Column, Column]],
                   figures: dict[str, Column] | None = None) -> DataFrame:
    """Rows before, after and removed at each named step.

    ``steps`` are ``(name, rows_before, rows_after)`` with scalar row counts,
    for example ``frame.agg(F.count("*")).scalar()``.  Spark evaluates each
    count as a subquery over the whole frame and merges subqueries that scan
    the same plan.  A count used by two steps (the rows after one step are
    the rows before the next) is best given once in ``figures``, a mapping
    of names to scalar values, and referred to as ``F.col(name)``: each
    figure is then planned once.  The result is ``step_no, step,
    rows_before, rows_after, removed``.
    """
    start = spark.range(1)
    if figures:
        start = start.select(*[value.alias(name) for name, value in figures.items()])
    rows = [F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                     before.cast("bigint").alias("rows_before"), after.cast("bigint").alias("rows_after"))
            for i, (name, before, after) in enumerate(steps)]
    return (start.select(F.inline(F.array(*rows)))
            .withColumn("removed", F.col("rows_before") - F.col("rows_after")))


def _histogram_between(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    edges = [float(e) for e in edges]
    if len(edges) < 2 or any(low >= high for low, high in zip(edges, edges[1:])):
        raise ValueError(f"bin edges must be at least two rising numbers: {edges}")
    v = col(column).cast("double")
    inner = sum(((v >= edge).cast("int") for edge in edges[1:-1]), F.lit(0))
    counts = df.where(v.between(edges[0], edges[-1])).groupBy(inner.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    bin_, every = F.col("id").cast("int"), F.array(*map(F.lit, edges))
    grid = df.sparkSession.range(len(edges) - 1).select(
        bin_.alias("bin"), F.get(every, bin_).alias("bin_low"), F.get(every, bin_ + 1).alias("bin_high"))
    return grid.join(counts, "bin", "left").fillna(0, "n").orderBy("bin")


def histogram(df: DataFrame, column: str, bins: int | Sequence[float] = 30) -> DataFrame:
    """Equal-width bins between the minimum and maximum, or bins between given edges: ``bin, bin_low, bin_high, n``.

    Bin i covers ``[lo + i*w, lo + (i+1)*w)``; the last bin also holds the
    maximum, and when all values are equal every row is in bin 0.  All bins
    are returned, empty ones with 0.  The bounds come from one aggregate
    used as scalar subqueries, so the detail rows are never joined.  With
    given edges, values outside the first and last one are left out.
    """
    if not isinstance(bins, int):
        return _histogram_between(df, column, bins)
    v = col(column)
    bounds = df.agg(F.min(v).cast("double").alias("lo"), F.max(v).cast("double").alias("hi"))
    lo, hi = F.col("_b.lo"), F.col("_b.hi")
    width = (hi - lo) / F.lit(float(bins))
    value = F.col("_v").cast("double")
    guess = F.floor((value - lo) / width)
    # The quotient is rounded, so a value on an edge is held against the edges themselves.
    guess = (guess + F.when(value >= lo + (guess + 1) * width, 1).when(value < lo + guess * width, -1).otherwise(0))
    idx = F.when(hi == lo, F.lit(0)).otherwise(F.least(guess, F.lit(bins - 1))).cast("int")
    values = with_row(df.where(v.isNotNull()).select(v.alias("_v")), bounds, "_b")
    counts = values.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = with_row(spark.range(bins).select(F.col("id").cast("int").alias("bin")), bounds, "_b")
    grid = grid.select("bin", (lo + F.col("bin") * width).alias("bin_low"),
                       (lo + (F.col("bin") + 1) * width).alias("bin_high"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "bin_low", "bin_high", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def box_stats(df: DataFrame, column: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers and outlier count, overall or per group.

    Whiskers are the furthest observed values inside the ``k * IQR`` fences;
    outliers are rows strictly outside them.
    """
    by = as_list(by)
    v = col(column)
    q = df.groupBy(*[col(b) for b in by]).agg(quantile_expr(v, [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*[col(b) for b in by], F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "fence_low", F.col("q1") - F.lit(k) * F.col("iqr")).withColumn(
        "fence_high", F.col("q3") + F.lit(k) * F.col("iqr"))
    j = attach(df.select(*[col(b) for b in by], v.alias("_v")), q, by)
    inside = (F.col("_v") >= F.col("fence_low")) & (F.col("_v") <= F.col("fence_high"))
    w = j.groupBy(*[col(b) for b in by]).agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.count_if(F.col("_v").isNotNull() & ~inside).alias("outliers"))
    return attach(q, w, by)


def pair_density(df: DataFrame, x: str, y: str, count: str = "n") -> DataFrame:
    """Rows at each observed ``(x, y)`` point, missing values as points of their own."""
    return df.groupBy(col(x), col(y)).agg(F.count(F.lit(1)).alias(count))
