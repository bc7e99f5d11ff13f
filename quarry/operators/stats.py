"""Correlations and Student's t-tests computed from aggregated moments.

Executors reduce their partitions to counts, sums and co-moments; the test
statistic and p-value are then a projection over the merged one-row result.
No detail row leaves the executors and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from quarry.functions.stats import student_t_p_value
from quarry.operators._util import col

TEST_COLUMNS = ("test", "n_a", "mean_a", "n_b", "mean_b", "t", "dof", "p_value", "reject")


def pearson_expr(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; NULL for a constant side or < 2 rows."""
    den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(den > 0, F.try_divide(F.regr_sxy(y, x), den))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n`` complete pairs and Pearson ``r``."""
    cx, cy = col(x).cast("double"), col(y).cast("double")
    return df.agg(F.count_if(cx.isNotNull() & cy.isNotNull()).alias("n"), pearson_expr(cx, cy).alias("r"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations: ``x, y, n, r`` for each pair x before y.

    All pairs come from a single aggregate over the table.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    structs = []
    for a, b in pairs:
        cx, cy = col(a).cast("double"), col(b).cast("double")
        structs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                F.count_if(cx.isNotNull() & cy.isNotNull()).alias("n"),
                                pearson_expr(cx, cy).alias("r")))
    return df.agg(F.array(*structs).alias("_m")).select(F.inline("_m"))


def moments(c: Column, prefix: str) -> list[Column]:
    """Count, mean and sample variance of a column, as aggregate columns."""
    v = c.cast("double")
    return [F.count(v).alias(f"{prefix}_n"), F.avg(v).alias(f"{prefix}_mean"),
            F.var_samp(v).alias(f"{prefix}_var")]


def _result(name: str, n_a, mean_a, n_b, mean_b, t: Column, dof: Column, valid: Column,
            alternative: str, alpha: float) -> Column:
    t = F.when(valid, t)
    dof = F.when(valid, dof)
    p = student_t_p_value(t, dof, alternative)
    return F.struct(F.lit(name).alias("test"), n_a.cast("bigint").alias("n_a"), mean_a.alias("mean_a"),
                    n_b.cast("bigint").alias("n_b"), mean_b.alias("mean_b"), t.alias("t"),
                    dof.cast("double").alias("dof"), p.alias("p_value"), (p < F.lit(alpha)).alias("reject"))


def one_sample_result(name: str, n: Column, mean: Column, var: Column, mu: float,
                      alternative: str = "two-sided", alpha: float = 0.05) -> Column:
    """Struct of a one-sample test: ``t = (mean - mu) / sqrt(var / n)``, dof ``n - 1``."""
    se = F.sqrt(F.try_divide(var, n))
    valid = (n >= 2) & (se > 0)
    t = F.try_divide(mean - F.lit(float(mu)), se)
    return _result(name, n, mean, F.lit(None), F.lit(None).cast("double"), t, n - 1, valid, alternative, alpha)


def welch_result(name: str, n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column,
                 alternative: str = "two-sided", alpha: float = 0.05) -> Column:
    """Struct of Welch's unequal-variance two-sample test."""
    u1, u2 = F.try_divide(v1, n1), F.try_divide(v2, n2)
    se2 = u1 + u2
    valid = (n1 >= 2) & (n2 >= 2) & (se2 > 0)
    t = F.try_divide(m1 - m2, F.sqrt(se2))
    dof = F.try_divide(se2 * se2, F.try_divide(u1 * u1, n1 - 1) + F.try_divide(u2 * u2, n2 - 1))
    return _result(name, n1, m1, n2, m2, t, dof, valid, alternative, alpha)


def pooled_result(name: str, n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column,
                  alternative: str = "two-sided", alpha: float = 0.05) -> Column:
    """Struct of the equal-variance (pooled) two-sample test."""
    dof = n1 + n2 - 2
    vp = F.try_divide((n1 - 1) * v1 + (n2 - 1) * v2, dof)
    se = F.sqrt(vp * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    valid = (n1 >= 2) & (n2 >= 2) & (se > 0)
    t = F.try_divide(m1 - m2, se)
    return _result(name, n1, m1, n2, m2, t, dof, valid, alternative, alpha)


def tests_frame(aggregated: DataFrame, results: Sequence[Column]) -> DataFrame:
    """Turn one aggregated row into one row per test."""
    return aggregated.select(F.inline(F.array(*results)))


def ttest_one_sample(df: DataFrame, column: str, mu: float, alternative: str = "two-sided",
                     alpha: float = 0.05, name: str = "one_sample") -> DataFrame:
    """Mean of ``column`` against the constant ``mu``."""
    agg = df.agg(*moments(col(column), "a"))
    return tests_frame(agg, [one_sample_result(name, F.col("a_n"), F.col("a_mean"), F.col("a_var"), mu,
                                               alternative, alpha)])


def ttest_welch(df: DataFrame, column: str, group: str, a, b, alternative: str = "two-sided",
                alpha: float = 0.05, name: str = "welch") -> DataFrame:
    """Two independent samples (rows with ``group == a`` and ``group == b``), unequal variances."""
    v = col(column)
    agg = df.agg(*moments(F.when(col(group) == F.lit(a), v), "a"), *moments(F.when(col(group) == F.lit(b), v), "b"))
    return tests_frame(agg, [welch_result(name, F.col("a_n"), F.col("a_mean"), F.col("a_var"),
                                          F.col("b_n"), F.col("b_mean"), F.col("b_var"), alternative, alpha)])


def ttest_pooled(df: DataFrame, col_a: str, col_b: str, alternative: str = "two-sided",
                 alpha: float = 0.05, name: str = "pooled") -> DataFrame:
    """Two samples from two columns with pooled variance; each drops its own gaps."""
    agg = df.agg(*moments(col(col_a), "a"), *moments(col(col_b), "b"))
    return tests_frame(agg, [pooled_result(name, F.col("a_n"), F.col("a_mean"), F.col("a_var"),
                                           F.col("b_n"), F.col("b_mean"), F.col("b_var"), alternative, alpha)])
