"""Student's t p-values as column expressions.

The two-sided p-value of statistic ``t`` with ``dof`` degrees of freedom is
the regularised incomplete beta function ``I_x(dof/2, 1/2)`` at
``x = dof / (dof + t^2)``.  Spark ships Apache Commons Math, so the function
is evaluated on the JVM with ``reflect``; it is applied to aggregated rows
(one per test), never to detail rows.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ALTERNATIVES = ("two-sided", "greater", "less")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """``I_x(a, b)``; NULL when any argument is NULL."""
    value = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                      x.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), value.cast("double"))


def student_t_p_value(t: Column | str, dof: Column | str, alternative: str = "two-sided") -> Column:
    """p-value of a t statistic: two-sided, or one-sided ``greater``/``less``.

    For ``greater`` p is ``p2 / 2`` when t > 0 and ``1 - p2 / 2`` otherwise;
    ``less`` mirrors it.  NULL when t or dof is NULL.
    """
    if alternative not in ALTERNATIVES:
        raise ValueError(f"alternative must be one of {ALTERNATIVES}")
    t, dof = _col(t), _col(dof)
    x = dof / (dof + t * t)
    known = t.isNotNull() & dof.isNotNull()
    # least/greatest skip NULLs, so the clamp is applied only to known values.
    two_sided = F.when(known, F.least(F.greatest(regularized_beta(x, dof / 2, F.lit(0.5)), F.lit(0.0)), F.lit(1.0)))
    if alternative == "two-sided":
        return two_sided
    toward = t > 0 if alternative == "greater" else t < 0
    return F.when(known, F.when(toward, two_sided / 2).otherwise(1 - two_sided / 2))
