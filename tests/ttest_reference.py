"""Brute-force Student's t p-values for the tests: Simpson integration of the density."""

from __future__ import annotations

import math


def t_density(x: float, dof: float) -> float:
    log_c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    return math.exp(log_c - (dof + 1) / 2 * math.log1p(x * x / dof))


def two_sided_p(t: float, dof: float, steps: int = 20000) -> float:
    """``P(|T| >= |t|)`` as ``1 - 2 * integral_0^|t| density``."""
    a = abs(t)
    if a == 0:
        return 1.0
    h = a / steps
    total = t_density(0, dof) + t_density(a, dof)
    for i in range(1, steps):
        total += (4 if i % 2 else 2) * t_density(i * h, dof)
    return max(0.0, 1.0 - 2 * total * h / 3)


def p_value(t: float, dof: float, alternative: str) -> float:
    p2 = two_sided_p(t, dof)
    if alternative == "two-sided":
        return p2
    toward = t > 0 if alternative == "greater" else t < 0
    return p2 / 2 if toward else 1 - p2 / 2


def moments(values):
    n = len(values)
    mean = sum(values) / n
    var = sum((v - mean) ** 2 for v in values) / (n - 1)
    return n, mean, var
