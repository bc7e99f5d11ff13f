"""Ratios and rounding with explicit semantics.

Spark runs with ANSI mode on, where a zero divisor raises even for doubles,
so every quotient here goes through ``try_divide`` or an integer ``div``
guarded against zero.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num: Column | str, den: Column | str) -> Column:
    """SQL integer division, truncated toward zero; NULL for a zero divisor."""
    n, d = _col(num).cast("long"), _col(den).cast("long")
    return F.when(d != 0, F.call_function("div", n, d))


def ratio(num: Column | str, den: Column | str, scale: float = 1, integer: bool = False) -> Column:
    """``scale * num / den``; NULL for a zero or missing divisor.

    With ``integer`` the quotient is truncated toward zero, as SQL integer
    division does.
    """
    if integer:
        return int_div(_col(num) * F.lit(int(scale)), den)
    return F.try_divide(_col(num) * F.lit(scale), _col(den))


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """Round half away from zero, as SQL ``numeric`` does.

    Spark's ``round`` is HALF_UP on decimals; pass decimals to get exact
    decimal-digit behaviour (doubles are rounded by their binary value).
    """
    return F.round(_col(c), digits)


def round_value(c: Column | str, digits: int = 0, mode: str = "sql") -> Column:
    """Round for display: ``sql`` (half away from zero) or ``pandas`` (scaled, half to even)."""
    if mode == "sql":
        return round_half_up(c, digits)
    if mode == "pandas":
        return round_like_pandas(c, digits)
    raise ValueError("mode must be 'sql' or 'pandas'")


def round_like_pandas(c: Column | str, digits: int = 0) -> Column:
    """Round as pandas does: scale by 10^digits, round half to even, scale back."""
    factor = float(10 ** digits)
    return F.bround(_col(c) * F.lit(factor), 0) / F.lit(factor)
