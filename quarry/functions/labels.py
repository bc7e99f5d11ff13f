"""Labelling expressions: searched CASE chains with explicit NULL handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, functions as F

from quarry.functions.text import contains_any


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_by_rules(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """The value of the first rule whose condition is true, else ``default``.

    A condition that evaluates to NULL is not true and falls through, and a
    rule's value may itself be NULL.
    """
    if not rules:
        return F.lit(default)
    cond, value = rules[0]
    expr = F.when(cond, value if isinstance(value, Column) else F.lit(value))
    for cond, value in rules[1:]:
        expr = expr.when(cond, value if isinstance(value, Column) else F.lit(value))
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def classify_by_keywords(c: Column | str, rules: Sequence[tuple[str, Iterable[str]]],
                         default: object = None) -> Column:
    """The first label one of whose keywords the lower-cased text contains.

    A NULL text matches no keyword and gets ``default``.
    """
    return label_by_rules([(contains_any(c, words), label) for label, words in rules], default)


def first_true_label(flags: Sequence[tuple[str, Column | str]], default: str) -> Column:
    """Exclusive attribution: the label of the first flag that is true.

    A NULL flag counts as not true and falls through to the next one.
    """
    return label_by_rules([(_col(flag) == F.lit(True), label) for label, flag in flags], default)


def not_equal_or_missing(c: Column | str, value: object) -> Column:
    """True when the value differs from ``value`` or is missing (never NULL)."""
    return ~_col(c).eqNullSafe(F.lit(value))


def indicator_not_equal(c: Column | str, value: object) -> Column:
    """0/1 flag of :func:`not_equal_or_missing`; a missing value gives 1."""
    return not_equal_or_missing(c, value).cast("int")
