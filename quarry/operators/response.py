"""Logistic regression of a yes-or-no outcome on two measures, for many groups at once.

Rows are counted per group and pair of values first.  Then each Newton step is one
aggregate: the gradient and the curvature of every group's likelihood are summed by
Spark, and the step follows from them on the same row.  A group that holds most of
the table is summed in parts like any other.

The likelihood has a single finite maximum unless a straight line parts the two
outcomes in the plane of the measures, with points on the line allowed, or all points
lie on one line.  This is decided exactly, on the convex hulls of the two outcomes.
Hulls combine: each batch of rows contributes only the corners of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from quarry.sources.tables import saved

MAX_STEPS = 200
TOLERANCE = 1e-6  # steps converge quadratically: the one after this is far below rounding
_TERMS = ((0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2))


def _turn(o: tuple, a: tuple, b: tuple) -> int:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def convex_hull(points: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the convex hull, in order; two of them if all points lie on a line."""
    points = sorted(set(points))
    if len(points) < 3:
        return points
    sides = []
    for run in (points, points[::-1]):
        side: list[tuple[int, int]] = []
        for p in run:
            while len(side) > 1 and _turn(side[-2], side[-1], p) <= 0:
                side.pop()
            side.append(p)
        sides += side[:-1]
    return sides


def has_finite_maximum(yes: Sequence[tuple[int, int]], no: Sequence[tuple[int, int]]) -> bool:
    """Whether no line parts the two sets of points, not even with points on it."""
    yes, no = convex_hull(yes), convex_hull(no)
    if not yes or not no or len(convex_hull([*yes, *no])) < 3:
        return False
    for hull in (yes, no):
        for a, b in zip(hull, [*hull[1:], hull[0]]):
            left, right = ([_turn(a, b, p) for p in side] for side in (yes, no))
            if a != b and (max(left) <= min(right) or max(right) <= min(left)):
                return False
    return True


def _overlapping(cells: DataFrame, by: list[str]) -> DataFrame:
    """The groups whose likelihood has a single finite maximum."""
    corners = cells.select(*by, "x", "y", (F.col("yes") > 0).alias("yes"), (F.col("yes") < F.col("rows")).alias("no"))

    columns = corners.columns

    def frame(found: list[tuple], columns: list[str]) -> pd.DataFrame:
        return pd.DataFrame([[None if v != v else v for v in row] for row in found], columns=columns, dtype=object)

    def of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for outcome in ("yes", "no"):
                for key, own in batch[batch[outcome]].groupby(by, dropna=False):
                    hull = convex_hull(list(zip(own["x"].tolist(), own["y"].tolist())))
                    found += [(*key, *corner, outcome == "yes", outcome == "no") for corner in hull]
            yield frame(found, columns)

    def of_group(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        sides = [list(zip(own["x"][own[o]].tolist(), own["y"][own[o]].tolist())) for o in ("yes", "no")]
        return frame([key] if has_finite_maximum(*sides) else [], by)

    return corners.mapInPandas(of_batch, corners.schema).groupBy(*by).applyInPandas(
        of_group, corners.select(*by).schema)


def _newton_step(h: dict[tuple[int, int], Column], g: list[Column]) -> list[Column]:
    """The solution of a symmetric system of three equations, by cofactors."""
    at = lambda i, j: h[min(i, j), max(i, j)]
    cofactor = lambda i, j: (at((i + 1) % 3, (j + 1) % 3) * at((i + 2) % 3, (j + 2) % 3)
                             - at((i + 1) % 3, (j + 2) % 3) * at((i + 2) % 3, (j + 1) % 3))
    size = sum((at(0, j) * cofactor(0, j) for j in range(1, 3)), at(0, 0) * cofactor(0, 0))
    return [sum((cofactor(i, j) * g[j] for j in range(1, 3)), cofactor(i, 0) * g[0]) / size for i in range(3)]


def logistic_by_group(rows: DataFrame, by: Sequence[str], outcome: str, x: str, y: str) -> DataFrame:
    """One row per group: ``rows, yes, mean_x, b0, b_x, b_y``, the maximum-likelihood fit of

    ``P(outcome) = 1 / (1 + exp(-(b0 + b_x * x + b_y * y)))``

    without penalty.  ``x`` and ``y`` are whole numbers and, like ``outcome``, never
    missing.  The coefficients are NULL where the likelihood has no single finite
    maximum.  A missing group key is a group of its own.
    """
    by = list(by)
    cells = saved(rows.groupBy(*by, F.col(x).cast("long").alias("x"), F.col(y).cast("long").alias("y")).agg(
        F.count("*").alias("rows"), F.count_if(outcome).alias("yes")), "response-cells")
    # Measures are centred and scaled per group, which keeps the equations well conditioned.
    mean = lambda c: F.sum(F.col(c).cast("double") * F.col("rows")) / F.sum("rows")
    groups = cells.groupBy(*by).agg(
        F.sum("rows").alias("rows"), F.sum("yes").alias("yes"), mean("x").alias("mean_x"), mean("y").alias("mean_y"),
        *[F.greatest((F.max(c) - F.min(c)) / 4.0, F.lit(0.25)).alias(f"width_{c}") for c in "xy"])
    same = lambda a, b: [F.col(f"{a}.`{k}`").eqNullSafe(F.col(f"{b}.`{k}`")) for k in by]
    fitted = groups.alias("g").join(_overlapping(cells, by).alias("o"), same("g", "o"), "left_semi")
    start = F.log(F.col("yes") / (F.col("rows") - F.col("yes")))
    state = saved(fitted.select(
        *by, "mean_x", "mean_y", "width_x", "width_y", start.alias("b0"), *[F.lit(0.0).alias(c) for c in ("b1", "b2", "s0", "s1", "s2")],
        F.lit(float("-inf")).alias("fit"), F.lit(float("inf")).alias("change")), "response-steps")
    for _ in range(MAX_STEPS):
        if state.where(F.col("change") > TOLERANCE).isEmpty():
            break
        state = saved(_next_state(cells, state, by, same), "response-steps")
    scaled = state.select(*by, (F.col("b1") / F.col("width_x")).alias("b_x"), (F.col("b2") / F.col("width_y")).alias("b_y"),
                          "b0", "mean_x", "mean_y").alias("s")
    return groups.alias("g").join(scaled, same("g", "s"), "left").select(
        *[F.col(f"g.`{k}`") for k in by], "g.rows", "g.yes", "g.mean_x",
        (F.col("b0") - F.col("b_x") * F.col("s.mean_x") - F.col("b_y") * F.col("s.mean_y")).alias("b0"), "b_x", "b_y")


def _next_state(cells: DataFrame, state: DataFrame, by: list[str], same) -> DataFrame:
    """One Newton step for every group; a step that made the fit worse is halved instead."""
    z = [F.lit(1.0), (F.col("x") - F.col("mean_x")) / F.col("width_x"), (F.col("y") - F.col("mean_y")) / F.col("width_y")]
    joined = cells.alias("c").join(state.alias("s"), same("c", "s")).select(
        "s.*", "c.rows", "c.yes", *[v.alias(f"z{i}") for i, v in enumerate(z)])
    line = F.col("b0") + F.col("b1") * F.col("z1") + F.col("b2") * F.col("z2")
    joined = joined.withColumn("line", line).withColumn("p", 1 / (1 + F.exp(-F.col("line"))))
    # log(1 + e^line) without overflow
    loss = F.greatest("line", F.lit(0.0)) + F.log1p(F.exp(-F.abs("line")))
    curve = F.col("rows") * F.col("p") * (1 - F.col("p"))
    sums = joined.groupBy(*by).agg(
        *[F.first(c).alias(c) for c in state.columns if c not in by],
        F.sum(F.col("yes") * F.col("line") - F.col("rows") * loss).alias("new_fit"),
        *[F.sum((F.col("yes") - F.col("rows") * F.col("p")) * F.col(f"z{i}")).alias(f"g{i}") for i in range(3)],
        *[F.sum(curve * F.col(f"z{i}") * F.col(f"z{j}")).alias(f"h{i}{j}") for i, j in _TERMS])
    worse = F.col("new_fit") < F.col("fit") - 1e-12 * F.abs("fit")
    steps = _newton_step({(i, j): F.col(f"h{i}{j}") for i, j in _TERMS}, [F.col(f"g{i}") for i in range(3)])
    moved = sums.withColumn("worse", worse).select(
        "*", *[F.when(F.col("worse"), F.col(f"s{i}") / -2).otherwise(steps[i]).alias(f"n{i}") for i in range(3)])
    size = F.greatest(*[F.abs(f"n{i}") / (1 + F.abs(f"b{i}")) for i in range(3)])
    return moved.select(
        *by, "mean_x", "mean_y", "width_x", "width_y", *[(F.col(f"b{i}") + F.col(f"n{i}")).alias(f"b{i}") for i in range(3)],
        *[F.when(F.col("worse"), F.col(f"s{i}") / 2).otherwise(F.col(f"n{i}")).alias(f"s{i}") for i in range(3)],
        F.when(F.col("worse"), F.col("fit")).otherwise(F.col("new_fit")).alias("fit"), size.alias("change"))
