"""Grouped logistic regression against a plain fit, and the test for a finite maximum."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import data_dir, schema_of
from quarry.operators.response import has_finite_maximum, logistic_by_group
from quarry.plans import delivery


def plain_fit(x, y, steps=60):
    """Newton's method with numpy; ``x`` holds the measures, ``y`` the outcomes."""
    mean, width = x.mean(axis=0), x.std(axis=0)
    z = np.column_stack([np.ones(len(x)), (x - mean) / width])
    b = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-z @ b))
        b += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p))
    return np.array([b[0] - (b[1:] / width * mean).sum(), *(b[1:] / width)])


def parted(yes, no):
    """Whether some line parts the sets, tried for the lines through every two points."""
    points = sorted(set(yes) | set(no))
    if not yes or not no:
        return True
    side = lambda a, b, p: (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    for a in points:
        for b in points:
            if a != b:
                left, right = [side(a, b, p) for p in yes], [side(a, b, p) for p in no]
                if max(left) <= 0 <= min(right):
                    return True
    return len(points) < 2


def test_finite_maximum_against_all_lines():
    rng = random.Random(1)
    seen = set()
    for _ in range(4000):
        size = rng.choice([2, 3, 5])
        draw = lambda: [(rng.randrange(size), rng.randrange(size)) for _ in range(rng.randrange(5))]
        yes, no = draw(), draw()
        seen.add(has_finite_maximum(yes, no))
        assert has_finite_maximum(yes, no) != parted(yes, no), (yes, no)
    assert seen == {True, False}


def test_groups_of_many_kinds(spark):
    rng = np.random.default_rng(3)
    rows, want = [], {}
    for name, slope, count in (("mild", 0.002, 3000), ("steep", 0.05, 400), (None, -0.004, 500)):
        x = np.column_stack([rng.integers(9_000, 12_000, count), rng.integers(0, 900, count)])
        y = rng.random(count) < 1 / (1 + np.exp(-(slope * (x[:, 0] - 10_500) + 0.002 * x[:, 1] - 1)))
        want[name] = plain_fit(x.astype(float), y)
        rows += [(name, bool(o), int(a), int(b)) for (a, b), o in zip(x, y)]
    rows += [("one price", i % 3 == 0, 500, i) for i in range(30)]
    rows += [("all", True, i * i, i) for i in range(9)] + [("none", False, i * i, i) for i in range(9)]
    rows += [("parted", i > 9, i, i * 7 % 5) for i in range(20)] + [("single", True, 1, 1)]
    frame = spark.createDataFrame(rows, "route string, bought boolean, price int, help int").repartition(5)
    got = {r.route: r for r in logistic_by_group(frame, ["route"], "bought", "price", "help").collect()}
    assert set(got) == set(want) | {"one price", "all", "none", "parted", "single"}
    for name, row in got.items():
        own = [r for r in rows if r[0] == name]
        assert (row.rows, row.yes) == (len(own), sum(r[1] for r in own))
        if name in want:
            assert [row.b0, row.b_x, row.b_y] == pytest.approx(want[name], rel=1e-7)
        else:
            assert row.b0 is row.b_x is row.b_y is None


def test_delivery_routes(spark):
    df = delivery.delivery_price_response_job(spark, data_dir("odd"))
    assert schema_of(df) == ("origin string, destination string, requests bigint, orders bigint, intercept double, "
                             "price_effect double, subsidy_effect double, elasticity double")
    seen = {}
    for r in spark.read.parquet(f"{data_dir('odd')}/delivery_requests.parquet").collect():
        if None not in (r.price, r.driver_subsidy, r.ordered):
            seen[r.request_id] = r
    for row in df.collect():
        own = [r for r in seen.values() if (r.origin, r.destination) == (row.origin, row.destination)]
        x = np.array([[float(r.price) / 100, float(r.driver_subsidy) / 100] for r in own])
        y = np.array([r.ordered for r in own])
        fit = plain_fit(x, y)
        assert (row.requests, row.orders) == (len(own), y.sum())
        assert [row.intercept, row.price_effect, row.subsidy_effect] == pytest.approx(fit, rel=1e-6)
        assert row.elasticity == pytest.approx(fit[1] * x[:, 0].mean() * (1 - y.mean()), rel=1e-6)
