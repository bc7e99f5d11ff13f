"""Property tests: custom algorithms against brute force on generated frames."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st
from quarry.operators.windows import first_per_key
from conftest import  rows_of_spark

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
GROUP = st.sampled_from(["a", "b", "c", None])
VALUE = st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 6), st.sampled_from(["x", "y", None])),
                     min_size=1, max_size=40))
def test_first_per_key_is_the_minimum(spark, rows):
    df = spark.createDataFrame(rows, "k int, seq int, v string")
    got = sorted(rows_of_spark(first_per_key(df, ["k"], ["seq"])))
    best = {}
    for k, seq, v in rows:
        key = (seq, v is not None, v or "")
        if k not in best or key < best[k][0]:
            best[k] = (key, (k, seq, v))
    assert got == sorted(b[1] for b in best.values())
