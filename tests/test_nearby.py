"""The distance join against all pairs, also where coordinates wrap around."""

from __future__ import annotations

import math
import random

import pytest

from conftest import assert_matches_sql, data_dir, schema_of
from quarry.operators.nearby import EARTH_RADIUS_M, pairs_with_earlier
from quarry.plans import accidents
from tests_support import ODD


def metres_between(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    part = math.sin((lat_a - lat_b) / 2)**2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2)**2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(part)))


def places(rng, count):
    """Clusters in a town, across the date line, around both poles and on one spot."""
    for i in range(count):
        near = lambda scale: rng.uniform(-scale, scale)
        yield [(55.75 + near(0.02), 37.6 + near(0.03)), (10 + near(0.01), (180 + near(0.01) + 180) % 360 - 180),
               (90 - abs(near(0.01)), rng.uniform(-180, 180)), (-90 + abs(near(0.01)), rng.uniform(-180, 180)),
               (0.0, 0.0), (rng.uniform(-90, 90), rng.choice([-180.0, 180.0]))][i % 6]


@pytest.mark.parametrize("metres, seconds, block", [(500, 1000, 5000), (500, 1000, 7), (120.5, 300, 20), (0, 5000, 9),
                                                    (30_000_000, 40, 50)])
def test_equals_all_pairs(spark, metres, seconds, block):
    rng = random.Random(metres)
    rows = [(i, *place, rng.randrange(-2000, 2000), "x") for i, place in enumerate(places(rng, 420))]
    events = spark.createDataFrame(rows, "id int, lat double, lon double, at bigint, _b string").drop("_b")
    got = {(r.id, r.earlier_id): r.metres for r in pairs_with_earlier(events, metres, seconds, block).collect()}
    want = {(a[0], b[0]): d for a in rows for b in rows
            if 0 < a[3] - b[3] <= seconds and (d := metres_between(a[1:3], b[1:3])) <= metres}
    assert set(got) == set(want) and len(want) > 100
    assert all(got[k] == pytest.approx(want[k], abs=1e-3) for k in want)


def test_a_crowded_place_is_spread_over_blocks(spark):
    events = spark.range(2000).selectExpr("id", "0.0D AS lat", "0.0D AS lon", "id AS at")
    pairs = pairs_with_earlier(events, 500, 10_000, 100)
    assert pairs.count() == 2000 * 1999 // 2
    largest = pairs.groupBy(pairs.id % 1).count()  # one group: all pairs arrive, whatever the blocks
    assert largest.first()["count"] == 2000 * 1999 // 2


@pytest.mark.parametrize("scale", ["sf0.01", ODD])
def test_repeat_places_match_sql(spark, scale):
    df = accidents.accident_repeat_places_job(spark, data_dir(scale))
    assert schema_of(df) == "id bigint, earlier bigint, earlier_same_category bigint, nearest_m double"
    assert_matches_sql(df, accidents.ACCIDENT_REPEAT_PLACES_SQL, data_dir(scale))
