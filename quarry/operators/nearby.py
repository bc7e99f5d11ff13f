"""Joins by distance on the ground and time.

Positions become points in space, so that neighbours across the date line or around
a pole need no special case: two places at most ``metres`` apart on the ground are
at most as far apart in each of the three directions.  Space is cut into cubes a few
times that size and time into slots of the longest span.  An event looks for earlier
ones in the cubes and slots that its surroundings touch, mostly one or two.

A crowded cube is cut into blocks of events, and blocks are compared with each other
in tasks of their own, so no cube lands whole in one task.  The work still grows with
the square of the events that share a cube within the span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

EARTH_RADIUS_M = 6_371_008.8
#: Side of a cube, as a multiple of the largest distance.
CUBE = 4
#: Events of one cube and slot that a task compares with as many others.
BLOCK_EVENTS = 5_000


def ground_distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _point(lat: str, lon: str) -> list[Column]:
    a, b = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS_M * c for c in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))]


def pairs_with_earlier(events: DataFrame, metres: float, seconds: int,
                       block_events: int = BLOCK_EVENTS) -> DataFrame:
    """Every event with each earlier one nearby: the columns of both rows, and ``metres``.

    ``events`` has ``lat, lon`` in degrees and ``at`` in whole seconds, none of them
    missing, besides any other columns.  Those of the earlier event are prefixed with
    ``earlier_``.  It is at most ``seconds`` before and at most ``metres`` away; events
    at the same moment are not paired.
    """
    side, reach = max(CUBE * metres, 1.0), metres + 0.001
    cells, blocks = ["_x", "_y", "_z", "_slot"], ["_a", "_b"]
    own = events.withColumns({**{c: place for c, place in zip(cells, _point("lat", "lon"))},
                              "_spread": F.xxhash64(*events.columns)})
    slot = lambda at: F.floor(at / max(seconds, 1))
    cube = lambda place: F.floor(place / side)
    earlier = own.withColumns({**{c: cube(F.col(c)) for c in cells[:3]}, "_slot": slot(F.col("at"))}).select(
        *[F.col(f"`{c}`").alias(f"earlier_{c}") for c in events.columns], *cells, "_spread")
    later = own.withColumn("_slot", F.explode(F.sequence(slot(F.col("at") - seconds), slot(F.col("at")))))
    for c in cells[:3]:
        later = later.withColumn(c, F.explode(F.sequence(cube(F.col(c) - reach), cube(F.col(c) + reach))))

    crowded = earlier.groupBy(*cells).count().where(F.col("count") > block_events).select(
        *cells, F.ceil(F.col("count") / block_events).alias("_blocks"))

    def in_blocks(side: DataFrame, chosen: str, every: str) -> DataFrame:
        count = F.coalesce("_blocks", F.lit(1))
        return side.join(crowded, cells, "left").withColumns(
            {chosen: F.pmod("_spread", count), every: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))}
        ).drop("_blocks", "_spread")

    gap = F.col("at") - F.col("earlier_at")
    near = in_blocks(later, "_a", "_b").join(in_blocks(earlier, "_b", "_a"), [*cells, *blocks]).where(
        (gap > 0) & (gap <= seconds))
    distance = ground_distance(*map(F.col, ("lat", "lon", "earlier_lat", "earlier_lon")))
    return near.drop(*cells, *blocks).withColumn("metres", distance).where(F.col("metres") <= metres)
