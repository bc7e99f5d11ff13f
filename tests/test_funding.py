"""Startup-funding flow against its reference SQL, plus small known cases."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir


def _startups(spark, rows):
    """Raw rows of ``(permalink, name, total, seed, mid_funding_at, rounds)``; the other columns are empty."""
    given = ["permalink", "name", "funding_total_usd", "seed", "mid_funding_at", "funding_rounds"]
    schema = spark.read.parquet(data_dir("sf0.001") + "/startups.parquet").schema
    return spark.createDataFrame([tuple(dict(zip(given, r)).get(c) for c in schema.names) for r in rows], schema)


def test_total_parsing(spark):
    df = spark.createDataFrame([(" 1,750,000 ",), (" - ",), ("0",), (" 12,000 ",)], "t string")
    from quarry.functions.text import parse_number
    out = [r[0] for r in df.select(parse_number("t", thousands=",", dtype="bigint")).collect()]
    assert out == [1750000, None, 0, 12000]
