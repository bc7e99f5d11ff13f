"""Giving and delivery metrics on small made-up rows with hand-computed answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry.plans import delivery, giving


def day(month, number=1):
    return dt.date(2024, month, number)


@pytest.fixture(scope="module")
def facts(spark):
    # Made-up payments: donor 1 pays in January (twice) and March, donor 2 in January, donor 3 in February.
    payments = spark.createDataFrame(
        [(1, 1, 7, day(1), Decimal(10)), (2, 1, 7, day(1, 20), Decimal(20)), (3, 1, 8, day(3), Decimal(30)),
         (4, 2, 9, day(1, 31), Decimal(40)), (5, 3, 7, day(2, 29), Decimal(5)), (6, 3, None, None, None)],
        "order_id int, donor_id int, channel_id int, paid_at date, amount decimal(12,2)")
    donors = spark.createDataFrame([(1, "f", "Oslo"), (2, "m", "Oslo"), (4, "m", "Rome")],
                                   "donor_id int, gender string, city string")
    channels = spark.createDataFrame([(7, "mail"), (8, "street")], "channel_id int, channel string")
    return giving.giving_facts(payments, donors, channels)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_every_payment_keeps_its_row(facts):
    found = {r.order_id: (r.gender, r.city, r.channel) for r in facts.collect()}
    assert found == {1: ("f", "Oslo", "mail"), 2: ("f", "Oslo", "mail"), 3: ("f", "Oslo", "street"),
                     4: ("m", "Oslo", None), 5: (None, None, "mail"), 6: (None, None, None)}


def test_active_donors_and_retention(facts):
    assert rows(giving.giving_monthly_active(facts)) == [(day(1), 2, 3), (day(2), 1, 1), (day(3), 1, 1)]
    everyone = giving.giving_cohort_retention(facts, segment=None)
    assert rows(everyone) == [(day(1), 0, 2, 2, 1.0), (day(1), 2, 2, 1, 0.5), (day(2), 0, 1, 1, 1.0)]
    assert ("f", day(1), 2, 1, 1, 1.0) in rows(giving.giving_cohort_retention(facts))


def test_average_check_and_lifetime_value(facts):
    assert rows(giving.giving_average_check(facts)) == [
        ("f", 3, Decimal(60), 20.0), ("m", 1, Decimal(40), 40.0), (None, 2, Decimal(5), 5.0)]
    assert rows(giving.giving_ltv(facts)) == [("Oslo", Decimal(100), 2, 50.0), (None, Decimal(5), 1, 5.0)]
    assert rows(giving.giving_ltv(facts, ["Oslo"])) == [("Oslo", Decimal(100), 2, 50.0)]


def test_route_economics(spark):
    # Made-up requests: two orders share a trip; route b has no order.
    requests = spark.createDataFrame(
        [(1, "a", True, 70, 10.0, 3.0, 1.0), (2, "a", True, 70, 20.0, 4.0, None), (3, "a", False, None, 99.0, 99.0, 99.0),
         (4, "a", None, None, None, None, None), (5, "b", False, None, None, None, None)],
        "request_id int, route string, completed boolean, trip_id int, price double, commission double, subsidy double")
    assert rows(delivery.delivery_route_economics(requests)) == [
        ("a", 4, 2, 0.5, 15.0, 1.0, 2.0, 6.0), ("b", 1, 0, 0.0, None, None, None, 0.0)]
