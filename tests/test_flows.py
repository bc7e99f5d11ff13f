"""Donor flow, ticket backlog, hero pairs and other per-period and per-band analyses against reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from quarry.plans import giving, support


def test_waiting_times_with_half_the_tickets_open(spark):
    """Made-up tickets: a plain product over the sorted waits gives the same times."""
    rng = random.Random(1)
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1)
    rows = []
    for i in range(400):
        created = start + dt.timedelta(minutes=rng.randrange(40_000))
        reply = created + dt.timedelta(minutes=rng.choice([5, 30, 30, 600, 9000])) if i % 2 else None
        rows.append((i, " Chat" if i % 5 else None, created, reply, end + dt.timedelta(days=1)))
    tickets = spark.createDataFrame(rows + rows[:50], "ticket_id int, channel string, created_at timestamp_ntz, "
                                                      "first_reply_at timestamp_ntz, resolved_at timestamp_ntz")
    got = {(r.channel, r.event): r for r in support.support_waiting_times(tickets).collect()}
    for channel in ("chat", "unknown"):
        waits = sorted(((reply or end) - created, reply is not None) for _, name, created, reply, _ in rows
                       if (name is None) == (channel == "unknown"))
        share, median = 1.0, None
        for wait in sorted({w for w, _ in waits}):
            share *= 1 - sum(d for w, d in waits if w == wait) / sum(w >= wait for w, _ in waits)
            median = wait.total_seconds() / 60 if median is None and share <= 0.5 + 1e-9 else median
        row = got[channel, "reply"]
        assert (row.tickets, row.done, row.median_minutes) == (len(waits), sum(d for _, d in waits), median)
        assert got[channel, "solution"].done == 0 and got[channel, "solution"].median_minutes is None


def test_seasonality_recovers_a_made_up_pattern(spark):
    """Donors grow by two a month, with half as many again every December and a third fewer in July."""
    rows = []
    for month in range(72):
        season = {11: 1.5, 6: 2 / 3}.get(month % 12, 1.0)
        for donor in range(round((300 + 2 * month) * season)):
            rows.append((len(rows), donor, dt.datetime(2018 + month // 12, month % 12 + 1, 3), 5))
    payments = spark.createDataFrame(rows, "order_id int, donor_id int, paid_at timestamp_ntz, amount int")
    got = {r.month: r for r in giving.giving_seasonality(payments).collect()}
    plain = sum(got[m].seasonal_index for m in range(1, 13) if m not in (7, 12)) / 10
    assert got[12].seasonal_index / plain == pytest.approx(1.5, rel=0.01)
    assert got[7].seasonal_index / plain == pytest.approx(2 / 3, rel=0.01)
    assert sum(r.seasonal_index for r in got.values()) == pytest.approx(12) and got[1].years == 5
    assert [r.seasonal_index for r in giving.giving_seasonality(payments.limit(3)).collect()] == [None] * 12
