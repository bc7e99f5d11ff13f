"""Game-match and support metrics on small made-up rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import matches, support


@pytest.fixture(scope="module")
def game(spark):
    # Made-up matches: 1 lasts two minutes, 2 one; the first player row is repeated.
    players = spark.createDataFrame(
        [(1, 10, "a", 5, "radiant", "boots", 1.0, 10.0), (1, 10, "a", 5, "radiant", "boots", 1.0, 10.0),
         (1, 11, "b", 6, "dire", "ring", 2.0, 20.0), (2, 10, "a", 5, "dire", "boots", 3.0, 30.0),
         (2, 12, "c", 7, "radiant", None, 4.0, 40.0), (1, 12, "c", 5, "radiant", "ring", 5.0, 50.0)],
        "match_id int, player_id int, nickname string, hero_id int, faction string, first_item string, "
        "kills_per_min double, xp_per_min double")
    ms = spark.createDataFrame([(1, 179, "radiant"), (2, 60, "radiant")],
                               "match_id int, duration int, winning_faction string")
    heroes = spark.createDataFrame(
        [(5, "Axe", "melee", "tank", 50.0, 300.0, 1.0), (6, "Bow", "ranged", "carry", 40.0, 310.0, 2.0),
         (7, "Cat", "melee", "carry", 30.0, 320.0, 3.0)],
        "hero_id int, hero string, attack_type string, lead_role string, attack double, speed double, regen double")
    return players, ms, heroes


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_match_counts_need_no_joins(game):
    facts = matches.match_facts(game[0])
    assert rows(matches.match_overview(facts)) == [(2, 3, 3)]
    assert rows(matches.match_top_first_items(facts)) == [("boots", 2), ("ring", 2)]


def test_match_outcomes(game):
    facts = matches.match_facts(*game[:2])
    assert sorted(rows(matches.match_faction_winrate(facts))) == [("dire", 2, 0, 0.0), ("radiant", 2, 2, 1.0)]
    assert rows(matches.match_duration_distribution(facts)) == [(1, 1, 2), (2, 1, 3)]


def test_match_heroes(game):
    facts = matches.match_facts(game[0], heroes=game[2])
    assert sorted(rows(matches.match_attack_type_mix(facts))) == [("melee", 4, 0.8), ("ranged", 1, 0.2)]
    assert rows(matches.match_top_heroes(facts, 1)) == [(5, "Axe", 3)]


def test_match_roles_and_selectors(game):
    won = matches.match_facts(*game, won=True)
    assert sorted(rows(matches.match_role_performance(won))) == [
        ("carry", True, 1, 30.0, 320.0, 3.0, 4.0, 40.0), ("tank", True, 2, 50.0, 300.0, 1.0, 3.0, 30.0)]


def tickets(spark, made):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, channel, start, reply and start + dt.timedelta(minutes=reply), start + dt.timedelta(minutes=done))
         for i, (channel, reply, done) in enumerate(made)],
        "ticket_id int, channel string, created_at timestamp, first_reply_at timestamp, resolved_at timestamp")


def test_support_periods(spark):
    # Made-up tickets: channel, minutes to the first reply (None: not yet) and to the solution.
    old = tickets(spark, [("mail", 10, 100), ("mail", 20, 200), ("chat", 2, 30), ("chat", None, 50)])
    new = tickets(spark, [("mail", 20, 150), ("chat", 4, 50), ("chat", 6, 70), ("chat", 8, 90), ("chat", 10, 110)])
    assert rows(support.support_volume_change(old, new)) == [(4, 5, 25.0)]
    times = {r.period: r for r in support.support_median_times(old, new).collect()}
    assert (times["old"].median_first_reply_min, times["old"].median_resolution_min) == (10.0, 75.0)
    assert (times["new"].median_first_reply_min, times["new"].median_resolution_min) == (8.0, 90.0)
    assert times["new"].median_first_reply_min_change_pct == -20.0
    mix = {(r.period, r.channel): (r.tickets, r.share_pct, r.share_change_pp)
           for r in support.support_channel_mix(old, new).collect()}
    assert mix == {("old", "mail"): (2, 50.0, None), ("old", "chat"): (2, 50.0, None),
                   ("new", "mail"): (1, 20.0, -30.0), ("new", "chat"): (4, 80.0, 30.0)}
    speed = [(r["channel"], r["tickets"], r["median_first_reply_min"], r["rank"])
             for r in support.support_channel_speed(old, new).collect()]
    assert speed == [("chat", 6, 6.0, 1), ("mail", 3, 20.0, 2)]
