"""Game-match dashboard metrics over a sample of matches, players and heroes.

Canonical inputs: ``matches (match_id, duration seconds, winning_faction)``,
``players (match_id, player_id, nickname, hero_id, faction, first_item,
kills_per_min, xp_per_min)`` and ``heroes (hero_id, hero, attack_type,
lead_role, attack, speed, regen)``.  :func:`match_facts` de-duplicates the
player rows, joins the other tables that a metric needs and derives
``minutes`` and ``won``.  Match-level figures count matches, not player
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.ordering import top_k
from quarry.plans._io import table


def match_facts(players: DataFrame, matches: DataFrame | None = None, heroes: DataFrame | None = None,
                **selectors) -> DataFrame:
    """One row per distinct player appearance, with the attributes of its match and hero where these are given.

    Only join what a metric reads.  ``selectors`` filter by column value, for
    example ``faction='radiant'`` or ``won=True``, as the dashboard's
    selectors do.
    """
    facts = players.distinct()
    if matches is not None:
        facts = (facts.join(matches.distinct(), "match_id", "left")
                 .withColumn("minutes", F.floor(F.col("duration") / 60).cast("int"))
                 .withColumn("won", F.col("faction") == F.col("winning_faction")))
    if heroes is not None:
        facts = facts.join(heroes.distinct(), "hero_id", "left")
    for column, value in selectors.items():
        facts = facts.where(F.col(column) == F.lit(value))
    return facts


def match_overview(facts: DataFrame) -> DataFrame:
    """Distinct matches, players and heroes."""
    return facts.agg(F.count_distinct("match_id").alias("matches"), F.count_distinct("player_id").alias("players"),
                     F.count_distinct("hero_id").alias("heroes"))


def match_faction_winrate(facts: DataFrame) -> DataFrame:
    """Matches, wins and win share per faction, counting each match once per faction."""
    per_match = facts.select("match_id", "faction", "won").where(F.col("faction").isNotNull()).distinct()
    return (per_match.groupBy("faction")
            .agg(F.count("match_id").alias("matches"), F.count_if("won").alias("wins"))
            .withColumn("win_share", F.try_divide(F.col("wins").cast("double"), F.col("matches"))))


def match_attack_type_mix(facts: DataFrame) -> DataFrame:
    """Hero picks by attack type, with each type's share of all picks."""
    counts = facts.groupBy("attack_type").agg(F.count(F.lit(1)).alias("picks"))
    total = counts.agg(F.sum("picks")).scalar()
    return counts.withColumn("share", F.try_divide(F.col("picks").cast("double"), total))


def match_top_heroes(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heroes with the most appearances."""
    counts = facts.groupBy("hero_id", "hero").agg(F.count(F.lit(1)).alias("appearances"))
    return top_k(counts, k, [F.col("appearances").desc(), F.col("hero_id").asc()])


def match_top_first_items(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest first items."""
    counts = (facts.where(F.col("first_item").isNotNull()).groupBy("first_item")
              .agg(F.count(F.lit(1)).alias("picks")))
    return top_k(counts, k, [F.col("picks").desc(), F.col("first_item").asc()])


def match_duration_distribution(facts: DataFrame) -> DataFrame:
    """Distinct matches and players per whole minute of match duration."""
    return (facts.where(F.col("minutes").isNotNull()).groupBy("minutes")
            .agg(F.count_distinct("match_id").alias("matches"), F.count_distinct("player_id").alias("players"))
            .orderBy("minutes"))


def match_role_performance(facts: DataFrame) -> DataFrame:
    """Mean attack, speed, regeneration, kills and experience per minute by lead role and outcome."""
    return (facts.groupBy("lead_role", "won")
            .agg(F.count(F.lit(1)).alias("appearances"), F.avg("attack").alias("attack"),
                 F.avg("speed").alias("speed"), F.avg("regen").alias("regen"),
                 F.avg("kills_per_min").alias("kills_per_min"), F.avg("xp_per_min").alias("xp_per_min")))


SIDES = ("Radiant", "Dire")


def match_hero_pairs(matches: DataFrame) -> DataFrame:
    """How often two heroes win on one side, against the mean of what each wins alone.

    ``matches`` holds the players of a match as an array, so sides and pairs
    are made within the row; the first shuffle already carries counts.  Copies
    of a match count once, a hero once per side.
    """
    games = matches.where("radiant_win IS NOT NULL").select("match_id", "radiant_win", "players").dropDuplicates(
        ["match_id"])

    def heroes(side: str):
        own = F.filter("players", lambda p: (p["faction"] == side) & p["hero_id"].isNotNull())
        return F.transform(F.array_distinct(F.transform(own, lambda p: p["hero_id"])), lambda h: F.struct(
            h.alias("id"),
            F.array_min(F.transform(F.filter(own, lambda p: p["hero_id"] == h), lambda p: p["hero_name"])).alias("name")))

    won = (F.col("radiant_win"), ~F.col("radiant_win"))
    sides = games.select(F.inline(F.array(*[
        F.struct(w.alias("won"), heroes(side).alias("heroes")) for side, w in zip(SIDES, won)])))
    single = sides.select("won", "heroes", F.explode("heroes").alias("a"))
    alone = single.groupBy(F.col("a.id").alias("hero")).agg(F.avg(F.col("won").cast("int")).alias("share"))
    pairs = (single.select("won", "a", F.explode("heroes").alias("b")).where("a.id < b.id")
             .groupBy(F.col("a.id").alias("hero_a"), F.col("b.id").alias("hero_b"))
             .agg(F.min("a.name").alias("name_a"), F.min("b.name").alias("name_b"), F.count("*").alias("matches"),
                  F.count_if("won").alias("wins")))
    shares = [alone.select(F.col("hero").alias(f"hero_{s}"), F.col("share").alias(f"share_{s}")) for s in "ab"]
    return pairs.join(shares[0], "hero_a").join(shares[1], "hero_b").select(
        "hero_a", "hero_b", "name_a", "name_b", "matches", "wins", (F.col("wins") / F.col("matches")).alias("win_share"),
        ((F.col("share_a") + F.col("share_b")) / 2).alias("expected_share"))


MATCH_HERO_PAIRS_SQL = """
WITH games AS (SELECT match_id, any_value(radiant_win) AS radiant_win, any_value(players) AS players
               FROM game_matches WHERE radiant_win IS NOT NULL GROUP BY match_id),
seats AS (SELECT match_id, radiant_win, unnest(players) AS p FROM games),
picks AS (SELECT match_id, p.faction AS side, p.hero_id AS hero, min(p.hero_name) AS name,
                 any_value((p.faction = 'Radiant') = radiant_win) AS won
          FROM seats WHERE p.hero_id IS NOT NULL AND p.faction IN ('Radiant', 'Dire') GROUP BY 1, 2, 3),
alone AS (SELECT hero, avg(CAST(won AS INTEGER)) AS share FROM picks GROUP BY hero)
SELECT a.hero AS hero_a, b.hero AS hero_b, min(a.name) AS name_a, min(b.name) AS name_b, count(*) AS matches,
       count(*) FILTER (WHERE a.won) AS wins, count(*) FILTER (WHERE a.won) / count(*) AS win_share,
       (any_value(x.share) + any_value(y.share)) / 2 AS expected_share
FROM picks a JOIN picks b ON a.match_id = b.match_id AND a.side = b.side AND a.hero < b.hero
JOIN alone x ON x.hero = a.hero JOIN alone y ON y.hero = b.hero GROUP BY a.hero, b.hero
"""


def match_hero_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_hero_pairs(table(spark, data_dir, "game_matches"))
