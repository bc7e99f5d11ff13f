"""Support-ticket comparisons between two periods: volume, response and
resolution times, and the channel mix.

Canonical input: two ticket tables ``(ticket_id, channel, created_at,
first_reply_at, resolved_at)``, the earlier period and the later one.  They
are tagged and stacked (a narrow union, no join) and every comparison is a
grouped aggregate followed by a ``lag`` over the two period rows.
Times are in minutes; medians are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.functions.dates import month_start
from quarry.functions.text import strip_text
from quarry.operators._util import attach
from quarry.operators.quantiles import group_quantiles
from quarry.plans._io import table


def tagged(old: DataFrame, new: DataFrame, labels=("old", "new")) -> DataFrame:
    """Both periods stacked with a ``period`` tag and its order."""
    return (old.withColumn("period", F.lit(labels[0])).withColumn("_order", F.lit(0))
            .unionByName(new.withColumn("period", F.lit(labels[1])).withColumn("_order", F.lit(1))))


def _minutes(start: str, end: str):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / F.lit(60.0)


def support_volume_change(old: DataFrame, new: DataFrame) -> DataFrame:
    """Tickets in each period and the percentage change from the first to the second."""
    t = tagged(old, new)
    agg = t.agg(F.count_if(F.col("_order") == 0).alias("old_tickets"),
                F.count_if(F.col("_order") == 1).alias("new_tickets"))
    return agg.withColumn("change_pct", F.try_divide((F.col("new_tickets") - F.col("old_tickets")) * F.lit(100.0),
                                                     F.col("old_tickets")))


def support_median_times(old: DataFrame, new: DataFrame) -> DataFrame:
    """Median minutes to first reply and to resolution per period, with change from the previous period."""
    t = tagged(old, new).select("period", "_order", _minutes("created_at", "first_reply_at").alias("reply"),
                                _minutes("created_at", "resolved_at").alias("resolution"))
    keys = ["period", "_order"]
    per = t.select(*keys).distinct()
    for c, out in (("reply", "median_first_reply_min"), ("resolution", "median_resolution_min")):
        m = group_quantiles(t, c, [0.5], keys, name="_m").select(*keys, F.col("_m")[0].alias(out))
        per = attach(per, m, keys)
    w = Window.orderBy("_order")
    for c in ("median_first_reply_min", "median_resolution_min"):
        prev = F.lag(c).over(w)
        per = per.withColumn(f"{c}_change", F.col(c) - prev).withColumn(
            f"{c}_change_pct", F.try_divide((F.col(c) - prev) * F.lit(100.0), prev))
    return per.orderBy("_order").drop("_order")


def support_channel_mix(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each channel's share of tickets per period and its change in percentage points."""
    t = tagged(old, new)
    counts = t.groupBy("period", "_order", "channel").agg(F.count(F.lit(1)).alias("tickets"))
    share = F.try_divide(F.col("tickets") * F.lit(100.0), F.sum("tickets").over(Window.partitionBy("_order")))
    with_share = counts.withColumn("share_pct", share)
    prev = F.lag("share_pct").over(Window.partitionBy("channel").orderBy("_order"))
    return (with_share.withColumn("share_change_pp", F.col("share_pct") - prev)
            .orderBy("_order", "channel").drop("_order"))


def support_channel_speed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Channels ranked by median minutes to first reply over both periods (fastest first)."""
    t = tagged(old, new).select("channel", _minutes("created_at", "first_reply_at").alias("reply"))
    counts = t.groupBy("channel").agg(F.count(F.lit(1)).alias("tickets"))
    medians = group_quantiles(t, "reply", [0.5], ["channel"], name="_m").select(
        "channel", F.col("_m")[0].alias("median_first_reply_min"))
    per = attach(counts, medians, ["channel"])
    return per.withColumn("rank", F.rank().over(Window.orderBy(F.col("median_first_reply_min").asc_nulls_last()))
                          ).orderBy("rank", "channel")


def support_backlog(tickets: DataFrame) -> DataFrame:
    """Per day: tickets opened and resolved, and those open and still unanswered at its end.

    Copies of a ticket count once; a reply or solution before the ticket was
    created counts as missing.  Each ticket gives the days on which it enters
    and leaves a count, so only daily sums are added up over time.
    """
    created = F.col("created_at")
    reply, solved = (F.when(F.col(c) >= created, F.to_date(c)) for c in ("first_reply_at", "resolved_at"))
    days = tickets.dropDuplicates(["ticket_id"]).select(
        F.to_date(created).alias("created"), solved.alias("solved"), F.least(reply, solved).alias("heard"))
    steps = ("created", "solved", "heard")
    changes = days.select(F.inline(F.array(*[
        F.struct(F.col(c).alias("day"), *[F.lit(int(c == s)).alias(s) for s in steps]) for c in steps])))
    daily = changes.where("day IS NOT NULL").groupBy("day").agg(*[F.sum(s).alias(s) for s in steps])
    opened = daily.where("created > 0").agg(F.min("day").alias("low"), F.max("day").alias("high"))
    calendar = opened.where("low IS NOT NULL").select(F.explode(F.sequence("low", "high")).alias("day"))
    filled = calendar.join(daily, "day", "left").na.fill(0, list(steps))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    return filled.select("day", F.col("created").alias("opened"), F.col("solved").alias("resolved"),
                         F.sum(F.col("created") - F.col("solved")).over(so_far).alias("open_tickets"),
                         F.sum(F.col("created") - F.col("heard")).over(so_far).alias("unanswered"))


SUPPORT_BACKLOG_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, created_at, CASE WHEN first_reply_at >= created_at THEN first_reply_at END AS reply,
                  CASE WHEN resolved_at >= created_at THEN resolved_at END AS solved FROM support_tickets),
days AS (SELECT CAST(unnest(generate_series(CAST(min(created_at) AS DATE), CAST(max(created_at) AS DATE),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT day, count(*) FILTER (WHERE CAST(created_at AS DATE) = day) AS opened,
       count(*) FILTER (WHERE CAST(solved AS DATE) = day) AS resolved,
       count(*) FILTER (WHERE created_at < day + INTERVAL 1 DAY AND (solved IS NULL OR solved >= day + INTERVAL 1 DAY))
           AS open_tickets,
       count(*) FILTER (WHERE created_at < day + INTERVAL 1 DAY AND (solved IS NULL OR solved >= day + INTERVAL 1 DAY)
                        AND (reply IS NULL OR reply >= day + INTERVAL 1 DAY)) AS unanswered
FROM days CROSS JOIN t GROUP BY day
"""


def support_reason_priorities(tickets: DataFrame, before: str = "2024-04", after: str = "2024-05") -> DataFrame:
    """Reasons for requests ranked by the users they affect in month ``after``, with their change since ``before``.

    Case and padding of category and reason don't matter; a missing or blank
    one is ``unknown``.
    """
    month = F.date_format("created_at", "yyyy-MM")
    later = F.col("month") == after

    def named(c: str):
        text = F.lower(strip_text(c))
        return F.when(text != "", text).otherwise(F.lit("unknown")).alias(c)

    counts = (tickets.where(month.isin(before, after)).dropDuplicates(["ticket_id"])
              .select(named("category"), named("reason"), "user_id", month.alias("month"))
              .groupBy("category", "reason")
              .agg(F.count_if(~later).alias("tickets_before"), F.count_if(later).alias("tickets_after"),
                   F.count_distinct(F.when(later, F.col("user_id"))).alias("users_after")))
    by_users = Window.orderBy(F.col("users_after").desc())  # one row per reason
    change = (F.col("tickets_after") - F.col("tickets_before")) * F.lit(100.0)
    return counts.select(
        "category", "reason", "tickets_before", "tickets_after",
        F.try_divide(change, F.col("tickets_before")).alias("change_pct"), "users_after",
        F.rank().over(by_users).alias("rank"),
        F.try_divide(F.sum("tickets_after").over(by_users) * F.lit(100.0),
                     F.sum("tickets_after").over(Window.partitionBy())).alias("cumulative_pct"))


SUPPORT_REASON_PRIORITIES_SQL = r"""
WITH t AS (SELECT DISTINCT ticket_id, user_id, strftime(created_at, '%Y-%m') = '2024-05' AS later,
                  coalesce(nullif(lower(regexp_replace(category, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ''), 'unknown') AS category,
                  coalesce(nullif(lower(regexp_replace(reason, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ''), 'unknown') AS reason
           FROM support_tickets WHERE strftime(created_at, '%Y-%m') IN ('2024-04', '2024-05')),
c AS (SELECT category, reason, count(*) FILTER (WHERE NOT later) AS tickets_before,
             count(*) FILTER (WHERE later) AS tickets_after, count(DISTINCT user_id) FILTER (WHERE later) AS users_after
      FROM t GROUP BY category, reason)
SELECT category, reason, tickets_before, tickets_after,
       100.0 * (tickets_after - tickets_before) / nullif(tickets_before, 0) AS change_pct, users_after,
       1 + (SELECT count(*) FROM c d WHERE d.users_after > c.users_after) AS rank,
       100.0 * (SELECT sum(tickets_after) FROM c d WHERE d.users_after >= c.users_after)
           / nullif((SELECT sum(tickets_after) FROM c), 0) AS cumulative_pct
FROM c
"""


def support_waiting_times(tickets: DataFrame, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """How long users wait for a first reply and for a solution, per month of creation and channel.

    Tickets that still wait at ``as_of`` count too: dropping them would make the times
    look shorter.  The share still waiting after a time t is the product, over all
    waits up to t that ended, of the share of tickets at that point which went on
    waiting (Kaplan-Meier).  ``median_minutes`` and ``p90_minutes`` are the shortest
    waits after which at most half and a tenth still wait; NULL if that is never seen.
    Copies of a ticket count once; a reply or solution before the ticket was created,
    or after ``as_of``, has not happened.
    """
    end = F.lit(as_of).cast(tickets.schema["created_at"].dataType)
    channel = F.lower(strip_text("channel"))
    events = F.array(*[F.struct(F.lit(name).alias("event"), F.col(c).alias("at"))
                       for name, c in (("reply", "first_reply_at"), ("solution", "resolved_at"))])
    done = F.coalesce(F.col("at").between(F.col("created_at"), end), F.lit(False))
    group = ["month", "channel", "event"]
    waits = (tickets.where(F.col("created_at") < end).dropDuplicates(["ticket_id"])
             .select("created_at", F.when(channel != "", channel).otherwise(F.lit("unknown")).alias("channel"),
                     F.inline(events))
             .select(month_start("created_at").cast("date").alias("month"), "channel", "event", done.alias("done"),
                     F.timestamp_diff("MICROSECOND", F.col("created_at"), F.when(done, F.col("at")).otherwise(end)).alias("wait"))
             .groupBy(*group, "wait").agg(F.count("*").alias("left"), F.count_if("done").alias("done")))
    # One row per distinct wait from here on.
    longer = Window.partitionBy(*group).orderBy(F.desc("wait")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy(*group).orderBy("wait").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stay = 1 - F.col("done") / F.col("waiting")
    shares = waits.withColumn("waiting", F.sum("left").over(longer)).withColumns({
        "over": F.max(stay == 0).over(so_far), "log_share": F.sum(F.when(stay > 0, F.log(stay))).over(so_far)}).withColumn(
        "share", F.when(F.col("over"), 0.0).otherwise(F.exp(F.coalesce("log_share", F.lit(0.0)))))
    quantile = lambda share: F.min(F.when(F.col("share") <= share + 1e-9, F.col("wait"))) / 60e6
    return shares.groupBy(*group).agg(
        F.sum("left").alias("tickets"), F.sum("done").alias("done"), quantile(0.5).alias("median_minutes"),
        quantile(0.1).alias("p90_minutes"))


SUPPORT_WAITING_TIMES_SQL = r"""
WITH t AS (SELECT DISTINCT ticket_id, created_at, first_reply_at, resolved_at,
                  coalesce(nullif(lower(regexp_replace(channel, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ''), 'unknown') AS channel
           FROM support_tickets WHERE created_at < TIMESTAMP '2024-07-01'),
e AS (SELECT *, 'reply' AS event, first_reply_at AS over_at FROM t UNION ALL SELECT *, 'solution', resolved_at FROM t),
w AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, channel, event,
             coalesce(over_at BETWEEN created_at AND TIMESTAMP '2024-07-01', false) AS done,
             date_diff('microsecond', created_at,
                       CASE WHEN over_at BETWEEN created_at AND TIMESTAMP '2024-07-01' THEN over_at
                            ELSE TIMESTAMP '2024-07-01' END) / 60e6 AS wait FROM e),
g AS (SELECT month, channel, event, wait, count(*) AS here, count(*) FILTER (WHERE done) AS done FROM w GROUP BY ALL),
s AS (SELECT a.month, a.channel, a.event, a.wait, a.here, a.done,
             1 - a.done / (SELECT sum(here) FROM g b WHERE (b.month, b.channel, b.event) = (a.month, a.channel, a.event)
                           AND b.wait >= a.wait) AS stay FROM g a),
p AS (SELECT *, product(stay) OVER (PARTITION BY month, channel, event ORDER BY wait) AS share FROM s)
SELECT month, channel, event, sum(here)::BIGINT AS tickets, sum(done)::BIGINT AS done,
       min(wait) FILTER (WHERE share <= 0.5 + 1e-9) AS median_minutes, min(wait) FILTER (WHERE share <= 0.1 + 1e-9) AS p90_minutes
FROM p GROUP BY month, channel, event
"""


def support_waiting_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_waiting_times(table(spark, data_dir, "support_tickets"))


def support_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_backlog(table(spark, data_dir, "support_tickets"))


def support_reason_priorities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_reason_priorities(table(spark, data_dir, "support_tickets"))
