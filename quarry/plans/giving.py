"""Charitable-giving dashboard metrics: payment facts, monthly active donors,
cohort retention, average check and lifetime value.

Canonical inputs: ``donors (donor_id, gender, city)``, ``payments
(order_id, donor_id, channel_id, paid_at DATE, amount DECIMAL)`` and
``channels (channel_id, channel)``.  The metrics follow their conventional
definitions: a cohort is the month of a donor's first payment, retention at
offset n is the share of the cohort paying in month cohort + n, the average
check is the mean payment, and lifetime value is the total paid over the
distinct paying donors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.functions.dates import month_start
from quarry.plans._io import table
from quarry.plans.donors import donor_cohort_retention, donor_monthly_active


def giving_facts(payments: DataFrame, donors: DataFrame, channels: DataFrame) -> DataFrame:
    """Payments with donor and channel attributes (two left equi-joins).

    The channel lookup is small, so adaptive execution broadcasts it once its
    size is measured; the donor join is a regular shuffle join on donor id.
    """
    return (payments.join(donors, "donor_id", "left").join(channels, "channel_id", "left")
            .select("order_id", "donor_id", "gender", "city", "channel_id", "channel", "paid_at", "amount"))


def giving_monthly_active(facts: DataFrame) -> DataFrame:
    """Distinct paying donors and payments per calendar month."""
    return donor_monthly_active(facts.select(F.col("donor_id").alias("user_id"),
                                             F.col("paid_at").alias("donation_date")))


def giving_cohort_retention(facts: DataFrame, segment: str | None = "gender") -> DataFrame:
    """Monthly cohort retention of paying donors, per donor segment (``None`` for all donors)."""
    segments = (segment,) if segment else ()
    return donor_cohort_retention(facts.select(F.col("donor_id").alias("user_id"), *segments,
                                               F.col("paid_at").alias("donation_date")), segments)


def giving_average_check(facts: DataFrame, segment: str = "gender") -> DataFrame:
    """Payment count, total and mean payment amount per donor segment."""
    return (facts.groupBy(segment)
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_amount"),
                 F.avg(F.col("amount").cast("double")).alias("average_check")))


def giving_ltv(facts: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Total paid over distinct paying donors, per city (optionally some cities only)."""
    src = facts if cities is None else facts.where(F.col("city").isin(*cities))
    return (src.groupBy("city")
            .agg(F.sum("amount").alias("total_paid"), F.count_distinct("donor_id").alias("donors"))
            .withColumn("ltv", F.try_divide(F.col("total_paid").cast("double"), F.col("donors"))))


def giving_donor_flow(payments: DataFrame) -> DataFrame:
    """Per month: active donors, split into new, retained and returned ones, those who lapsed, and what was paid.

    Copies of a payment count once; payments without a donor or a date, or not
    above 0, are left out.  Months between the first and the last one without
    payments are included.  Windows run over one row per donor and month.
    """
    paid = payments.where("donor_id IS NOT NULL AND paid_at IS NOT NULL AND amount > 0").select(
        "order_id", "donor_id", month_start("paid_at").alias("month"), "amount").dropDuplicates(["order_id"])
    by_donor = Window.partitionBy("donor_id").orderBy("month")
    active = paid.groupBy("donor_id", "month").agg(F.sum("amount").alias("amount")).withColumns(
        {"before": F.lag("month").over(by_donor), "after": F.lead("month").over(by_donor)})
    new = F.col("before").isNull()
    retained = F.coalesce(F.col("before") == F.add_months("month", -1), F.lit(False))
    leaves = F.coalesce(F.col("after") != F.add_months("month", 1), F.lit(True))
    months = active.groupBy("month").agg(
        F.count("*").alias("active"), F.count_if(new).alias("new_donors"), F.count_if(retained).alias("retained"),
        F.count_if(~new & ~retained).alias("returned"), F.count_if(leaves).alias("leaving"),
        F.sum("amount").alias("amount"), F.sum(F.when(new, F.col("amount"))).alias("amount_new"))
    calendar = months.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low IS NOT NULL").select(
        F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("active", "new_donors", "retained", "returned")]
    sums = [F.coalesce(c, F.lit(0)).cast("decimal(22,2)").alias(c) for c in ("amount", "amount_new")]
    lapsed = months.select(F.add_months("month", 1).alias("month"), F.col("leaving").alias("lapsed"))
    return calendar.join(months, "month", "left").join(lapsed, "month", "left").select(
        "month", *counts, F.coalesce("lapsed", F.lit(0)).alias("lapsed"), *sums)


GIVING_DONOR_FLOW_SQL = """
WITH paid AS (SELECT DISTINCT order_id, donor_id, CAST(date_trunc('month', paid_at) AS DATE) AS month, amount
              FROM giving_payments WHERE donor_id IS NOT NULL AND paid_at IS NOT NULL AND amount > 0),
firsts AS (SELECT donor_id, min(month) AS first_month FROM paid GROUP BY donor_id),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM paid),
present AS (SELECT donor_id, month, sum(amount) AS amount FROM paid GROUP BY donor_id, month),
told AS (SELECT p.*, p.month = f.first_month AS is_new,
                EXISTS (SELECT 1 FROM present q WHERE q.donor_id = p.donor_id AND q.month = p.month - INTERVAL 1 MONTH)
                    AS stayed,
                EXISTS (SELECT 1 FROM present q WHERE q.donor_id = p.donor_id AND q.month = p.month + INTERVAL 1 MONTH)
                    AS stays
         FROM present p JOIN firsts f USING (donor_id))
SELECT m.month, count(t.donor_id) AS active, count(*) FILTER (WHERE is_new) AS new_donors,
       count(*) FILTER (WHERE stayed) AS retained, count(*) FILTER (WHERE NOT is_new AND NOT stayed) AS returned,
       (SELECT count(*) FROM told u WHERE u.month = m.month - INTERVAL 1 MONTH AND NOT u.stays) AS lapsed,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount,
       CAST(coalesce(sum(amount) FILTER (WHERE is_new), 0) AS DECIMAL(22, 2)) AS amount_new
FROM months m LEFT JOIN told t ON t.month = m.month GROUP BY m.month
"""


def giving_seasonality(payments: DataFrame) -> DataFrame:
    """How strongly the number of active donors depends on the season, apart from long-term growth.

    A month's active donors are compared with their trend, the centred mean of twelve
    months: the month, five on either side and half of the sixth ones.  The mean ratio of
    each calendar month, scaled so that the indices average 1, is its seasonal index:
    1.2 means a fifth more donors than the trend.  Always twelve rows; months without
    enough history have NULL.  Copies of a payment count once; payments without a donor
    or a date, or not above 0, are left out.
    """
    active = payments.where("donor_id IS NOT NULL AND paid_at IS NOT NULL AND amount > 0").groupBy(
        month_start("paid_at").alias("at")).agg(F.count_distinct("donor_id").alias("active"))
    ends = active.agg(F.min("at").alias("low"), F.max("at").alias("high")).where("low IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("at"))
    order = Window.orderBy("at")  # one row per month
    around = lambda months: F.sum("active").over(order.rowsBetween(-months, months))
    months = calendar.join(active, "at", "left").na.fill(0, ["active"]).withColumns({
        "trend": (around(5) + around(6)) / 24, "span": F.count("*").over(order.rowsBetween(-6, 6))})
    ratio = F.when((F.col("span") == 13) & (F.col("trend") > 0), F.col("active") / F.col("trend"))
    means = months.groupBy(F.month("at").alias("month")).agg(F.count(ratio).alias("years"), F.avg(ratio).alias("mean_ratio"))
    year = payments.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return year.join(means, "month", "left").select(
        "month", F.coalesce("years", F.lit(0)).alias("years"), "mean_ratio",
        (F.col("mean_ratio") / F.avg("mean_ratio").over(Window.partitionBy())).alias("seasonal_index"))


GIVING_SEASONALITY_SQL = """
WITH paid AS (SELECT DISTINCT donor_id, CAST(date_trunc('month', paid_at) AS DATE) AS month FROM giving_payments
              WHERE donor_id IS NOT NULL AND paid_at IS NOT NULL AND amount > 0),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM paid),
a AS (SELECT m.month, (SELECT count(*) FROM paid p WHERE p.month = m.month) AS active FROM m),
r AS (SELECT a.month, a.active / nullif(sum(b.active * CASE WHEN abs(datediff('month', a.month, b.month)) = 6
                                                            THEN 0.5 ELSE 1 END) / 12, 0) AS ratio
      FROM a JOIN a b ON abs(datediff('month', a.month, b.month)) <= 6 GROUP BY a.month, a.active HAVING count(*) = 13),
y AS (SELECT CAST(s.month AS INTEGER) AS month, count(ratio) AS years, avg(ratio) AS mean_ratio
      FROM generate_series(1, 12) s(month) LEFT JOIN r ON month(r.month) = s.month GROUP BY s.month)
SELECT month, years, mean_ratio, mean_ratio / (SELECT avg(mean_ratio) FROM y) AS seasonal_index FROM y
"""


def giving_seasonality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_seasonality(table(spark, data_dir, "giving_payments"))


def giving_donor_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return giving_donor_flow(table(spark, data_dir, "giving_payments"))
