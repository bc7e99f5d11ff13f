"""Delivery route economics over an order-request table.

Canonical input ``requests (request_id, route, completed, trip_id, price,
commission, subsidy)``: one row per delivery request; completed requests
are orders and carry the price paid, the service commission and the
driver subsidy.  Per route: demand, orders, conversion, average check,
subsidy, orders per trip and commission less subsidy, all from one grouped
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.operators.response import logistic_by_group
from quarry.plans._io import table


def delivery_route_economics(requests: DataFrame) -> DataFrame:
    """Per route: requests, completed orders, conversion, average check and margins."""
    done = F.col("completed") == F.lit(True)
    agg = requests.groupBy("route").agg(
        F.count(F.lit(1)).alias("demand"), F.count_if(done).alias("orders"),
        F.avg(F.when(done, F.col("price"))).alias("average_check"),
        F.sum(F.when(done, F.col("subsidy"))).alias("subsidy"),
        F.sum(F.when(done, F.col("commission"))).alias("commission"),
        F.count_distinct(F.when(done, F.col("trip_id"))).alias("trips"))
    return agg.select(
        "route", "demand", "orders", F.try_divide(F.col("orders").cast("double"), F.col("demand")).alias("conversion"),
        "average_check", "subsidy", F.try_divide(F.col("orders").cast("double"), F.col("trips")).alias("orders_per_trip"),
        (F.coalesce(F.col("commission"), F.lit(0.0)) - F.coalesce(F.col("subsidy"), F.lit(0.0)))
        .alias("commission_less_subsidy"))


def delivery_price_response(requests: DataFrame) -> DataFrame:
    """How price and driver subsidy change the chance that a request becomes an order, per route.

    ``requests`` has ``request_id, origin, destination, price, driver_subsidy, ordered``;
    copies of a request count once, and those without one of the last three are left
    out.  ``price_effect`` and ``subsidy_effect`` are the changes of the log-odds per
    100 units of money, fitted by maximum likelihood.  ``elasticity`` is the change of
    the share of orders, in per cent, for one per cent of price at the mean price.  All
    are NULL where the data leave them open, such as a route with one price.
    """
    known = requests.where("price IS NOT NULL AND driver_subsidy IS NOT NULL AND ordered IS NOT NULL")
    cents = known.dropDuplicates(["request_id"]).select(
        "origin", "destination", "ordered", *[(F.col(c) * 100).cast("long").alias(c) for c in ("price", "driver_subsidy")])
    fit = logistic_by_group(cents, ["origin", "destination"], "ordered", "price", "driver_subsidy")
    effect = F.col("b_x") * 10_000
    return fit.select(
        "origin", "destination", F.col("rows").alias("requests"), F.col("yes").alias("orders"),
        F.col("b0").alias("intercept"), effect.alias("price_effect"), (F.col("b_y") * 10_000).alias("subsidy_effect"),
        (effect * F.col("mean_x") / 10_000 * (1 - F.col("yes") / F.col("rows"))).alias("elasticity"))


def delivery_price_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_price_response(table(spark, data_dir, "delivery_requests"))
