"""Questions about routes, a route being a pickup zone with a drop-off zone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.schema import PICKUP, TRIP_KEY
from cabflow.sources.layout import work_root

ROUTE = ["PULocationID", "DOLocationID"]


def _exceeds(value: Column, factor: Decimal, other: Column) -> Column:
    """``value > factor * other`` on decimal values, so that an exact multiple is none; NaN is above every number."""
    a, b = (x.try_cast("decimal(24,6)") for x in (value, other))
    return F.coalesce(a > F.lit(factor).cast("decimal(10,4)") * b, value > float(factor) * other)


def overcharged_trips(processed: DataFrame, factor: float = 3.0, min_rides: int = 30) -> DataFrame:
    """Trips whose fare is more than ``factor`` times the median of their route, among routes of ``min_rides`` trips or more.

    The median comes from counts of equal fares, which are combined before the
    shuffle; the trips themselves are matched with one row per route.
    """
    work_root(processed.sparkSession)
    trips = processed.where(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull()).select(*TRIP_KEY, "trip_distance", "fare_amount")
    trips = trips.checkpoint()  # cleaned once for the medians and for the trips
    usual = trips.groupBy(*ROUTE).agg(F.median("fare_amount").alias("usual_fare"), F.count("*").alias("route_rides"))
    judged = trips.join(usual.where(F.col("route_rides") >= min_rides), ROUTE)
    dear = judged.where(_exceeds(F.col("fare_amount"), Decimal(str(factor)), F.col("usual_fare")))
    return dear.select(*TRIP_KEY, "trip_distance", "fare_amount", "usual_fare", "route_rides")


def shared_ride_potential(processed: DataFrame, max_wait: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per pickup zone: its trips, and how many could be saved if two parties on a route shared a taxi.

    Parties of one or two share if their pickups are at most ``max_wait``
    apart.  In a run of pickups that follow each other that closely, pairing
    neighbours leaves at most one alone, which no other pairing can better.
    Runs are formed per route and day and then joined across midnight; as they
    lie more than ``max_wait`` apart, their number is bounded by time, not by
    the number of trips.
    """
    trips = processed.where(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
    small = trips.where("passenger_count IN (1, 2)").select(*ROUTE, F.col(PICKUP).alias("start"), F.col(PICKUP).alias("end"), F.lit(1).cast("bigint").alias("n"))

    def joined(runs: DataFrame, *group: Column | str) -> DataFrame:
        """Runs that follow each other closely, within each group, as one."""
        order = Window.partitionBy(*group).orderBy("start", "end")
        apart = F.coalesce(F.col("start") - F.lag("end").over(order) > F.lit(max_wait), F.lit(True))
        numbered = runs.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
        return numbered.groupBy(*group, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"))

    daily = joined(small.withColumn("day", F.to_date("start")), *ROUTE, "day").drop("run", "day")
    saved = joined(daily, *ROUTE).groupBy(ROUTE[0]).agg(F.sum(F.floor(F.col("n") / 2)).alias("saved"))
    totals = trips.groupBy(ROUTE[0]).agg(F.count("*").alias("total_rides"))
    both = totals.join(saved, ROUTE[0], "left").withColumn("saved_rides", F.coalesce("saved", F.lit(0)).cast("bigint"))
    return both.select(ROUTE[0], "total_rides", "saved_rides", (F.col("saved_rides") / F.col("total_rides")).alias("saved_share"))
