"""Reports on demand and fleet use over processed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.aggregates import count_where, sum_2dp
from cabflow.schema import DROPOFF, PICKUP, PICKUP_MONTH, PICKUP_YEAR


def peak_trips_under_way(processed: DataFrame) -> DataFrame:
    """Per pickup date: the most trips under way at one instant, and the first instant with that many.

    A trip counts from its pickup up to, not including, its drop-off.  Starts
    and ends are summed per instant, running totals are formed within each
    hour and then over the hours, so no task holds more than an hour's
    instants or one row per hour of the calendar.
    """
    midnight = F.to_date(PICKUP).cast("timestamp_ntz")
    changes = F.array(
        F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
        F.struct(midnight.alias("at"), F.lit(0).alias("change"), F.lit(0).alias("begun")),
    )
    instants = (
        processed.select(F.inline(changes)).groupBy("at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
        .withColumn("day", F.to_date("at")).withColumn("hour", F.hour("at"))
    )
    hours = instants.groupBy("day", "hour").agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("day", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("day", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.withColumn("inner", F.sum("change").over(so_far)).join(carried, ["day", "hour"])
    first = F.min(F.struct((-F.col("carried") - F.col("inner")).alias("below"), "at"))
    peaks = running.groupBy("day").agg(first.alias("peak"), F.sum("begun").alias("begun")).where("begun > 0")
    return peaks.select(F.col("day").alias("pickup_date"), (-F.col("peak.below")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def zone_taxi_balance(processed: DataFrame) -> DataFrame:
    """Per zone and hour of day: taxis leaving and arriving, the difference, and its running total over the day.

    Every zone seen on either side has all 24 hours.
    """
    sides = F.array(
        F.struct(F.col("PULocationID").alias("zone"), F.hour(PICKUP).alias("hour"), F.lit(1).alias("out")),
        F.struct(F.col("DOLocationID").alias("zone"), F.hour(DROPOFF).alias("hour"), F.lit(0).alias("out")),
    )
    moves = processed.select(F.inline(sides)).where("zone IS NOT NULL").groupBy("zone", "hour").agg(
        F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals")
    )
    by_hour = moves.groupBy("zone").agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("departures", "arrivals")))).alias("seen"))
    every = by_hour.select("zone", "seen", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    found = F.try_element_at("seen", F.col("hour"))
    full = every.select(
        "zone", "hour", F.coalesce(found["departures"], F.lit(0)).alias("departures"), F.coalesce(found["arrivals"], F.lit(0)).alias("arrivals")
    ).withColumn("net", F.col("arrivals") - F.col("departures"))
    so_far = Window.partitionBy("zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.withColumn("running_net", F.sum("net").over(so_far))


def zone_demand_anomalies(processed: DataFrame, year: int = 2025, weeks: int = 8, spread: float = 3.0) -> DataFrame:
    """Zones and dates whose pickups were far from the median of the same weekday in the ``weeks`` before.

    Far is more than ``spread`` times the square root of that median, or of 1
    if it is lower.  Dates without trips count as 0; dates without ``weeks``
    earlier weeks in the year are not judged.
    """
    days = processed.where((F.col(PICKUP_YEAR) == year) & F.col("PULocationID").isNotNull()).groupBy(
        "PULocationID", F.to_date(PICKUP).alias("pickup_date")
    ).agg(F.count("*").alias("pickups"))
    calendar = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    dates = days.select("PULocationID").distinct().withColumn("pickup_date", F.explode(calendar))
    full = dates.join(days, ["PULocationID", "pickup_date"], "left").withColumn("pickups", F.coalesce("pickups", F.lit(0)))
    in_order = Window.partitionBy("PULocationID").orderBy("pickup_date")
    before = F.sort_array(F.array(*[F.lag("pickups", 7 * k).over(in_order) for k in range(1, weeks + 1)]))
    middle = (F.get("before", F.lit((weeks - 1) // 2)) + F.get("before", F.lit(weeks // 2))) / 2
    judged = full.withColumn("before", before).where(~F.array_contains(F.transform("before", F.isnull), True)).withColumn("usual", middle)
    gap = F.col("pickups") - F.col("usual")
    # Squares compare exactly, as all counts and medians are multiples of a half.
    return judged.where(gap * gap > spread * spread * F.greatest("usual", F.lit(1.0))).select(
        "PULocationID", "pickup_date", "pickups", "usual", F.when(gap > 0, "high").otherwise("low").alias("direction")
    )


def year_over_year_revenue(processed: DataFrame, year: int = 2025) -> DataFrame:
    """Per calendar month: rides and revenue of the year and of the year before, and the relative changes.

    A change is NULL where the earlier value is 0.
    """
    now, before = F.col(PICKUP_YEAR) == year, F.col(PICKUP_YEAR) == year - 1

    def amount(which):
        return F.coalesce(sum_2dp(F.when(which, F.col("total_amount"))), F.lit(0.0))

    months = processed.where(now | before).groupBy(PICKUP_MONTH).agg(
        count_where(now).alias("total_rides"), count_where(before).alias("previous_rides"),
        amount(now).alias("total_amount"), amount(before).alias("previous_amount"),
    )

    def change(new: str, old: str):
        return F.try_divide(F.col(new) - F.col(old), F.col(old).cast("double"))

    return months.select(
        PICKUP_MONTH, "total_rides", "previous_rides", change("total_rides", "previous_rides").alias("rides_change"),
        "total_amount", "previous_amount", change("total_amount", "previous_amount").alias("amount_change"),
    )
