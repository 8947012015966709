"""Grouped business reports over processed trips.

Each report is one grouped aggregate, so Spark combines partial results on
the map side and shuffles only one row per group and task.  Averages and sums
are rounded half up to 2 places on their decimal value; counts are bigint;
groups without trips do not appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.aggregates import avg_2dp, sum_2dp
from cabflow.functions.columns import distance_band, pickup_hour, round_half_up
from cabflow.functions.rules import AS_CODED, RulePreset, preset
from cabflow.schema import DURATION, PICKUP, PICKUP_MONTH, PICKUP_YEAR, TIME_OF_DAY, TRIP_KEY



def _ordered_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by its domain (hours, bands, parts of
    day, months, days, zones) in one partition.  A global sort would first run
    a sampling job to pick range boundaries, which costs more than sorting a
    few hundred rows in one task."""
    return df.repartition(1).sortWithinPartitions(*order)


def _rows():
    return F.count(F.lit(1))


def _fare_per_mile():
    # A zero distance gives NULL, which the mean leaves out; NaN propagates.
    return F.try_divide(F.col("fare_amount"), F.nullif(F.col("trip_distance"), F.lit(0.0)))


def rides_by_time_of_day(processed: DataFrame) -> DataFrame:
    """Rides, mean fare and mean distance per part of the day, busiest first."""
    return _ordered_small(
        processed.groupBy(TIME_OF_DAY)
        .agg(
            _rows().alias("total_rides"),
            avg_2dp("fare_amount").alias("avg_amount"),
            avg_2dp("trip_distance").alias("avg_distance"),
        ),
        F.desc("total_rides"), TIME_OF_DAY,
    )


def rides_by_hour(processed: DataFrame) -> DataFrame:
    """Rides per pickup hour of day (wall clock), in hour order."""
    return _ordered_small(
        processed.groupBy(pickup_hour().alias("pickup_hour"))
        .agg(_rows().alias("total_rides")),
        "pickup_hour",
    )


def pickups_by_zone(processed: DataFrame) -> DataFrame:
    """Pickups per pickup zone, busiest first, every zone listed (NULL too)."""
    return _ordered_small(
        processed.groupBy("PULocationID")
        .agg(_rows().alias("total_pickups")),
        F.desc("total_pickups"), F.asc_nulls_last("PULocationID"),
    )


def rides_by_distance_band(processed: DataFrame) -> DataFrame:
    """Per distance band: rides, mean duration, mean fare and mean per-trip fare
    per mile (a mean of ratios, not a ratio of sums), busiest band first."""
    return _ordered_small(
        processed.groupBy(distance_band("trip_distance").alias("distance_range"))
        .agg(
            _rows().alias("total_rides"),
            avg_2dp(DURATION).alias("avg_trip_duration"),
            avg_2dp("fare_amount").alias("avg_amount"),
            avg_2dp(_fare_per_mile()).alias("avg_amount_by_mile"),
        ),
        F.desc("total_rides"), "distance_range",
    )


def monthly_revenue(processed: DataFrame, year: int = 2025) -> DataFrame:
    """Rides, revenue and mean revenue (of ``total_amount``) per month of a year.

    The filter is on the partition column, so over the published layer only
    that year's directories are read.
    """
    return _ordered_small(
        processed.where(F.col(PICKUP_YEAR) == F.lit(year))
        .groupBy(PICKUP_MONTH)
        .agg(
            _rows().alias("total_rides"),
            sum_2dp("total_amount").alias("total_amount"),
            avg_2dp("total_amount").alias("avg_amount"),
        ),
        PICKUP_MONTH,
    )


def daily_revenue(processed: DataFrame) -> DataFrame:
    """Rides, revenue and mean revenue per pickup calendar date, any year."""
    return _ordered_small(
        processed.groupBy(F.to_date(F.col(PICKUP)).alias("pickup_date"))
        .agg(
            _rows().alias("total_rides"),
            sum_2dp("total_amount").alias("total_amount"),
            avg_2dp("total_amount").alias("avg_amount"),
        ),
        "pickup_date",
    )


def zone_hour_demand(processed: DataFrame) -> DataFrame:
    """Pickups per pickup zone and hour of day."""
    return processed.groupBy("PULocationID", pickup_hour().alias("pickup_hour")).agg(
        _rows().alias("total_pickups")
    )


def od_zone_pairs(processed: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per ordered pickup-dropoff zone pair."""
    return processed.groupBy("PULocationID", "DOLocationID").agg(
        _rows().alias("total_rides"),
        avg_2dp("fare_amount").alias("avg_amount"),
        avg_2dp("trip_distance").alias("avg_distance"),
    )


def fare_per_mile_by_zone(processed: DataFrame) -> DataFrame:
    """Rides and mean per-trip fare per mile for each pickup zone."""
    return processed.groupBy("PULocationID").agg(
        _rows().alias("total_rides"),
        avg_2dp(_fare_per_mile()).alias("avg_amount_by_mile"),
    )


def top_pickup_zones_by_time_of_day(processed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones per part of day; ties go to the smaller zone.

    Counting first shrinks the input to one row per (part of day, zone), so
    the ranking window sorts at most four times the number of zones.
    """
    counts = (
        processed.where(F.col("PULocationID").isNotNull())
        .groupBy(TIME_OF_DAY, "PULocationID")
        .agg(_rows().alias("total_pickups"))
    )
    w = Window.partitionBy(TIME_OF_DAY).orderBy(F.desc("total_pickups"), F.asc("PULocationID"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(TIME_OF_DAY, F.col("rank").cast("int"), "PULocationID", "total_pickups")
    )


def trip_distance_band(processed: DataFrame) -> DataFrame:
    """Each processed trip's key, distance and distance band."""
    return processed.select(*TRIP_KEY, "trip_distance", distance_band("trip_distance").alias("distance_range"))


def rides_by_pickup_year(raw: DataFrame, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Raw rows and processed trips per pickup year, stray years included.

    Processed trips per year are the distinct valid keys of that year (the key
    holds the pickup, so each key lies in one year); both counts come from one
    aggregate over the raw rows, without materialising the processed layer.
    """
    p = preset(rules)
    return _ordered_small(
        raw.where(F.col(PICKUP).isNotNull())
        .groupBy(F.year(PICKUP).cast("int").alias(PICKUP_YEAR))
        .agg(
            _rows().alias("raw_rows"),
            F.count_distinct(F.when(p.valid(), F.struct(*p.key))).alias("processed_rows"),
        ),
        PICKUP_YEAR,
    )


def analytical_reports(processed: DataFrame, year: int = 2025) -> dict[str, DataFrame]:
    """The five business reports over one processed table."""
    return {
        "rides_by_time_of_day": rides_by_time_of_day(processed),
        "rides_by_hour": rides_by_hour(processed),
        "pickups_by_zone": pickups_by_zone(processed),
        "rides_by_distance_band": rides_by_distance_band(processed),
        "monthly_revenue": monthly_revenue(processed, year),
    }


def _partial(name: str, value) -> list:
    """Count and sum of the non-NULL values, which groups of groups can add up."""
    return [F.count(value).alias(f"n_{name}"), F.sum(value).alias(f"sum_{name}")]


def _total_mean(name: str):
    return round_half_up(F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")), 2)


def analytical_reports_long(processed: DataFrame, year: int = 2025) -> DataFrame:
    """The five reports computed in one pass over the trips, as long rows.

    Trips are first reduced to counts and sums per hour, zone, distance band
    and month, a table whose size the calendar and the zone map bound.  Only
    that table is rolled up five times.  Output: ``report``, ``group_key`` (the group's label as text),
    ``total_rides``, ``avg_amount`` (mean fare, or mean total for the monthly
    report), ``avg_distance``, ``avg_trip_duration``, ``avg_amount_by_mile`` and
    ``total_amount`` (revenue, monthly report only); columns a report does not
    define are NULL.
    """
    in_year = F.coalesce(F.col(PICKUP_YEAR) == F.lit(year), F.lit(False))
    partial = processed.groupBy(
        F.col(TIME_OF_DAY).alias("g_tod"), pickup_hour().alias("g_hour"), F.col("PULocationID").alias("g_zone"),
        distance_band("trip_distance").alias("g_band"), F.when(in_year, F.col(PICKUP_MONTH)).alias("g_month"), in_year.alias("in_year"),
    ).agg(
        _rows().alias("rides"),
        *_partial("fare", F.col("fare_amount")), *_partial("distance", F.col("trip_distance")),
        *_partial("duration", F.col(DURATION)), *_partial("fpm", _fare_per_mile()), *_partial("total", F.col("total_amount")),
    )
    of_year = F.col("in_year")
    revenue, paid = F.sum(F.when(of_year, F.col("sum_total"))), F.sum(F.when(of_year, F.col("n_total")))
    grouped = (
        partial.groupingSets(
            [["g_tod"], ["g_hour"], ["g_zone"], ["g_band"], ["g_month"]],
            "g_tod", "g_hour", "g_zone", "g_band", "g_month",
        )
        .agg(
            F.grouping_id().alias("gid"),
            F.sum("rides").alias("total_rides"),
            F.coalesce(F.sum(F.when(of_year, F.col("rides"))), F.lit(0)).alias("year_rides"),
            _total_mean("fare").alias("avg_fare"),
            _total_mean("distance").alias("avg_distance"),
            _total_mean("duration").alias("avg_trip_duration"),
            _total_mean("fpm").alias("avg_amount_by_mile"),
            round_half_up(revenue, 2).alias("total_amount"),
            round_half_up(F.try_divide(revenue, paid), 2).alias("avg_total"),
        )
    )
    # grouping_id bits follow the column order: the grouped column's bit is 0.
    report = (
        F.when(F.col("gid") == 15, "rides_by_time_of_day")
        .when(F.col("gid") == 23, "rides_by_hour")
        .when(F.col("gid") == 27, "pickups_by_zone")
        .when(F.col("gid") == 29, "rides_by_distance_band")
        .when(F.col("gid") == 30, "monthly_revenue")
    )
    key = F.coalesce(
        F.col("g_tod"), F.col("g_hour").cast("string"), F.col("g_zone").cast("string"),
        F.col("g_band"), F.col("g_month").cast("string"),
    )
    is_month = F.col("gid") == 30
    return grouped.where(~is_month | F.col("g_month").isNotNull()).select(
        report.alias("report"),
        key.alias("group_key"),
        F.when(is_month, F.col("year_rides")).otherwise(F.col("total_rides")).alias("total_rides"),
        F.when(is_month, F.col("avg_total")).otherwise(F.col("avg_fare")).alias("avg_amount"),
        F.when(F.col("gid") == 15, F.col("avg_distance")).alias("avg_distance"),
        F.when(F.col("gid") == 29, F.col("avg_trip_duration")).alias("avg_trip_duration"),
        F.when(F.col("gid") == 29, F.col("avg_amount_by_mile")).alias("avg_amount_by_mile"),
        F.when(is_month, F.col("total_amount")).alias("total_amount"),
    )


def payment_mix_by_month(processed: DataFrame) -> DataFrame:
    """Per pickup month and payment type: rides, revenue, mean tip and the share
    of the month's rides.

    The share divides by the month's total over its few payment-type rows,
    a window over already aggregated rows (at most a handful per month).
    """
    counts = processed.groupBy(PICKUP_YEAR, PICKUP_MONTH, "payment_type").agg(
        _rows().alias("total_rides"),
        sum_2dp("total_amount").alias("total_amount"),
        avg_2dp("tip_amount").alias("avg_tip"),
    )
    month = Window.partitionBy(PICKUP_YEAR, PICKUP_MONTH)
    counts = counts.withColumn(
        "ride_share", round_half_up(F.col("total_rides") / F.sum("total_rides").over(month), 4)
    )
    return _ordered_small(counts, PICKUP_YEAR, PICKUP_MONTH, F.asc_nulls_last("payment_type"))
