"""The fetch log of source files, and how the raw layer compares with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.aggregates import count_where
from cabflow.schema import DROPOFF, PICKUP, SOURCE_FILE, TRIP_KEY

_OK = 200


def latest_file_offers(fetches: DataFrame) -> DataFrame:
    """Per file name, its latest successful fetch, else its latest attempt.

    "Latest" is by ``fetched_at`` then the larger ``fetch_id``; a successful
    attempt always beats a failed one.  One grouped aggregate picks the winning
    attempt with ``max_by`` and counts attempts, so a file fetched many times
    never gathers its attempts in one place.
    """
    ok = F.col("http_status") == F.lit(_OK)
    rank = F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), F.col("fetched_at"), F.col("fetch_id"))
    pick = F.struct("period_year", "period_month", "fetch_id", "fetched_at", "http_status", "size_bytes", "codec")
    return (
        fetches.groupBy("file_name")
        .agg(
            F.max_by(pick, rank).alias("a"),
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.coalesce(ok, F.lit(False))).alias("ok"),
        )
        .select("file_name", "a.*", "attempts", "ok")
    )


def latest_successful_fetch(fetches: DataFrame) -> DataFrame:
    """Per file name with any status-200 attempt: the latest such attempt."""
    return latest_file_offers(fetches).where(F.col("ok"))


# Files are judged against this codec unless told otherwise.
DEFAULT_CODEC = "snappy"


def raw_layer_reconciliation(fetches: DataFrame, listing: DataFrame, codec: str = DEFAULT_CODEC) -> DataFrame:
    """Compare successfully fetched files with the raw layer, by exact file name.

    ``state`` is the first that applies of: missing (fetched, not in the raw
    layer), extra (in the raw layer only, such as copy leftovers), partial
    (smaller than fetched), needs_recompress (codec other than ``codec``, or
    unknown), ok.
    """
    src = latest_successful_fetch(fetches).select("file_name", F.col("size_bytes").alias("source_bytes"))
    raw = listing.select("file_name", F.col("size_bytes").alias("raw_bytes"), F.col("codec").alias("raw_codec"))
    in_src = F.col("in_src").isNotNull()
    in_raw = F.col("in_raw").isNotNull()
    both = (
        src.withColumn("in_src", F.lit(True))
        .join(raw.withColumn("in_raw", F.lit(True)), "file_name", "full_outer")
    )
    state = (
        F.when(in_src & ~in_raw, "missing")
        .when(in_raw & ~in_src, "extra")
        .when(F.col("raw_bytes") < F.col("source_bytes"), "partial")
        .when(F.col("raw_codec").isNull() | (F.lower("raw_codec") != F.lit(codec.lower())), "needs_recompress")
        .otherwise("ok")
    )
    return both.select("file_name", "source_bytes", "raw_bytes", "raw_codec", state.alias("state"))


def file_periods(fetches: DataFrame) -> DataFrame:
    """The month each source file covers, one row per file name."""
    return fetches.groupBy("file_name").agg(
        F.min("period_year").alias("period_year"), F.min("period_month").alias("period_month")
    )


def late_rows_by_source_file(trips: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per source file: rows before, inside and after the month it covers.

    Trips are first reduced to one row per (file, pickup year, pickup month)
    with counts and extremes, so the join with the file periods only sees a
    handful of rows per file, never the trips themselves.
    """
    by_month = trips.groupBy(
        F.col(SOURCE_FILE), F.year(PICKUP).alias("y"), F.month(PICKUP).alias("m")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(PICKUP).alias("lo"),
        F.max(PICKUP).alias("hi"),
    )
    periods = file_periods(fetches).withColumnRenamed("file_name", SOURCE_FILE)
    j = by_month.join(periods, SOURCE_FILE, "left")
    ym = F.col("y") * 12 + F.col("m")
    period = F.col("period_year") * 12 + F.col("period_month")
    n = F.col("n")
    return j.groupBy(SOURCE_FILE).agg(
        F.first("period_year", ignorenulls=True).cast("int").alias("period_year"),
        F.first("period_month", ignorenulls=True).cast("int").alias("period_month"),
        F.sum(n).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(ym == period, n)), F.lit(0)).cast("bigint").alias("in_period"),
        F.coalesce(F.sum(F.when(ym < period, n)), F.lit(0)).cast("bigint").alias("earlier"),
        F.coalesce(F.sum(F.when(ym > period, n)), F.lit(0)).cast("bigint").alias("later"),
        F.coalesce(F.sum(F.when(F.col("y").isNull(), n)), F.lit(0)).cast("bigint").alias("null_pickup"),
        F.min("lo").alias("earliest_pickup"),
        F.max("hi").alias("latest_pickup"),
    )


def monthly_quality_scorecard(trips: DataFrame, fetches: DataFrame, processed: DataFrame) -> DataFrame:
    """Per source-file month: raw rows, the four checks, surplus repeated keys and kept rows.

    Each trip takes its file's month through a join with the file periods (one
    row per file; Spark broadcasts it when its measured size is small and
    shuffles otherwise).  Distinct keys are counted per month in the same
    aggregate; kept rows come from the processed trips by their source file.
    """
    periods = file_periods(fetches).withColumnRenamed("file_name", SOURCE_FILE)
    t = trips.join(periods, SOURCE_FILE, "inner")
    raw = t.groupBy("period_year", "period_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_where(F.col("trip_distance") <= 0).alias("nonpositive_distance"),
        count_where(F.col("fare_amount") < 0).alias("negative_fare"),
        count_where(F.col("passenger_count").isNull() | (F.col("passenger_count") == 0)).alias("missing_passengers"),
        count_where(F.col(DROPOFF) < F.col(PICKUP)).alias("reversed_interval"),
        F.count_distinct(F.struct(*TRIP_KEY)).alias("distinct_keys"),
    )
    kept = (
        processed.join(periods, SOURCE_FILE, "inner")
        .groupBy("period_year", "period_month")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    return raw.join(kept, ["period_year", "period_month"], "left").select(
        F.col("period_year").cast("int"),
        F.col("period_month").cast("int"),
        F.col("raw_rows").cast("bigint"),
        "nonpositive_distance",
        "negative_fare",
        "missing_passengers",
        "reversed_interval",
        (F.col("raw_rows") - F.col("distinct_keys")).cast("bigint").alias("duplicated_rows"),
        F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint").alias("kept_rows"),
    )
