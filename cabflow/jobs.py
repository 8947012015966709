"""Runnable jobs: each takes a Spark session and the folder holding the lake's
input tables (one Parquet file or folder per table, named ``<table>.parquet``)
and returns its result as a DataFrame.

Jobs that publish data write under the session's shared work folder
(``spark.checkpoint.dir``), into a fresh folder per run, and return what they
wrote, read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.rules import AS_CODED, AS_DOCUMENTED
from cabflow.operators import clean as C
from cabflow.operators import fleet as FT
from cabflow.operators import graph as GR
from cabflow.operators import models as MD
from cabflow.operators import profile as P
from cabflow.operators import reports as R
from cabflow.operators import routes as RT
from cabflow.operators import stats as ST
from cabflow.operators.enrich import enrich
from cabflow.plans import closing, lake
from cabflow.plans.processed import multi_year_processed as _multi_year
from cabflow.plans.processed import publish_processed, publish_with_quarantine
from cabflow.plans.processed import raw_to_processed as _processed
from cabflow.plans.settlement import settle_reversed
from cabflow.plans.withdrawal import withdraw_files
from cabflow.schema import RAW_SCHEMA, RAW_WITH_SOURCE, ROW_ORDER
from cabflow.sources import catalog as CT
from cabflow.sources import fetch_log as FL
from cabflow.sources import landing as LD
from cabflow.sources.dataset import read_processed, write_partitioned
from cabflow.sources.layout import fresh_dir, work_root
from cabflow.sources.trips import (
    drop_row_order,
    merge_legacy,
    read_trip_table,
    scan_raw_trips as _scan,
    with_row_order,
)


def table(data_dir: str, name: str) -> str:
    """Path of an input table inside the data folder."""
    return posixpath.join(data_dir, f"{name}.parquet")


def raw_trips(spark: SparkSession, data_dir: str, name: str = "trip_records", part: int = 0) -> DataFrame:
    """Raw trips under the declared schema, with the hidden table-order column."""
    df = spark.read.schema(RAW_SCHEMA).parquet(table(data_dir, name))
    return with_row_order(df, part).select(*RAW_WITH_SOURCE, ROW_ORDER)


def processed_trips(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The processed layer of the raw trips, computed lazily (not written).

    ``columns`` names the raw columns a job reads, so that only those (with
    the key and rule columns) are scanned and shuffled.
    """
    return _processed(raw_trips(spark, data_dir), columns=columns)


def _visible(df: DataFrame) -> DataFrame:
    return drop_row_order(df)


# ---------------------------------------------------------------- scanning


def scan_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip under the declared schema; files of other types are refused."""
    return _visible(_scan(spark, table(data_dir, "trip_records")))


# ---------------------------------------------------------------- cleaning


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips passing the four validity rules, unchanged."""
    return _visible(C.filter_valid(raw_trips(spark, data_dir), AS_CODED))


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid row per five-column trip key, the first in table order."""
    return _visible(C.clean(raw_trips(spark, data_dir), AS_CODED))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with duration, part of day, pickup year and month; nothing filtered."""
    return _visible(enrich(raw_trips(spark, data_dir)))


def raw_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed layer (coded rules) and return it as written."""
    out = fresh_dir(spark, "processed")
    return publish_processed(raw_trips(spark, data_dir), out, AS_CODED).data


def raw_to_processed_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the processed layer under the documented rules and return it."""
    out = fresh_dir(spark, "processed-documented")
    return publish_processed(raw_trips(spark, data_dir), out, AS_DOCUMENTED).data


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and removed rows under both rule presets."""
    return C.cleaning_audit(raw_trips(spark, data_dir))


def filter_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each coded rule rejects, alone and in total."""
    return C.filter_rule_breakdown(raw_trips(spark, data_dir), AS_CODED)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish kept rows and, apart, rejected rows with reasons; return the rejected rows."""
    root = fresh_dir(spark, "quarantine")
    _, rejected = publish_with_quarantine(
        raw_trips(spark, data_dir), posixpath.join(root, "processed"), posixpath.join(root, "quarantine")
    )
    return rejected


def rule_preset_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows kept by one preset and not the other, by cause."""
    return C.rule_preset_difference(raw_trips(spark, data_dir))


def vendor_conflict_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips reported under more than one vendor."""
    return C.vendor_conflict_duplicates(raw_trips(spark, data_dir))


# ---------------------------------------------------------------- profiling


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw layer's schema as rows."""
    return P.schema_report(spark.read.parquet(table(data_dir, "trip_records")))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.row_count(spark.read.parquet(table(data_dir, "trip_records")))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_counts(spark.read.parquet(table(data_dir, "trip_records")))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(spark.read.parquet(table(data_dir, "trip_records")))


def describe_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_rounded(spark.read.parquet(table(data_dir, "trip_records")))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quality_checks(spark.read.parquet(table(data_dir, "trip_records")))


def distinct_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_keys(spark.read.parquet(table(data_dir, "trip_records")))


def duplicate_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_count(spark.read.parquet(table(data_dir, "trip_records")))


def select_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wanted measures that exist, exact case, in the older-layout table."""
    return P.select_existing(spark.read.parquet(table(data_dir, "legacy_trip_records")))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole raw profile as long rows; prints the raw schema first."""
    df = spark.read.parquet(table(data_dir, "trip_records"))
    print(df.schema.treeString())
    return P.raw_profile(df)


def profile_processed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_processed_layer(processed_trips(spark, data_dir, ["tip_amount", "total_amount"]))


# ---------------------------------------------------------------- reports


def rides_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rides_by_time_of_day(processed_trips(spark, data_dir, ["fare_amount"]))


def rides_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rides_by_hour(processed_trips(spark, data_dir, []))


def pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pickups_by_zone(processed_trips(spark, data_dir, []))


def rides_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rides_by_distance_band(processed_trips(spark, data_dir, []))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_revenue(processed_trips(spark, data_dir, ["total_amount"]), 2025)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_revenue(processed_trips(spark, data_dir, ["total_amount"]))


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zone_hour_demand(processed_trips(spark, data_dir, []))


def od_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.od_zone_pairs(processed_trips(spark, data_dir, []))


def fare_per_mile_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fare_per_mile_by_zone(processed_trips(spark, data_dir, []))


def top_pickup_zones_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_pickup_zones_by_time_of_day(processed_trips(spark, data_dir, []), 10)


def trip_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_distance_band(processed_trips(spark, data_dir, []))


def rides_by_pickup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rides_by_pickup_year(raw_trips(spark, data_dir))




# ---------------------------------------------------------------- fetch log and raw layer


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table(data_dir, name))


def latest_file_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, its latest successful fetch, else its latest attempt."""
    return FL.latest_file_offers(_read(spark, data_dir, "source_files"))


def raw_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched files against the raw layer: missing, extra, partial, not recompressed."""
    return FL.raw_layer_reconciliation(_read(spark, data_dir, "source_files"), _read(spark, data_dir, "raw_listing"))


def late_rows_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, rows before, inside and after its month."""
    return FL.late_rows_by_source_file(raw_trips(spark, data_dir), _read(spark, data_dir, "source_files"))


def monthly_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source-file month: rows, checks, surplus repeated keys, kept rows."""
    raw = raw_trips(spark, data_dir)
    return FL.monthly_quality_scorecard(
        raw, _read(spark, data_dir, "source_files"), _processed(raw, columns=["source_file"])
    )


def land_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the 2025 source files not yet in the raw layer; per-file status and rows."""
    raw_root = fresh_dir(spark, "raw")
    result = LD.land_new_files(
        _read(spark, data_dir, "source_files"),
        _read(spark, data_dir, "raw_listing"),
        raw_trips(spark, data_dir),
        raw_root,
        year=2025,
    )
    return result.statuses


def run_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the year's files, publish the processed layer and write the reports, all under ``lake`` in the shared work folder.

    Raises :class:`LandingFailed`, after the reports are written, if a file
    never arrived.  A second run lands nothing and writes the same reports.
    """
    root = posixpath.join(work_root(spark), "cabflow", "lake")
    folders = [posixpath.join(root, name) for name in ("raw", "processed", "reports")]
    landed_before = spark.createDataFrame([], "file_name string")  # the raw layer's own folders tell
    run = lake.run_lake(spark, _read(spark, data_dir, "source_files"), landed_before, raw_trips(spark, data_dir), *folders)
    return run.reports["monthly_revenue"]


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-layer files per month of 2025 and how many months have one."""
    return LD.landing_inventory(_read(spark, data_dir, "raw_listing"), 2025)


def codec_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw-layer file's codec and whether it must become snappy."""
    return LD.codec_audit(_read(spark, data_dir, "raw_listing"), "snappy")


def recompress_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite non-snappy raw files of both layouts into a new folder; per-path action and rows."""
    contents = {name: read_trip_table(spark, table(data_dir, name)) for name in ("trip_records", "legacy_trip_records")}
    return LD.recompress(_read(spark, data_dir, "raw_listing"), contents, fresh_dir(spark, "recompressed"), "snappy")


# ---------------------------------------------------------------- processed layer and catalog


def write_partitioned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed trips by pickup year and month and read them back."""
    root = fresh_dir(spark, "processed")
    write_partitioned(_processed(raw_trips(spark, data_dir)), root)
    return read_processed(spark, root)


def _published_table(spark: SparkSession, data_dir: str) -> str:
    """Write the processed layer to a fresh folder and register it under a fresh name."""
    root = fresh_dir(spark, "processed_trips")
    write_partitioned(_processed(raw_trips(spark, data_dir)), root)
    name = f"processed_trips_{posixpath.basename(root).rsplit('-', 1)[-1]}"
    CT.register_table(spark, name, root)
    CT.sync_partitions(spark, name)
    return name


def register_trip_table(spark: SparkSession, data_dir: str, name: str = "processed_trips") -> DataFrame:
    """Publish the processed layer as the external partitioned table ``name``; list its partitions.

    A table that exists is pointed at the new files; the old ones stay where they are.
    """
    root = fresh_dir(spark, "processed_trips")
    write_partitioned(_processed(raw_trips(spark, data_dir)), root)
    CT.point_table(spark, name, root)
    CT.register_table(spark, name, root)
    CT.sync_partitions(spark, name)
    return CT.list_partitions(spark, name)


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions the catalog holds for the processed table after registration."""
    return CT.list_partitions(spark, _published_table(spark, data_dir))


def scan_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips of pickup year 2025, read through the partition columns."""
    return CT.scan_period(spark, _published_table(spark, data_dir), 2025)


def analytical_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reports over the published table in one pass, as long rows."""
    return R.analytical_reports_long(spark.table(_published_table(spark, data_dir)), 2025)


# ---------------------------------------------------------------- older layout


def merge_legacy_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 and 2024 (older layout) trips as one table under the current schema."""
    current = read_trip_table(spark, table(data_dir, "trip_records"), part=0)
    legacy = read_trip_table(spark, table(data_dir, "legacy_trip_records"), part=1)
    return _visible(merge_legacy(current, legacy))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column differences between the 2025 and 2024 trip tables."""
    return P.schema_drift(_read(spark, data_dir, "trip_records"), _read(spark, data_dir, "legacy_trip_records"))


def multi_year_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both years cleaned, deduplicated and enriched into one written layer."""
    current = read_trip_table(spark, table(data_dir, "trip_records"), part=0)
    legacy = read_trip_table(spark, table(data_dir, "legacy_trip_records"), part=1)
    root = fresh_dir(spark, "processed-multi-year")
    write_partitioned(_multi_year(current, legacy), root)
    return read_processed(spark, root)


# ---------------------------------------------------------------- statistics


def approx_distinct_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trip keys of the raw layer (2% relative standard error)."""
    return ST.approx_distinct_keys(raw_trips(spark, data_dir), rsd=0.02)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentiles of fare, distance, duration and total."""
    return ST.approx_quantiles(processed_trips(spark, data_dir, ["total_amount"]))


def approx_zone_hour_median_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and approximate median fare per pickup zone and hour."""
    return ST.zone_hour_median_fare(processed_trips(spark, data_dir, []))


def stratified_month_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of processed trips, the same rate in every month."""
    return ST.bernoulli_sample(processed_trips(spark, data_dir), 0.01, seed=42)


def fare_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fare on distance and duration over plausible processed trips."""
    return ST.fare_linear_model(processed_trips(spark, data_dir, []))


def fare_per_mile_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile after trimming beyond three standard deviations until stable."""
    from cabflow.sources.layout import work_root

    work_root(spark)
    values = ST.fare_per_mile(processed_trips(spark, data_dir, [])).checkpoint()
    return ST.sigma_clip(values, "x", 3.0)


def total_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose total differs from the sum of its parts by over half a cent."""
    return ST.total_amount_mismatch(raw_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone importance as the stationary visit share of a random rider."""
    from cabflow.sources.layout import work_root

    work_root(spark)
    return GR.zone_flow_rank(processed_trips(spark, data_dir, []))


# ---------------------------------------------------------------- corrections and routes


def withdraw_source_files(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 3) -> DataFrame:
    """Withdraw a month's source files from the published layer; the months that lose trips, before and after."""
    raw, name = raw_trips(spark, data_dir), _published_table(spark, data_dir)
    of_month = (F.col("period_year") == year) & (F.col("period_month") == month)
    return withdraw_files(raw, _read(spark, data_dir, "source_files").where(of_month), CT.table_location(spark, name), table=name)


def settle_reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue without trips whose charge was reversed, and reversals that match no trip."""
    root = fresh_dir(spark, "settled")
    return settle_reversed(raw_trips(spark, data_dir), posixpath.join(root, "trips"), posixpath.join(root, "unmatched"))


def overcharged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that cost more than three times what their route usually does."""
    return RT.overcharged_trips(processed_trips(spark, data_dir, []))


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi rides each pickup zone could save if riders on a route shared."""
    return RT.shared_ride_potential(_processed(raw_trips(spark, data_dir), AS_DOCUMENTED, columns=[]))


# ---------------------------------------------------------------- single operators


def scan_parquet_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All files of the raw trip table read as one table, schema inferred from the files."""
    return spark.read.parquet(table(data_dir, "trip_records"))


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published processed table queried by name in SQL."""
    name = _published_table(spark, data_dir)
    return spark.sql(f"SELECT * FROM {name}")


def check_nonpositive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.single_check(_read(spark, data_dir, "trip_records"), "nonpositive_distance")


def check_negative_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.single_check(_read(spark, data_dir, "trip_records"), "negative_fare")


def check_missing_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.single_check(_read(spark, data_dir, "trip_records"), "missing_passengers")


def check_reversed_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.single_check(_read(spark, data_dir, "trip_records"), "reversed_interval")


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a positive distance (NULL dropped, NaN kept)."""
    return _visible(C.filter_rule(raw_trips(spark, data_dir), "distance"))


def filter_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a positive fare."""
    return _visible(C.filter_rule(raw_trips(spark, data_dir), "fare"))


def filter_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips that end strictly after they start."""
    return _visible(C.filter_rule(raw_trips(spark, data_dir), "time_order"))


def filter_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose passenger count is present and not zero."""
    return _visible(C.filter_rule(raw_trips(spark, data_dir), "passengers"))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's key and its duration in minutes."""
    from cabflow.functions.columns import trip_duration_minutes
    from cabflow.schema import TRIP_KEY

    return raw_trips(spark, data_dir).select(*TRIP_KEY, trip_duration_minutes().alias("trip_duration_minutes"))


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's key and the part of day of its pickup."""
    from cabflow.functions.columns import time_of_day as tod
    from cabflow.schema import TRIP_KEY

    return raw_trips(spark, data_dir).select(*TRIP_KEY, tod().alias("pickup_time_of_day"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's key with the year and month of its pickup."""
    from cabflow.schema import PICKUP, TRIP_KEY

    return raw_trips(spark, data_dir).select(
        *TRIP_KEY, F.year(PICKUP).cast("int").alias("pickup_year"), F.month(PICKUP).cast("int").alias("pickup_month")
    )


# ---------------------------------------------------------------- models


def _cleaned_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips with few columns, written to the checkpoint folder, as fitting and scoring read them many times."""
    work_root(spark)
    return processed_trips(spark, data_dir, []).checkpoint()


def trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight k-means segments of processed trips by hour, distance, duration and fare."""
    return MD.trip_clusters(_cleaned_once(spark, data_dir), k=8)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration model from zones, hour and distance, scored on held-out trips."""
    return MD.trip_duration_model(_cleaned_once(spark, data_dir))


def tip_presence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip-or-not model for card payments, scored on held-out ones."""
    work_root(spark)
    return MD.tip_presence_classifier(MD.card_payments(_read(spark, data_dir, "card_trips")).checkpoint())


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's hourly pickups per zone, with the method's held-out error."""
    from cabflow.sources.layout import work_root

    work_root(spark)
    return MD.zone_demand_forecast(processed_trips(spark, data_dir, []), 2025)


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, revenue, mean tip and ride share per payment type and pickup month."""
    return R.payment_mix_by_month(processed_trips(spark, data_dir, ["payment_type", "total_amount", "tip_amount"]))


# ---------------------------------------------------------------- demand and fleet


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most trips under way at once and when that was first reached, to size the fleet."""
    return FT.peak_trips_under_way(processed_trips(spark, data_dir, []))


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours at which each zone gains or loses taxis."""
    return FT.zone_taxi_balance(processed_trips(spark, data_dir, []))


def zone_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2025 on which a zone's pickups were far from its usual level."""
    return FT.zone_demand_anomalies(processed_trips(spark, data_dir, []), 2025)


def year_over_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and revenue of each month of 2025 against the same month of 2024."""
    current = read_trip_table(spark, table(data_dir, "trip_records"), part=0)
    legacy = read_trip_table(spark, table(data_dir, "legacy_trip_records"), part=1)
    return FT.year_over_year_revenue(_processed(merge_legacy(current, legacy), columns=["total_amount"]), 2025)


def close_complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips of the months of 2025 whose files have all arrived; list every month's state."""
    root = fresh_dir(spark, "processed")
    write_partitioned(_processed(raw_trips(spark, data_dir)), root)
    return closing.close_complete_months(
        read_processed(spark, root), _read(spark, data_dir, "source_files"), fresh_dir(spark, "closed"), 2025
    )
