"""Column names, types and key sets of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip columns in file order, with their declared Spark types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

SOURCE_FILE = "source_file"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
# The 20 trip columns plus the name of the file each row arrived in.
RAW_WITH_SOURCE: list[str] = RAW_COLUMNS + [SOURCE_FILE]

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_FIELDS]
    + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)

# Identity of a trip: nothing enforces it, so the same key can arrive twice.
TRIP_KEY: list[str] = ["VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID"]
# The documented identity leaves the vendor out.
TRIP_KEY_WITHOUT_VENDOR: list[str] = [PICKUP, DROPOFF, "PULocationID", "DOLocationID"]

# The twelve money, distance and passenger measures that profiling summarises.
MEASURES: list[str] = [
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# Columns added by enrichment, in output order.
DURATION = "trip_duration_minutes"
TIME_OF_DAY = "pickup_time_of_day"
PICKUP_YEAR = "pickup_year"
PICKUP_MONTH = "pickup_month"
ENRICHED_COLUMNS: list[str] = [DURATION, TIME_OF_DAY, PICKUP_YEAR, PICKUP_MONTH]
PARTITION_COLUMNS: list[str] = [PICKUP_YEAR, PICKUP_MONTH]

PROCESSED_COLUMNS: list[str] = RAW_WITH_SOURCE + ENRICHED_COLUMNS

# Hidden column carrying each raw row's position in table order:
# struct<part int, file string, row bigint>.  It is added at scan time and
# dropped before any result leaves the library.
ROW_ORDER = "__row_order"
