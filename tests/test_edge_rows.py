"""Cleaning, enrichment and reports on a handful of hand-built edge rows.

The eighteen trips below are made up for the test: they sit on every band
and part-of-day boundary and cover each reason a row is dropped.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from cabflow.functions.rules import AS_CODED, AS_DOCUMENTED
from cabflow.operators import clean as C
from cabflow.operators import profile as P
from cabflow.operators import reports as R
from cabflow.operators.enrich import enrich
from cabflow.plans.processed import raw_to_processed
from cabflow.schema import RAW_SCHEMA, ROW_ORDER
from cabflow.sources.trips import drop_row_order


def T(s):
    return dt.datetime.fromisoformat(s)


# vendor, pickup, dropoff, passengers, distance, PU, DO, fare, total
EDGE = [
    (1, "2025-01-15 05:59:59", "2025-01-15 06:09:59", 1, 0.99, 10, 20, 8.0, 10.0),
    (1, "2025-01-15 06:00:00", "2025-01-15 06:12:20", 2, 1.0, 10, 21, 10.0, 13.0),
    (2, "2025-02-10 11:59:59", "2025-02-10 12:20:39", 1, 3.0, 11, 20, 18.0, 22.0),
    (2, "2025-02-10 12:00:00", "2025-02-10 12:30:00", 3, 6.0, 10, 22, 30.0, 36.0),
    (1, "2025-03-09 17:59:59", "2025-03-09 18:44:59", 1, 10.0, 12, 23, 50.0, 60.0),
    (1, "2025-03-31 18:00:00", "2025-03-31 18:15:00", 1, 2.0, 11, 20, 12.0, 15.0),
    (2, "2024-12-31 23:55:00", "2025-01-01 00:10:00", 1, 2.5, 10, 20, 15.0, 18.0),
    (1, "2025-01-20 09:00:00", "2025-01-20 09:05:00", 1, 0.0, 10, 10, 3.0, 4.0),
    (1, "2025-01-21 00:00:00", "2025-01-21 00:10:00", 1, 2.0, 12, 20, -10.0, -12.0),
    (1, "2025-01-22 09:00:00", "2025-01-22 09:10:00", 1, 2.0, 10, 20, 0.0, 1.0),
    (1, "2025-01-23 09:00:00", "2025-01-23 08:55:00", 1, 2.0, 10, 20, 10.0, 12.0),
    (1, "2025-01-24 09:00:00", "2025-01-24 09:00:00", 1, 2.0, 10, 20, 10.0, 12.0),
    (1, "2025-01-25 09:00:00", "2025-01-25 09:10:00", 0, 2.0, 10, 20, 10.0, 12.0),
    (1, "2025-01-26 09:00:00", "2025-01-26 09:10:00", None, 2.0, 10, 20, 10.0, 12.0),
    (1, "2025-01-15 05:59:59", "2025-01-15 06:09:59", 1, 0.99, 10, 20, 9.0, 11.0),
    (2, "2025-01-15 06:00:00", "2025-01-15 06:12:20", 2, 1.0, 10, 21, 10.0, 13.0),
    (1, "2025-01-27 09:00:00", "2025-01-27 09:10:00", 1, None, 10, 20, 10.0, 12.0),
    (1, "2025-01-21 00:00:00", "2025-01-21 00:10:00", 1, 2.0, 12, 20, 10.0, 12.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for i, (v, p, d, n, dist, pu, do, fare, total) in enumerate(EDGE):
        r = {f.name: None for f in RAW_SCHEMA.fields}
        r.update(VendorID=v, tpep_pickup_datetime=T(p), tpep_dropoff_datetime=T(d), passenger_count=n,
                 trip_distance=dist, PULocationID=pu, DOLocationID=do, fare_amount=fare, total_amount=total,
                 source_file="edge.parquet")
        rows.append(tuple(r[f.name] for f in RAW_SCHEMA.fields))
    order = F.struct(F.lit(0).alias("part"), F.lit("edge").alias("file"), F.col("i").alias("row"))
    with_i = spark.createDataFrame(
        [tuple(list(r) + [i]) for i, r in enumerate(rows)], ST.StructType(RAW_SCHEMA.fields + [ST.StructField("i", ST.LongType())])
    )
    return with_i.withColumn(ROW_ORDER, order).drop("i")


def test_profile_counts(raw):
    assert P.row_count(raw).first()[0] == 18
    q = P.quality_checks(raw).first()
    assert (q.nonpositive_distance, q.negative_fare, q.missing_passengers, q.reversed_interval) == (1, 1, 2, 1)
    d = P.duplicate_count(drop_row_order(raw)).first()
    assert (d.distinct_keys, d.duplicated_rows) == (16, 2)


def test_cleaning_audit_both_presets(raw):
    got = {r.rules: (r.raw_rows, r.kept_rows, r.removed_rows) for r in C.cleaning_audit(raw).collect()}
    assert got == {"as_coded": (18, 9, 9), "as_documented": (18, 11, 7)}
    assert {tuple(r) for r in C.cleaning_audit(raw.limit(0)).collect()} == {("as_coded", 0, 0, 0), ("as_documented", 0, 0, 0)}


def test_filter_before_dedup_and_first_survives(raw):
    kept = raw_to_processed(raw, AS_CODED).collect()
    fares = sorted((r.tpep_pickup_datetime, r.fare_amount) for r in kept if r.PULocationID == 12 and r.trip_distance == 2.0)
    # The midnight refund is invalid, so the later valid row with the same key survives.
    assert fares == [(T("2025-01-21 00:00:00"), 10.0)]
    first = [r.fare_amount for r in kept if r.tpep_pickup_datetime == T("2025-01-15 05:59:59")]
    assert first == [8.0]


def test_duration_and_parts_of_day(raw):
    e = {i: r for i, r in enumerate(drop_row_order(enrich(raw)).collect())}
    assert [e[i].trip_duration_minutes for i in range(7)] == [10.0, 12.33, 20.67, 30.0, 45.0, 15.0, 15.0]
    assert [e[i].pickup_time_of_day for i in range(7)] == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening"]
    assert (e[6].pickup_year, e[6].pickup_month) == (2024, 12)


def test_reports(raw):
    p = raw_to_processed(raw, AS_CODED)
    a1 = [tuple(r) for r in R.rides_by_time_of_day(p).collect()]
    assert a1 == [("morning", 3, 12.67, 1.67), ("afternoon", 2, 40.0, 8.0), ("evening", 2, 13.5, 2.25),
                  ("night", 2, 9.0, 1.5)]
    assert [tuple(r) for r in R.rides_by_hour(p).collect()] == [
        (0, 1), (5, 1), (6, 2), (11, 1), (12, 1), (17, 1), (18, 1), (23, 1)]
    assert [tuple(r) for r in R.pickups_by_zone(p).collect()] == [(10, 5), (11, 2), (12, 2)]
    a4 = [tuple(r) for r in R.rides_by_distance_band(p).collect()]
    assert a4 == [("1-3 miles", 5, 12.93, 11.4, 7.4), ("0-1 miles", 1, 10.0, 8.0, 8.08),
                  ("10+ miles", 1, 45.0, 50.0, 5.0), ("3-6 miles", 1, 20.67, 18.0, 6.0),
                  ("6-10 miles", 1, 30.0, 30.0, 5.0)]
    assert [tuple(r) for r in R.monthly_revenue(p, 2025).collect()] == [
        (1, 4, 48.0, 12.0), (2, 2, 58.0, 29.0), (3, 2, 75.0, 37.5)]


def test_quarantine_reasons_cover_every_dropped_row(raw):
    kept, rejected = C.quarantine(raw, AS_CODED)
    assert kept.count() + rejected.count() == 18
    reasons = sorted(tuple(r.reasons) for r in rejected.collect())
    assert ("duplicate",) in reasons
    assert ("passengers",) in reasons and ("distance",) in reasons
    assert all(len(r) > 0 for r in reasons)


def test_documented_preset_keeps_zero_fare_and_null_passengers(raw):
    kept = raw_to_processed(raw, AS_DOCUMENTED).collect()
    assert any(r.fare_amount == 0.0 for r in kept)
    assert any(r.passenger_count is None for r in kept)
    assert not any(r.VendorID == 2 and r.tpep_pickup_datetime == T("2025-01-15 06:00:00") for r in kept)


def test_rounding_is_half_up_on_decimal_value(spark):
    from cabflow.functions.columns import round_half_up

    df = spark.createDataFrame([(0.285,), (1261.25 / 50,), (-0.125,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got[:3] == [0.29, 25.23, -0.13]
    assert got[3] != got[3] and got[4] is None
