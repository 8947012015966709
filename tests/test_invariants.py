"""Invariants of cleaning and the reports, and the rounding rule as a property."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow import jobs
from cabflow.functions.columns import round_half_up
from cabflow.operators import clean as C
from cabflow.operators import reports as R
from cabflow.plans.processed import raw_to_processed
from cabflow.sources.trips import drop_row_order


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, data_root, request):
    return jobs.raw_trips(spark, os.path.join(data_root, request.param))


def _rows(df):
    return sorted(map(repr, drop_row_order(df).collect()))


def test_filter_is_idempotent(raw):
    once = C.filter_valid(raw)
    assert once.count() == C.filter_valid(once).count()
    assert once.exceptAll(C.filter_valid(once)).count() == 0


def test_cleaning_does_not_depend_on_partitioning(raw):
    a = _rows(raw_to_processed(raw))
    b = _rows(raw_to_processed(raw.repartition(7)))
    c = _rows(raw_to_processed(raw.repartition(3, "PULocationID")))
    assert a == b == c


def test_kept_plus_quarantined_is_raw(raw):
    kept, rejected = C.quarantine(raw)
    assert kept.count() + rejected.count() == raw.count()


def test_report_counts_sum_to_processed(raw):
    p = raw_to_processed(raw).cache()
    n = p.count()
    for df, col in ((R.rides_by_time_of_day(p), "total_rides"), (R.rides_by_hour(p), "total_rides"),
                    (R.pickups_by_zone(p), "total_pickups"), (R.rides_by_distance_band(p), "total_rides")):
        assert df.agg({col: "sum"}).first()[0] == n
    p.unpersist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=20),
       st.sampled_from([3, 4]))
def test_round_half_up_matches_decimal(spark, ints, places):
    values = [i / 10**places for i in ints]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    want = [float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


def test_one_pass_reports_equal_the_five_reports(raw):
    from cabflow.functions.rules import AS_CODED

    p = raw_to_processed(raw, AS_CODED).cache()
    long = R.analytical_reports_long(p, 2025).collect()
    by = {}
    for r in long:
        by.setdefault(r.report, {})[r.group_key] = r

    def key(v):
        return None if v is None else str(v)

    for r in R.rides_by_time_of_day(p).collect():
        g = by["rides_by_time_of_day"][key(r.pickup_time_of_day)]
        assert (g.total_rides, g.avg_amount, g.avg_distance) == (r.total_rides, r.avg_amount, r.avg_distance)
    for r in R.rides_by_hour(p).collect():
        assert by["rides_by_hour"][key(r.pickup_hour)].total_rides == r.total_rides
    for r in R.pickups_by_zone(p).collect():
        assert by["pickups_by_zone"][key(r.PULocationID)].total_rides == r.total_pickups
    for r in R.rides_by_distance_band(p).collect():
        g = by["rides_by_distance_band"][key(r.distance_range)]
        assert (g.total_rides, g.avg_trip_duration, g.avg_amount, g.avg_amount_by_mile) == (
            r.total_rides, r.avg_trip_duration, r.avg_amount, r.avg_amount_by_mile)
    months = R.monthly_revenue(p, 2025).collect()
    assert len(by["monthly_revenue"]) == len(months)
    for r in months:
        g = by["monthly_revenue"][key(r.pickup_month)]
        assert (g.total_rides, g.total_amount, g.avg_amount) == (r.total_rides, r.total_amount, r.avg_amount)
    p.unpersist()
