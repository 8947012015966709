"""Demand and fleet reports on a few made-up trips with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from cabflow.operators import fleet
from cabflow.plans.closing import close_complete_months
from cabflow.sources.dataset import PROCESSED_SCHEMA, read_processed

T = dt.datetime.fromisoformat


def trips(spark, rows):
    """Processed trips from (pickup, drop-off, pickup zone, drop-off zone, amount)."""
    given = spark.createDataFrame(
        [(T(a), T(b), pu, do, amount, T(a).year, T(a).month) for a, b, pu, do, amount in rows],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, total_amount double, pickup_year int, pickup_month int",
    )
    return given.select(*[
        (F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in PROCESSED_SCHEMA.fields
    ])


def test_peak_counts_trips_carried_over_midnight(spark):
    given = trips(spark, [
        ("2025-01-01 23:50:00", "2025-01-03 00:00:00", 1, 1, 1.0),
        ("2025-01-01 23:50:00", "2025-01-02 00:10:00", 1, 1, 1.0),
        ("2025-01-02 00:10:00", "2025-01-02 00:20:00", 1, 1, 1.0),  # begins as another ends
        ("2025-01-03 00:00:00.25", "2025-01-03 00:00:00.75", 1, 1, 1.0),
        ("2025-01-03 00:00:00.5", "2025-01-04 09:00:00", 1, 1, 1.0),  # nothing begins on the 4th
    ])
    got = sorted(tuple(r) for r in fleet.peak_trips_under_way(given).collect())
    assert got == [
        (dt.date(2025, 1, 1), 2, T("2025-01-01 23:50:00")),
        (dt.date(2025, 1, 2), 2, T("2025-01-02 00:00:00")),
        (dt.date(2025, 1, 3), 2, T("2025-01-03 00:00:00.5")),
    ]


def test_balance_has_all_hours_and_leaves_out_unknown_zones(spark):
    given = trips(spark, [
        ("2025-01-01 08:50:00", "2025-01-01 09:10:00", 1, 2, 1.0),
        ("2025-01-02 08:00:00", "2025-01-02 08:10:00", 1, None, 1.0),
        ("2025-01-02 23:00:00", "2025-01-02 23:10:00", None, 1, 1.0),
    ])
    got = {(r.zone, r.hour): tuple(r)[2:] for r in fleet.zone_taxi_balance(given).collect()}
    assert len(got) == 48
    assert got[1, 7] == (0, 0, 0, 0) and got[1, 8] == (2, 0, -2, -2) and got[1, 22] == (0, 0, 0, -2)
    assert got[1, 23] == (0, 1, 1, -1) and got[2, 9] == (0, 1, 1, 1)


def test_anomalies_need_more_than_the_limit(spark):
    day = dt.date(2025, 1, 1)

    def pickups(days_on, n):
        at = f"{day + dt.timedelta(days=days_on)} 10:00:00"
        return [(at, at, 7, 7, 1.0)] * n

    # Eight Wednesdays of four, then ten (exactly 3 * sqrt(4) more), then eleven.
    rows = [r for week in range(8) for r in pickups(7 * week, 4)] + pickups(56, 10) + pickups(63, 11)
    got = {r.pickup_date: (r.pickups, r.usual, r.direction) for r in fleet.zone_demand_anomalies(trips(spark, rows), 2025).collect()}
    assert day + dt.timedelta(days=56) not in got
    assert got[day + dt.timedelta(days=63)] == (11, 4.0, "high")
    assert got == {day + dt.timedelta(days=63): (11, 4.0, "high")}  # a median of 4 less 0 is within the limit


def test_year_over_year_without_an_earlier_month(spark):
    given = trips(spark, [
        ("2025-01-01 10:00:00", "2025-01-01 10:10:00", 1, 1, 30.0),
        ("2024-01-01 10:00:00", "2024-01-01 10:10:00", 1, 1, 20.0),
        ("2024-01-02 10:00:00", "2024-01-02 10:10:00", 1, 1, None),
        ("2025-02-01 10:00:00", "2025-02-01 10:10:00", 1, 1, None),
        ("2023-03-01 10:00:00", "2023-03-01 10:10:00", 1, 1, 5.0),
    ])
    got = sorted(tuple(r) for r in fleet.year_over_year_revenue(given, 2025).collect())
    assert got == [(1, 1, 2, -0.5, 30.0, 20.0, 0.5), (2, 1, 0, None, 0.0, 0.0, None)]


def test_closing_waits_for_the_following_month(spark, scratch_dir):
    given = trips(spark, [(f"2025-0{m}-01 10:00:00", f"2025-0{m}-01 10:10:00", 1, 1, 1.0) for m in (1, 2, 3, 4)])
    fetches = spark.createDataFrame(
        [("a", 2025, 1, 503), ("a", 2025, 1, 200), ("b", 2025, 2, 200), ("c", 2025, 3, 404), ("d", 2025, 4, 200)],
        "file_name string, period_year int, period_month int, http_status int",
    )
    for _ in range(2):  # a second run changes nothing
        got = sorted(tuple(r) for r in close_complete_months(given, fetches, f"{scratch_dir}/closed", 2025).collect())
        assert got == [(1, 1, 1, True, 1), (2, 1, 1, False, 1), (3, 1, 0, False, 1), (4, 1, 1, True, 1)]
        assert sorted(r.pickup_month for r in read_processed(spark, f"{scratch_dir}/closed").collect()) == [1, 4]
