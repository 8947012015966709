"""Withdrawn files, reversed charges and route questions on a few trips made up for the tests."""

import datetime as dt
import os
import posixpath

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cabflow.operators import routes
from cabflow.plans import withdrawal
from cabflow.plans.processed import publish_processed
from cabflow.plans.refresh import refresh_months
from cabflow.plans.settlement import settle_reversed
from cabflow.plans.withdrawal import withdraw_files
from cabflow.schema import RAW_SCHEMA, ROW_ORDER
from cabflow.sources import catalog
from cabflow.sources.dataset import read_processed


def moment(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def raw_rows(spark, trips):
    """Raw rows from (vendor, pickup, fare, total, file) and optionally the two zones and passengers; each trip takes ten minutes."""
    rows = []
    for i, (vendor, pickup, fare, total, file, *more) in enumerate(trips):
        a, b, people = more or (1, 2, 1)
        at = moment(pickup) if pickup else None
        values = dict(
            VendorID=vendor, tpep_pickup_datetime=at, tpep_dropoff_datetime=at and at + dt.timedelta(minutes=10), passenger_count=people,
            trip_distance=2.0, fare_amount=fare, total_amount=total, PULocationID=a, DOLocationID=b, source_file=file,
        )
        rows.append((*[values.get(f.name) for f in RAW_SCHEMA.fields], i))
    table = spark.createDataFrame(rows, StructType([*RAW_SCHEMA.fields, StructField("i", LongType())]))
    return table.withColumn(ROW_ORDER, F.struct(F.lit(0).alias("part"), F.lit("made-up").alias("file"), F.col("i").alias("row"))).drop("i")


FAULTY = [
    (1, "2025-03-05 10:00", 9.0, 10.0, "march"),  # only the faulty file has it
    (1, "2025-03-06 10:00", 9.0, 10.0, "march"),  # another file has it too
    (1, "2025-03-06 10:00", 8.0, 11.0, "april"),
    (1, "2025-03-07 10:00", 7.0, 12.0, "april"),  # the faulty file repeats it, but later
    (1, "2025-03-07 10:00", 7.5, 12.5, "march"),
    (1, "2025-02-28 23:00", 6.0, 13.0, "march"),  # a late row, alone in its month
    (1, "2025-04-01 10:00", 5.0, 14.0, "april"),
]


@pytest.fixture()
def layer(spark, scratch_dir):
    raw, root = raw_rows(spark, FAULTY), posixpath.join(scratch_dir, "processed")
    publish_processed(raw, root, report=None)
    name = "corrected_" + os.path.basename(scratch_dir).replace("-", "_")
    catalog.register_table(spark, name, root)
    catalog.sync_partitions(spark, name)
    return raw, root, name


def layer_rows(spark, root):
    return sorted((str(r.tpep_pickup_datetime)[:10], r.fare_amount, r.source_file) for r in read_processed(spark, root).collect())


LEFT = [("2025-03-06", 8.0, "april"), ("2025-03-07", 7.0, "april"), ("2025-04-01", 5.0, "april")]


def test_withdrawn_file_leaves_only_its_own_trips_behind(spark, layer):
    raw, root, name = layer
    april = os.stat(posixpath.join(root, "pickup_year=2025/pickup_month=4")).st_mtime_ns
    faulty = spark.createDataFrame([("march",), ("march",), ("never seen",)], "file_name string")
    got = sorted(map(tuple, withdraw_files(raw, faulty, root, table=name).collect()))
    assert got == [(2025, 2, 1, 0, 1, 0), (2025, 3, 3, 2, 1, 1)]
    assert layer_rows(spark, root) == LEFT
    assert {r[0] for r in catalog.list_partitions(spark, name).collect()} == {f"pickup_year=2025/pickup_month={m}" for m in (3, 4)}
    assert not os.path.exists(posixpath.join(root, "pickup_year=2025/pickup_month=2"))
    assert os.stat(posixpath.join(root, "pickup_year=2025/pickup_month=4")).st_mtime_ns == april
    # Again changes nothing, and a later refresh of the month leaves the file out.
    assert withdraw_files(raw, faulty, root, table=name).count() == 0
    refresh_months(raw, spark.createDataFrame([("april",), ("march",)], "file_name string"), root)
    assert layer_rows(spark, root) == LEFT


@pytest.mark.parametrize("step", ["rebuild_months", "_set_aside"])
def test_withdrawal_goes_on_after_a_stop(spark, layer, monkeypatch, step):
    raw, root, name = layer
    faulty = spark.createDataFrame([("march",)], "file_name string")
    with monkeypatch.context() as patched:
        patched.setattr(withdrawal, step, lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdraw_files(raw, faulty, root, table=name)
    withdraw_files(raw, faulty, root, table=name)
    assert layer_rows(spark, root) == LEFT


def test_reversed_trips_leave_revenue(spark, scratch_dir):
    trips = [
        (1, "2025-01-01 10:00", 9.0, 10.005, "a"),
        (1, "2025-01-02 10:00", 9.0, 20.0, "a"),
        (1, "2025-01-02 10:00", -9.0, -20.0, "a"),  # takes back the one above, twice
        (1, "2025-01-02 10:00", -9.0, -20.0, "b"),
        (None, "2025-01-03 10:00", 9.0, 5.0, "a"),
        (None, "2025-01-03 10:00", -9.0, -5.0, "a"),  # an unknown vendor matches an unknown one
        (2, "2025-01-01 10:00", -9.0, -7.0, "a"),  # another vendor's trip
        (2, "2025-02-01 10:00", -9.0, None, "a"),
        (2, None, -1.0, -1.5, "a"),
    ]
    settled, review = (posixpath.join(scratch_dir, n) for n in ("settled", "review"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in settle_reversed(raw_rows(spark, trips), settled, review).collect()}
    assert got == {
        (2025, 1): (3, 35.01, 2, 25.0, 10.01, 1, -7.0),
        (2025, 2): (0, 0.0, 0, 0.0, 0.0, 1, 0.0),
        (None, None): (0, 0.0, 0, 0.0, 0.0, 1, -1.5),
    }
    assert [r.total_amount for r in read_processed(spark, settled).collect()] == [10.005]
    assert sorted(r.fare_amount for r in spark.read.parquet(review).collect()) == [-9.0, -9.0, -1.0]


def test_exactly_the_factor_is_not_overcharged(spark):
    fares = [0.1] * 20 + [0.3, 0.31, float("nan")]
    trips = raw_rows(spark, [(i, "2025-01-01 10:00", f, f, "a") for i, f in enumerate(fares)] + [(1, "2025-01-01 10:00", 99.0, 1.0, "a", 2, 1, 1)])
    got = {r.VendorID: (r.usual_fare, r.route_rides) for r in routes.overcharged_trips(trips, min_rides=23).collect()}
    assert got == {21: (0.1, 23), 22: (0.1, 23)}
    assert routes.overcharged_trips(trips, min_rides=24).count() == 0


def test_neighbours_within_the_wait_share(spark):
    times = ["2025-01-01 23:50:00", "2025-01-01 23:55:00", "2025-01-01 23:59:59", "2025-01-02 00:04:59", "2025-01-02 00:09:59.000001", "2025-01-02 00:12:00"]
    trips = [(i, t, 1.0, 1.0, "a", 1, 2, 1) for i, t in enumerate(times)]
    trips += [(9, "2025-01-01 23:51:00", 1.0, 1.0, "a", 1, 2, 3), (9, "2025-01-01 23:51:00", 1.0, 1.0, "a", 1, None, 1), (9, "2025-01-01 23:51:00", 1.0, 1.0, "a", 3, 2, 1)]
    got = {tuple(r) for r in routes.shared_ride_potential(raw_rows(spark, trips)).collect()}
    assert got == {(1, 7, 3, 3 / 7), (3, 1, 0, 0.0)}
    shorter = routes.shared_ride_potential(raw_rows(spark, trips), dt.timedelta(minutes=4)).where("PULocationID = 1").first()
    assert shorter.saved_rides == 1
